"""Approximate aggregations using sketches, which shuffle a few kilobytes per group regardless of its size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from forecourt.config import HTTP_OK
from forecourt.functions.dates import utc_date
from forecourt.functions.fields import url_host
from forecourt.operators.terms import explode_terms

# Counts are exact up to 2 ** 13 ads per group, with a standard error of about 1% above that.
DISTINCT_SKETCH_BITS = 13
# A percentile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Enough counters to keep each term's count error below 0.05% of the total term count.
MAX_TRACKED_TERMS = 10_000


def estimate_listings_per_site(checks: DataFrame) -> DataFrame:
    """Count the ``checks`` that found an ad online and estimate distinct ``ads``, by host and UTC month.

    A null host or month means "all". Totals merge the sketches, so no ad is double-counted. Theta
    sketch estimates are unaffected by input order or duplicate URLs.
    """
    monthly_sketches = (
        checks.filter(col("status") == HTTP_OK)
        .groupBy(
            url_host(col("url")).alias("host"),
            trunc(utc_date(col("checked_at")), "month").alias("month_start"),
        )
        .agg(
            count("*").alias("checks"),
            theta_sketch_agg("url", DISTINCT_SKETCH_BITS).alias("urls"),
        )
        .filter(col("host").isNotNull())
    )
    return monthly_sketches.cube("host", "month_start").agg(
        F.sum("checks").alias("checks"),
        theta_sketch_estimate(theta_union_agg("urls", DISTINCT_SKETCH_BITS)).alias(
            "ads"
        ),
    )


def estimate_price_quantiles(
    listings: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate price percentiles per state and overall (null state); each is an observed price."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        listings.filter(col("state").isNotNull())
        .rollup("state")
        .agg(
            count("*").alias("listings"),
            percentile_approx("price", quantiles, QUANTILE_ACCURACY).alias("price"),
        )
        .select(
            "state",
            "listings",
            inline(arrays_zip(lit(list(percentiles)).alias("percentile"), "price")),
        )
        .select("state", "percentile", "listings", "price")
    )


def estimate_frequent_terms(
    documents: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Estimate which terms make up at least ``min_share`` of each condition's ``total_terms``.

    The sketch may overcount but never undercounts, so there are no false negatives. Terms just
    below the threshold may also be returned.
    """
    k = min(MAX_TRACKED_TERMS, int(2 / min_share))
    top_terms = call_function(
        "approx_top_k", col("term"), lit(k), lit(MAX_TRACKED_TERMS)
    )
    return (
        explode_terms(documents, "condition")
        .groupBy("condition")
        .agg(top_terms.alias("top"), count("*").alias("total_terms"))
        .select("condition", inline("top").alias("term", "occurrences"), "total_terms")
        .filter(col("occurrences") / col("total_terms") >= min_share)
    )
