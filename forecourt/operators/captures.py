"""Capture validation, crawl health metrics and fetch lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    octet_length,
    sha2,
    unhex,
    unix_micros,
    when,
    window,
)

from forecourt import config
from forecourt.config import ACCEPTED, DEFAULT_RULES, Rules
from forecourt.functions.dates import MICROS_PER_SECOND, SECONDS_PER_HOUR
from forecourt.operators.discovery import extract_result_links
from forecourt.operators.skew import lookup_join

# Captures more than this long after a link was discovered are not matched to that discovery.
MAX_LAG_SECONDS = 6 * SECONDS_PER_HOUR

_CONTENT = ["run_id", "kind", "url", "html_digest"]


def html_bytes() -> Column:
    """Return the total size of a group's HTML in UTF-8 bytes."""
    return F.sum(coalesce(octet_length("html"), lit(0))).alias("html_bytes")


def validate_captures(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the captures not yet in ``stored``, adding ``html_digest`` and ``verdict`` columns.

    Among identical pages for the same URL and run, a previously accepted capture takes precedence;
    otherwise the lowest ``fetch_id`` is accepted. Deduplication uses digests, and only the duplicate ids
    are joined back to the pages, so heavily duplicated pages do not cause skew.
    """
    hashed_pages = pages.withColumn("html_digest", unhex(sha2("html", 256)))
    first_captures = (
        hashed_pages.groupBy(_CONTENT)
        .agg(F.min("fetch_id").alias("fetch_id"))
        .join(
            stored.filter(col("verdict") == ACCEPTED).select(_CONTENT),
            _CONTENT,
            "left_anti",
        )
    )
    duplicates = pages.join(first_captures, "fetch_id", "left_anti").select(
        "fetch_id", lit(True).alias("is_repeat")
    )
    verdict = (
        when(~col("kind").isin(*config.PAGE_KINDS), "bad_kind")
        .when(col("html").isNull(), "no_response")
        .when(col("is_repeat"), "repeat")
        .otherwise(ACCEPTED)
    )
    new_captures = hashed_pages.join(stored.select("fetch_id"), "fetch_id", "left_anti")
    return (
        new_captures.join(duplicates, "fetch_id", "left")
        .withColumn("verdict", verdict)
        .drop("is_repeat")
    )


def summarize_captures(validated_captures: DataFrame) -> DataFrame:
    """Aggregate ``captures``, distinct ``urls`` and ``html_bytes`` by run, kind and verdict."""
    return validated_captures.groupBy("run_id", "kind", "verdict").agg(
        count("*").alias("captures"), count_distinct("url").alias("urls"), html_bytes()
    )


def hourly_crawl_health(pages: DataFrame) -> DataFrame:
    """Count requests by outcome for each UTC hour and page kind. Also supports streaming DataFrames."""
    status = col("status")
    hourly_stats = pages.groupBy(window("fetched_at", "1 hour"), "kind").agg(
        count("*").alias("requests"),
        count_if(status == config.HTTP_OK).alias("ok"),
        count_if(status == config.HTTP_NOT_FOUND).alias("not_found"),
        count_if(status.isNull()).alias("no_answer"),
        count_if(~status.isin(config.HTTP_OK, config.HTTP_NOT_FOUND)).alias(
            "other_status"
        ),
        html_bytes(),
    )
    return hourly_stats.select(col("window.start").alias("window_start"), "*").drop(
        "window"
    )


def build_crawl_events(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return, per run and ad, one event for its first search appearance and one per successful capture.

    Discovery events have ``found_at`` and capture events have ``captured_at``. Events from any number
    of batches can be unioned and passed to ``fetch_lags``, even if they contain duplicates.
    """
    discoveries = (
        extract_result_links(pages, rules)
        .groupBy("run_id", "url")
        .agg(F.min("fetched_at").alias("found_at"))
    )
    successful_pages = pages.filter(
        (col("kind") == config.LISTING_PAGE) & (col("status") == config.HTTP_OK)
    )
    captures = successful_pages.select(
        "run_id", "url", col("fetched_at").alias("captured_at")
    ).distinct()
    return discoveries.unionByName(captures, allowMissingColumns=True)


def fetch_lags(events: DataFrame, max_lag_seconds: int = MAX_LAG_SECONDS) -> DataFrame:
    """Return ``found_at``, the first subsequent ``captured_at`` and ``lag_seconds`` per run and discovered ad."""
    join_keys = ["run_id", "url"]
    discoveries = (
        events.filter(col("found_at").isNotNull())
        .groupBy(join_keys)
        .agg(F.min("found_at").alias("found_at"))
    )
    event_times = events.select(
        *join_keys, "captured_at", coalesce("captured_at", "found_at").alias("event_at")
    )
    lag_micros = unix_micros("captured_at") - unix_micros("found_at")
    valid_captured_at = when(
        lag_micros.between(0, max_lag_seconds * MICROS_PER_SECOND), col("captured_at")
    )
    return (
        lookup_join(event_times, discoveries, join_keys, spread_by="event_at")
        .groupBy(*join_keys, "found_at")
        .agg(F.min(valid_captured_at).alias("captured_at"))
        .withColumn("lag_seconds", floor(lag_micros / MICROS_PER_SECOND))
    )
