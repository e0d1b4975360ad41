"""Derive when each ad was online from the link check log.

Tracking an ad's status requires a window over its checks, and an ad used as a health probe can
account for a third of the log. To handle this skew, the checks of hot ads are split into time buckets
with similar row counts. Each bucket is pre-aggregated, so the final merge task sees only a row or two per bucket.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    lead,
    least,
    lit,
    max_by,
    unix_micros,
    when,
)

from forecourt.config import HTTP_NOT_FOUND, HTTP_OK
from forecourt.functions.dates import utc_date
from forecourt.functions.fields import link_label
from forecourt.operators.skew import split_hot_keys, with_range_bucket
from forecourt.sources.scratch import materialize


def filter_conclusive_checks(checks: DataFrame) -> DataFrame:
    """Keep the checks that show whether the ad is online (HTTP 200 or 404)."""
    return checks.filter(col("status").isin(HTTP_OK, HTTP_NOT_FOUND))


def build_status_intervals(checks: DataFrame) -> DataFrame:
    """Return each ad's contiguous online and offline intervals, numbered from 1 in ``spell``.

    ``ended_at`` is the start of the next interval.
    """
    label = link_label(col("status")).alias("active_links")
    intervals = _aggregate_per_ad(checks, _build_intervals, _merge_partial_intervals)
    return intervals.select(
        "url", "spell", label, "first_checked", "last_checked", "ended_at", "checks"
    )


def get_final_states(checks: DataFrame) -> DataFrame:
    """Return whether each ad ended up offline (``gone``) and its removal or last-seen time (``end_at``)."""

    def aggregate_checks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        online_at = when(col("status") == HTTP_OK, col("checked_at"))
        gone_at = when(col("status") == HTTP_NOT_FOUND, col("checked_at"))
        return _aggregate_end_times(
            df.withColumns({"online_at": online_at, "gone_at": gone_at}), keys
        )

    return _aggregate_per_ad(
        checks,
        aggregate_checks,
        lambda partials: _aggregate_end_times(partials, ["url"]),
    ).select(
        "url",
        col("gone_at").isNotNull().alias("gone"),
        coalesce("gone_at", "online_at").alias("end_at"),
    )


def build_online_periods(checks: DataFrame, ttl_days: int) -> DataFrame:
    """Return each url and UTC ``date`` that ended with the ad online, and how many ``days`` that status is valid.

    The status is valid until the next day with a conclusive check, capped at ``ttl_days``. Checks are
    pre-aggregated so that the window sees one row per day.
    """
    last_checked_at = F.max("checked_at")
    last_gone_at = F.max(when(col("status") == HTTP_NOT_FOUND, col("checked_at")))
    daily_status = (
        filter_conclusive_checks(checks)
        .groupBy("url", utc_date(col("checked_at")).alias("date"))
        .agg((~last_checked_at.eqNullSafe(last_gone_at)).alias("online"))
    )
    days_to_next_check = datediff(
        lead("date").over(Window.partitionBy("url").orderBy("date")), "date"
    )
    return (
        daily_status.withColumn("days", least(days_to_next_check, lit(ttl_days)))
        .filter("online")
        .drop("online")
    )


def _aggregate_per_ad(
    checks: DataFrame,
    aggregate_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``aggregate_fn`` per ad; for hot ads, apply it per time bucket and merge with ``merge_fn``.

    Conclusive checks are deduplicated by url and timestamp, with 404 taking precedence over 200.
    """

    def deduplicate_checks(df: DataFrame) -> DataFrame:
        return df.groupBy("url", "checked_at").agg(F.max("status").alias("status"))

    regular_checks, hot_checks = split_hot_keys(filter_conclusive_checks(checks), "url")
    # For regular ads, every step reuses a single shuffle by url.
    result = aggregate_fn(
        deduplicate_checks(regular_checks.repartition("url")), ["url"]
    )
    if hot_checks is None:
        return result
    bucketed = with_range_bucket(
        materialize(deduplicate_checks(hot_checks), "hot-checks"),
        unix_micros("checked_at"),
    )
    return result.unionByName(
        merge_fn(materialize(aggregate_fn(bucketed, ["url", "slice"]), "slices"))
    )


def _build_intervals(checks: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("checked_at")
    is_interval_start = ~col("status").eqNullSafe(lag("status").over(window))
    return (
        checks.withColumns(
            {
                "starts": is_interval_start.cast("int"),
                "next_at": lead("checked_at").over(window),
            }
        )
        .withColumn(
            "spell",
            F.sum("starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "spell", "status")
        .agg(
            F.min("checked_at").alias("first_checked"),
            F.max("checked_at").alias("last_checked"),
            max_by("next_at", "checked_at").alias("ended_at"),
            count("*").alias("checks"),
        )
    )


def _merge_partial_intervals(pieces: DataFrame) -> DataFrame:
    """Merge per-bucket partial intervals into complete intervals for each ad.

    Only a bucket's first and last intervals can extend into another bucket. Interior intervals are
    already complete and only need renumbering by their bucket's offset.
    """
    pieces = pieces.withColumnRenamed("spell", "piece")
    is_boundary = (col("piece") == 1) | col("ended_at").isNull()
    window = Window.partitionBy("url").orderBy("first_checked")
    interval_increment = (
        when(col("piece") > 1, col("piece") - 1)
        .when(col("status") == lag("status").over(window), 0)
        .otherwise(1)
    )
    boundary = (
        pieces.filter(is_boundary)
        .withColumn("step", interval_increment)
        .withColumn("spell", F.sum("step").over(window))
        .withColumn(
            "ended_at", coalesce("ended_at", lead("first_checked").over(window))
        )
    )
    merged = boundary.groupBy("url", "spell", "status").agg(
        F.min("first_checked").alias("first_checked"),
        F.max("last_checked").alias("last_checked"),
        max_by("ended_at", "last_checked").alias("ended_at"),
        F.sum("checks").alias("checks"),
    )
    offsets = boundary.filter(col("piece") > 2).select(
        "url", "slice", (col("spell") - col("piece")).alias("before")
    )
    interior = pieces.filter(~is_boundary).join(offsets, ["url", "slice"])
    return merged.unionByName(
        interior.withColumn("spell", col("before") + col("piece")).select(
            merged.columns
        )
    )


def _aggregate_end_times(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last ``online_at`` and the first ``gone_at`` after it for each group."""
    last_online = F.max("online_at").over(Window.partitionBy(*keys))
    is_final = col("last_online").isNull() | (col("gone_at") > col("last_online"))
    return (
        events.withColumn("last_online", last_online)
        .groupBy(*keys)
        .agg(
            F.max("online_at").alias("online_at"),
            F.min(when(is_final, col("gone_at"))).alias("gone_at"),
        )
    )
