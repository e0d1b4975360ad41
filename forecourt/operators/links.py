"""Track whether stored ads are still online and select complete listings for the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    lit,
    max_by,
    size,
    unix_micros,
    when,
)

from forecourt.config import HTTP_OK
from forecourt.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY
from forecourt.functions.fields import link_label
from forecourt.operators.history import get_earliest_listings
from forecourt.sources.schemas import DASHBOARD_LISTING

# Null-check only nullable columns so that Spark can prune the large text columns.
_NULLABLE_COLUMNS = sorted(field.name for field in DASHBOARD_LISTING if field.nullable)


def get_latest_checks(checks: DataFrame) -> DataFrame:
    """Return each URL's latest check, status label and last active time. Supports streaming input.

    Timestamp ties are broken by the highest status code. An inconclusive result does not fall back
    to an earlier conclusive one.
    """
    latest = checks.groupBy("url").agg(
        F.max("checked_at").alias("checked_at"),
        max_by("status", _check_sort_key()).alias("status"),
        F.max(when(col("status") == HTTP_OK, col("checked_at"))).alias(
            "last_active_at"
        ),
    )
    label = link_label(col("status")).alias("active_links")
    return latest.select("url", "checked_at", "status", label, "last_active_at")


def _check_sort_key() -> Column:
    """Build a numeric sort key that orders checks by timestamp, then by status with nulls first.

    A struct would give the same ordering but force a sort-based aggregation over the whole log.
    """
    micros = unix_micros("checked_at").cast("decimal(19,0)")
    return micros * 2**33 + coalesce("status", lit(-(2**32)))


def get_link_status(history: DataFrame, checks: DataFrame) -> DataFrame:
    """Return each stored URL with its latest check, if any, and its count of distinct check times."""
    deduplicated = checks.groupBy("url", "checked_at").agg(
        F.max("status").alias("status")
    )
    check_stats = deduplicated.groupBy("url").agg(
        F.max("checked_at").alias("checked_at"),
        max_by("status", "checked_at").alias("status"),
        count("*").alias("checks"),
    )
    label = link_label(col("status")).alias("active_links")
    return (
        history.select("url")
        .distinct()
        .join(check_stats, "url", "left")
        .select("url", "checked_at", "status", label, "checks")
        .fillna({"checks": 0})
    )


def build_recheck_queue(
    history: DataFrame, checks: DataFrame, stale_days: int = 7
) -> DataFrame:
    """Return the stored URLs that are due for a link check, each with a ``reason``.

    The reason is ``never_checked``, ``unclear`` (latest check was inconclusive) or ``stale`` (last
    active more than ``stale_days`` before the latest check in the log). Removed ads are skipped.
    """
    latest_micros = checks.agg(F.max(unix_micros("checked_at"))).scalar()
    is_stale = (
        latest_micros - unix_micros("checked_at")
        > stale_days * SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    reason = (
        when(col("checked_at").isNull(), "never_checked")
        .when(col("active_links").isNull(), "unclear")
        .when((col("status") == HTTP_OK) & is_stale, "stale")
    )
    return (
        history.select("url")
        .distinct()
        .join(get_latest_checks(checks), "url", "left")
        .select("url", reason.alias("reason"), "checked_at", "status")
        .filter(col("reason").isNotNull())
    )


def get_checked_listings(history: DataFrame, checks: DataFrame) -> DataFrame:
    """Return one row per stored URL, with ``active_links`` set if its latest check was conclusive."""
    return get_earliest_listings(history).join(
        get_latest_checks(checks).select("url", "active_links"), "url", "left"
    )


def get_dashboard_listings(history: DataFrame, checks: DataFrame) -> DataFrame:
    """Return checked listings with no nulls, active or not, including the ``run_id`` that stored them."""
    return get_checked_listings(history, checks).dropna(subset=_NULLABLE_COLUMNS)


def find_incomplete_listings(history: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the URLs excluded from the dashboard, with their null columns listed in ``missing``."""
    null_cols = array_compact(
        array(*[when(col(name).isNull(), name) for name in _NULLABLE_COLUMNS])
    )
    return (
        get_checked_listings(history, checks)
        .select(
            "url",
            array_join(null_cols, ",").alias("missing"),
            size(null_cols).alias("missing_count"),
        )
        .filter(col("missing_count") > 0)
    )
