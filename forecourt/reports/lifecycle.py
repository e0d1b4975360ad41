"""Listing lifecycle reports: churn, time on market, survival and active inventory."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    product,
    sequence,
    when,
)

from forecourt.functions.dates import utc_date
from forecourt.operators.relational import collect_run_ids, create_small_dataframe
from forecourt.operators.uptime import get_final_states, build_online_periods

# Number of days an online status remains valid, unless a later check supersedes it.
STATUS_TTL_DAYS = 14


def run_churn(observations: DataFrame) -> DataFrame:
    """Count the new, continued, returned and removed URLs in each run."""
    run_pairs = create_small_dataframe(
        observations.sparkSession,
        pairwise([None, *collect_run_ids(observations)]),
        "previous_run_id bigint, run_id bigint",
    )
    last_seen = lag("run_id").over(Window.partitionBy("url").orderBy("run_id"))
    transitions = (
        observations.select("url", "run_id")
        .distinct()
        .withColumn("last_seen", last_seen)
        .groupBy("run_id", "last_seen")
        .agg(count("*").alias("urls"))
    )
    in_previous_run = col("last_seen") == col("previous_run_id")
    run_counts = (
        transitions.join(run_pairs, "run_id")
        .groupBy("run_id", "previous_run_id")
        .agg(
            F.sum("urls").alias("listings"),
            F.sum(when(col("last_seen").isNull(), col("urls")).otherwise(0)).alias(
                "new_urls"
            ),
            F.sum(when(in_previous_run, col("urls")).otherwise(0)).alias("continued"),
        )
    )
    previous_counts = run_counts.select(
        col("run_id").alias("previous_run_id"),
        col("listings").alias("previous_listings"),
    )
    return run_counts.join(previous_counts, "previous_run_id", "left").select(
        "run_id",
        "listings",
        "new_urls",
        "continued",
        (col("listings") - col("new_urls") - col("continued")).alias("returned"),
        (coalesce("previous_listings", lit(0)) - col("continued")).alias("gone"),
    )


def time_on_market(listings: DataFrame, checks: DataFrame) -> DataFrame:
    """Compute the ``days`` from posting until each listing was removed (``gone``) or last seen online."""
    days = greatest(datediff(utc_date(col("end_at")), "post_date"), lit(0))
    return (
        listings.filter(col("post_date").isNotNull())
        .join(get_final_states(checks), "url")
        .select("url", "generation", "price", "gone", "end_at", days.alias("days"))
    )


def compute_survival_curve(durations: DataFrame) -> DataFrame:
    """Compute each generation's Kaplan-Meier survival curve: the share of ads still online after ``days``."""
    ascending_window = Window.partitionBy("generation").orderBy("days")
    event_counts = durations.groupBy("generation", "days").agg(
        count_if("gone").alias("ended"), count_if(~col("gone")).alias("censored")
    )
    descending_window = Window.partitionBy("generation").orderBy(col("days").desc())
    at_risk = F.sum(col("ended") + col("censored")).over(descending_window)
    return event_counts.select(
        "generation", "days", at_risk.alias("at_risk"), "ended", "censored"
    ).withColumn(
        "survival", product(1 - col("ended") / col("at_risk")).over(ascending_window)
    )


def daily_active_inventory(
    listings: DataFrame, checks: DataFrame, ttl_days: int = STATUS_TTL_DAYS
) -> DataFrame:
    """Compute the active listing count and mean price per state for each day of the check log.

    Periods are pre-aggregated by state, start date and duration before being exploded into daily rows.
    """
    periods = (
        build_online_periods(checks, ttl_days)
        .join(listings, "url")
        .groupBy("state", "date", "days")
        .agg(
            count("*").alias("active"),
            F.sum(col("price").cast("double")).alias("dollars"),
        )
    )
    last_check_date = checks.agg(utc_date(F.max("checked_at"))).scalar()
    return (
        periods.withColumn("offset", explode(sequence(lit(0), col("days") - 1)))
        .withColumn("as_of", date_add("date", "offset"))
        .filter(col("as_of") <= last_check_date)
        .groupBy("as_of", "state")
        .agg(
            F.sum("active").alias("active"),
            (F.sum("dollars") / F.sum("active")).alias("mean_price"),
        )
    )
