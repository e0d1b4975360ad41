"""Track changes to ads across runs.

Each step first deduplicates its input by URL and run. This bounds per-URL windows and arrays by
the number of runs, regardless of how often an ad was stored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
)

from forecourt.config import DEFAULT_RULES, Rules
from forecourt.operators.cleaning import (
    arrival_order_columns,
    is_plausible_price,
    with_dollars,
)
from forecourt.operators.relational import first_per_key
from forecourt.sources.schemas import LISTING, OBSERVATION

# A change in any of these columns creates a new version of an ad.
VERSIONED_COLUMNS = ("price", "post_text", "condition", "odometer")
# Columns copied from each ad's latest observation to the current ads table.
CURRENT_COLUMNS = ("title", "price", "post_time", "headline")


def get_earliest_listings(history: DataFrame) -> DataFrame:
    """Return the earliest row per URL in the finished history, ignoring later prices and estimates."""
    return first_per_key(history, ["url"], ["run_id"])


def compact_listings(history: DataFrame) -> DataFrame:
    """Return the earliest listing per URL, with counts of its ``stored_rows`` and distinct ``versions``."""
    versions = history.groupBy(LISTING.names).agg(
        F.min("run_id").alias("run_id"), count("*").alias("copies")
    )
    return (
        versions.groupBy("url")
        .agg(
            min_by(struct("run_id", *LISTING.names), "run_id").alias("oldest"),
            F.sum("copies").alias("stored_rows"),
            count("*").alias("versions"),
        )
        .select("oldest.*", "stored_rows", "versions")
    )


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Return distinct observations with their ``first_run_id`` and the number of ``runs`` they appear in."""
    return observations.groupBy(OBSERVATION.names).agg(
        F.min("run_id").alias("first_run_id"),
        size(collect_set("run_id")).cast("long").alias("runs"),
    )


def deduplicate_within_runs(observations: DataFrame) -> DataFrame:
    """Keep the first ingested observation for each URL and run."""
    return first_per_key(
        observations, ["url", "run_id"], arrival_order_columns(observations)
    )


def get_price_changes(
    observations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the changes between each ad's consecutive plausible prices, numbered from 1."""
    run_window = Window.partitionBy("url").orderBy("run_id")
    price_pairs = (
        with_dollars(deduplicate_within_runs(observations))
        .filter(is_plausible_price(col("dollars"), rules))
        .select(
            "url",
            "run_id",
            lag("run_id").over(run_window).alias("previous_run_id"),
            lag("dollars").over(run_window).alias("old_price"),
            col("dollars").alias("new_price"),
        )
    )
    return (
        price_pairs.withColumn("change", col("new_price") - col("old_price"))
        .filter(col("change") != 0)
        .withColumn("change_number", row_number().over(run_window))
    )


def get_first_last_prices(
    raw_listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each URL's first and last plausible prices and their run IDs. Supports streaming input."""
    return (
        with_dollars(raw_listings)
        .filter(is_plausible_price(col("dollars"), rules))
        .groupBy("url")
        .agg(
            F.min("run_id").alias("first_run_id"),
            min_by("dollars", "run_id").alias("first_price"),
            F.max("run_id").alias("last_run_id"),
            max_by("dollars", "run_id").alias("last_price"),
        )
    )


def merge_versions(target: DataFrame, observations: DataFrame) -> DataFrame:
    """Rebuild the full version history (SCD Type 2) of each ad with a new run in ``observations``.

    Exploding ``run_ids`` in ``target`` restores the per-run history, so late-arriving runs can be
    merged in any order. Runs already recorded for an ad are left unchanged.
    """
    incoming = observations.withColumn(
        "arrival", struct(*arrival_order_columns(observations))
    )
    existing = target.join(
        incoming.select("url").distinct(), "url", "left_semi"
    ).withColumn("run_id", explode("run_ids"))
    combined = incoming.select(
        "url", "run_id", *VERSIONED_COLUMNS, "arrival"
    ).unionByName(
        existing.select("url", "run_id", *VERSIONED_COLUMNS), allowMissingColumns=True
    )
    deduplicated = first_per_key(
        combined, ["url", "run_id"], [col("arrival").asc_nulls_first()]
    )

    run_window = Window.partitionBy("url").orderBy("run_id")
    has_changed = ~col("content").eqNullSafe(lag("content").over(run_window))
    versions = (
        deduplicated.withColumn("content", struct(*VERSIONED_COLUMNS))
        .withColumn(
            "version", F.sum(has_changed.cast("int")).over(run_window).cast("int")
        )
        .withColumn("new_runs", count("arrival").over(Window.partitionBy("url")))
        .filter(col("new_runs") > 0)
        .groupBy("url", "version", *VERSIONED_COLUMNS)
        .agg(
            F.min("run_id").alias("from_run_id"),
            count("*").alias("observations"),
            sort_array(collect_list("run_id")).alias("run_ids"),
        )
    )
    return versions.withColumn(
        "to_run_id",
        lead("from_run_id").over(Window.partitionBy("url").orderBy("version")),
    )


def upsert_current_ads(target: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Return one row per ad in ``raw_listings`` to upsert into ``target``, the current ads table.

    Values come from the latest run and ``run_ids`` is a set, so the merge is idempotent and
    order-independent. Rows with a null title are failed extractions and are ignored.
    """
    incoming = raw_listings.filter(col("title").isNotNull()).select(
        "url", "run_id", col("run_id").alias("last_run_id"), *CURRENT_COLUMNS
    )
    existing = target.join(
        incoming.select("url").distinct(), "url", "left_semi"
    ).select("url", explode("run_ids").alias("run_id"), "last_run_id", *CURRENT_COLUMNS)
    return (
        incoming.unionByName(existing)
        .groupBy("url")
        .agg(
            max_by(struct(*CURRENT_COLUMNS), "last_run_id").alias("newest"),
            sort_array(collect_set("run_id")).alias("run_ids"),
        )
        .select(
            "url",
            "newest.*",
            array_min("run_ids").alias("first_run_id"),
            array_max("run_ids").alias("last_run_id"),
            size("run_ids").cast("long").alias("runs_seen"),
            "run_ids",
        )
    )
