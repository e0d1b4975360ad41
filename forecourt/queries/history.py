"""Queries over the history tables: cleaning, table maintenance and change tracking."""

import math
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from forecourt.operators import cleaning, history
from forecourt.operators.relational import first_per_key, collect_run_ids
from forecourt.plans import ingest, upkeep
from forecourt.queries.ads import (
    DOLLARS_SQL,
    POST_DATE_SQL,
    PREPARE_LISTINGS_SQL,
    VERDICT_SQL,
)
from forecourt.queries.inputs import (
    LISTINGS_SQL,
    load_table,
    load_listings,
    get_table_path,
)
from forecourt.reports import drift, lifecycle, quality
from forecourt.sources.schemas import LISTING, OBSERVATION
from forecourt.sources.scratch import create_scratch_folder

_OBSERVED = ", ".join(OBSERVATION.names)
PLAUSIBLE_OBSERVATIONS_SQL = f"""
    SELECT * REPLACE ({DOLLARS_SQL} AS price)
    FROM (FROM prep_history QUALIFY row_number() OVER (PARTITION BY {_OBSERVED} ORDER BY run_id, row_id) = 1)
    WHERE {DOLLARS_SQL} BETWEEN 1001 AND 99999 AND year BETWEEN 1990 AND 2021
"""
_ONE_PER_RUN_SQL = (
    "FROM prep_history QUALIFY row_id = min(row_id) OVER (PARTITION BY url, run_id)"
)


def _split_runs_into_batches(
    df: DataFrame, max_batches: int = 3
) -> list[tuple[int, ...]]:
    """Split the run IDs in ``df`` into consecutive batches; return one empty batch if there are no runs."""
    run_ids = collect_run_ids(df)
    return (
        list(batched(run_ids, math.ceil(len(run_ids) / max_batches)))
        if run_ids
        else [()]
    )


def append_prep_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw listings to a copy of the prep history and return its deduplicated observations."""
    prep_path = create_scratch_folder(spark, "prep")
    upkeep.import_prep_history(
        spark, get_table_path(data_dir, "prep_history"), prep_path
    )
    raw_path = get_table_path(data_dir, "raw_listings")
    lookup_path = get_table_path(data_dir, "city_lookup")
    return history.deduplicate_observations(
        ingest.ingest_raw_listings(spark, raw_path, lookup_path, prep_path)
    )


APPEND_PREP_HISTORY_SQL = f"""
    SELECT {_OBSERVED}, min(run_id) AS first_run_id, count(DISTINCT run_id) AS runs
    FROM (FROM prep_history UNION ALL BY NAME ({PREPARE_LISTINGS_SQL}))
    GROUP BY ALL
"""


def validate_prep_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each observation's price, year, posting time and condition, and quarantine invalid rows."""
    validated_df = upkeep.validate_prep_history(
        spark,
        get_table_path(data_dir, "prep_history"),
        create_scratch_folder(spark, "validated"),
    )
    return validated_df.select(
        "row_id", "url", col("dollars").alias("price"), "verdict"
    )


VALIDATE_PREP_HISTORY_SQL = f"SELECT row_id, url, {DOLLARS_SQL} AS price, {VERDICT_SQL} AS verdict FROM prep_history"


def mean_odometer_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean mileage per model year used for imputation, with known and missing value counts."""
    return cleaning.mean_odometer_by_year(load_table(spark, data_dir, "prep_history"))


MEAN_ODOMETER_BY_YEAR_SQL = f"""
    SELECT year, count(nullif(odometer, 0)) AS donors, count(*) - donors AS missing,
           (sum(odometer) // nullif(donors, 0))::BIGINT AS mean_odometer
    FROM ({PLAUSIBLE_OBSERVATIONS_SQL}) GROUP BY year
"""


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid row per URL, with imputed mileage, weekday and month names, and recoded categories."""
    return cleaning.clean_listings(load_table(spark, data_dir, "prep_history"))


CLEAN_LISTINGS_SQL = f"""
    SELECT run_id, url, title, price, {POST_DATE_SQL} AS post_date, post_text, year, location, state,
           CASE o.condition WHEN 'Salvage' THEN 'Fair' WHEN 'Like New' THEN 'Excellent' ELSE o.condition END
               AS condition,
           if(transmission = 'Other', 'Automatic', transmission) AS transmission,
           title_status,
           if(o.odometer = 0, 'Estimated Mileage', 'Actual Mileage') AS odometer_imputation,
           if(o.odometer = 0, mean_odometer, o.odometer) AS odometer,
           dayname(post_date) AS day, monthname(post_date) AS month,
           CASE WHEN year <= 1998 THEN 'NA' WHEN year <= 2004 THEN 'NB' WHEN year <= 2015 THEN 'NC' ELSE 'ND' END
               AS generation,
           if(o.condition IS NULL, 'Estimated', 'Actual') AS condition_estimated
    FROM ({PLAUSIBLE_OBSERVATIONS_SQL}) o JOIN ({MEAN_ODOMETER_BY_YEAR_SQL}) USING (year)
    WHERE post_time IS NOT NULL AND o.condition IS DISTINCT FROM 'New'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_id, row_id) = 1
"""


def mileage_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned listings with imputed mileage and compute the leave-one-out imputation RMSE per model year."""
    return quality.compute_mileage_estimate_error(
        load_table(spark, data_dir, "prep_history")
    )


MILEAGE_ESTIMATE_ERROR_SQL = f"""
    SELECT year, count(miles) AS known, count(*) - known AS estimated, mean_odometer,
           sqrt(avg((miles - guess) ** 2)) AS rmse
    FROM (
        SELECT year, if(odometer_imputation = 'Actual Mileage', odometer::DOUBLE, NULL) AS miles, (
            SELECT sum(o.odometer) // count(*) FROM ({PLAUSIBLE_OBSERVATIONS_SQL}) o
            WHERE o.year = l.year AND o.url <> l.url AND o.odometer <> 0
        ) AS guess
        FROM ({CLEAN_LISTINGS_SQL}) l
    )
    JOIN ({MEAN_ODOMETER_BY_YEAR_SQL}) USING (year) GROUP BY year, mean_odometer
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature distribution drift between stored listings and cleaned listings not yet stored."""
    stored_df = load_listings(spark, data_dir)
    new_df = cleaning.with_hardtop(clean_listings(spark, data_dir)).join(
        stored_df.select("url"), "url", "left_anti"
    )
    return drift.compute_feature_drift(stored_df, new_df)


FEATURE_DRIFT_SQL = f"""
    WITH sides AS (
        SELECT *, 0 AS is_new FROM ({LISTINGS_SQL})
        UNION ALL BY NAME
        SELECT *, 1 AS is_new,
               if(regexp_matches(post_text, '[Hh]ard ?top|Hard Top|RF|rf|PHRT|phrt'), 'Yes', 'No') AS hardtop_desc
        FROM ({CLEAN_LISTINGS_SQL}) ANTI JOIN finished_history USING (url)
    ), levels AS (
        SELECT feature, feature IN ('price', 'year', 'odometer') AS is_number, try_cast(level AS BIGINT) AS x,
               count(level) FILTER (is_new = 0) AS s, count(level) FILTER (is_new = 1) AS n
        FROM (
            SELECT is_new, price::TEXT AS price, year::TEXT AS year, hardtop_desc, title_status, state, generation,
                   if(odometer_imputation = 'Actual Mileage', odometer::TEXT, NULL) AS odometer,
                   if(condition_estimated = 'Actual', condition, NULL) AS condition
            FROM sides
        ) UNPIVOT INCLUDE NULLS (level FOR feature IN (COLUMNS(* EXCLUDE (is_new))))
        GROUP BY feature, level
    ), gaps AS (
        SELECT *, if(is_number, sum(s) OVER up_to, s) / nullif(sum(s) OVER whole, 0)
                - if(is_number, sum(n) OVER up_to, n) / nullif(sum(n) OVER whole, 0) AS gap,
               s = 0 AND (NOT is_number OR sum(s) OVER up_to IN (0, sum(s) OVER whole)) AS is_unseen
        FROM levels WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
    )
    SELECT feature, sum(s)::BIGINT AS stored_count, sum(n)::BIGINT AS new_count,
           if(is_number, max(abs(gap)), sum(abs(gap)) / 2) AS distance,
           if(count(gap) > 0, sum(n * is_unseen::INT)::BIGINT, NULL) AS unseen
    FROM gaps GROUP BY feature, is_number
"""


def repair_stored_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing locations in a copy of the finished history from the city lookup, flagging changed rows."""
    finished_path = create_scratch_folder(spark, "finished")
    key_cols = ["run_id", "url"]
    upkeep.import_finished_history(
        spark, get_table_path(data_dir, "finished_history"), finished_path
    )
    repaired_df = first_per_key(
        upkeep.repair_places(
            spark, finished_path, get_table_path(data_dir, "city_lookup")
        ),
        key_cols,
        key_cols,
    )
    location_struct = struct("location", "state")
    original_df = first_per_key(
        load_table(spark, data_dir, "finished_history"), key_cols, key_cols
    ).select(*key_cols, location_struct.alias("before"))
    return (
        repaired_df.join(original_df, key_cols)
        .withColumn("repaired", location_struct != col("before"))
        .drop("before")
    )


REPAIR_STORED_PLACES_SQL = """
    SELECT f.* EXCLUDE (host) REPLACE (
               coalesce(f.location, nullif(c.location, '')) AS location, coalesce(f.state, nullif(c.state, '')) AS state
           ),
           coalesce(f.location IS NULL AND c.location <> '' OR f.state IS NULL AND c.state <> '', false) AS repaired
    FROM (SELECT DISTINCT *, nullif(string_split(url, '/')[3], '') AS host FROM finished_history) f
    LEFT JOIN city_lookup c
        ON trim(string_split(lower(url_string), ':')[1], ' ') = trim(string_split(lower(host), ':')[1], ' ')
    QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY url_string <> host, sheet_row) = 1
"""


def backfill_finished_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the finished history as of each run, comparing point-in-time and current mileage imputations."""
    output_path = create_scratch_folder(spark, "backfill")
    return upkeep.backfill_finished_history(
        spark, get_table_path(data_dir, "prep_history"), output_path
    )


BACKFILL_FINISHED_HISTORY_SQL = f"""
    SELECT url, run_id, price, year, odometer_imputation,
           if(odometer_imputation = 'Actual Mileage', c.odometer, (
               SELECT (sum(o.odometer) // nullif(count(*), 0))::BIGINT FROM ({PLAUSIBLE_OBSERVATIONS_SQL}) o
               WHERE o.year = c.year AND o.run_id <= c.run_id AND o.odometer <> 0
           )) AS odometer,
           c.odometer AS current_odometer
    FROM ({CLEAN_LISTINGS_SQL}) c
"""


def compact_finished_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the finished history, which repeats its ads every run, to one row per URL."""
    finished_path = create_scratch_folder(spark, "finished")
    upkeep.import_finished_history(
        spark, get_table_path(data_dir, "finished_history"), finished_path
    )
    return upkeep.compact_finished_history(spark, finished_path)


COMPACT_FINISHED_HISTORY_SQL = f"""
    SELECT * FROM ({LISTINGS_SQL}) JOIN (
        SELECT url, sum(copies)::BIGINT AS stored_rows, count(*) AS versions
        FROM (SELECT {", ".join(LISTING.names)}, count(*) AS copies FROM finished_history GROUP BY ALL)
        GROUP BY url
    ) USING (url)
"""


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each ad's latest observation by upserting runs in batches."""
    output_path = create_scratch_folder(spark, "current")
    for run_ids in _split_runs_into_batches(
        load_table(spark, data_dir, "raw_listings")
    ):
        current_df = upkeep.upsert_current_listings(
            spark, get_table_path(data_dir, "raw_listings"), output_path, run_ids
        )
    return current_df


UPSERT_CURRENT_LISTINGS_SQL = """
    SELECT url, title, price, post_time, headline, min(run_id) OVER ad AS first_run_id,
           run_id AS last_run_id, count(*) OVER ad AS runs_seen
    FROM (SELECT DISTINCT * FROM raw_listings WHERE title IS NOT NULL)
    WINDOW ad AS (PARTITION BY url)
    QUALIFY run_id = max(run_id) OVER ad
"""


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 table of ad versions and their validity ranges by merging runs in batches."""
    output_path = create_scratch_folder(spark, "versions")
    for run_ids in _split_runs_into_batches(
        load_table(spark, data_dir, "prep_history")
    ):
        versions_df = upkeep.merge_listing_versions(
            spark, get_table_path(data_dir, "prep_history"), output_path, run_ids
        )
    return versions_df


LISTING_VERSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, (post_text, price, condition, odometer) IS DISTINCT FROM
                  lag((post_text, price, condition, odometer)) OVER (PARTITION BY url ORDER BY run_id) AS changed
        FROM ({_ONE_PER_RUN_SQL})
    ), numbered AS (
        SELECT *, sum(changed::INT) OVER (PARTITION BY url ORDER BY run_id)::INT AS version FROM marked
    )
    SELECT url, version, min(run_id) AS from_run_id,
           lead(min(run_id)) OVER (PARTITION BY url ORDER BY version) AS to_run_id,
           price, post_text, condition, odometer, count(*) AS observations
    FROM numbered GROUP BY url, version, price, post_text, condition, odometer
"""


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asking price changes between runs, which deduplicating to the first row per URL would hide."""
    return history.get_price_changes(load_table(spark, data_dir, "prep_history"))


PRICE_CHANGES_SQL = f"""
    SELECT *, new_price - old_price AS change,
           row_number() OVER (PARTITION BY url ORDER BY run_id)::INT AS change_number
    FROM (
        SELECT url, run_id, lag(run_id) OVER ad AS previous_run_id, lag(dollars) OVER ad AS old_price,
               dollars AS new_price
        FROM (SELECT *, {DOLLARS_SQL} AS dollars FROM ({_ONE_PER_RUN_SQL}))
        WHERE dollars BETWEEN 1001 AND 99999
        WINDOW ad AS (PARTITION BY url ORDER BY run_id)
    )
    WHERE new_price <> old_price
"""


def run_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned ads per run."""
    return lifecycle.run_churn(load_table(spark, data_dir, "prep_history"))


RUN_CHURN_SQL = """
    WITH held AS (SELECT DISTINCT run_id, dense_rank() OVER (ORDER BY run_id) AS n, url FROM prep_history),
    flagged AS (
        SELECT *, NOT EXISTS (FROM held e WHERE e.url = h.url AND e.n < h.n) AS is_new,
               EXISTS (FROM held e WHERE e.url = h.url AND e.n = h.n - 1) AS stays,
               NOT EXISTS (FROM held e WHERE e.url = h.url AND e.n = h.n + 1) AS leaves
        FROM held h
    )
    SELECT run_id, count(*) AS listings, count(*) FILTER (is_new) AS new_urls,
           count(*) FILTER (stays) AS continued, count(*) FILTER (NOT is_new AND NOT stays) AS returned,
           lag(count(*) FILTER (leaves), 1, 0) OVER (ORDER BY run_id) AS gone
    FROM flagged GROUP BY run_id
"""
