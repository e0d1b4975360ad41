"""Streaming queries, each backfilled by replaying a full table in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.score import save_price_model
from forecourt.queries.ads import DOLLARS_SQL, VERDICT_SQL
from forecourt.queries.history import PLAUSIBLE_OBSERVATIONS_SQL
from forecourt.queries.inputs import CURRENT_CHECKS_SQL, TABLE_SCHEMAS, get_table_path
from forecourt.sources.scratch import create_scratch_folder
from forecourt.streaming import listings, pages, scoring
from forecourt.streaming.feed import FileStreamSource, create_backfill_source


def _create_stream_source(
    spark: SparkSession, data_dir: str, table: str
) -> FileStreamSource:
    return create_backfill_source(
        spark,
        get_table_path(data_dir, table),
        TABLE_SCHEMAS[table],
        create_scratch_folder(spark, "feed"),
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest fetched pages into a prep table."""
    source = _create_stream_source(spark, data_dir, "fetched_pages")
    return pages.incremental_ingest(
        spark,
        source,
        get_table_path(data_dir, "city_lookup"),
        create_scratch_folder(spark, "prep"),
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly request counts to monitor blocking, outages and removed pages."""
    return pages.fetch_health(
        spark,
        _create_stream_source(spark, data_dir, "fetched_pages"),
        create_scratch_folder(spark, "health"),
    )


STREAM_FETCH_HEALTH_SQL = """
    SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start, kind, count(*) AS requests,
           count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 404) AS not_found,
           count(*) FILTER (status IS NULL) AS no_answer, count(*) FILTER (status NOT IN (200, 404)) AS other_status,
           sum(coalesce(strlen(html), 0))::BIGINT AS html_bytes
    FROM fetched_pages GROUP BY ALL
"""


def stream_fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure crawler lag by joining search result links to their subsequent fetches."""
    source = _create_stream_source(spark, data_dir, "fetched_pages")
    return pages.fetch_lag(
        spark,
        source,
        create_scratch_folder(spark, "events"),
        create_scratch_folder(spark, "lags"),
    )


def stream_first_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming prep rows, keeping the earliest valid observation per URL."""
    return listings.first_listings(
        spark,
        _create_stream_source(spark, data_dir, "prep_history"),
        create_scratch_folder(spark, "first"),
    )


STREAM_FIRST_LISTINGS_SQL = f"""
    SELECT url, run_id, row_id, title, {DOLLARS_SQL} AS price, year, odometer
    FROM (FROM prep_history WHERE {VERDICT_SQL} = 'valid')
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_id, row_id) = 1
"""


def stream_odometer_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the running mean mileage per model year as prep rows arrive."""
    return listings.odometer_means(
        spark,
        _create_stream_source(spark, data_dir, "prep_history"),
        create_scratch_folder(spark, "means"),
    )


STREAM_ODOMETER_MEANS_SQL = f"""
    SELECT year, count(*) AS donors, sum(odometer)::BIGINT AS total_miles, total_miles // donors AS mean_odometer
    FROM ({PLAUSIBLE_OBSERVATIONS_SQL}) WHERE odometer <> 0 GROUP BY year
"""


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ads whose latest price is at least 10% below their initial price."""
    return listings.price_drops(
        spark,
        _create_stream_source(spark, data_dir, "raw_listings"),
        create_scratch_folder(spark, "drops"),
    )


STREAM_PRICE_DROPS_SQL = f"""
    SELECT url, min(run_id) AS first_run_id, arg_min(dollars, run_id) AS first_price,
           max(run_id) AS last_run_id, arg_max(dollars, run_id) AS last_price
    FROM (SELECT *, {DOLLARS_SQL} AS dollars FROM raw_listings) WHERE dollars BETWEEN 1001 AND 99999
    GROUP BY url HAVING 10 * last_price <= 9 * first_price
"""


def stream_link_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each URL's latest check into a table of current link statuses."""
    return listings.link_status(
        spark,
        _create_stream_source(spark, data_dir, "link_checks"),
        create_scratch_folder(spark, "statuses"),
    )


STREAM_LINK_STATUS_SQL = f"""
    SELECT * FROM ({CURRENT_CHECKS_SQL}) LEFT JOIN (
        SELECT url, max(checked_at) AS last_active_at FROM link_checks WHERE status = 200 GROUP BY url
    ) USING (url)
"""


def stream_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the price model once, then use it to score incoming listings."""
    model_path = create_scratch_folder(spark, "model")
    save_price_model(
        spark,
        get_table_path(data_dir, "finished_history"),
        get_table_path(data_dir, "link_checks"),
        model_path,
    )
    source = _create_stream_source(spark, data_dir, "finished_history")
    return scoring.price_scoring(
        spark, source, model_path, create_scratch_folder(spark, "scores")
    )
