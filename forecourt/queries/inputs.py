"""Loaders for input tables, each stored in the data directory as a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.history import get_earliest_listings
from forecourt.operators.links import get_dashboard_listings
from forecourt.sources import schemas
from forecourt.sources.readers import read_table

TABLE_SCHEMAS = {
    "fetched_pages": schemas.FETCHED_PAGES,
    "raw_listings": schemas.RAW_LISTINGS,
    "prep_history": schemas.PREP_HISTORY,
    "finished_history": schemas.FINISHED_HISTORY,
    "link_checks": schemas.LINK_CHECKS,
    "city_lookup": schemas.CITY_LOOKUP,
    "stop_words": schemas.STOP_WORDS,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from the data directory and validate its schema."""
    return read_table(
        spark, get_table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the finished history, deduplicated to the earliest row per URL."""
    return get_earliest_listings(load_table(spark, data_dir, "finished_history"))


LISTINGS_SQL = """
    SELECT * FROM finished_history QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_id) = 1
"""


def load_complete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listings that have no null values and a conclusive link status."""
    return get_dashboard_listings(
        load_table(spark, data_dir, "finished_history"),
        load_table(spark, data_dir, "link_checks"),
    )


CURRENT_CHECKS_SQL = """
    SELECT *, CASE status WHEN 200 THEN 'Active Link' WHEN 404 THEN 'Inactive Link' END AS active_links
    FROM link_checks
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY checked_at DESC, status DESC NULLS LAST) = 1
"""
CHECKED_LISTINGS_SQL = f"""
    SELECT l.*, c.active_links FROM ({LISTINGS_SQL}) l LEFT JOIN ({CURRENT_CHECKS_SQL}) c USING (url)
"""
COMPLETE_LISTINGS_SQL = (
    f"SELECT * FROM ({CHECKED_LISTINGS_SQL}) WHERE COLUMNS(*) IS NOT NULL"
)
