"""Queries over the crawler's captured pages."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import discovery, extraction
from forecourt.plans import ingest, loading
from forecourt.queries.inputs import load_table, get_table_path
from forecourt.reports import quality
from forecourt.sources.scratch import create_scratch_folder


def load_page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid captures by run, quarantine the rest, and return row counts per validation outcome."""
    return loading.load_page_captures(
        spark,
        get_table_path(data_dir, "fetched_pages"),
        create_scratch_folder(spark, "captures"),
    )


LOAD_PAGE_CAPTURES_SQL = """
    SELECT run_id, kind, verdict, count(*) AS captures, count(DISTINCT url) AS urls,
           sum(coalesce(strlen(html), 0))::BIGINT AS html_bytes
    FROM (
        SELECT *, CASE
            WHEN kind NOT IN ('directory', 'search', 'listing') THEN 'bad_kind'
            WHEN html IS NULL THEN 'no_response'
            WHEN fetch_id > min(fetch_id) OVER (PARTITION BY run_id, kind, url, html) THEN 'repeat'
            ELSE 'accepted' END AS verdict
        FROM fetched_pages
    )
    GROUP BY ALL
"""


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from each captured page, numbered in document order."""
    return discovery.extract_page_links(load_table(spark, data_dir, "fetched_pages"))


def search_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's search URLs from its site directory and count the captures of each."""
    return discovery.build_search_frontier(load_table(spark, data_dir, "fetched_pages"))


def discover_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct listing URLs in each run's search results."""
    return discovery.discover_listings(load_table(spark, data_dir, "fetched_pages"))


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings each search term finds per run, and how many are exclusive to that term."""
    return quality.search_term_yield(load_table(spark, data_dir, "fetched_pages"))


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a refetch for discovered listings that have no successful capture yet."""
    return loading.queue_missing_pages(
        spark,
        get_table_path(data_dir, "fetched_pages"),
        create_scratch_folder(spark, "queue"),
    )


def truncated_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches whose next result page is linked but was never captured."""
    return discovery.find_truncated_searches(
        load_table(spark, data_dir, "fetched_pages")
    )


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and store the title, price, posting time, body, attributes and headline of every captured ad."""
    return ingest.extract_raw_listings(
        spark,
        get_table_path(data_dir, "fetched_pages"),
        create_scratch_folder(spark, "raw"),
    )


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pages with missing fields per run and site, to detect layout changes or crawler blocking."""
    return quality.compute_selector_health(
        extraction.extract_listings(load_table(spark, data_dir, "fetched_pages"))
    )


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover, extract and prepare the captured ads, then write them to a new prep table."""
    pages_path = get_table_path(data_dir, "fetched_pages")
    lookup_path = get_table_path(data_dir, "city_lookup")
    return ingest.ingest_pages(
        spark, pages_path, lookup_path, create_scratch_folder(spark, "prep")
    )
