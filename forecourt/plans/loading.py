"""Jobs that load crawler output and the city lookup, and queue missing pages for refetching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forecourt.config import DEFAULT_RULES, PAGE_KINDS, Rules
from forecourt.operators import captures, discovery, places
from forecourt.operators.relational import filter_by_runs, collect_run_ids
from forecourt.sources import schemas
from forecourt.sources.csv import read_csv
from forecourt.sources.readers import read_table
from forecourt.sources.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    STRING,
    columns,
    optional,
    required,
)
from forecourt.sources.store import Table
from forecourt.sources.tables import RUN_PARTITION_COLUMNS, get_capture_table

LOCATIONS_SCHEMA = columns(
    required("url_string", STRING),
    required("sheet_row", BIGINT),
    optional("location", STRING),
    optional("state", STRING),
    required("entries", BIGINT),
    required("conflicting", BOOLEAN),
)
UNUSED_SHEET_ROWS_SCHEMA = columns(*schemas.CITY_LOOKUP, required("reason", STRING))
REFETCH_QUEUE_SCHEMA = columns(
    schemas.RUN_ID,
    schemas.URL,
    required("attempts", BIGINT),
    optional("last_status", INT),
)


def load_page_captures(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Append capture files to the table at ``output`` and return a summary of all its rows.

    Accepted and quarantined captures go to different partitions of the same table, so they are
    committed atomically. Captures that are already stored are skipped.
    """
    table = get_capture_table(spark, output)
    incoming = read_table(spark, pages, schemas.FETCHED_PAGES)
    existing = filter_by_runs(
        table.read(), collect_run_ids(incoming) if table.exists() else None
    )
    validated = captures.validate_captures(incoming, existing)
    partition_kind = when(col("kind").isin(*PAGE_KINDS), col("kind")).otherwise("other")
    output_df = validated.withColumns(
        {"given_kind": col("kind"), "kind": partition_kind}
    )
    # Rebalance to avoid every task writing a small file to every partition. Large partitions are split.
    table.append(output_df.hint("rebalance", *table.partition_by))
    return captures.summarize_captures(
        table.read().withColumn("kind", col("given_kind"))
    )


def load_city_lookup(
    spark: SparkSession, sheet: str, output: str, rejects: str
) -> DataFrame:
    """Load the city lookup CSV into a table with one row per host, and return the table.

    Rows with no host, or where an earlier row takes precedence, are written to ``rejects`` with a reason.
    """
    city_lookup = read_csv(spark, sheet, schemas.CITY_LOOKUP)
    Table(spark, rejects, UNUSED_SHEET_ROWS_SCHEMA).replace(
        places.find_unused_rows(city_lookup)
    )
    table = Table(spark, output, LOCATIONS_SCHEMA)
    table.replace(places.audit_host_locations(city_lookup))
    return table.read()


def queue_missing_pages(
    spark: SparkSession,
    pages: str,
    output: str,
    runs: Sequence[int] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the queue of discovered ads that the crawler has yet to capture, and return it."""
    table = Table(spark, output, REFETCH_QUEUE_SCHEMA, RUN_PARTITION_COLUMNS)
    # Read all captures, because quarantined ones also count as fetch attempts.
    fetch_attempts = filter_by_runs(
        read_table(spark, pages, schemas.FETCHED_PAGES), runs
    )
    table.replace(discovery.find_missing_pages(fetch_attempts, rules))
    return table.read()
