"""Definitions and storage layout of the tables shared between jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.config import ACCEPTED
from forecourt.sources import schemas
from forecourt.sources.readers import read_table, read_stored_schema
from forecourt.sources.schemas import (
    BIGINT,
    BINARY,
    STRING,
    columns,
    optional,
    required,
)
from forecourt.sources.store import DELETED, KeyedTable, Table, is_table

RUN_PARTITION_COLUMNS = ("run_id",)

# ``kind`` is a partition column, so unknown values map to "other" and ``given_kind`` keeps the original.
VALIDATED_CAPTURES_SCHEMA = columns(
    *schemas.FETCHED_PAGES,
    required("given_kind", STRING),
    optional("html_digest", BINARY),
    required("verdict", STRING)
)
STREAMED_PREP_SCHEMA = columns(required("fetch_id", BIGINT), *schemas.PREPARED)


def get_capture_table(spark: SparkSession, path: str) -> Table:
    """Return the table of all loaded captures, partitioned by verdict, run and kind."""
    return Table(spark, path, VALIDATED_CAPTURES_SCHEMA, ("verdict", "run_id", "kind"))


def get_prep_table(spark: SparkSession, path: str) -> Table:
    """Return the batch ingestion table, which holds every observation of every listing."""
    return Table(spark, path, schemas.PREP_HISTORY, RUN_PARTITION_COLUMNS)


def get_streamed_prep_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the streaming ingestion table, which keeps the row with the lowest ``fetch_id`` per run and URL."""
    return KeyedTable(
        spark,
        path,
        STREAMED_PREP_SCHEMA,
        ("run_id", "url"),
        RUN_PARTITION_COLUMNS,
        precedence="fetch_id",
    )


def get_finished_table(spark: SparkSession, path: str) -> Table:
    """Return the curated listings table."""
    return Table(spark, path, schemas.FINISHED_HISTORY, RUN_PARTITION_COLUMNS)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read all captures from raw crawler files, or only the accepted ones from a capture table."""
    if not is_table(spark, path):
        return read_table(spark, path, schemas.FETCHED_PAGES)
    accepted_df = read_table(spark, path, VALIDATED_CAPTURES_SCHEMA).filter(
        col("verdict") == ACCEPTED
    )
    return accepted_df.select(schemas.FETCHED_PAGES.names)


def read_prep(spark: SparkSession, path: str) -> DataFrame:
    """Read observations and their ordering columns from plain files or either prep table."""
    if not is_table(spark, path):
        return read_table(spark, path, schemas.PREP_HISTORY)
    stored_schema = read_stored_schema(spark, path) or schemas.PREP_HISTORY
    if DELETED in stored_schema.names:
        return (
            get_streamed_prep_table(spark, path)
            .read()
            .withColumnRenamed("fetch_id", "row_id")
        )
    schemas.check_schema(stored_schema, schemas.PREP_HISTORY, path)
    return get_prep_table(spark, path).read_with_commits()
