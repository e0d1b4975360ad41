"""Streaming jobs for incoming listings and link checks.

Each job keeps one small value per key in Spark's state store and upserts the keys changed by a
micro-batch. Earliest and latest records span all time, so there is no watermark and late data is kept.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from forecourt.config import DEFAULT_RULES, Rules
from forecourt.operators import cleaning
from forecourt.operators.history import get_first_last_prices
from forecourt.operators.links import get_latest_checks
from forecourt.sources import schemas
from forecourt.sources.schemas import (
    BIGINT,
    TIMESTAMP,
    INT,
    RUN_ID,
    STRING,
    URL,
    columns,
    optional,
    required,
)
from forecourt.sources.store import KeyedTable, Table
from forecourt.streaming.feed import FileStreamSource

FIRST_LISTINGS_SCHEMA = columns(
    URL,
    RUN_ID,
    required("row_id", BIGINT),
    required("title", STRING),
    required("price", BIGINT),
    required("year", INT),
    required("odometer", BIGINT),
)
LINK_STATUS_SCHEMA = columns(
    *schemas.LINK_CHECKS,
    optional("active_links", STRING),
    optional("last_active_at", TIMESTAMP)
)
YEAR_MEANS_SCHEMA = columns(
    required("year", INT),
    *[required(name, BIGINT) for name in ("donors", "total_miles", "mean_odometer")]
)
PRICE_DROPS_SCHEMA = columns(
    URL,
    *[
        required(name, BIGINT)
        for name in ("first_run_id", "first_price", "last_run_id", "last_price")
    ]
)


def aggregate_first_per_url(
    stream_df: DataFrame, order_by: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the first row per URL by ``order_by``. Uses an aggregate, as streams do not support ranking windows."""
    return (
        stream_df.groupBy("url")
        .agg(F.min(struct(*order_by, *value_columns)).alias("first"))
        .select("url", "first.*")
    )


def first_listings(
    spark: SparkSession,
    feed: FileStreamSource,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the earliest valid observation per URL, regardless of arrival order, and return the table."""
    table = KeyedTable(spark, output, FIRST_LISTINGS_SCHEMA, ["url"])
    valid_df = cleaning.filter_valid(feed.read(spark, schemas.PREP_HISTORY), rules)
    feed.drain(
        aggregate_first_per_url(
            valid_df, ["run_id", "row_id"], ["title", "price", "year", "odometer"]
        ),
        table.upsert,
    )
    return table.read()


def link_status(spark: SparkSession, feed: FileStreamSource, output: str) -> DataFrame:
    """Upsert the latest check and last active time per URL, and return the table."""
    table = KeyedTable(spark, output, LINK_STATUS_SCHEMA, ["url"])
    feed.drain(get_latest_checks(feed.read(spark, schemas.LINK_CHECKS)), table.upsert)
    return table.read()


def price_drops(
    spark: SparkSession,
    feed: FileStreamSource,
    output: str,
    percent: int = 10,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert listings currently at least ``percent`` percent below their first price, and return the table.

    A listing is deleted from the table if its price recovers.
    """
    table = KeyedTable(spark, output, PRICE_DROPS_SCHEMA, ["url"])
    has_dropped = 100 * col("last_price") <= (100 - percent) * col("first_price")
    prices_df = get_first_last_prices(feed.read(spark, schemas.RAW_LISTINGS), rules)
    feed.drain(
        prices_df, lambda batch_df: table.upsert(batch_df, delete_where=~has_dropped)
    )
    return table.read()


def odometer_means(
    spark: SparkSession,
    feed: FileStreamSource,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the mean mileage per model year after each micro-batch, and return the table.

    Observations are deduplicated by digest, which keeps text out of the state store.
    """
    table = Table(spark, output, YEAR_MEANS_SCHEMA)
    known_mileage_df = feed.read(spark, schemas.PREP_HISTORY).filter(
        col("odometer") != 0
    )
    readings_df = cleaning.get_mileage_readings(known_mileage_df, rules).drop("run_id")
    deduplicated_df = _deduplicate_within_batches(readings_df).dropDuplicates(
        ["digest"]
    )
    means_df = cleaning.with_mean_odometer(
        cleaning.aggregate_mileage(deduplicated_df, "year")
    )
    feed.drain(
        means_df.withColumn("total_miles", col("total_miles").try_cast("long")),
        table.replace,
        "complete",
    )
    return table.read()


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to reduce shuffle size, as Spark shuffles a stream before deduplicating it."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
