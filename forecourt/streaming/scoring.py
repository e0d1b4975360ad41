"""Streaming price predictions for incoming listings, using a pretrained model."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from forecourt.models.features import FEATURES, NUMBERS
from forecourt.models.price import PREDICTION, PriceModel
from forecourt.sources import schemas
from forecourt.sources.schemas import (
    BIGINT,
    DOUBLE,
    RUN_ID,
    URL,
    columns,
    optional,
    required,
)
from forecourt.sources.store import KeyedTable
from forecourt.streaming.feed import FileStreamSource
from forecourt.streaming.listings import aggregate_first_per_url

SCORES = columns(URL, RUN_ID, required("price", BIGINT), optional(PREDICTION, DOUBLE))
# Number of Arrow batches a task sorts at a time, which bounds its memory use.
BATCHES_PER_SORT = 16

# Sort keys. Mileage is last due to its high cardinality. State is omitted, as a tree split isolates only one of many.
_LIKENESS = ("year", "condition", "hardtop_desc", "title_status", "odometer")


def price_scoring(
    spark: SparkSession, feed: FileStreamSource, model: str, output: str
) -> DataFrame:
    """Score the earliest curated row per URL with the model saved at ``model``, and return the table.

    A late-arriving earlier row replaces the score, or deletes it if that row has a null feature.
    """
    table = KeyedTable(spark, output, SCORES, ["url"])
    earliest_df = aggregate_first_per_url(
        feed.read(spark, schemas.FINISHED_HISTORY), ["run_id"], ["price", *FEATURES]
    )
    has_null_feature = greatest(*[col(name).isNull() for name in FEATURES])
    # Fill nulls so that a single pass over a batch produces both scores and tombstones.
    features_df = earliest_df.withColumn("withdrawn", has_null_feature).fillna(
        0, list(NUMBERS)
    )
    scored_df = PriceModel.load(spark, model).predict(sort_by_features(features_df))
    feed.drain(
        scored_df,
        lambda batch_df: table.upsert(batch_df, delete_where=col("withdrawn")),
    )
    return table.read()


def sort_by_features(listings: DataFrame) -> DataFrame:
    """Sort rows by feature values within chunks of Arrow batches. Works on streams, which Spark cannot sort.

    Similar listings follow the same decision tree paths, so grouping them improves CPU cache locality.
    """

    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_SORT):
            yield from pa.Table.from_batches(chunk).sort_by(
                [(name, "ascending") for name in _LIKENESS]
            ).to_batches()

    return listings.mapInArrow(sort_batches, listings.schema.toNullable())
