"""Utilities for handling data skew caused by hot keys or too few input files."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from forecourt.sources.scratch import is_materialized, materialize

# A key with more rows than this is hot, and is spread over several tasks.
MAX_ROWS_PER_KEY = 50_000
# Any key outside the top 1,000 holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 4_096
SLICES = 2_048
# Below this size, processing the input in one task is faster than shuffling it.
MIN_BYTES_TO_SPREAD = 500_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, which is the total file size for file-backed data."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_input(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input with few files across all cores, ahead of expensive per-row work.

    Such files often contain a single row group, which only one task can read. Larger inputs are unchanged.
    Passing a ``unique_key`` avoids the sort that Spark needs for deterministic round-robin partitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        MIN_BYTES_TO_SPREAD
        < estimate_size_bytes(df)
        < cores * _get_sql_conf(df).filesMaxPartitionBytes()
    )
    return (
        df.repartition(cores, *unique_key)
        if is_small and 0 < len(df.inputFiles()) < cores
        else df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Column | str = "url",
    counts: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` of any size with one row per join key, evaluating ``df`` only once.

    A lookup within the broadcast threshold is broadcast to avoid shuffling ``df``. Spark overestimates
    aggregates of large tables, so a lookup that appears too big is materialized and checked again.
    If it is still too big, the join is salted; ``spread_by`` must vary among the rows of a hot key.

    Hot keys are detected from ``counts``, which holds the row ``count`` per key. If it is omitted, ``df`` is
    materialized and counted. A shuffle join uses ``tasks`` partitions, or the session default.
    """
    if not fits_broadcast(lookup) and not is_materialized(lookup):
        lookup = materialize(lookup, "lookup")
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    if counts is None:
        df = df if is_materialized(df) else materialize(df, "rows")
        counts = df.groupBy(*keys).count()
    return _salted_join(df, lookup, list(keys), how, spread_by, counts, tasks)


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Column | str,
    counts: DataFrame,
    tasks: int | None,
) -> DataFrame:
    """Join with salting on hot keys only, replicating their lookup rows once per salt value."""
    salt_buckets = least(ceil(col("count") / MAX_ROWS_PER_KEY), lit(MAX_SALTS))
    # Collect to the driver so that both sides use the same hot keys. There are at most MAX_HOT_KEYS rows.
    hot_keys = (
        _find_hot_keys(counts, MAX_HOT_KEYS)
        .select(*keys, salt_buckets.alias("_piles"))
        .toArrow()
    )
    if not hot_keys.num_rows:
        return _shuffled_join(df, lookup, keys, how, tasks)
    hot_keys_df = broadcast(df.sparkSession.createDataFrame(hot_keys))
    num_salts = coalesce("_piles", lit(1))
    salted = df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated = lookup.join(hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _shuffled_join(
        salted.drop("_piles"), replicated.drop("_piles"), [*keys, "_salt"], how, tasks
    ).drop("_salt")


def _shuffled_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, tasks: int | None
) -> DataFrame:
    if tasks:
        df = df.repartition(tasks, *keys)
        lookup = lookup.repartition(tasks, *keys)
    return df.join(lookup, keys, how)


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys (``None`` if no key is hot).

    If there are more than ``MAX_HOT_KEYS`` hot keys, all keys are treated as hot.
    """
    hot_keys = [
        row[key]
        for row in _find_hot_keys(df.groupBy(key).count(), MAX_HOT_KEYS + 1).collect()
    ]
    if not hot_keys:
        return df, None
    is_hot = col(key).isin(hot_keys) if len(hot_keys) <= MAX_HOT_KEYS else lit(True)
    return df.filter(~is_hot), df.filter(is_hot)


def with_range_bucket(df: DataFrame, position: Column) -> DataFrame:
    """Add ``slice``, the approximate quantile bucket of the numeric ``position`` expression."""
    discretizer = QuantileDiscretizer(
        numBuckets=SLICES,
        relativeError=0.2 / SLICES,
        inputCol="_position",
        outputCol="slice",
    )
    input_df = df.withColumn("_position", position)
    return (
        discretizer.fit(input_df)
        .transform(input_df)
        .withColumn("slice", col("slice").cast("int"))
        .drop("_position")
    )


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()


def _find_hot_keys(counts: DataFrame, limit: int) -> DataFrame:
    return (
        counts.filter(col("count") > MAX_ROWS_PER_KEY)
        .orderBy(col("count").desc())
        .limit(limit)
    )
