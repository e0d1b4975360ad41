"""Generic DataFrame helpers for top-N per key, bounded collects and run filtering."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A run is one crawl. Hourly crawls would take over a century to reach this limit.
MAX_RUNS = 1_000_000


class TooManyRowsError(ValueError):
    """Raised when a result expected to be small, such as a list of labels, exceeds its row limit."""


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, ordered by ``order_by`` and numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so even a heavily skewed key shuffles
    at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Columns unused downstream are pruned."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``TooManyRowsError`` instead of truncating above ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"expected at most {limit:,} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of fitted values from tuples and a DDL schema, with known size statistics."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_run_ids(df: DataFrame) -> list[int]:
    """Collect the distinct run IDs in ascending order."""
    rows = collect_bounded(df.select("run_id").distinct(), MAX_RUNS, "runs")
    return sorted(row.run_id for row in rows)


def filter_by_runs(df: DataFrame, run_ids: Sequence[int] | None) -> DataFrame:
    """Filter to ``run_ids``, or return all rows if it is ``None``. Partition pruning skips other runs."""
    return df if run_ids is None else df.where(col("run_id").isin(list(run_ids)))
