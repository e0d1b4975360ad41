"""Compute global running totals without moving all rows into a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from forecourt.sources.scratch import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **totals: Column | str
) -> DataFrame:
    """Add a cumulative sum of each column in ``totals``, named after its keyword and ordered by ``order_by``.

    Rows are range-partitioned and summed per partition; only the partition totals go to a single task.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    subtotals = partitioned.groupBy("_range").agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = subtotals.withColumns(
        {name: coalesce(F.sum(name).over(offset_window), lit(0)) for name in totals}
    )
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: the offsets table has one row per partition.
    joined = partitioned.join(broadcast(offsets), "_range")
    running_totals = {
        name: col(name) + F.sum(column).over(partition_window)
        for name, column in totals.items()
    }
    return joined.withColumns(running_totals).drop("_range")
