"""Checkpointed streaming sources for folders of incoming Parquet files."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources import files
from forecourt.sources.readers import check_stored_schema, read_table
from forecourt.sources.scratch import temporary_results

FILES_PER_BATCH = 1_000
# Below this size, the overhead of opening a replay file outweighs the gain in parallelism.
MIN_ROWS_PER_FILE = 1_000


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming file source for a single job. Each job needs its own ``checkpoint`` folder."""

    folder: str
    checkpoint: str
    files_per_batch: int = FILES_PER_BATCH

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the folder as a streaming DataFrame."""
        check_stored_schema(spark, self.folder, schema)
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.folder)
        )

    def drain(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame], object],
        output_mode: str = "update",
    ) -> None:
        """Call ``write_batch`` on each micro-batch of ``stream_df`` until all available files are processed.

        The next call resumes from the checkpoint. An interrupted batch is retried, so
        ``write_batch`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with temporary_results():
                write_batch(batch_df)

        query = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def create_backfill_source(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    work_dir: str,
    num_batches: int = 3,
) -> FileStreamSource:
    """Create a streaming source for an existing table, with its checkpoint under ``work_dir``.

    A folder of multiple files is streamed in place. Anything else is staged by ``create_replay_source``.
    """
    file_count = files.count_files(spark, table_path, ".parquet")
    if file_count < 2:
        return create_replay_source(
            read_table(spark, table_path, schema), work_dir, num_batches
        )
    return FileStreamSource(
        table_path,
        f"{work_dir}/progress",
        min(math.ceil(file_count / num_batches), FILES_PER_BATCH),
    )


def create_replay_source(
    df: DataFrame, work_dir: str, num_batches: int = 3
) -> FileStreamSource:
    """Stage ``df`` as Parquet files under ``work_dir`` to backfill a streaming job.

    The source yields about ``num_batches`` micro-batches, or more for a large table, each with
    enough files to use the cluster's parallelism.
    """
    spark = df.sparkSession
    staging_dir = f"{work_dir}/arrivals"
    rows_per_batch = math.ceil(df.count() / num_batches)
    rows_per_file = min(
        rows_per_batch,
        max(
            MIN_ROWS_PER_FILE,
            math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism),
        ),
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)
    file_count = files.count_files(spark, staging_dir, ".parquet")
    return FileStreamSource(
        staging_dir,
        f"{work_dir}/progress",
        min(math.ceil(file_count / num_batches), FILES_PER_BATCH),
    )
