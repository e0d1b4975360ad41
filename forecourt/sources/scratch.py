"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_dfs: ContextVar[list[DataFrame]] = ContextVar("temporary")


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    It may be left unset only in local mode, which falls back to the system's
    temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{Path(tempfile.gettempdir()).as_posix()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return files.create_temporary_folder(
        spark, shared_folder(spark), f"forecourt-{purpose}"
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and return a DataFrame backed by those files.

    This truncates the lineage like a checkpoint, but also allows column pruning downstream
    and gives Spark accurate size statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, purpose)
    df.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _materialized_paths[materialized_df] = folder
    _temporary_dfs.get([]).append(materialized_df)
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` came from ``materialize`` and is therefore cheap to re-read."""
    return df in _materialized_paths


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read afterwards."""
    for df in dfs:
        if is_materialized(df):
            files.remove_owned_folder(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def temporary_results() -> Iterator[None]:
    """Release DataFrames materialized in this context on exit. Final output must be written elsewhere."""
    token = _temporary_dfs.set([])
    try:
        yield
    finally:
        release(*_temporary_dfs.get())
        _temporary_dfs.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to truncate its lineage, preserving partitioning and order."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))
    return df.checkpoint()
