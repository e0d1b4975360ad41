"""File system operations that Spark has no API for, implemented with the Hadoop FileSystem API."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Folders created by this process. Only these are ever deleted.
_owned_folders: set[str] = set()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, folder: str, suffix: str) -> int:
    """Count the entries in an existing folder whose names end in ``suffix``."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/*{suffix}")
    return len(fs.globStatus(pattern))


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) and not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders. Fails if the file exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    claim_folder(spark, path)
    create_folder(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def claim_folder(spark: SparkSession, path: str) -> None:
    """Register a folder this process is about to create, so it may be deleted later. Fails if the path exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    _owned_folders.add(path)


def remove_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this process created it, and return whether it was deleted."""
    if path not in _owned_folders:
        return False
    _owned_folders.remove(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    return fs.delete(hadoop_path, True)


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or folder into ``folder``, keeping its name and content."""
    create_folder(spark, folder)
    fs, source_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(
        source_path, _resolve_hadoop_path(spark, f"{folder}/{source_path.getName()}")[1]
    ):
        raise OSError(f"cannot move {path} into {folder}")
