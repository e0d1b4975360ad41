"""Parquet tables with atomic writes.

Each write goes to a new ``commit_id=N`` folder and is committed only once its marker file exists in
``_commits``. A job can therefore fail safely at any point, and can overwrite the table it is reading.
After each write only live data is visible in the table folder, so any tool can read it as plain files.
Concurrent writers are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from forecourt.operators.relational import first_per_key, filter_by_runs
from forecourt.sources import files
from forecourt.sources.schemas import BIGINT, BOOLEAN, check_schema, columns, required

COMMIT_ID = "commit_id"
DELETED = "deleted"
# Number of appends between compaction checks.
COMPACTION_THRESHOLD = 32

_COMMITS_DIR = "_commits"
_SUPERSEDED = "_superseded"
_APPEND = "append"
_REPLACE = "replace"


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` was written as a ``Table`` rather than as plain files."""
    return files.exists(spark, f"{path}/{_COMMITS_DIR}")


class Table:
    """A table that supports atomic appends and full overwrites. It is created on first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` to the table and return the commit ID."""
        return self._commit(df, _APPEND)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the commit ID."""
        return self._commit(df, _REPLACE)

    def insert_missing(
        self, df: DataFrame, keys: Sequence[str], run_ids: Sequence[int] | None = None
    ) -> int:
        """Append only the rows whose ``keys`` are not in the table yet, making replays idempotent.

        If ``run_id`` is a key, pass the ``run_ids`` present in ``df`` to avoid scanning other runs.
        """
        if self.exists():
            existing_keys_df = (
                filter_by_runs(self.read(), run_ids).select(*keys).distinct()
            )
            df = df.join(existing_keys_df, list(keys), "left_anti")
        return self.append(df)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self.live_folders())

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later appends do not affect the result."""
        return self.read_with_commits().drop(COMMIT_ID)

    def read_with_commits(self) -> DataFrame:
        """Read the table with its monotonically increasing ``commit_id`` column."""
        return self.read_folders(self.live_folders())

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read the given commit folders, including the ``commit_id`` column."""
        schema = columns(*self.schema, required(COMMIT_ID, BIGINT))
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        return self._load(folders, schema).select(schema.names)

    def live_folders(self) -> list[str]:
        """Return the folders of the latest overwrite and all subsequent appends, oldest first."""
        commits = self._commits()
        base_commit_id = max(
            (commit_id for commit_id, action in commits if action == _REPLACE),
            default=0,
        )
        return [
            self._folder(commit_id)
            for commit_id, _ in commits
            if commit_id >= base_commit_id
        ]

    def is_fragmented(self, check_interval: int = COMPACTION_THRESHOLD) -> bool:
        """Return whether compaction is due, checking only once every ``check_interval`` appends.

        It is due when the appends total at least the size of the base commit. Waiting for the table
        to double in size limits the total compaction cost to twice the appended data.
        """
        folders = self.live_folders()
        if len(folders) <= 1 or (len(folders) - 1) % check_interval:
            return False
        base_size, *append_sizes = (
            files.total_bytes(self.spark, folder) for folder in folders
        )
        return sum(append_sizes) >= base_size

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which are safe to delete while no job is writing."""
        archive_dir = f"{self.path}/{_SUPERSEDED}"
        return [
            *(
                f"{archive_dir}/{name}"
                for name in sorted(files.list_names(self.spark, archive_dir))
            ),
            *self._dead_folders(),
        ]

    def _dead_folders(self) -> list[str]:
        live_folders = set(self.live_folders())
        return [
            folder
            for folder in map(self._folder, self._attempts())
            if folder not in live_folders
        ]

    def _retire_dead_folders(self) -> None:
        """Delete obsolete folders written by this process and archive the rest where readers ignore them."""
        for folder in self._dead_folders():
            if not files.remove_owned_folder(self.spark, folder):
                files.move_into(self.spark, folder, f"{self.path}/{_SUPERSEDED}")

    @property
    def _marker_folder(self) -> str:
        return f"{self.path}/{_COMMITS_DIR}"

    def _folder(self, commit_id: int) -> str:
        return f"{self.path}/{COMMIT_ID}={commit_id}"

    def _commits(self) -> list[tuple[int, str]]:
        markers = [
            name.split(".")
            for name in files.list_names(self.spark, self._marker_folder)
        ]
        return sorted((int(commit_id), action) for commit_id, action in markers)

    def _attempts(self) -> list[int]:
        names = [
            name
            for name in files.list_names(self.spark, self.path)
            if name[0] not in "_."
        ]
        if not all(name.startswith(f"{COMMIT_ID}=") for name in names):
            raise ValueError(
                f"{self.path} holds other files; give the table a folder of its own"
            )
        return sorted(int(name.partition("=")[2]) for name in names)

    def _commit(self, df: DataFrame, action: str) -> int:
        check_schema(df.schema, self.schema, f"rows for {self.path}")
        commit_id = max(self._attempts(), default=0) + 1
        files.create_folder(self.spark, self._marker_folder)
        files.claim_folder(self.spark, self._folder(commit_id))
        self._save(df.to(self.schema.toNullable()), self._folder(commit_id))
        # On an object store, writing an empty DataFrame may not create the folder.
        files.create_folder(self.spark, self._folder(commit_id))
        files.create_marker(self.spark, f"{self._marker_folder}/{commit_id}.{action}")
        self._retire_dead_folders()
        return commit_id

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.partitionBy(self.partition_by).parquet(folder)

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )


class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost depends only on the rows upserted.

    Upserts are appended to a log and deduplicated by key on read. The row with the lowest
    ``precedence`` value is kept if that column is specified, otherwise the most recently written
    one. The table is compacted when it becomes fragmented, which keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        precedence: str | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.log = Table(
            spark, path, columns(*schema, required(DELETED, BOOLEAN)), partition_by
        )
        self.keys = list(keys)
        self.precedence = precedence
        self.compact_after = compact_after

    def upsert(self, df: DataFrame, delete_where: Column | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``delete_where`` become tombstones."""
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        self.log.append(df.withColumn(DELETED, is_deleted))
        if self.log.is_fragmented(self.compact_after):
            self.compact()

    def read(self) -> DataFrame:
        """Return the current row for each key, excluding deleted keys."""
        return self._winners().filter(~col(DELETED)).drop(DELETED)

    def compact(self) -> None:
        """Rewrite the table without superseded rows."""
        current_df = self._winners()
        # Keep tombstones when a precedence column is set: they can still override late-arriving rows.
        self.log.replace(
            current_df if self.precedence else current_df.filter(~col(DELETED))
        )

    def _winners(self) -> DataFrame:
        folders = self.log.live_folders()
        df = self.log.read_folders(folders)
        if len(folders) > 1:
            precedence_order = [col(self.precedence)] if self.precedence else []
            df = first_per_key(
                df, self.keys, [*precedence_order, col(COMMIT_ID).desc()]
            )
        return df.drop(COMMIT_ID)
