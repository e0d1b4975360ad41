"""Read and write CSV compatible with spreadsheets and reporting tools: UTF-8, a header, and doubled quotes."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources.store import Table

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # By default, the parser treats NUL characters as escapes and drops them.
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory. CSV does not distinguish nulls from empty strings."""
    df.write.options(
        **_CSV_OPTIONS, quoteAll=True, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or directory, failing on mismatched headers or malformed rows. Empty fields are read as null."""
    return _build_reader(spark, schema).csv(path)


def _build_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


class CsvTable(Table):
    """A CSV-backed ``Table`` for rows without nulls; empty fields are read as empty strings."""

    def _save(self, df: DataFrame, path: str) -> None:
        write_csv(df, path)

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        reader = _build_reader(self.spark, schema).options(
            basePath=self.path, lineSep="\n"
        )
        return reader.csv(paths).fillna("")
