"""Readers that validate inputs against their declared schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources.schemas import check_schema
from forecourt.sources.store import Table, is_table


def read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema of the data at ``path``, or None if no data files have been written yet."""
    reader, folders = spark.read, [path]
    if is_table(spark, path):
        reader = reader.option("basePath", path)
        folders = Table(spark, path, StructType()).live_folders()
    try:
        return reader.parquet(*folders).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def check_stored_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Validate stored files against ``schema``, since Spark silently fills missing columns with nulls."""
    stored_schema = read_stored_schema(spark, path)
    if stored_schema is not None:
        check_schema(stored_schema, schema, path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the declared columns from a Parquet file, a Parquet folder or a ``Table``."""
    check_stored_schema(spark, path, schema)
    if is_table(spark, path):
        return Table(spark, path, schema).read()
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
