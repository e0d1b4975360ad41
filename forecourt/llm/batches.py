"""Helpers for applying NumPy functions to a text column in chunks sized independently of the partition."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from forecourt.llm.arrays import lengths_to_offsets

Array = pa.Array | np.ndarray | list

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Text processing uses tens of bytes of memory per input byte.
CHUNK_BYTES = 1 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that divide ``texts`` into chunks of about ``chunk_bytes`` without splitting any text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    target_bytes = offsets[-1] / max(round(offsets[-1] / chunk_bytes), 1) + 1
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // target_bytes, prepend=-1))
    return [
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    ]


def _to_arrow_array(values: Array, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[Sequence[Array]]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df``. It must yield lists of columns matching ``schema``."""
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                arrays = [
                    _to_arrow_array(col, dtype)
                    for col, dtype in zip(columns, arrow_schema.types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence[Array]], added_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns declared in ``added_ddl``. ``func`` returns one value per text in each."""
    base_schema = df.drop("text").schema

    def process_batch(batch: pa.RecordBatch) -> Iterator[list[Array]]:
        *passthrough_columns, texts = batch.columns
        for chunk in chunk_slices(texts):
            yield [*(col[chunk] for col in passthrough_columns), *func(texts[chunk])]

    return map_batches(
        df.select(*base_schema.names, sanitize_text()),
        process_batch,
        StructType([*base_schema, *StructType.fromDDL(added_ddl)]),
    )


def apply_text_udf(
    text: Column | str, func: Callable[[pa.Array], Array], return_type: DataType
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. The other columns stay in the JVM."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_arrow_array(func(texts[chunk]), arrow_type)
                for chunk in chunk_slices(texts)
            ]
        )

    return process_texts(sanitize_text(text))
