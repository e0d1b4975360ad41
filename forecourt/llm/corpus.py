"""Shared corpus helpers for document keys, deduplication, materialization and sampling.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Both may contain nulls or duplicates.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from forecourt.operators.relational import first_per_key, create_small_dataframe
from forecourt.sources.scratch import materialize, release

# Composite key that identifies and orders documents: by id (nulls last), then by text hash.
DOCUMENT_KEY = ["id_rank", "text_hash"]
NULL_ID_RANK = 2**63 - 1

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_hash() -> Column:
    """Return a 64-bit hash of ``text``."""
    return xxhash64("text").alias("text_hash")


def key_columns() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``, which are never null."""
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_RANK)).alias("id_rank"),
        text_hash(),
    ]


def deduplicate_documents(
    docs: DataFrame, extra_keys: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per key, with the input columns nested in a ``document`` struct to avoid name collisions.

    Ties are broken by a hash of the non-text columns. Duplicates are dropped map-side before the
    shuffle, and a subsequent join on the key needs no additional shuffle.
    """
    keyed_docs = docs.select(*key_columns(), *extra_keys, struct("*").alias("document"))
    return first_per_key(
        keyed_docs,
        keyed_docs.columns[:-1],
        [xxhash64(to_json(col("document").dropFields("text")))],
    )


def materialize_with_cleanup(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files immediately, since they can be as large as the corpus."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect up to ``max_rows`` distinct, untruncated texts within ``max_bytes`` in total, as ``text`` and ``label``.

    ``labels`` provides the ``text_hash``, ``bytes`` and ``label`` (0 to 1) of the candidate texts.
    The sample is stratified: labels >= 0.5 and labels < 0.5 each get half of both limits. Texts are
    selected in hash order, so the sample is independent of ids and partitioning.
    """
    candidates = labels.groupBy("text_hash").agg(
        F.max("bytes").alias("bytes"), F.max("label").alias("label")
    )
    candidates = materialize_with_cleanup(
        candidates.withColumn("side", col("label") >= 0.5), "labelled"
    )
    quota, sampled_rows = max_rows // 2, []
    for stratum, count in candidates.groupBy("side").count().collect():
        # Hashes are uniform, so this prefilter leaves only a few times the quota to sort, regardless of corpus size.
        is_below_cutoff = col("text_hash") / 2.0**64 + 0.5 <= (2 * quota + 100) / count
        remaining_bytes = max_bytes // 2
        for row in (
            candidates.filter((col("side") == stratum) & is_below_cutoff)
            .orderBy("text_hash")
            .limit(quota)
            .collect()
        ):
            if row.bytes <= remaining_bytes:
                remaining_bytes -= row.bytes
                sampled_rows.append((row.text_hash, float(row.label)))
    release(candidates)
    sampled_labels = broadcast(
        create_small_dataframe(
            docs.sparkSession, sampled_rows, "text_hash long, label double"
        )
    )
    sample = first_per_key(
        docs.select(text_hash(), "text").join(sampled_labels, "text_hash"),
        ["text_hash"],
        ["label"],
    )
    return (
        sample.withColumn("text", make_valid_utf8("text"))
        .toArrow()
        .sort_by("text_hash")
        .select(["text", "label"])
    )
