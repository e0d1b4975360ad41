"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Every stage takes a SparkSession, the previous stage's output, and the data directory. All stages except
the last preserve their input columns. Null text is treated as an empty string, and empty input
produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, sha2, size

from forecourt.llm import bpe, near_duplicates, passages, queries, toxicity
from forecourt.sources.files import remove_owned_folder
from forecourt.sources.scratch import create_scratch_folder, temporary_results


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group (nulls last)."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus and update ``n_chars`` if present.

    Documents that consist entirely of repeated passages are dropped.
    """
    deduplicated_df = passages.remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, repeating upsampled rows. Documents with no words are dropped."""
    return queries.plan_weighted_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids``, ``n_tokens`` and the SHA-256 of the decoded text."""
    return bpe.encode_and_decode(docs, queries.vocabulary()).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in shared storage.

    A stage's output is deleted once the next one is written, so at most two are stored at a time.
    """
    docs = queries.read(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with temporary_results():
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/rows")
        if previous_dir:
            remove_owned_folder(spark, previous_dir)
        docs = spark.read.parquet(f"{stage_dir}/rows")
        previous_dir = stage_dir
    return docs
