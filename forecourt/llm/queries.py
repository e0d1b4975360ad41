"""Queries that run the corpus operators on a directory of ``documents``, ``labels`` and ``embeddings`` tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from forecourt.llm import (
    bpe,
    embeddings,
    language,
    licenses,
    mixing,
    near_duplicates,
    passages,
    quality,
    toxicity,
)
from forecourt.llm.ranks import Ranks, read_ranks

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (3, 1, 2)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Flag rows in the holdout set, the third of ids excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def vocabulary(tokenizer_dir: str | None = None) -> Ranks:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents outside the holdout set."""
    return toxicity.fit_toxicity_model(
        read(spark, data_dir), read(spark, data_dir, "labels").filter(~is_held_out())
    )


def plan_weighted_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a data mix that assigns the weights 3, 1, 2 to sources cyclically."""
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out from training."""
    scores = toxicity.score_toxicity(
        read(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scores.select("doc_id", is_held_out(), "score", "predicted")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, and flag the one to keep."""
    return near_duplicates.find_near_duplicate_classes(read(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on heuristic votes, without labelled data."""
    docs = read(spark, data_dir)
    return quality.score_quality(docs, quality.fit_quality_model(docs))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_and_decode(read(spark, data_dir), vocabulary()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the size of the corpus."""
    return plan_weighted_mix(read(spark, data_dir)).report()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen passages removed, along with the removed spans."""
    return passages.repeated_passages(read(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using models trained on documents outside the holdout set."""
    docs = read(spark, data_dir)
    predictions = language.fit_language_identifier(
        docs.filter(~is_held_out())
    ).identify(docs)
    return predictions.select("doc_id", is_held_out(), *predictions.columns[1:])


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return licenses.scan_licenses(read(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and connected component, and flag the one to keep."""
    return embeddings.find_embedding_duplicates(read(spark, data_dir, "embeddings"))
