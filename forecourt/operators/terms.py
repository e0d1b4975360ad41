"""Tokenization, term counts and TF-IDF weights for listing text, in long format with no vocabulary cap."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    col,
    collect_list,
    count,
    exp,
    explode,
    explode_outer,
    log,
    sqrt,
)

from forecourt.functions import text
from forecourt.operators.skew import lookup_join

# Stop word lists up to this size are inlined in the query plan; longer ones are joined.
MAX_INLINE_STOP_WORDS = 5_000
# Counting and normalization need on the order of a hundred bytes of task memory per term occurrence.
OCCURRENCES_PER_TASK = 500_000


def with_clean_post(
    listings: DataFrame, stop_words: DataFrame, max_inline: int = MAX_INLINE_STOP_WORDS
) -> DataFrame:
    """Add ``clean_post``, the normalized ``post_text`` without stop words, and its word count ``words``."""
    tokenized = listings.withColumn("_words", text.words(col("post_text")))
    stop_list = [row.word for row in stop_words.limit(max_inline + 1).collect()]
    if len(stop_list) <= max_inline:
        filtered = tokenized.withColumn(
            "_words", text.remove_words(col("_words"), stop_list)
        )
    else:
        filtered = _remove_stop_words_by_join(tokenized, stop_words)
    return filtered.withColumns(
        {"clean_post": array_join("_words", " "), "words": F.size("_words")}
    ).drop("_words")


def _remove_stop_words_by_join(listings: DataFrame, stop_words: DataFrame) -> DataFrame:
    listing_words = listings.select(
        "url", explode(array_distinct("_words")).alias("word")
    )
    matched_stop_words = lookup_join(listing_words, stop_words, ["word"], "left_semi")
    stop_words_by_url = matched_stop_words.groupBy("url").agg(
        collect_list("word").alias("_stop")
    )
    filtered_words = F.filter(
        "_words", lambda word: ~array_contains("_stop", word).eqNullSafe(True)
    )
    return (
        listings.join(stop_words_by_url, "url", "left")
        .withColumn("_words", filtered_words)
        .drop("_stop")
    )


def with_terms(listings: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``terms``, the array of terms in the cleaned text."""
    cleaned = with_clean_post(listings, stop_words)
    return cleaned.withColumn("terms", text.terms(col("clean_post"))).drop(
        "clean_post", "words"
    )


def explode_terms(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per ``term`` occurrence, keeping the document's ``passthrough_cols``."""
    # With a plain explode, Spark would add an empty-array filter that tokenizes every text again.
    exploded = documents.select(*passthrough_cols, explode_outer("terms").alias("term"))
    return exploded.filter(col("term").isNotNull())


def count_terms(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Count the ``occurrences`` of each ``term`` in each document."""
    return (
        explode_terms(documents, "url", *passthrough_cols)
        .groupBy("url", *passthrough_cols, "term")
        .agg(count("*").alias("occurrences"))
    )


def compute_document_frequencies(documents: DataFrame) -> DataFrame:
    """Return each ``term`` with ``df``, the number of documents that contain it."""
    distinct_terms = documents.select(array_distinct("terms").alias("terms"))
    return explode_terms(distinct_terms).groupBy("term").agg(count("*").alias("df"))


def fit_vocabulary(train_df: DataFrame, size: int) -> DataFrame:
    """Compute document frequency ``df`` and smoothed ``idf`` per ``term`` over ``size`` training documents."""
    return compute_document_frequencies(train_df).withColumn(
        "idf", log((1 + size) / (1 + col("df"))) + 1
    )


def compute_tfidf_weights(
    documents: DataFrame, vocabulary: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Join term counts to ``vocabulary`` and add a TF-IDF ``weight``, dropping out-of-vocabulary terms.

    Weights are L2-normalized per document.
    """
    num_documents, occurrences = documents.agg(
        count("*"), F.sum(array_size("terms"))
    ).first()
    # Spark would size partitions by the compressed documents, which are far smaller than the exploded terms.
    cores = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(cores, math.ceil((occurrences or 0) / OCCURRENCES_PER_TASK))
    # With a broadcast vocabulary, one shuffle of whole documents covers both counting and normalization.
    term_counts = count_terms(
        documents.repartition(num_partitions, "url"), *passthrough_cols
    )
    tfidf = col("occurrences") * col("idf")
    l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("url")))
    # Estimate document frequency from idf to detect hot terms without counting them again.
    estimated_doc_freq = exp(1 - col("idf")) * num_documents
    estimated_counts = vocabulary.select("term", estimated_doc_freq.alias("count"))
    matched_terms = lookup_join(
        term_counts, vocabulary, ["term"], counts=estimated_counts, tasks=num_partitions
    )
    return matched_terms.repartition(num_partitions, "url").withColumn(
        "weight", tfidf / l2_norm
    )
