"""Multinomial naive Bayes over TF-IDF weights, used as a secondary classifier for a car's condition.

The model is a sparse table with one row per term, listing only the labels the term was seen with.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    inline,
    lit,
    log,
    log1p,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from forecourt.models import holdout
from forecourt.operators.terms import fit_vocabulary, compute_tfidf_weights
from forecourt.sources.scratch import materialize


def naive_bayes_scores(documents: DataFrame) -> DataFrame:
    """Return the ``log_score`` and ``probability`` of every ``label`` for each non-training document."""
    train_docs = holdout.filter_by_role(documents, holdout.TRAIN).withColumnRenamed(
        "condition", "label"
    )
    scoring_docs = holdout.filter_by_role(documents, holdout.TEST, holdout.PREDICT)
    train_count = train_docs.count()
    model = materialize(_sum_term_weights(train_docs, train_count), "naive-bayes")

    # Add each known term's weight to the document total only at its first label, to avoid double counting.
    weighted = compute_tfidf_weights(scoring_docs, model).select(
        "url", "weight", posexplode("masses").alias("place", "seen")
    )
    gains = weighted.groupBy("url", "seen.label").agg(
        F.sum(col("weight") * log1p("seen.mass")).alias("gain"),
        F.sum(when(col("place") == 0, col("weight"))).alias("weight"),
    )
    doc_totals = gains.groupBy("url").agg(
        map_from_entries(collect_list(struct("label", "gain"))).alias("gains"),
        F.sum("weight").alias("weight"),
    )
    # The result has one row per document and label, so the collected label list is small by comparison.
    labels = (
        _label_totals(train_docs, model, train_count)
        .agg(collect_list(struct("*")))
        .scalar()
    )
    docs_with_labels = (
        scoring_docs.select("url")
        .join(doc_totals, "url", "left")
        .withColumn("labels", labels)
    )
    log_likelihood = coalesce(try_element_at("gains", "label"), lit(0.0)) - col(
        "weight"
    ) * log("total")
    log_score = (log("prior") + coalesce(log_likelihood, lit(0.0))).alias("log_score")
    return _with_probability(
        docs_with_labels.select("*", inline("labels")).select("url", "label", log_score)
    )


def _sum_term_weights(train_docs: DataFrame, train_count: int) -> DataFrame:
    """Return each ``term`` with its ``idf`` and ``masses``, the sums of its TF-IDF weights per ``label``."""
    weights = compute_tfidf_weights(
        train_docs, fit_vocabulary(train_docs, train_count), "label"
    )
    weight_sums = weights.groupBy("term", "idf", "label").agg(
        F.sum("weight").alias("mass")
    )
    return weight_sums.groupBy("term", "idf").agg(
        collect_list(struct("label", "mass")).alias("masses")
    )


def _label_totals(
    train_docs: DataFrame, model: DataFrame, train_count: int
) -> DataFrame:
    """Return each ``label`` with its ``prior`` and its ``total`` term weight after Laplace (add-one) smoothing."""
    weight_sums = (
        model.select(inline("masses")).groupBy("label").agg(F.sum("mass").alias("mass"))
    )
    smoothed_total = coalesce("mass", lit(0.0)) + model.count()
    label_stats = train_docs.groupBy("label").count().join(weight_sums, "label", "left")
    return label_stats.select(
        "label",
        (col("count") / train_count).alias("prior"),
        smoothed_total.alias("total"),
    )


def _with_probability(scores: DataFrame) -> DataFrame:
    # Numerically stable softmax: subtract the maximum score so that the exponentials cannot all underflow.
    url_window = Window.partitionBy("url")
    odds = scores.withColumn(
        "odds", exp(col("log_score") - F.max("log_score").over(url_window))
    )
    return odds.withColumn(
        "probability", col("odds") / F.sum("odds").over(url_window)
    ).drop("odds")
