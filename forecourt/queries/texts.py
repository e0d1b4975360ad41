"""Queries for listing text features and the text-based condition classifiers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.models import condition, holdout
from forecourt.models.naive_bayes import naive_bayes_scores
from forecourt.operators import cleaning, terms
from forecourt.plans import curate, upkeep
from forecourt.queries.inputs import (
    LISTINGS_SQL,
    load_table,
    load_listings,
    get_table_path,
)
from forecourt.reports import sketches
from forecourt.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = condition.as_documents(
        load_listings(spark, data_dir), load_table(spark, data_dir, "stop_words")
    )
    return documents.select("url", "condition", "condition_role", "terms")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split listings 80/20 into train and test for both models; unknown conditions get the ``predict`` role."""
    return holdout.with_roles(load_listings(spark, data_dir)).select(
        "url", "bucket", "price_role", "condition_role"
    )


_ROLES_SQL = f"""
    SELECT url, condition, (('0x' || md5('42:' || url)[:8])::BIGINT % 100)::INT AS bucket,
           if(bucket < 20, 'test', 'train') AS price_role,
           if(condition_estimated = 'Actual' AND condition IS NOT NULL, price_role, 'predict') AS condition_role
    FROM ({LISTINGS_SQL})
"""
HOLDOUT_SPLIT_SQL = f"SELECT * EXCLUDE (condition) FROM ({_ROLES_SQL})"


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each listing's text and remove brackets and stop words."""
    cleaned = terms.with_clean_post(
        load_listings(spark, data_dir), load_table(spark, data_dir, "stop_words")
    )
    return cleaned.select("url", "clean_post", "words")


# DuckDB lowercases per character, so Unicode's dotted capital I and word-final sigma need special handling.
CLEAN_POST_TEXT_SQL = rf"""
    SELECT url, coalesce(array_to_string(kept, ' '), '') AS clean_post, len(kept)::INT AS words
    FROM (
        SELECT url,
               lower(regexp_replace(replace(post_text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS small,
               list_filter(
                   regexp_extract_all(translate(small, '/(){{}}[]|@,;', ''), '[^\pZ\t-\r\x85]+'),
                   lambda word: NOT list_contains(stop_list, word)
               ) AS kept
        FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list FROM ({LISTINGS_SQL}))
    )
"""


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each listing's cleaned text."""
    return terms.count_terms(_load_documents(spark, data_dir))


TERM_COUNTS_SQL = rf"""
    SELECT url, term, count(*) AS occurrences
    FROM (SELECT url, unnest(regexp_extract_all(clean_post, '[\pL\pN_]{{2,}}')) AS term FROM ({CLEAN_POST_TEXT_SQL}))
    GROUP BY ALL
"""


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each listing, fitting the vocabulary on the training set only."""
    documents = materialize(_load_documents(spark, data_dir), "documents")
    train_documents = holdout.filter_by_role(documents, holdout.TRAIN)
    vocabulary = terms.fit_vocabulary(train_documents, train_documents.count())
    return terms.compute_tfidf_weights(documents, vocabulary).select(
        "url", "term", "df", "weight"
    )


TFIDF_WEIGHTS_SQL = f"""
    WITH counts AS ({TERM_COUNTS_SQL}),
    training AS (FROM ({_ROLES_SQL}) WHERE condition_role = 'train'),
    vocabulary AS (SELECT term, count(*) AS df FROM counts JOIN training USING (url) GROUP BY term),
    unscaled AS (
        SELECT *, occurrences * (ln((1 + (SELECT count(*) FROM training)) / (1 + df)) + 1) AS raw
        FROM counts JOIN vocabulary USING (term)
    )
    SELECT url, term, df, raw / sqrt(sum(raw * raw) OVER (PARTITION BY url)) AS weight FROM unscaled
"""


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms for each seller-stated condition."""
    return sketches.estimate_frequent_terms(
        holdout.filter_by_role(
            _load_documents(spark, data_dir), holdout.TRAIN, holdout.TEST
        )
    )


def condition_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the condition classifier, log its accuracy, and return its holdout predictions."""
    documents = materialize(_load_documents(spark, data_dir), "documents")
    model = condition.fit_condition_model(documents)
    predictions = materialize(
        condition.holdout_predictions(documents, model), "predictions"
    )
    log.info(
        "held-out accuracy of the condition classifier is %s",
        condition.accuracy(predictions),
    )
    return predictions


def condition_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the condition classifier's per-label precision and recall on the holdout set."""
    documents = materialize(_load_documents(spark, data_dir), "documents")
    return condition.confusion(documents, condition.fit_condition_model(documents))


def condition_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's 15 highest-weighted terms for each condition."""
    documents = materialize(_load_documents(spark, data_dir), "documents")
    return condition.top_terms(condition.fit_condition_model(documents))


def condition_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive Bayes probability of each condition for listings outside the training set."""
    return naive_bayes_scores(
        materialize(_load_documents(spark, data_dir), "documents")
    )


CONDITION_NAIVE_BAYES_SQL = f"""
    WITH weights AS ({TFIDF_WEIGHTS_SQL}),
    roles AS ({_ROLES_SQL}),
    training AS (SELECT url, condition AS label FROM roles WHERE condition_role = 'train'),
    masses AS (SELECT label, term, sum(weight) AS mass FROM weights JOIN training USING (url) GROUP BY ALL),
    classes AS (
        SELECT label, ln(count(*) / (SELECT count(*) FROM training)) AS log_prior,
               (SELECT sum(mass) FROM masses m WHERE m.label = t.label)
                   + (SELECT count(DISTINCT term) FROM masses) AS total
        FROM training t GROUP BY label
    ), scores AS (
        SELECT url, label, log_prior + coalesce(sum(weight * ln(
                   (coalesce(mass, 0) + 1) / coalesce(total, (SELECT count(DISTINCT term) FROM masses))
               )), 0) AS log_score
        FROM (SELECT url, unnest((SELECT list(label) FROM classes)) AS label FROM roles WHERE condition_role <> 'train')
        JOIN classes USING (label) LEFT JOIN weights USING (url) LEFT JOIN masses USING (label, term)
        GROUP BY url, label, log_prior
    )
    SELECT url, label, log_score, odds / sum(odds) OVER (PARTITION BY url) AS probability
    FROM (SELECT *, exp(log_score - max(log_score) OVER (PARTITION BY url)) AS odds FROM scores)
"""


def impute_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned listing's condition, imputing missing values from its text."""
    cleaned = cleaning.clean_listings(load_table(spark, data_dir, "prep_history"))
    output_columns = ["url", "stated_condition", "condition", "condition_estimated"]
    documents = condition.as_documents(
        cleaned.withColumn("stated_condition", col("condition")),
        load_table(spark, data_dir, "stop_words"),
    )
    documents = materialize(
        documents.select(*output_columns, "condition_role", "terms"), "documents"
    )
    return condition.impute_condition(
        documents, condition.fit_condition_model(documents)
    ).select(output_columns)


def curate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and impute the prep history, then append its new URLs to a copy of the finished history."""
    finished_path = create_scratch_folder(spark, "finished")
    upkeep.import_finished_history(
        spark, get_table_path(data_dir, "finished_history"), finished_path
    )
    return curate.curate_history(
        spark,
        get_table_path(data_dir, "prep_history"),
        get_table_path(data_dir, "stop_words"),
        finished_path,
    )
