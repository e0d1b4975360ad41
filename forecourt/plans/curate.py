"""Curate the observation history into the finished listings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.config import DEFAULT_RULES, Rules
from forecourt.models import condition, holdout
from forecourt.models.condition import (
    DEFAULT_CLASSIFIER,
    ClassifierSettings,
    ConditionModel,
)
from forecourt.operators.cleaning import clean_listings, with_hardtop
from forecourt.operators.history import get_earliest_listings
from forecourt.sources import schemas
from forecourt.sources.readers import read_table
from forecourt.sources.scratch import materialize, temporary_results
from forecourt.sources.store import COMMIT_ID
from forecourt.sources.tables import get_finished_table, read_prep


def curate_history(
    spark: SparkSession,
    prep: str,
    stop_words: str,
    finished: str,
    rules: Rules = DEFAULT_RULES,
    classifier: ClassifierSettings = DEFAULT_CLASSIFIER,
) -> DataFrame:
    """Clean all observations and append listings whose urls are not yet in the finished table.

    The classifier's training data comes from the full history. Existing listings are never updated, so the
    job is idempotent. Returns one row per stored url; ``is_new`` marks those inserted by this call.
    """
    table = get_finished_table(spark, finished)
    stop_words_df = read_table(spark, stop_words, schemas.STOP_WORDS)
    existing_urls = table.read().select("url", lit(True).alias("is_stored")).distinct()
    cleaned = holdout.with_roles(clean_listings(read_prep(spark, prep), rules)).join(
        existing_urls, "url", "left"
    )
    is_new = col("is_stored").isNull()
    with temporary_results():
        new_or_train_df = materialize(
            cleaned.filter(is_new | (col("condition_role") == holdout.TRAIN)), "cleaned"
        )
        # Terms are computed only where they are used: for training, and for new ads without a condition.
        documents = condition.as_documents(new_or_train_df, stop_words_df)
        model = condition.fit_condition_model(documents, classifier)
        commit_id = table.append(
            enrich_listings(documents.filter(is_new), model, rules)
        )
    return get_earliest_listings(table.read_with_commits()).select(
        *schemas.LISTING.names, (col(COMMIT_ID) == commit_id).alias("is_new")
    )


def enrich_listings(
    documents: DataFrame, model: ConditionModel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Impute missing conditions and detect hardtops from the text of cleaned listings."""
    return condition.impute_condition(with_hardtop(documents, rules), model).select(
        schemas.FINISHED_HISTORY.names
    )
