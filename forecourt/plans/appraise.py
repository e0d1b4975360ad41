"""Impute and price raw ads using models trained on the history tables, without modifying those tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.config import DEFAULT_RULES, Rules
from forecourt.models import condition
from forecourt.models.condition import (
    DEFAULT_CLASSIFIER,
    ClassifierSettings,
    ConditionModel,
)
from forecourt.models.features import FEATURES
from forecourt.models.price import (
    DEFAULT_FOREST,
    PREDICTION,
    ForestSettings,
    PriceModel,
)
from forecourt.operators import cleaning, preparation
from forecourt.plans.score import save_price_model
from forecourt.sources import schemas
from forecourt.sources.readers import read_table
from forecourt.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    STRING,
    columns,
    optional,
    required,
)
from forecourt.sources.scratch import materialize, temporary_results
from forecourt.sources.store import Table
from forecourt.sources.tables import read_prep

log = logging.getLogger(__name__)

YEAR_MEANS_SCHEMA = columns(required("year", INT), optional("mean_odometer", BIGINT))
_CLEANED_COLUMNS = "url run_id price year state title_status generation odometer_imputation odometer hardtop_desc".split()
APPRAISALS_SCHEMA = columns(
    *[schemas.FINISHED_HISTORY[name] for name in _CLEANED_COLUMNS],
    optional("stated_condition", STRING),
    optional("condition", STRING),
    optional(PREDICTION, DOUBLE),
)


def save_appraiser(
    spark: SparkSession,
    prep: str,
    finished: str,
    checks: str,
    stop_words: str,
    appraiser: str,
    rules: Rules = DEFAULT_RULES,
    classifier: ClassifierSettings = DEFAULT_CLASSIFIER,
    forest: ForestSettings = DEFAULT_FOREST,
) -> None:
    """Save both models, the stop words and the odometer means to ``appraiser``, unless they already exist."""
    stop_words_table, means_table = _get_appraiser_tables(spark, appraiser)
    # The means table is written last, so it acts as the completion marker.
    if means_table.exists():
        log.info("keeping the appraiser at %s", appraiser)
        return
    observations = read_prep(spark, prep)
    with temporary_results():
        stop_words_table.replace(read_table(spark, stop_words, schemas.STOP_WORDS))
        documents = condition.as_documents(
            cleaning.clean_listings(observations, rules), stop_words_table.read()
        )
        condition.fit_condition_model(documents, classifier).save(
            spark, f"{appraiser}/condition"
        )
        save_price_model(spark, finished, checks, f"{appraiser}/price", forest)
        means_table.replace(cleaning.mean_odometer_by_year(observations, rules))


def appraise_ads(
    spark: SparkSession,
    raw: str,
    lookup: str,
    appraiser: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Impute and price valid raw ads with a saved appraiser, overwrite ``output`` and return the result.

    No models are fitted. Ads that still lack a feature after imputation get a null prediction.
    """
    stop_words_table, means_table = _get_appraiser_tables(spark, appraiser)
    if not means_table.exists():
        raise FileNotFoundError(f"no appraiser at {appraiser}")
    ads = preparation.get_usable_ads(
        read_table(spark, raw, schemas.RAW_LISTINGS), rules
    )
    table = Table(spark, output, APPRAISALS_SCHEMA)
    with temporary_results():
        prepared = preparation.prepare_listings(
            ads, read_table(spark, lookup, schemas.CITY_LOOKUP), rules
        )
        cleaned = cleaning.with_hardtop(
            cleaning.clean_listings(prepared, rules, means_table.read()), rules
        )
        cleaned = materialize(
            cleaned.withColumn("stated_condition", col("condition")), "cleaned"
        )
        documents = condition.as_documents(cleaned, stop_words_table.read())
        imputed = condition.impute_condition(
            documents, ConditionModel.load(spark, f"{appraiser}/condition")
        )
        imputed = materialize(imputed.select(APPRAISALS_SCHEMA.names[:-1]), "completed")
        predictions = PriceModel.load(spark, f"{appraiser}/price").predict(
            imputed.dropna(subset=list(FEATURES))
        )
        table.replace(
            imputed.join(predictions.select("url", PREDICTION), "url", "left")
        )
    return table.read()


def _get_appraiser_tables(spark: SparkSession, appraiser: str) -> tuple[Table, Table]:
    return Table(spark, f"{appraiser}/stop_words", schemas.STOP_WORDS), Table(
        spark, f"{appraiser}/means", YEAR_MEANS_SCHEMA
    )
