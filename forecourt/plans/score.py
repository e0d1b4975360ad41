"""Build the scored dashboard table from finished listings and link checks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.models import price
from forecourt.models.price import DEFAULT_FOREST, ForestSettings
from forecourt.operators.links import get_dashboard_listings
from forecourt.sources import schemas
from forecourt.sources.csv import CsvTable
from forecourt.sources.readers import read_table
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Table

log = logging.getLogger(__name__)


def read_dashboard_listings(
    spark: SparkSession, finished: str, checks: str
) -> DataFrame:
    """Read the complete listings at ``finished``, with their link status from ``checks``."""
    return get_dashboard_listings(
        read_table(spark, finished, schemas.FINISHED_HISTORY),
        read_table(spark, checks, schemas.LINK_CHECKS),
    )


def price_dashboard(
    spark: SparkSession,
    finished: str,
    checks: str,
    output: str,
    metrics: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train the price model, score every complete listing, and overwrite the dashboard table.

    Logs the listing count and the holdout R squared, appends them to the ``metrics`` table if one
    is given, and returns the new dashboard.
    """
    listings = materialize(read_dashboard_listings(spark, finished, checks), "listings")
    table = Table(spark, output, schemas.DASHBOARD)
    commit_id = table.replace(price.fit_price_model(listings, forest).predict(listings))
    dashboard = table.read()
    metrics_df = price.holdout_score(dashboard)
    log.info(
        "dashboard has %d listings; held-out R squared is %s",
        *metrics_df.select("listing_count", "r2").first()
    )
    if metrics:
        Table(spark, metrics, schemas.MODEL_SCORE).append(
            metrics_df.withColumn("dashboard_commit", lit(commit_id))
        )
    return dashboard


def save_price_model(
    spark: SparkSession,
    finished: str,
    checks: str,
    model: str,
    forest: ForestSettings = DEFAULT_FOREST,
) -> None:
    """Train the dashboard's price model and save it to ``model``, unless one already exists."""
    if price.is_saved(spark, model):
        log.info("keeping the price model at %s", model)
        return
    listings = materialize(
        read_dashboard_listings(spark, finished, checks).select(*price.MODEL_COLUMNS),
        "listings",
    )
    price.fit_price_model(listings, forest).save(spark, model)


def export_dashboard_csv(
    spark: SparkSession, finished: str, checks: str, output: str
) -> DataFrame:
    """Overwrite the CSV export of the dashboard listings, log its directory, and return its rows."""
    table = CsvTable(spark, output, schemas.DASHBOARD_LISTING)
    table.replace(read_dashboard_listings(spark, finished, checks))
    log.info("exported the dashboard's listings to %s", *table.live_folders())
    return table.read()
