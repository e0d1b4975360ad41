"""End-to-end pipeline from captured pages to the scored dashboard."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.config import DEFAULT_RULES, Rules
from forecourt.models.condition import DEFAULT_CLASSIFIER, ClassifierSettings
from forecourt.models.price import DEFAULT_FOREST, ForestSettings
from forecourt.plans.curate import curate_history
from forecourt.plans.ingest import ingest_pages, ingest_raw_listings
from forecourt.plans.score import price_dashboard
from forecourt.plans.upkeep import import_finished_history, import_prep_history
from forecourt.sources import files, schemas
from forecourt.sources.store import Table

log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    pages: str,
    lookup: str,
    checks: str,
    stop_words: str,
    warehouse: str,
    *,
    raw: str | None = None,
    prep_history: str | None = None,
    finished_history: str | None = None,
    runs: Sequence[int] | None = None,
    label: str | None = None,
    rules: Rules = DEFAULT_RULES,
    classifier: ClassifierSettings = DEFAULT_CLASSIFIER,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Run the ingest, curate and score stages, and return the new dashboard.

    The ``warehouse`` directory holds the tables ``prep``, ``finished``, ``dashboard`` and ``metrics``.
    The first two are seeded from ``prep_history`` and ``finished_history``, if provided.
    Listings at ``raw`` are ingested before the pages, and so rank before them within a run.

    Every stage is idempotent, so an interrupted refresh can be resumed by rerunning it.
    If a ``label`` such as the date is given, stages already completed under that label are skipped.
    """
    prep_path, finished_path, dashboard_path = (
        f"{warehouse}/{name}" for name in ("prep", "finished", "dashboard")
    )
    if prep_history:
        import_prep_history(spark, prep_history, prep_path)
    if finished_history:
        import_finished_history(spark, finished_history, finished_path)

    def ingest() -> None:
        if raw:
            ingest_raw_listings(spark, raw, lookup, prep_path, runs, rules)
        ingest_pages(spark, pages, lookup, prep_path, runs, rules)

    def curate() -> None:
        curate_history(spark, prep_path, stop_words, finished_path, rules, classifier)

    def score() -> None:
        price_dashboard(
            spark, finished_path, checks, dashboard_path, f"{warehouse}/metrics", forest
        )

    for stage in (ingest, curate, score):
        marker_path = f"{warehouse}/progress/{label}/{stage.__name__}"
        if label and files.exists(spark, marker_path):
            log.info("skipping %s, which is already done for %s", stage.__name__, label)
            continue
        log.info("starting %s", stage.__name__)
        stage()
        if label:
            files.create_marker(spark, marker_path)
    return Table(spark, dashboard_path, schemas.DASHBOARD).read()
