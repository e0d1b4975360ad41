"""Command-line interface: ``python -m forecourt JOB --help``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from forecourt.config import Rules
from forecourt.plans import appraise, curate, ingest, loading, refresh, score, upkeep
from forecourt.queries.catalog import get_all_queries
from forecourt.session import build_session
from forecourt.sources.store import Table
from forecourt.streaming import listings, pages, scoring


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query over a data folder and write the result to a new Parquet folder or show its first rows."""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(
            f"no query named {name}; choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def list_folders(spark: SparkSession, table: str) -> None:
    """Print which folders of a table are live, and which are obsolete and may be deleted."""
    stored_table = Table(spark, table, StructType())
    for state, folders in (
        ("live", stored_table.live_folders()),
        ("obsolete", stored_table.obsolete_folders()),
    ):
        for folder in folders:
            print(state, folder)


JOBS: dict[str, Callable] = {
    "refresh": refresh.full_refresh,
    "ingest": ingest.ingest_pages,
    "curate": curate.curate_history,
    "score": score.price_dashboard,
    "load-captures": loading.load_page_captures,
    "load-places": loading.load_city_lookup,
    "queue-missing": loading.queue_missing_pages,
    "extract": ingest.extract_raw_listings,
    "ingest-raw": ingest.ingest_raw_listings,
    "import-prep": upkeep.import_prep_history,
    "import-finished": upkeep.import_finished_history,
    "validate": upkeep.validate_prep_history,
    "compact": upkeep.compact_finished_history,
    "repair-places": upkeep.repair_places,
    "backfill": upkeep.backfill_finished_history,
    "upsert-current": upkeep.upsert_current_listings,
    "merge-versions": upkeep.merge_listing_versions,
    "export-csv": score.export_dashboard_csv,
    "save-model": score.save_price_model,
    "save-appraiser": appraise.save_appraiser,
    "appraise": appraise.appraise_ads,
    "stream-ingest": pages.incremental_ingest,
    "stream-fetch-health": pages.fetch_health,
    "stream-fetch-lag": pages.fetch_lag,
    "stream-first-listings": listings.first_listings,
    "stream-link-status": listings.link_status,
    "stream-price-drops": listings.price_drops,
    "stream-odometer-means": listings.odometer_means,
    "stream-price-scoring": scoring.price_scoring,
    "query": run_query,
    "folders": list_folders,
}

HELP = {
    "pages": "captured pages: the crawler's Parquet files, or the output of load-captures",
    "raw": "raw listings, such as the output of extract",
    "sheet": "CSV file or folder that maps hosts to places",
    "lookup": "table that maps hosts to places, such as the output of load-places",
    "checks": "log of link checks",
    "stop_words": "table of words that the text model ignores",
    "prep": "table of observations",
    "finished": "table of finished listings",
    "prep_history": "existing observations from which a new table is started",
    "finished_history": "existing finished listings from which a new table is started",
    "warehouse": "folder for the prep, finished and dashboard tables",
    "rejects": "table for the rows that are set aside",
    "events": "table in which the links and captures seen so far are kept",
    "metrics": "table to which the model's held-out scores are added",
    "table": "a table that one of the jobs wrote",
    "model": "folder of the saved price model",
    "appraiser": "folder of the saved models and mileage means",
    "output": "where to write the result",
    "runs": "ids of the runs to process (default: all)",
    "label": "name of this refresh; stages already completed under it are skipped",
    "rules": "JSON file that overrides business rules",
    "folder": "folder into which Parquet files arrive",
    "checkpoint": "folder in which this job keeps its progress",
    "name": "name of the query",
    "data_dir": "folder that holds the input tables as NAME.parquet",
}


def _get_job_parameters(func: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(func).parameters.values()
        if parameter.name != "spark"
    ]


def _is_option_group(parameter: inspect.Parameter) -> bool:
    return (
        dataclasses.is_dataclass(parameter.annotation)
        and parameter.annotation is not Rules
    )


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for parameter in _get_job_parameters(func):
        if _is_option_group(parameter):
            _add_options(parser, parameter.annotation)
            continue
        is_list = parameter.name == "runs"
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=(
                int
                if is_list
                else {Rules: Rules.from_json, int: int, float: float}.get(
                    parameter.annotation, str
                )
            ),
            nargs="+" if is_list else None,
            required=parameter.default is parameter.empty,
            default=parameter.default,
            help=HELP.get(parameter.name, "default: %(default)s"),
        )


def _build_job_arguments(func: Callable, args: argparse.Namespace) -> dict[str, object]:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if _is_option_group(parameter):
            return parameter.annotation(
                **_build_job_arguments(parameter.annotation, args)
            )
        return getattr(args, parameter.name)

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_job_parameters(func)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Spark jobs for classified car ads."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    job = JOBS[args.job]
    job(build_session(f"forecourt {args.job}"), **_build_job_arguments(job, args))
