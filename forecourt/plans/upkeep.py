"""Maintenance jobs that import, validate and compact the history tables, and update derived tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.config import DEFAULT_RULES, Rules
from forecourt.operators import cleaning, history, places
from forecourt.operators.relational import filter_by_runs
from forecourt.sources import schemas
from forecourt.sources.readers import read_table
from forecourt.sources.schemas import (
    BIGINT,
    INT,
    RUN_ID,
    RUN_IDS,
    STRING,
    URL,
    columns,
    optional,
    required,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.store import KeyedTable, Table
from forecourt.sources.tables import (
    RUN_PARTITION_COLUMNS,
    get_finished_table,
    get_prep_table,
    read_prep,
)

VALIDATED_SCHEMA = columns(
    *schemas.PREP_HISTORY, optional("dollars", BIGINT), required("verdict", STRING)
)
COMPACTED_SCHEMA = columns(
    *schemas.FINISHED_HISTORY,
    required("stored_rows", BIGINT),
    required("versions", BIGINT),
)
BACKFILLED_SCHEMA = columns(
    URL,
    RUN_ID,
    required("price", BIGINT),
    required("year", INT),
    required("odometer_imputation", STRING),
    optional("odometer", BIGINT),
)
CURRENT_ADS_SCHEMA = columns(
    URL,
    *[optional(name, STRING) for name in history.CURRENT_COLUMNS],
    required("first_run_id", BIGINT),
    required("last_run_id", BIGINT),
    required("runs_seen", BIGINT),
    RUN_IDS,
)
VERSIONS_SCHEMA = columns(
    URL,
    required("version", INT),
    required("from_run_id", BIGINT),
    optional("to_run_id", BIGINT),
    *[schemas.OBSERVATION[name] for name in history.VERSIONED_COLUMNS],
    required("observations", BIGINT),
    RUN_IDS,
)


def import_prep_history(spark: SparkSession, prep_history: str, prep: str) -> None:
    """Seed the prep table from existing observations, unless the table already exists."""
    _seed_table_if_missing(prep_history, get_prep_table(spark, prep))


def import_finished_history(
    spark: SparkSession, finished_history: str, finished: str
) -> None:
    """Seed the finished table from existing listings, unless the table already exists."""
    _seed_table_if_missing(finished_history, get_finished_table(spark, finished))


def _seed_table_if_missing(source_path: str, table: Table) -> None:
    if not table.exists():
        table.append(read_table(table.spark, source_path, table.schema))


def validate_prep_history(
    spark: SparkSession, prep: str, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write all observations unchanged, partitioned by validation ``verdict``, and return them.

    The ``verdict=valid`` partition holds the usable rows; the other partitions hold quarantined rows.
    """
    table = Table(spark, output, VALIDATED_SCHEMA, ["verdict"])
    table.replace(cleaning.with_verdict(read_prep(spark, prep), rules))
    return table.read()


def compact_finished_history(spark: SparkSession, finished: str) -> DataFrame:
    """Deduplicate the finished table by url in place, and return it with the original row and version counts."""
    table = Table(spark, finished, COMPACTED_SCHEMA, RUN_PARTITION_COLUMNS)
    table.replace(
        history.compact_listings(read_table(spark, finished, schemas.FINISHED_HISTORY))
    )
    return table.read()


def repair_places(spark: SparkSession, finished: str, lookup: str) -> DataFrame:
    """Fill missing locations in the finished table from the city lookup, and return the table.

    Listings whose host was unknown at write time can then appear on the dashboard. No rows are dropped.
    """
    table = get_finished_table(spark, finished)
    city_lookup = read_table(spark, lookup, schemas.CITY_LOOKUP)
    table.replace(
        places.fill_missing_locations(
            read_table(spark, finished, schemas.FINISHED_HISTORY), city_lookup
        )
    )
    return table.read()


def backfill_finished_history(
    spark: SparkSession, prep: str, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backfill listings as if curation had followed every run, storing each url under the run that inserts it.

    Returns the stored rows with each url's ``current_odometer``, to show how estimates drifted.
    """
    replayed = materialize(
        cleaning.replay_curation(read_prep(spark, prep), rules), "replayed"
    )
    table = Table(spark, output, BACKFILLED_SCHEMA, RUN_PARTITION_COLUMNS)
    table.insert_missing(replayed, ["url"])
    return table.read().join(replayed.select("url", "current_odometer"), "url", "left")


def upsert_current_listings(
    spark: SparkSession, raw: str, output: str, runs: Sequence[int] | None = None
) -> DataFrame:
    """Upsert each ad's latest values and return the table. Runs can be applied in any order."""
    table = KeyedTable(spark, output, CURRENT_ADS_SCHEMA, ["url"])
    table.upsert(
        history.upsert_current_ads(
            table.read(),
            filter_by_runs(read_table(spark, raw, schemas.RAW_LISTINGS), runs),
        )
    )
    return table.read().drop(RUN_IDS.name)


def merge_listing_versions(
    spark: SparkSession, prep: str, output: str, runs: Sequence[int] | None = None
) -> DataFrame:
    """Merge runs, in any order, into the ad version history table (SCD Type 2), and return the table."""
    table = KeyedTable(spark, output, VERSIONS_SCHEMA, ["url", "version"])
    table.upsert(
        history.merge_versions(
            table.read(), filter_by_runs(read_prep(spark, prep), runs)
        )
    )
    return table.read().drop(RUN_IDS.name)
