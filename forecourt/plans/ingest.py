"""Ingest captured pages into the observation history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from forecourt.config import DEFAULT_RULES, Rules
from forecourt.functions.fields import fingerprint
from forecourt.operators import extraction
from forecourt.operators.preparation import prepare_listings, get_usable_ads
from forecourt.operators.relational import filter_by_runs, collect_run_ids
from forecourt.sources import schemas
from forecourt.sources.readers import check_stored_schema, read_table
from forecourt.sources.store import Table
from forecourt.sources.tables import RUN_PARTITION_COLUMNS, get_prep_table, read_pages


def ingest_pages(
    spark: SparkSession,
    pages: str,
    lookup: str,
    prep: str,
    runs: Sequence[int] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Discover, extract and prepare listings for ``runs`` (default: all), and append them to the prep table.

    Returns the full table. Runs can be ingested together or individually, and re-ingesting is idempotent.
    """
    captures = filter_by_runs(read_pages(spark, pages), runs)
    city_lookup = read_table(spark, lookup, schemas.CITY_LOOKUP)
    prepared = prepare_listings(
        extraction.extract_discovered_listings(captures, rules), city_lookup, rules
    )
    return append_observations(get_prep_table(spark, prep), prepared, captures)


def ingest_raw_listings(
    spark: SparkSession,
    raw: str,
    lookup: str,
    prep: str,
    runs: Sequence[int] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Prepare listings that are already extracted, append them to the prep table, and return it."""
    ads = filter_by_runs(read_table(spark, raw, schemas.RAW_LISTINGS), runs)
    city_lookup = read_table(spark, lookup, schemas.CITY_LOOKUP)
    return append_observations(
        get_prep_table(spark, prep),
        prepare_listings(get_usable_ads(ads, rules), city_lookup, rules),
        ads,
    )


def extract_raw_listings(
    spark: SparkSession,
    pages: str,
    output: str,
    runs: Sequence[int] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the raw text of every captured ad, once per run, and return the full table."""
    table = Table(spark, output, schemas.RAW_LISTINGS, RUN_PARTITION_COLUMNS)
    extracted = extraction.extract_listings(
        filter_by_runs(read_pages(spark, pages), runs), rules
    )
    table.insert_missing(extracted, ["run_id", "url"], runs)
    return table.read()


def append_observations(
    table: Table, prepared: DataFrame, source: DataFrame
) -> DataFrame:
    """Append the ``prepared`` rows not already stored for their run, and return the full table.

    Existing rows are preserved, even in runs that receive new rows. Deduplication reads only the
    stored runs that appear in ``source``, the input from which ``prepared`` was derived.
    """
    schemas.check_schema(prepared.schema, schemas.PREPARED, f"rows for {table.path}")
    if table.exists():
        check_stored_schema(table.spark, table.path, table.schema)
        digest = fingerprint(*schemas.PREPARED.names).alias("digest")
        existing_digests = (
            filter_by_runs(table.read(), collect_run_ids(source))
            .select(digest)
            .distinct()
        )
        prepared = prepared.select("*", digest).join(
            existing_digests, "digest", "left_anti"
        )
    table.append(prepared.withColumn("row_id", monotonically_increasing_id()))
    return table.read().drop("row_id")
