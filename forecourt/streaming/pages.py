"""Streaming jobs for incoming page captures.

These jobs use no watermark: a run's captures can arrive days apart, and late data must not be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from forecourt.config import DEFAULT_RULES, Rules
from forecourt.operators import captures
from forecourt.operators.extraction import extract_listings
from forecourt.operators.places import with_location
from forecourt.operators.preparation import is_usable, parse_ads
from forecourt.operators.relational import filter_by_runs, collect_run_ids
from forecourt.operators.skew import lookup_join
from forecourt.sources import schemas
from forecourt.sources.readers import check_stored_schema, read_table
from forecourt.sources.schemas import (
    BIGINT,
    TIMESTAMP,
    RUN_ID,
    STRING,
    URL,
    columns,
    optional,
    required,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.store import COMMIT_ID, KeyedTable, Table
from forecourt.sources.tables import RUN_PARTITION_COLUMNS, get_streamed_prep_table
from forecourt.streaming.feed import FileStreamSource

HOURLY_HEALTH_SCHEMA = columns(
    required("window_start", TIMESTAMP),
    required("kind", STRING),
    *[
        required(name, BIGINT)
        for name in (
            "requests",
            "ok",
            "not_found",
            "no_answer",
            "other_status",
            "html_bytes",
        )
    ],
)
CRAWL_EVENTS_SCHEMA = columns(
    RUN_ID, URL, optional("found_at", TIMESTAMP), optional("captured_at", TIMESTAMP)
)
FETCH_LAGS_SCHEMA = columns(*CRAWL_EVENTS_SCHEMA, optional("lag_seconds", BIGINT))


def incremental_ingest(
    spark: SparkSession,
    feed: FileStreamSource,
    lookup: str,
    prep: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert incoming listing pages into a prep table keyed by run and URL, and return the table.

    The capture with the lowest ``fetch_id`` is kept, regardless of arrival order. An unusable capture
    is stored as a tombstone so that it still takes precedence over later ones. The table is the only
    state, and micro-batches never read it. Curation can read it, but batch ingestion cannot share it.
    """
    table = get_streamed_prep_table(spark, prep)
    if table.log.exists():
        check_stored_schema(spark, prep, table.log.schema)
    city_lookup_df = read_table(spark, lookup, schemas.CITY_LOOKUP)

    def upsert_batch(pages_df: DataFrame) -> None:
        listings_df = with_location(
            parse_ads(extract_listings(pages_df, rules), rules), city_lookup_df
        )
        table.upsert(listings_df, delete_where=~is_usable(rules))

    feed.drain(feed.read(spark, schemas.FETCHED_PAGES), upsert_batch)
    return table.read().drop("fetch_id")


def fetch_health(spark: SparkSession, feed: FileStreamSource, output: str) -> DataFrame:
    """Upsert hourly request counts, updating past windows when late data arrives, and return the table."""
    table = KeyedTable(spark, output, HOURLY_HEALTH_SCHEMA, ["window_start", "kind"])
    feed.drain(
        captures.hourly_crawl_health(feed.read(spark, schemas.FETCHED_PAGES)),
        table.upsert,
    )
    return table.read()


def fetch_lag(
    spark: SparkSession,
    feed: FileStreamSource,
    events: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the lag between each listing's discovery in search results and its capture, and return the table.

    A late search page can move ``found_at`` earlier, making an earlier capture eligible. All link and
    capture events are therefore retained in the ``events`` table, and each micro-batch recomputes
    the affected listings using only their events.
    """
    events_table = Table(spark, events, CRAWL_EVENTS_SCHEMA, RUN_PARTITION_COLUMNS)
    lag_table = KeyedTable(spark, output, FETCH_LAGS_SCHEMA, ["run_id", "url"])

    def upsert_batch(pages_df: DataFrame) -> None:
        commit_id = events_table.append(captures.build_crawl_events(pages_df, rules))
        events_df = events_table.read_with_commits()
        affected_keys_df = materialize(
            events_df.filter(col(COMMIT_ID) == commit_id)
            .select(lag_table.keys)
            .distinct(),
            "touched",
        )
        run_events_df = filter_by_runs(events_df, collect_run_ids(affected_keys_df))
        event_time = coalesce("captured_at", "found_at")
        affected_events_df = lookup_join(
            run_events_df,
            affected_keys_df,
            lag_table.keys,
            "left_semi",
            event_time,
            run_events_df.groupBy(lag_table.keys).count(),
        )
        lag_table.upsert(captures.fetch_lags(materialize(affected_events_df, "events")))
        if events_table.is_fragmented():
            events_table.replace(events_table.read().distinct())

    feed.drain(feed.read(spark, schemas.FETCHED_PAGES), upsert_batch)
    return lag_table.read()
