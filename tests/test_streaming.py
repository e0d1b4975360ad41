"""Test streaming jobs with restarts, replayed batches and out-of-order data."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from forecourt.operators import captures
from forecourt.plans.upkeep import import_prep_history
from forecourt.queries import streams
from forecourt.queries.inputs import load_table, get_table_path
from forecourt.sources import files, schemas
from forecourt.sources.tables import read_prep
from forecourt.streaming import listings, pages, scoring
from forecourt.streaming.feed import (
    FileStreamSource,
    create_backfill_source,
    create_replay_source,
)
from tests.support import (
    ad_url,
    assert_same_rows,
    make_timestamp,
    collect_by_url,
    make_listing,
    make_listing_html,
    make_page,
    make_raw_ad,
    read_rows,
    run_sql,
    make_search_html,
    write_file,
)


@pytest.fixture
def feed(tmp_path):
    return FileStreamSource(
        str(tmp_path / "arrivals"), str(tmp_path / "progress"), files_per_batch=1
    )


@pytest.fixture
def deliver(feed):
    file_ids = count()
    return lambda table, rows: write_file(
        Path(feed.folder) / f"{next(file_ids)}.parquet", table, rows
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (listings.first_listings, "prep_history", streams.STREAM_FIRST_LISTINGS_SQL),
        (listings.odometer_means, "prep_history", streams.STREAM_ODOMETER_MEANS_SQL),
        (listings.link_status, "link_checks", streams.STREAM_LINK_STATUS_SQL),
        (listings.price_drops, "raw_listings", streams.STREAM_PRICE_DROPS_SQL),
        (pages.fetch_health, "fetched_pages", streams.STREAM_FETCH_HEALTH_SQL),
    ],
    ids=[
        "first listings",
        "odometer means",
        "link status",
        "price drops",
        "fetch health",
    ],
)
def test_batch_replay_after_restart_is_idempotent(
    spark, data_dir, feed, deliver, output, monkeypatch, job, table, sql
):
    rows = read_rows(data_dir, table)
    deliver(table, rows[1::2])
    job(spark, feed, output)

    create_marker = files.create_marker

    def commit_and_crash(session, path):
        create_marker(session, path)
        raise InterruptedError(
            "stopped between storing a batch and recording the progress"
        )

    deliver(table, rows[::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_marker", commit_and_crash)
        job(spark, feed, output)
    assert_same_rows(job(spark, feed, output), run_sql(sql, data_dir))


def test_ingest_uses_lowest_fetch_id_even_if_late_or_unparseable(
    spark, feed, deliver, output, tmp_path
):
    lookup_path = write_file(tmp_path / "places.parquet", "city_lookup", [])

    def run_batch(*fetches):
        deliver(
            "fetched_pages",
            [
                make_page(fetch_id, "listing", url, html)
                for fetch_id, url, html in fetches
            ],
        )
        return collect_by_url(
            pages.incremental_ingest(spark, feed, lookup_path, output), "price"
        )

    high_price_html = make_listing_html(price="$9,000")
    low_price_html = make_listing_html(price="$2,000")
    assert run_batch(
        (10, "a", high_price_html), (11, "b", high_price_html), (12, "c", "blocked")
    ) == {"a": "$9,000", "b": "$9,000"}
    assert run_batch(
        (1, "a", None),
        (2, "a", low_price_html),
        (3, "b", "blocked"),
        (20, "c", high_price_html),
    ) == {"a": "$2,000"}
    assert collect_by_url(read_prep(spark, output), "price") == {"a": "$2,000"}


def test_incremental_ingest_rejects_batch_ingested_table(
    spark, small_dir, feed, output
):
    import_prep_history(spark, get_table_path(small_dir, "prep_history"), output)
    with pytest.raises(schemas.SchemaError, match="fetch_id"):
        pages.incremental_ingest(
            spark, feed, get_table_path(small_dir, "city_lookup"), output
        )


def test_late_search_page_changes_capture_used_for_fetch_lag(
    spark, feed, deliver, output, tmp_path
):
    url = ad_url(1)

    def run_batch(*rows):
        deliver("fetched_pages", rows)
        return collect_by_url(
            pages.fetch_lag(spark, feed, str(tmp_path / "events"), output),
            "lag_seconds",
        )

    def make_search_page(**offset):
        return make_page(
            0,
            "search",
            "anywhere",
            make_search_html(url),
            fetched_at=make_timestamp(**offset),
            status=503,
        )

    assert (
        run_batch(
            *[
                make_page(
                    hour, "listing", url, "", fetched_at=make_timestamp(hours=hour)
                )
                for hour in (7, 10)
            ]
        )
        == {}
    )
    assert run_batch(make_search_page(hours=8)) == {url: 7_200}
    assert run_batch(make_search_page(hours=7, seconds=-1.5)) == {url: 1}
    assert run_batch(make_search_page(hours=0)) == {url: None}


def test_fetch_lag_aggregates_only_urls_in_current_batch(
    spark, feed, deliver, output, tmp_path, monkeypatch
):
    original_fetch_lags = captures.fetch_lags
    event_counts = []
    monkeypatch.setattr(
        captures,
        "fetch_lags",
        lambda events: event_counts.append(events.count())
        or original_fetch_lags(events),
    )
    for url in map(ad_url, range(10)):
        deliver(
            "fetched_pages",
            [
                make_page(1, "search", "anywhere", make_search_html(url)),
                make_page(2, "listing", url, ""),
            ],
        )
    assert pages.fetch_lag(spark, feed, str(tmp_path / "events"), output).count() == 10
    assert event_counts == [2] * 10


def test_backfill_streams_multi_file_directory_in_place(spark, feed, deliver, output):
    for run_id in range(6):
        deliver("raw_listings", [make_raw_ad("a", run_id=run_id)])
    assert create_backfill_source(
        spark, feed.folder, schemas.RAW_LISTINGS, output
    ) == FileStreamSource(feed.folder, f"{output}/progress", 2)
    assert not Path(output).exists()


def test_price_drops_adds_and_removes_listing_as_prices_change(
    spark, feed, deliver, output
):
    def run_batch(*observations):
        deliver(
            "raw_listings",
            [
                make_raw_ad("a", run_id=run_id, price=price)
                for run_id, price in observations
            ],
        )
        return collect_by_url(
            listings.price_drops(spark, feed, output), "first_price", "last_price"
        )

    assert run_batch((2, "$10,000"), (3, "$9,000"), (9, "$1")) == {"a": (10_000, 9_000)}
    assert run_batch((4, "$9,001")) == {}
    assert run_batch((1, "$20,000")) == {"a": (20_000, 9_001)}


def test_chunked_feature_sort_preserves_all_rows(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BATCHES_PER_SORT", 2)
    batch_size = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    categorical_exprs = [
        f"if(id % 3 = 0, null, 'x') AS {name}"
        for name in ("condition", "hardtop_desc", "title_status")
    ]
    features_df = spark.range(2 * batch_size + 7, numPartitions=1).selectExpr(
        "id", "-id AS year", "0 AS odometer", *categorical_exprs
    )
    sorted_rows = scoring.sort_by_features(features_df).collect()
    input_rows = features_df.collect()
    assert sorted_rows == [*reversed(input_rows[:-7]), *reversed(input_rows[-7:])]


def test_replay_delivers_every_row_once_across_batches(spark, data_dir, tmp_path):
    checks_df = load_table(spark, data_dir, "link_checks")
    source = create_replay_source(checks_df, str(tmp_path))
    batch_sizes = []
    source.drain(
        source.read(spark, schemas.LINK_CHECKS),
        lambda batch: batch_sizes.append(batch.count()),
    )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == checks_df.count()
