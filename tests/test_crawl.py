"""Tests for queries over captured pages, checked against the reference HTML parser."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from forecourt.queries import crawl, streams
from forecourt.queries.ads import PREPARE_LISTINGS_SQL
from forecourt.sources.schemas import PAGE_FIELDS
from tests import plain_html
from tests.support import assert_same_rows, read_rows, run_sql


@pytest.fixture(scope="module")
def pages(odd_dir):
    return read_rows(odd_dir, "fetched_pages")


@pytest.fixture(scope="module")
def listing_captures(pages):
    captures = defaultdict(list)
    for row in pages:
        if row["kind"] == "listing":
            captures[row["run_id"], row["url"]].append(row)
    return captures


def test_page_links(spark, odd_dir, pages):
    expected = [
        {"fetch_id": row["fetch_id"], "position": position, "href": href}
        for row in pages
        for position, href in enumerate(plain_html.extract_anchor_hrefs(row["html"]))
    ]
    assert_same_rows(crawl.page_links(spark, odd_dir), expected)


def test_search_frontier(spark, odd_dir, pages):
    captured_searches = [
        row for row in pages if row["kind"] == "search" and row["html"] is not None
    ]
    capture_counts = Counter((row["run_id"], row["url"]) for row in captured_searches)
    expected = [
        {
            "run_id": run_id,
            "site": site,
            "term": term,
            "search_url": url,
            "captures": capture_counts[run_id, url],
        }
        for (run_id, url), (site, term) in plain_html.get_planned_searches(
            pages
        ).items()
    ]
    assert_same_rows(crawl.search_frontier(spark, odd_dir), expected)


def test_discover_listings(spark, odd_dir, pages):
    expected = [
        {"run_id": run_id, "url": url}
        for run_id, url in plain_html.get_discovered_urls(pages)
    ]
    assert_same_rows(crawl.discover_listings(spark, odd_dir), expected)


def test_search_term_yield(spark, odd_dir, pages):
    results = plain_html.get_planned_results(pages)
    expected = []
    for run_id in {run for run, _, _ in results}:
        for term in plain_html.TERMS:
            term_urls = [
                url
                for run, result_term, url in results
                if run == run_id and result_term == term
            ]
            other_term_urls = {
                url
                for run, result_term, url in results
                if run == run_id and result_term != term
            }
            counts = {
                "links": len(term_urls),
                "urls": len(set(term_urls)),
                "exclusive_urls": len(set(term_urls) - other_term_urls),
            }
            expected.append({"run_id": run_id, "term": term} | counts)
    assert_same_rows(crawl.search_term_yield(spark, odd_dir), expected)


def test_missing_pages(spark, odd_dir, pages, listing_captures):
    expected = []
    for run_id, url in plain_html.get_discovered_urls(pages):
        attempts = sorted(
            listing_captures[run_id, url],
            key=lambda row: (row["fetched_at"], row["fetch_id"]),
        )
        if not any(row["status"] == 200 and row["html"] for row in attempts):
            last_status = attempts[-1]["status"] if attempts else None
            expected.append(
                {
                    "run_id": run_id,
                    "url": url,
                    "attempts": len(attempts),
                    "last_status": last_status,
                }
            )
    assert_same_rows(crawl.missing_pages(spark, odd_dir), expected)


def test_extract_listings(spark, odd_dir, pages):
    assert_same_rows(
        crawl.extract_listings(spark, odd_dir), plain_html.raw_listings(pages)
    )


def test_selector_health(spark, odd_dir, pages):
    null_count_exprs = ", ".join(
        f"count(*) FILTER ({name} IS NULL) AS no_{name}" for name in PAGE_FIELDS.names
    )
    sql = f"""
        SELECT run_id, string_split(url, '/')[3] AS host, count(*) AS pages, {null_count_exprs},
               count(*) FILTER (coalesce({", ".join(PAGE_FIELDS.names)}) IS NULL) AS blank
        FROM raw_listings GROUP BY ALL
    """
    expected = run_sql(sql, odd_dir, raw_listings=plain_html.raw_listings(pages))
    assert_same_rows(crawl.selector_health(spark, odd_dir), expected)


def test_ingest_pages_keeps_only_discovered_ads(spark, odd_dir, pages):
    expected = run_sql(
        PREPARE_LISTINGS_SQL,
        odd_dir,
        raw_listings=plain_html.extract_discovered_raw_listings(pages),
    )
    assert_same_rows(crawl.ingest_pages(spark, odd_dir), expected)


def test_incremental_ingest_keeps_every_captured_ad(spark, odd_dir, pages):
    expected = run_sql(
        PREPARE_LISTINGS_SQL, odd_dir, raw_listings=plain_html.raw_listings(pages)
    )
    assert_same_rows(streams.incremental_ingest(spark, odd_dir), expected)


def test_stream_fetch_lag(spark, odd_dir, pages, listing_captures):
    discovery_times = {}
    for row in sorted(pages, key=lambda row: row["fetched_at"]):
        for url in (
            plain_html.extract_result_hrefs(row["html"])
            if row["kind"] == "search"
            else []
        ):
            discovery_times.setdefault((row["run_id"], url), row["fetched_at"])
    expected = []
    for (run_id, url), found_at in discovery_times.items():
        capture_times = [
            row["fetched_at"]
            for row in listing_captures[run_id, url]
            if row["status"] == 200
        ]
        captured_at = min(
            (
                time
                for time in capture_times
                if found_at <= time <= found_at + timedelta(hours=6)
            ),
            default=None,
        )
        lag = captured_at and (captured_at - found_at) // timedelta(seconds=1)
        expected.append(
            {
                "run_id": run_id,
                "url": url,
                "found_at": found_at,
                "captured_at": captured_at,
                "lag_seconds": lag,
            }
        )
    assert_same_rows(streams.stream_fetch_lag(spark, odd_dir), expected)
