"""Test data quality reports on small synthetic datasets against hand-computed values."""

import pytest

from forecourt.operators.discovery import find_truncated_searches
from forecourt.operators.links import build_recheck_queue
from forecourt.reports import drift, quality
from tests.support import (
    collect_by_url,
    make_link_check,
    make_df,
    make_listing,
    make_observation,
    make_page,
    make_raw_ad,
    make_search_html,
)


def test_mileage_error_evaluates_mean_imputation(spark):
    rows = [
        make_observation(1, "seen twice", odometer=10_000),
        make_observation(2, "seen twice", odometer=20_000, run_id=2),
        make_observation(3, "unchanged", odometer=60_000),
        make_observation(4, "unchanged", odometer=60_000, run_id=2),
        make_observation(5, "new car", odometer=30_000, condition="New"),
        make_observation(6, "unknown", odometer=0),
    ]
    (actual,) = quality.compute_mileage_estimate_error(
        make_df(spark, "prep_history", rows)
    ).collect()
    # Leaving out each car's own URL gives a mean of 45,000 for the first car and 20,000 for the second.
    assert actual == (
        1999,
        2,
        1,
        30_000,
        pytest.approx(((35_000**2 + 40_000**2) / 2) ** 0.5),
    )


def test_attribute_coverage_counts_marker_collisions(spark):
    blocks = [
        "\ncondition: good\n\nair conditioning: yes\n\nVIN: 1\n",
        "fuel: gas\ncondition: fair\ncondition: new",
    ]
    ads_df = make_df(
        spark, "raw_listings", [make_raw_ad(block, features=block) for block in blocks]
    )
    assert sorted(quality.compute_attribute_coverage(ads_df).collect()) == [
        ("VIN", 1, 0, 0, 0, 1),
        ("air conditioning", 1, 0, 1, 0, 0),
        ("condition", 3, 1, 1, 1, 0),
        ("fuel", 1, 0, 0, 1, 0),
    ]


def test_hardtop_evidence(spark):
    prices = {
        "perfect paint": 2_000,
        "perfect RF": 8_000,
        "hard top!": 6_000,
        "soft top": 3_000,
    }
    listings_df = make_df(
        spark,
        "finished_history",
        [make_listing(text, post_text=text, price=prices[text]) for text in prices],
    )
    assert sorted(quality.summarize_hardtop_evidence(listings_df).collect()) == [
        ("NB", "No", "none", 1, 3_000),
        ("NB", "Yes", "inside_word", 1, 2_000),
        ("NB", "Yes", "whole_word", 2, 7_000),
    ]


def test_recheck_queue(spark):
    checks = [
        make_link_check("fresh", 200, days=10),
        make_link_check("a week", 200, days=3),
        make_link_check("old", 200, days=3, seconds=-1),
    ]
    checks += [
        make_link_check("gone", 404),
        make_link_check("blocked", 200),
        make_link_check("blocked", 429, days=9),
    ]
    listings_df = make_df(
        spark,
        "finished_history",
        [make_listing(row["url"]) for row in checks] + [make_listing("new")],
    )
    queue_df = build_recheck_queue(listings_df, make_df(spark, "link_checks", checks))
    assert collect_by_url(queue_df, "reason") == {
        "old": "stale",
        "blocked": "unclear",
        "new": "never_checked",
    }


def test_truncated_searches(spark):
    base_url = "https://north.example.org/search/"
    links = '<a href="?s=2"> <b>NEXT</b> </a><a href="../search/a?s=2">next</a><a href="?s=9">next page</a>'
    links += '<a>next</a><a href="">next</a><a href="http://[broken">next</a>'
    captures = [
        make_page(1, "search", base_url + "a", make_search_html("x", "y", "y") + links),
        make_page(
            2, "search", base_url + "a", make_search_html("z") + links, status=503
        ),
        make_page(3, "search", base_url + "a?s=2", ""),
        make_page(4, "search", base_url + "a?s=2", "in another run", run_id=2),
        make_page(
            5, "search", base_url + "b", '<a href="c">next</a><a href="d">next</a>'
        ),
        make_page(6, "search", base_url + "c", "captured"),
    ]
    assert sorted(
        find_truncated_searches(make_df(spark, "fetched_pages", captures)).collect()
    ) == [
        (1, base_url + "a", base_url + "a?s=2", 2, 3, 2, 1),
        (1, base_url + "b", base_url + "d", 1, 0, 0, 0),
    ]


def test_feature_drift(spark):
    baseline = [
        make_listing(str(price), price=price) for price in (2_000, 4_000, 6_000, 10_000)
    ]
    current = [
        make_listing("a", price=5_000, state="Southland", odometer=None),
        make_listing("b", price=11_000, odometer=None),
    ]
    rows = drift.compute_feature_drift(
        *(
            make_df(spark, "finished_history", dataset)
            for dataset in (baseline, current)
        )
    ).collect()
    metrics = {row.feature: row[1:] for row in rows}
    assert metrics["price"] == metrics["state"] == (4, 2, 0.5, 1)
    assert (metrics["year"], metrics["odometer"]) == ((4, 2, 0, 0), (4, 0, None, None))
