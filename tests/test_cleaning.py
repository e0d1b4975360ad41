"""Tests for cross-row cleaning rules: mean imputation by year, deduplication and dashboard filtering."""

from forecourt.operators import cleaning, links
from tests.support import (
    collect_by_url,
    make_link_check,
    make_df,
    make_listing,
    make_observation,
    read_rows,
)


def clean_and_collect(spark, rows, *columns):
    return collect_by_url(
        cleaning.clean_listings(make_df(spark, "prep_history", rows)), *columns
    )


def test_imputes_missing_mileage_with_truncated_year_mean(spark):
    mileage_by_year = {
        1995: [100_000, 100_003, 0],
        1996: [-1, -2, 0],
        1997: [0],
        1998: [2**63 - 1, 2**63 - 2, 0],
    }
    cars = [
        (year, odometer)
        for year, readings in mileage_by_year.items()
        for odometer in readings
    ]
    rows = [
        make_observation(n, f"{year}/{odometer}", year=year, odometer=odometer)
        for n, (year, odometer) in enumerate(cars)
    ]
    actual = clean_and_collect(spark, rows, "odometer", "odometer_imputation")
    assert [actual[f"{year}/0"][0] for year in mileage_by_year] == [
        100_001,
        -1,
        None,
        2**63 - 2,
    ]
    assert {
        url for url, (_, flag) in actual.items() if flag == "Estimated Mileage"
    } == {f"{year}/0" for year in mileage_by_year}


def test_mileage_mean_includes_dropped_rows_but_excludes_duplicates_and_implausible_rows(
    spark,
):
    rows = [
        make_observation(1, "new", condition="New", odometer=10_000),
        make_observation(2, "undated", post_time=None, odometer=20_000),
        make_observation(3, "repeated", odometer=60_000, state=None),
        make_observation(4, "repeated", odometer=60_000, state=None, run_id=2),
        make_observation(5, "joke", price="$1", odometer=900_000),
        make_observation(6, "unknown", odometer=0),
    ]
    assert clean_and_collect(spark, rows, "odometer") == {
        "repeated": 60_000,
        "unknown": 30_000,
    }


def test_deduplication_keeps_first_valid_observation(spark):
    rows = [
        make_observation(9, "late row", run_id=1, price="$6,500"),
        make_observation(1, "late row", run_id=2, price="$6,000"),
        make_observation(3, "same run", price="$3,000"),
        make_observation(2, "same run", price="$2,000"),
        make_observation(4, "corrected", run_id=1, price="$1,000"),
        make_observation(5, "corrected", run_id=2, price="$1,001"),
        make_observation(6, "too dear", price="$100,000"),
    ]
    assert clean_and_collect(spark, rows, "price") == {
        "late row": 6_500,
        "same run": 2_000,
        "corrected": 1_001,
    }


def test_keeps_null_condition_and_drops_new_cars(spark):
    rows = [
        make_observation(n, str(condition), condition=condition)
        for n, condition in enumerate(["New", None, "Salvage"])
    ]
    expected = {"None": (None, "Estimated"), "Salvage": ("Fair", "Actual")}
    assert (
        clean_and_collect(spark, rows, "condition", "condition_estimated") == expected
    )


def test_replay_matches_cleaning_after_each_run(spark, small_dir):
    rows = read_rows(small_dir, "prep_history")
    expected = {}
    for run_id in sorted({row["run_id"] for row in rows}):
        expected = (
            clean_and_collect(
                spark,
                [row for row in rows if row["run_id"] <= run_id],
                "run_id",
                "odometer",
            )
            | expected
        )
    assert (
        collect_by_url(
            cleaning.replay_curation(make_df(spark, "prep_history", rows)),
            "run_id",
            "odometer",
        )
        == expected
    )


def test_dashboard_requires_complete_listing_and_conclusive_latest_link_check(spark):
    checks_by_url = {
        "online": [(0, 404), (1, 200), (1, None)],
        "gone": [(1, 200), (1, 404)],
        "blocked": [(0, 200), (1, 403)],
        "silent": [(0, 200), (1, None)],
        "unchecked": [],
        "placeless": [(0, 200)],
    }
    listings = [make_listing(url, run_id=2) for url in checks_by_url] + [
        make_listing("placeless", state=None, location=None)
    ]
    link_checks = [
        make_link_check(url, status, microseconds=offset)
        for url, checks in checks_by_url.items()
        for offset, status in checks
    ]
    input_dfs = make_df(spark, "finished_history", listings), make_df(
        spark, "link_checks", link_checks
    )
    labels = collect_by_url(links.get_dashboard_listings(*input_dfs), "active_links")
    assert labels == {"online": "Active Link", "gone": "Inactive Link"}
    assert collect_by_url(links.find_incomplete_listings(*input_dfs), "missing") == {
        "blocked": "active_links",
        "silent": "active_links",
        "unchecked": "active_links",
        "placeless": "location,state",
    }
