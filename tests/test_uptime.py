"""Test link status intervals and final states, with and without splitting hot keys into time slices."""

import random
from itertools import groupby

import pytest

from forecourt.operators import skew, uptime
from tests.support import assert_same_rows, make_link_check, make_df


@pytest.fixture(scope="module")
def checks():
    rng = random.Random(7)
    rows = []
    for url, num_checks, minutes, statuses in [
        ("flapping", 900, 120, [200, 404, 500, None]),
        ("steady", 400, 200, [200] * 60 + [404]),
        ("mostly gone", 400, 200, [404] * 60 + [200]),
        ("sparse", 60, 5_000, [200, 404]),
        ("never online", 30, 50, [404]),
        ("once", 1, 1, [200]),
    ]:
        rows += [
            make_link_check(
                url, rng.choice(statuses), seconds=10 * rng.randrange(6 * minutes)
            )
            for _ in range(num_checks)
        ]
    return rows


@pytest.fixture(scope="module")
def spells(checks):
    rows = []
    for url in {row["url"] for row in checks}:
        url_checks = [
            row for row in checks if row["url"] == url and row["status"] in (200, 404)
        ]
        status_by_time = dict(
            sorted((row["checked_at"], row["status"]) for row in url_checks)
        )
        intervals = [
            (status, list(timestamps))
            for status, timestamps in groupby(status_by_time, key=status_by_time.get)
        ]
        rows += [
            {
                "url": url,
                "spell": interval_number,
                "active_links": "Active Link" if status == 200 else "Inactive Link",
                "first_checked": timestamps[0],
                "last_checked": timestamps[-1],
                "ended_at": (
                    intervals[interval_number][1][0]
                    if interval_number < len(intervals)
                    else None
                ),
                "checks": len(timestamps),
            }
            for interval_number, (status, timestamps) in enumerate(intervals, start=1)
        ]
    return rows


SKEW_SCENARIOS = {
    "no ad is hot": {},
    "some are hot": {"MAX_ROWS_PER_KEY": 100, "SLICES": 40},
    "all are hot, in few slices": {"MAX_ROWS_PER_KEY": 0, "SLICES": 5},
    "more slices than checks": {"MAX_ROWS_PER_KEY": 0},
    "too many are hot to list": {
        "MAX_ROWS_PER_KEY": 100,
        "MAX_HOT_KEYS": 1,
        "SLICES": 100,
    },
}


@pytest.fixture(params=SKEW_SCENARIOS, autouse=True)
def limits(request, monkeypatch):
    for name, value in SKEW_SCENARIOS[request.param].items():
        monkeypatch.setattr(skew, name, value)


def test_status_intervals(spark, checks, spells):
    assert_same_rows(
        uptime.build_status_intervals(make_df(spark, "link_checks", checks)), spells
    )


def test_final_states(spark, checks, spells):
    expected = [
        {
            "url": interval["url"],
            "gone": is_inactive,
            "end_at": interval["first_checked" if is_inactive else "last_checked"],
        }
        for interval in spells
        if interval["ended_at"] is None
        for is_inactive in [interval["active_links"] == "Inactive Link"]
    ]
    assert_same_rows(
        uptime.get_final_states(make_df(spark, "link_checks", checks)), expected
    )


def test_status_intervals_deduplicate_identical_checks(spark):
    intervals_df = uptime.build_status_intervals(
        make_df(spark, "link_checks", [make_link_check("probe", 200)] * 500)
    )
    assert intervals_df.select("spell", "checks", "ended_at").collect() == [
        (1, 1, None)
    ]
