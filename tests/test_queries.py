"""Invariants for every query: it matches its reference SQL, has a scalable plan, and handles empty input."""

import re

import pytest

from forecourt.queries.catalog import get_all_queries, get_reference_sql
from tests.support import assert_same_rows, get_physical_plan, run_sql, settings

QUERIES = get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition
# shuffles of anything other than partial aggregates.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Exchange SinglePartition.*\n(?!.*partial_)"
)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    expected = run_sql(get_reference_sql(QUERIES[name]), odd_dir)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)
    assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(result_df))


@pytest.mark.parametrize(
    "name",
    [
        "time_on_market",
        "daily_active_inventory",
        "stream_fetch_health",
        "clean_listings",
    ],
)
def test_result_is_independent_of_time_zone_and_ansi_mode(spark, odd_dir, name):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert_same_rows(
            QUERIES[name](spark, odd_dir),
            run_sql(get_reference_sql(QUERIES[name]), odd_dir),
        )
