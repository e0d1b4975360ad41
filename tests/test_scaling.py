"""Test query plan scalability: pruning, pre-shuffle reduction, and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    sequence,
    spark_partition_id,
    transform,
    when,
)

from forecourt.operators import skew, terms
from forecourt.operators.ranges import with_running_totals
from forecourt.operators.relational import TooManyRowsError, collect_bounded
from forecourt.queries import ads, crawl, history, market
from forecourt.queries.catalog import get_all_queries
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_raw_ad,
    collect_rows,
    settings,
    write_file,
)

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a few have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 != 1, col("id") % 5_000)
    return spark.range(30_000).select(
        col("id").cast("string").alias("url"), key.alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, lopsided, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 100)
    lookup_df = spark.range(4_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with settings(
        spark, {BROADCAST_THRESHOLD: "-1", "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = skew.lookup_join(lopsided, lookup_df, ["key"], how)
        assert_same_rows(joined_df, lopsided.join(lookup_df, "key", how))
        partition_sizes = Counter(
            joined_df.select(spark_partition_id()).collect()
        ).values()
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 8


def test_salted_join_computes_large_side_once(spark, lopsided, monkeypatch):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 100)
    rows_computed = spark.sparkContext.accumulator(0)
    instrumented_df = lopsided.mapInArrow(
        lambda batches: (rows_computed.add(len(batch)) or batch for batch in batches),
        lopsided.schema,
    )
    with settings(spark, {BROADCAST_THRESHOLD: "-1"}):
        assert (
            len(
                collect_rows(
                    skew.lookup_join(
                        instrumented_df, spark.range(9).toDF("key"), ["key"], "left"
                    )
                )
            )
            == 30_000
        )
    assert rows_computed.value == 30_000


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_tfidf_parallelism_scales_with_term_count(spark, monkeypatch, threshold):
    terms_col = transform(
        sequence(lit(1), lit(10)), lambda x: (col("id") * x % 997).cast("string")
    )
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    documents_df = spark.range(200 * num_tasks).select(
        col("id").cast("string").alias("url"), terms_col.alias("terms")
    )
    vocabulary = terms.fit_vocabulary(documents_df, 200 * num_tasks)
    expected = collect_rows(terms.compute_tfidf_weights(documents_df, vocabulary))
    monkeypatch.setattr(terms, "OCCURRENCES_PER_TASK", 2_000)
    with settings(spark, {BROADCAST_THRESHOLD: threshold}):
        actual = collect_rows(
            terms.compute_tfidf_weights(documents_df, vocabulary).withColumn(
                "task", spark_partition_id()
            )
        )
    assert max(Counter(row.pop("task") for row in actual).values()) < 1.5 * 2_000
    assert_same_rows(actual, expected)


def test_running_totals_accumulate_across_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = with_running_totals(
            spark.range(500).repartition(3), [desc("id")], total="id"
        ).collect()
    assert dict(totals) == {i: sum(range(i, 500)) for i in range(500)}


def test_lookup_join_measures_and_broadcasts_small_aggregate(spark, lopsided):
    summary_df = (
        lopsided.filter("key < 10").groupBy("key").agg(F.min("url").alias("first"))
    )
    with settings(spark, {BROADCAST_THRESHOLD: "20k"}):
        assert not skew.fits_broadcast(summary_df)
        plan = get_physical_plan(skew.lookup_join(lopsided, summary_df, ["key"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_single_file_of_duplicates_is_repartitioned_evenly_across_cores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_BYTES_TO_SPREAD", 0)
    num_cores = spark.sparkContext.defaultParallelism
    duplicates_df = spark.read.parquet(
        write_file(
            tmp_path / "ads.parquet",
            "raw_listings",
            [make_raw_ad("a")] * 100 * num_cores,
        )
    )
    assert (
        list(
            Counter(
                skew.repartition_small_input(duplicates_df)
                .select(spark_partition_id())
                .collect()
            ).values()
        )
        == [100] * num_cores
    )


@pytest.mark.parametrize(
    "name",
    [
        "search_term_yield",
        "prepare_listings",
        "unmatched_hosts",
        "backfill_finished_history",
        "condition_naive_bayes",
        "comparable_listings",
        "same_car_groups",
        "stream_fetch_lag",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, small_dir, monkeypatch, name
):
    query = get_all_queries()[name]
    expected = collect_rows(query(spark, small_dir))
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 1)
    with settings(spark, {BROADCAST_THRESHOLD: "-1"}):
        assert_same_rows(query(spark, small_dir), expected)


@pytest.mark.parametrize("query", [market.same_car_groups, market.market_segments])
def test_iterative_result_survives_executor_loss(spark, small_dir, query):
    result_df = query(spark, small_dir)
    expected = collect_rows(result_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(result_df, expected)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "labels")) == 3
    with pytest.raises(TooManyRowsError, match="at most 3 labels"):
        collect_bounded(spark.range(4), 3, "labels")


@pytest.fixture
def full_plan(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda query: get_physical_plan(query(spark, small_dir))


def test_reports_prune_columns_and_deduplicate_before_shuffle(full_plan):
    plan = full_plan(market.price_by_model_year)
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<run_id:bigint,url:string,price:bigint,year:int>"
    ]
    assert re.search(
        r"Exchange hashpartitioning\(url.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "post_text" not in full_plan(market.market_cube)


def test_other_car_models_are_filtered_out_before_shuffle(full_plan):
    assert (
        "miata"
        in full_plan(ads.prepare_listings).partition(
            "Exchange hashpartitioning(run_id"
        )[2]
    )


def test_filters_are_pushed_down_to_file_scans(full_plan):
    assert (
        full_plan(history.clean_listings).count(
            "GreaterThanOrEqual(year,1990), LessThanOrEqual(year,2021)"
        )
        == 2
    )
    assert "EqualTo(kind,listing)" in full_plan(crawl.selector_health)


def test_python_udfs_run_only_to_parse_each_page_once(full_plan):
    assert full_plan(crawl.selector_health).count("ArrowEvalPython") == 1
    assert full_plan(crawl.search_term_yield).count("ArrowEvalPython") == 2
    assert "Python" not in full_plan(ads.prepare_listings)
