"""Test model fits and sketches against exact in-memory computations."""

from collections import Counter, defaultdict
from fractions import Fraction
from statistics import fmean, mean, pvariance

import numpy as np
import pytest
from pyspark.sql.functions import array, col, concat, format_string, lit, pmod, xxhash64

from forecourt.models import price_index
from forecourt.models.depreciation import fit_depreciation
from forecourt.models.price_index import compute_regional_price_index
from forecourt.models.segments import assign_market_segments
from forecourt.models.trimming import trimmed_mean_mileage_by_year
from forecourt.queries import links, market, texts
from forecourt.queries.inputs import LISTINGS_SQL
from forecourt.reports import sketches
from forecourt.reports.market import compute_price_correlations
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    collect_by_url,
    make_df,
    make_listing,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def listings(odd_dir):
    return run_sql(LISTINGS_SQL, odd_dir)


def reference_ridge_index(listings: list[dict]) -> list[dict]:
    factors = ("location", "year", "condition", "title_status")
    valid_rows = [
        row
        for row in listings
        if row["price"] > 0 and all(row[factor] is not None for factor in factors)
    ]
    levels = sorted(
        {(factor, str(row[factor])) for row in valid_rows for factor in factors}
    )
    design = np.array(
        [[str(row[factor]) == level for factor, level in levels] for row in valid_rows],
        dtype=float,
    )
    log_prices = np.log([row["price"] for row in valid_rows])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)),
        design.T @ (log_prices - log_prices.mean()),
    )
    return [
        {
            "factor": factor,
            "level": level,
            "listings": int(count),
            "price_index": float(np.exp(effect)),
        }
        for (factor, level), count, effect in zip(
            levels, design.sum(axis=0), effects, strict=True
        )
    ]


def test_regional_price_index(spark, odd_dir, listings):
    assert_same_rows(
        market.regional_price_index(spark, odd_dir), reference_ridge_index(listings)
    )


def test_regional_price_index_with_constant_factors(spark):
    rows = [
        make_listing(str(n), price=2_000 * (n + 1), location="a=b" if n else "")
        for n in range(4)
    ]
    assert_same_rows(
        compute_regional_price_index(make_df(spark, "finished_history", rows)),
        reference_ridge_index(rows),
    )


def test_regional_price_index_above_dense_level_limit(spark, monkeypatch):
    monkeypatch.setattr(price_index, "DENSE_LEVELS", 4)
    rows = [
        make_listing(
            str(n), price=2_000 + 97 * n, location=f"town {n % 3}", year=1990 + n % 2
        )
        for n in range(40)
    ]
    # The condition and title status values are deliberately malformed.
    rows += [
        make_listing(f"odd {n}", price=900 * (n + 2), condition=f"Goodair {n}")
        for n in range(8)
    ]
    rows.append(make_listing("both", condition="Fairair", title_status="Cleansub"))
    assert_same_rows(
        compute_regional_price_index(make_df(spark, "finished_history", rows)),
        reference_ridge_index(rows),
    )


def reference_trimmed_mileage(listings: list[dict]) -> list[dict]:
    miles_by_year = defaultdict(list)
    for row in listings:
        if (
            row["odometer_imputation"] == "Actual Mileage"
            and (row["odometer"] or 0) > 0
        ):
            miles_by_year[row["year"]].append(Fraction(row["odometer"]))
    results = []
    for year, miles in miles_by_year.items():
        retained, rounds = miles, 0
        while True:
            mean_miles, max_squared_deviation = mean(retained), 9 * pvariance(retained)
            inliers = [
                value
                for value in retained
                if (value - mean_miles) ** 2 <= max_squared_deviation
            ]
            if inliers == retained:
                break
            retained, rounds = inliers, rounds + 1
        raw_stats = {"year": year, "listings": len(miles), "raw_mean": fmean(miles)}
        results.append(
            raw_stats
            | {"kept": len(retained), "trimmed_mean": fmean(retained), "rounds": rounds}
        )
    return results


def test_trimmed_mean_mileage_by_year(spark, odd_dir, listings):
    assert_same_rows(
        market.trimmed_year_mileage(spark, odd_dir), reference_trimmed_mileage(listings)
    )


def test_trimming_is_exact_at_threshold_and_iterates_to_convergence(spark):
    miles_by_year = {
        1990: [70_001] * 9 + [123_457],
        1991: [70_001] * 10 + [123_457],
        1992: [*range(100, 130), *[100**power for power in range(2, 10)], 2**63 - 1],
        1993: [5],
    }
    rows = [
        make_listing(f"{year}/{n}", year=year, odometer=miles)
        for year in miles_by_year
        for n, miles in enumerate(miles_by_year[year])
    ]
    expected = reference_trimmed_mileage(rows)
    assert [row["rounds"] for row in expected] == [0, 1, 9, 0]
    assert_same_rows(
        trimmed_mean_mileage_by_year(make_df(spark, "finished_history", rows)), expected
    )


def test_depreciation_recovers_coefficients_and_returns_nulls_when_rank_deficient(
    spark,
):
    points = {
        "plane": [(2000, 0), (2001, 10_000), (2005, 7_000), (1995, 90_000)],
        "line": [(2000, 10_001), (2001, 20_008), (2003, 40_022)],
        "one year": [(2000, 1_000), (2000, 2_000), (2000, 7_000)],
        "one car": [(2000, 1_000)],
    }
    rows = [
        make_listing(f"{name}/{miles}", generation=name, year=year, odometer=miles)
        | {"price": 9_000 + 300 * (year - 2000) - miles // 50}
        for name, cars in points.items()
        for year, miles in cars
    ] + [
        make_listing(f"flat/{miles}", generation="flat", year=year, odometer=miles)
        for year, miles in points["plane"]
    ]
    fits = {
        row[0]: row[2:]
        for row in fit_depreciation(make_df(spark, "finished_history", rows)).collect()
    }
    assert fits.pop("plane") == pytest.approx((9_000, 300, -20, 1))
    assert fits.pop("flat") == (6_500, 0, 0, None)
    assert set(fits.values()) == {(None, None, None, None)}


def test_zero_variance_is_detected_across_partitions(spark):
    group_id = pmod(xxhash64("id"), lit(300))
    listings_df = spark.range(60_000, numPartitions=7).select(
        group_id.cast("string").alias("generation"),
        (1_999 + group_id).cast("int").alias("year"),
        col("id").alias("odometer"),
        (col("id") % 977).alias("price"),
        lit("Actual Mileage").alias("odometer_imputation"),
    )
    correlations = (
        compute_price_correlations(listings_df)
        .filter("generation IS NOT NULL")
        .collect()
    )
    assert {(row.price_year, row.year_odometer) for row in correlations} == {
        (None, None)
    }
    assert {row.per_year for row in fit_depreciation(listings_df).collect()} == {None}
    constant_price_df = listings_df.withColumns(
        {"price": col("year"), "year": col("price")}
    )
    assert {row.r2 for row in fit_depreciation(constant_price_df).collect()} == {None}


def test_segments_converge_to_compact_clusters(spark, odd_dir, listings):
    rows = collect_rows(market.market_segments(spark, odd_dir))
    assert sorted(row["url"] for row in rows) == sorted(
        row["url"] for row in listings if row["odometer"] is not None
    )
    points = np.array(
        [[row["year"], row["odometer"], row["price"]] for row in rows], dtype=float
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["segment"] for row in rows])
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum() <= (points**2).sum() / 2
    )


@pytest.mark.parametrize("distinct", [1, 3, 6, 7])
def test_clustering_maximizes_nonempty_segments_despite_duplicates(spark, distinct):
    prices = [5_000] * 200 + [5_001, 5_002, 5_003, 9_000, 90_000, 900_000][
        : distinct - 1
    ]
    rows = [make_listing(str(i), price=price) for i, price in enumerate(prices)]
    pairs = set(
        collect_by_url(
            assign_market_segments(make_df(spark, "finished_history", rows)),
            "price",
            "segment",
        ).values()
    )
    assert len(pairs) == distinct
    assert {segment for _, segment in pairs} == set(range(min(distinct, 6)))


def test_price_quantile_rank_error_is_within_one_percent(spark, odd_dir, listings):
    prices_by_state = defaultdict(list)
    for row in listings:
        for group in [] if row["state"] is None else [row["state"], None]:
            prices_by_state[group].append(row["price"])
    rows = collect_rows(market.approx_price_quantiles(spark, odd_dir))
    assert Counter(row["state"] for row in rows) == dict.fromkeys(prices_by_state, 5)
    for row in rows:
        group, quantile = prices_by_state[row["state"]], row["percentile"] / 100
        assert row["listings"] == len(group) and row["price"] in group
        assert sum(price < row["price"] for price in group) <= (quantile + 0.01) * len(
            group
        )
        assert sum(price <= row["price"] for price in group) >= (quantile - 0.01) * len(
            group
        )


def test_listings_per_site_are_exact_for_small_groups(spark, odd_dir):
    sql = """
        SELECT host, month_start, count(*) AS checks, count(DISTINCT url) AS ads
        FROM (
            SELECT url, string_split(url, '/')[3] AS host,
                   date_trunc('month', make_timestamp(epoch_us(checked_at)))::DATE AS month_start
            FROM link_checks WHERE status = 200
        )
        WHERE host IS NOT NULL GROUP BY CUBE (host, month_start)
    """
    assert_same_rows(
        links.approx_listings_per_site(spark, odd_dir), run_sql(sql, odd_dir)
    )


def test_listings_per_site_are_within_tolerance_for_large_groups_and_ignore_duplicates(
    spark,
):
    checks_df = spark.range(120_000).select(
        format_string("https://site%d/%d", col("id") % 2, "id").alias("url"),
        lit(BASE_TIME).alias("checked_at"),
        lit(200).alias("status"),
    )
    estimates = sketches.estimate_listings_per_site(checks_df).collect()
    assert all(row.ads == pytest.approx(row.checks, rel=0.05) for row in estimates)
    estimates_with_duplicates = (
        sketches.estimate_listings_per_site(checks_df.union(checks_df).repartition(5))
        .drop("checks")
        .collect()
    )
    assert set(estimates_with_duplicates) == {
        (row.host, row.month_start, row.ads) for row in estimates
    }


def assert_frequent_terms(
    estimates: list[dict], counts_by_condition: dict[str, Counter]
) -> None:
    for condition, term_counts in counts_by_condition.items():
        total = term_counts.total()
        rows_by_term = {
            row["term"]: row for row in estimates if row["condition"] == condition
        }
        assert {
            term for term, count in term_counts.items() if count >= 0.005 * total
        } <= rows_by_term.keys()
        for term, row in rows_by_term.items():
            assert row["total_terms"] == total and term_counts[term] >= 0.004 * total
            assert abs(row["occurrences"] - term_counts[term]) <= 0.001 * total


def test_frequent_terms(spark, odd_dir, listings):
    condition_by_url = {
        row["url"]: row["condition"]
        for row in listings
        if row["condition_estimated"] == "Actual"
    }
    counts_by_condition = defaultdict(Counter)
    for row in run_sql(texts.TERM_COUNTS_SQL, odd_dir):
        if condition_by_url.get(row["url"]) is not None:
            counts_by_condition[condition_by_url[row["url"]]][row["term"]] += row[
                "occurrences"
            ]
    assert_frequent_terms(
        collect_rows(texts.approx_frequent_terms(spark, odd_dir)), counts_by_condition
    )


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    num_documents, id_col = 100_000, col("id")
    suffix_by_prefix = {
        "once": id_col,
        "borderline": id_col % 50,
        "rare": id_col % 80,
        "common": id_col % 2,
    }
    terms_col = array(
        *[
            concat(lit(prefix), suffix.cast("string"))
            for prefix, suffix in suffix_by_prefix.items()
        ]
    )
    documents_df = spark.range(num_documents, numPartitions=3).select(
        lit("Good").alias("condition"), terms_col.alias("terms")
    )
    term_counts = Counter(
        term for row in collect_rows(documents_df) for term in row["terms"]
    )
    assert term_counts["borderline0"] == 0.005 * term_counts.total()
    assert_frequent_terms(
        collect_rows(sketches.estimate_frequent_terms(documents_df)),
        {"Good": term_counts},
    )
