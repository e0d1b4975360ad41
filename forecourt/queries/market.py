"""Market analysis queries: pricing, regional differences and comparable listings."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.models import depreciation, price_index, segments, trimming
from forecourt.operators import comparables, duplicates
from forecourt.operators.cleaning import clean_listings
from forecourt.queries.ads import PREPARE_LISTINGS_SQL, prepare_listings
from forecourt.queries.history import CLEAN_LISTINGS_SQL
from forecourt.queries.inputs import (
    COMPLETE_LISTINGS_SQL,
    LISTINGS_SQL,
    load_complete_listings,
    load_listings,
)
from forecourt.reports import market, quality, reposts, sketches
from forecourt.sources.scratch import materialize

_TRUE_MILEAGES_SQL = f"FROM ({LISTINGS_SQL}) WHERE odometer_imputation = 'Actual Mileage' AND odometer IS NOT NULL"


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and clean raw ads, then aggregate listing count, price and mileage by generation and state."""
    # Materialize because cleaning reads its input twice: for the per-year means and for the listings.
    prepared_df = materialize(prepare_listings(spark, data_dir), "prepared")
    return market.summarize_market(clean_listings(prepared_df))


MARKET_SUMMARY_SQL = f"""
    WITH prep_history AS (SELECT *, 0 AS row_id FROM ({PREPARE_LISTINGS_SQL}))
    SELECT generation, state, count(*) AS listings,
           count(*) FILTER (odometer_imputation = 'Estimated Mileage') AS estimated_mileage,
           avg(price) AS mean_price, avg(odometer) AS mean_odometer
    FROM ({CLEAN_LISTINGS_SQL}) GROUP BY ALL
"""


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of dashboard metrics over the five filter dimensions."""
    return market.build_market_cube(load_complete_listings(spark, data_dir))


MARKET_CUBE_SQL = f"""
    SELECT generation, state, condition, transmission, active_links, count(*) AS listings,
           min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price, avg(odometer) AS mean_odometer
    FROM ({COMPLETE_LISTINGS_SQL})
    GROUP BY CUBE (generation, state, condition, transmission, active_links) HAVING count(*) > 0
"""


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of price, model year and mileage, per generation and overall."""
    return market.compute_price_correlations(load_listings(spark, data_dir))


PRICE_CORRELATIONS_SQL = f"""
    SELECT generation, count(*) AS listings,
           nullif(corr(price, year), 'NaN'::DOUBLE) AS price_year,
           nullif(corr(price, odometer), 'NaN'::DOUBLE) AS price_odometer,
           nullif(corr(year, odometer), 'NaN'::DOUBLE) AS year_odometer
    FROM ({LISTINGS_SQL}) WHERE odometer IS NOT NULL AND generation IS NOT NULL
    GROUP BY ROLLUP (generation) HAVING count(*) > 0
"""


def price_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles, range and outlier counts per model year, for box plots."""
    return market.summarize_price_by_model_year(load_listings(spark, data_dir))


PRICE_BY_MODEL_YEAR_SQL = f"""
    SELECT year, count(*) AS listings, min(price) AS min_price, q1, median, q3, max(price) AS max_price,
           count(*) FILTER (price < q1 - 1.5 * (q3 - q1)) AS low_outliers,
           count(*) FILTER (price > q3 + 1.5 * (q3 - q1)) AS high_outliers
    FROM ({LISTINGS_SQL}) JOIN (
        SELECT year, quantile_cont(price, 0.25) AS q1, median(price) AS median, quantile_cont(price, 0.75) AS q3
        FROM ({LISTINGS_SQL}) GROUP BY year
    ) USING (year)
    GROUP BY year, q1, median, q3
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per state and overall, for use as a price guide."""
    return sketches.estimate_price_quantiles(load_listings(spark, data_dir))


def price_by_mileage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per generation and 25,000-mile band."""
    return market.summarize_price_by_mileage_band(load_listings(spark, data_dir))


PRICE_BY_MILEAGE_BAND_SQL = f"""
    SELECT generation, least(odometer // 25000 * 25000, 250000) AS band_start, count(*) AS listings,
           avg(price) AS mean_price, avg(price) / nullif(any_value(overall), 0) AS relative_price
    FROM (
        SELECT *, avg(price) OVER (PARTITION BY generation) AS overall FROM ({_TRUE_MILEAGES_SQL}) WHERE odometer >= 0
    )
    GROUP BY generation, band_start
"""


def hardtop_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hardtop price premium by comparing cars of the same year and condition."""
    return market.compute_hardtop_premium(load_listings(spark, data_dir))


HARDTOP_PREMIUM_SQL = f"""
    SELECT generation, count(DISTINCT (year, condition)) AS cells,
           count(*) FILTER (has) AS with_hardtop, count(*) FILTER (NOT has) AS without_hardtop,
           avg(price) FILTER (has) AS hardtop_price, avg(plain_price) FILTER (has) AS matched_price,
           hardtop_price / nullif(matched_price, 0) AS price_ratio
    FROM (
        SELECT *, hardtop_desc = 'Yes' AS has, avg(price) FILTER (hardtop_desc = 'No') OVER cell AS plain_price
        FROM ({LISTINGS_SQL})
        WHERE generation IS NOT NULL AND condition IS NOT NULL AND hardtop_desc IN ('Yes', 'No')
        WINDOW cell AS (PARTITION BY generation, year, condition)
        QUALIFY count(DISTINCT hardtop_desc) OVER cell = 2
    )
    GROUP BY generation
"""


def hardtop_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hardtop flags set by a whole-word match versus a substring-only match."""
    return quality.summarize_hardtop_evidence(load_listings(spark, data_dir))


_HARDTOP_SQL = "hardtop|Hardtop|RF|rf|PHRT|phrt|hard top|Hard top|Hard Top"
HARDTOP_EVIDENCE_SQL = rf"""
    SELECT generation, if(evidence = 'none', 'No', 'Yes') AS hardtop_desc, evidence,
           count(*) AS listings, avg(price) AS mean_price
    FROM (
        SELECT generation, price, CASE
            WHEN regexp_matches(post_text, '(^|\PL)({_HARDTOP_SQL})(\PL|$)') THEN 'whole_word'
            WHEN regexp_matches(post_text, '{_HARDTOP_SQL}') THEN 'inside_word'
            ELSE 'none' END AS evidence
        FROM ({LISTINGS_SQL})
    )
    GROUP BY generation, evidence
"""


def posting_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listing count and mean price by posting month and weekday."""
    return market.summarize_posting_patterns(load_listings(spark, data_dir))


POSTING_PATTERNS_SQL = f"""
    SELECT month, day, count(*) AS listings, avg(price) AS mean_price,
           count(*) / sum(count(*)) OVER (PARTITION BY month) AS month_share
    FROM ({LISTINGS_SQL}) WHERE month IS NOT NULL AND day IS NOT NULL GROUP BY month, day
"""


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly listing counts and asking price trends per state and generation."""
    return market.compute_monthly_price_trend(load_listings(spark, data_dir))


MONTHLY_PRICE_TREND_SQL = f"""
    SELECT DISTINCT state, generation, month_start,
           count(*) OVER (series RANGE CURRENT ROW) AS listings,
           median(price) OVER (series RANGE CURRENT ROW) AS median_price,
           median(price) OVER (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_median,
           avg(price) OVER (series RANGE 2 PRECEDING) AS trailing_mean
    FROM (SELECT *, date_trunc('month', post_date)::DATE AS month_start FROM ({LISTINGS_SQL}))
    WHERE post_date IS NOT NULL AND state IS NOT NULL AND generation IS NOT NULL
    WINDOW series AS (PARTITION BY state, generation ORDER BY date_diff('month', DATE '2000-01-01', month_start))
"""


def depreciation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of asking price on model year and mileage (in thousands) per generation."""
    return depreciation.fit_depreciation(load_listings(spark, data_dir))


DEPRECIATION_FIT_SQL = f"""
    WITH sums AS (
        SELECT generation, count(*) AS n, avg(y) AS mean_y, avg(m) AS mean_m, avg(p) AS mean_p,
               n * sum(y * y) - sum(y) * sum(y) AS yy, n * sum(m * m) - sum(m) * sum(m) AS mm,
               n * sum(p * p) - sum(p) * sum(p) AS pp, n * sum(y * m) - sum(y) * sum(m) AS ym,
               n * sum(y * p) - sum(y) * sum(p) AS yp, n * sum(m * p) - sum(m) * sum(p) AS mp
        FROM (
            SELECT generation, year::HUGEINT - 2000 AS y, odometer::HUGEINT AS m, price::HUGEINT AS p
            FROM ({_TRUE_MILEAGES_SQL}) WHERE generation IS NOT NULL
        )
        GROUP BY generation
    ), solved AS (
        SELECT *, (yp * mm - mp * ym) / nullif(yy * mm - ym * ym, 0) AS per_year,
               (mp * yy - yp * ym) / nullif(yy * mm - ym * ym, 0) AS per_mile
        FROM sums
    )
    SELECT generation, n AS listings, mean_p - per_year * mean_y - per_mile * mean_m AS intercept, per_year,
           1000 * per_mile AS per_1000_miles, (per_year * yp + per_mile * mp) / nullif(pp, 0) AS r2
    FROM solved
"""


def regional_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index per location, controlling for model year, condition and title status."""
    return price_index.compute_regional_price_index(load_listings(spark, data_dir))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to one of six market segments by year, mileage and price."""
    return segments.assign_market_segments(load_listings(spark, data_dir))


def trimmed_year_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean mileage per model year before and after iteratively trimming outliers until none remain."""
    return trimming.trimmed_mean_mileage_by_year(load_listings(spark, data_dir))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest comparables by mileage (same year and condition) for price comparison."""
    return comparables.comparable_listings(load_listings(spark, data_dir))


COMPARABLE_LISTINGS_SQL = f"""
    WITH cars AS ({_TRUE_MILEAGES_SQL})
    SELECT a.url, row_number() OVER (PARTITION BY a.url ORDER BY abs(a.odometer - b.odometer), b.url)::INT AS rank,
           b.url AS comp_url, abs(a.odometer - b.odometer) AS miles_apart, b.price AS comp_price
    FROM cars a JOIN cars b ON a.year = b.year AND a.condition = b.condition AND a.url <> b.url
    QUALIFY rank <= 5
"""


def same_car_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate listings that advertise the same car under different URLs."""
    return duplicates.same_car_groups(load_listings(spark, data_dir))


def repost_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asking price change between consecutive listings of the same car."""
    return reposts.get_repost_price_changes(load_listings(spark, data_dir))
