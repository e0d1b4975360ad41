"""Price reports by generation, location, mileage and date.

Every report aggregates its listings first. Window functions run only over the aggregated rows,
so a skewed state or year does not overload a single task.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    first,
    greatest,
    least,
    lit,
    month,
    sqrt,
    trunc,
    try_divide,
    when,
    year,
)

from forecourt.config import ACTUAL_MILEAGE, ESTIMATED_MILEAGE, NO, YES
from forecourt.functions.aggregates import population_variance

DASHBOARD_FILTERS = ("generation", "state", "condition", "transmission", "active_links")


def _listing_count() -> Column:
    return count("*").alias("listings")


def _weighted_mean(mean_column: str, weight_column: str = "listings") -> Column:
    """Combine group means into an overall mean, weighted by group size."""
    return F.sum(col(mean_column) * col(weight_column)) / F.sum(weight_column)


def summarize_market(listings: DataFrame) -> DataFrame:
    """Compute the listing count, mean price and mean mileage per generation and state."""
    return listings.groupBy("generation", "state").agg(
        _listing_count(),
        count_if(col("odometer_imputation") == ESTIMATED_MILEAGE).alias(
            "estimated_mileage"
        ),
        avg("price").alias("mean_price"),
        avg("odometer").alias("mean_odometer"),
    )


def build_market_cube(
    listings: DataFrame, dimensions: Sequence[str] = DASHBOARD_FILTERS
) -> DataFrame:
    """Compute dashboard metrics for every combination of ``dimensions``; null means "all".

    The default cube expands its input 32-fold, so listings are pre-aggregated at the finest grain.
    """
    base_aggregates = listings.groupBy(*dimensions).agg(
        _listing_count(),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        avg("price").alias("mean_price"),
        avg("odometer").alias("mean_odometer"),
    )
    return base_aggregates.cube(*dimensions).agg(
        F.sum("listings").alias("listings"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        _weighted_mean("mean_price").alias("mean_price"),
        _weighted_mean("mean_odometer").alias("mean_odometer"),
    )


def compute_price_correlations(listings: DataFrame) -> DataFrame:
    """Compute Pearson correlations of price, year and mileage, per generation and overall (null generation)."""
    correlations = [
        try_divide(
            covar_pop(x, y), sqrt(population_variance(x) * population_variance(y))
        ).alias(f"{x}_{y}")
        for x, y in combinations(("price", "year", "odometer"), 2)
    ]
    return (
        listings.dropna(subset=["odometer", "generation"])
        .rollup("generation")
        .agg(_listing_count(), *correlations)
    )


def summarize_price_by_mileage_band(
    listings: DataFrame, band_miles: int = 25_000, max_band_start: int = 250_000
) -> DataFrame:
    """Compute the mean price per generation and actual mileage band, and its ratio to the generation mean."""
    miles = col("odometer")
    bands = (
        listings.filter((col("odometer_imputation") == ACTUAL_MILEAGE) & (miles >= 0))
        .groupBy(
            "generation",
            least(miles - miles % band_miles, lit(max_band_start)).alias("band_start"),
        )
        .agg(_listing_count(), avg("price").alias("mean_price"))
    )
    window = Window.partitionBy("generation")
    generation_mean = F.sum(col("mean_price") * col("listings")).over(window) / F.sum(
        "listings"
    ).over(window)
    return bands.withColumn("relative_price", try_divide("mean_price", generation_mean))


def compute_hardtop_premium(listings: DataFrame) -> DataFrame:
    """Compare the prices of matched cars with and without a hardtop, per generation.

    Cars are stratified by year and condition. Only strata that contain both groups are compared.
    """
    has_hardtop = col("hardtop_desc") == YES
    lacks_hardtop = col("hardtop_desc") == NO
    strata = (
        listings.dropna(subset=["generation", "condition"])
        .groupBy("generation", "year", "condition")
        .agg(
            count_if(has_hardtop).alias("with_hardtop"),
            count_if(lacks_hardtop).alias("without_hardtop"),
            avg(when(has_hardtop, col("price"))).alias("hardtop_price"),
            avg(when(lacks_hardtop, col("price"))).alias("matched_price"),
        )
        .filter((col("with_hardtop") > 0) & (col("without_hardtop") > 0))
    )
    return (
        strata.groupBy("generation")
        .agg(
            count("*").alias("cells"),
            F.sum("with_hardtop").alias("with_hardtop"),
            F.sum("without_hardtop").alias("without_hardtop"),
            _weighted_mean("hardtop_price", "with_hardtop").alias("hardtop_price"),
            _weighted_mean("matched_price", "with_hardtop").alias("matched_price"),
        )
        .withColumn("price_ratio", try_divide("hardtop_price", "matched_price"))
    )


def summarize_posting_patterns(listings: DataFrame) -> DataFrame:
    """Compute the listing count, mean price and share of the month's listings per posting month and weekday."""
    return (
        listings.dropna(subset=["month", "day"])
        .groupBy("month", "day")
        .agg(_listing_count(), avg("price").alias("mean_price"))
        .withColumn(
            "month_share",
            col("listings") / F.sum("listings").over(Window.partitionBy("month")),
        )
    )


def summarize_price_by_model_year(listings: DataFrame) -> DataFrame:
    """Compute box plot statistics for price per model year: exact quartiles, min, max and outlier counts."""
    year_window = Window.partitionBy("year")
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    ranked = _rank_prices(listings, ["year"]).withColumns(
        {
            name: F.sum(_quantile_contribution(quantile)).over(year_window)
            for name, quantile in quartiles.items()
        }
    )
    outlier_margin = 1.5 * (col("q3") - col("q1"))

    def count_listings_if(predicate: Column) -> Column:
        return F.sum(when(predicate, col("listings")).otherwise(0))

    return ranked.groupBy("year").agg(
        F.sum("listings").alias("listings"),
        F.min("price").alias("min_price"),
        *[first(name).alias(name) for name in quartiles],
        F.max("price").alias("max_price"),
        count_listings_if(col("price") < col("q1") - outlier_margin).alias(
            "low_outliers"
        ),
        count_listings_if(col("price") > col("q3") + outlier_margin).alias(
            "high_outliers"
        ),
    )


def compute_monthly_price_trend(listings: DataFrame) -> DataFrame:
    """Compute monthly counts, current and prior median prices, and a 3-month rolling mean by state and generation."""
    keys = ["state", "generation", "month_start"]
    dated_listings = listings.withColumn(
        "month_start", trunc("post_date", "month")
    ).dropna(subset=keys)
    monthly_stats = (
        _rank_prices(dated_listings, keys)
        .groupBy(keys)
        .agg(
            F.sum("listings").alias("listings"),
            F.sum(_quantile_contribution(0.5)).alias("median_price"),
            F.sum(col("price").cast("double") * col("listings")).alias("dollars"),
        )
    )
    month_window = Window.partitionBy("state", "generation").orderBy(
        year("month_start") * 12 + month("month_start")
    )
    trailing_window = month_window.rangeBetween(-2, 0)
    return monthly_stats.select(
        *keys,
        "listings",
        "median_price",
        F.max("median_price")
        .over(month_window.rangeBetween(-1, -1))
        .alias("previous_median"),
        (
            F.sum("dollars").over(trailing_window)
            / F.sum("listings").over(trailing_window)
        ).alias("trailing_mean"),
    )


def _rank_prices(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``listings`` per group and ``price``, adding the count of ``cheaper`` ones and the ``group_size``.

    Prices are whole dollars within the plausible range, so each group yields at most about
    100,000 rows regardless of its listing count.
    """
    group_window = Window.partitionBy(*keys)
    histogram = listings.groupBy(*keys, "price").agg(_listing_count())
    return histogram.withColumns(
        {
            "cheaper": F.sum("listings").over(group_window.orderBy("price"))
            - col("listings"),
            "group_size": F.sum("listings").over(group_window),
        }
    )


def _quantile_contribution(quantile: float) -> Column:
    """Return the contribution of a ``_rank_prices`` row to its group's linearly interpolated quantile."""
    target_rank = quantile * (col("group_size") - 1)
    first_rank = col("cheaper")
    last_rank = col("cheaper") + col("listings") - 1
    distance = greatest(first_rank - target_rank, target_rank - last_rank, lit(0.0))
    return col("price") * greatest(1 - distance, lit(0.0))
