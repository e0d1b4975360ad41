"""Sigma-clipped mean mileage, robust to outliers such as misparsed phone numbers and fake values."""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftright

from forecourt.config import ACTUAL_MILEAGE
from forecourt.operators.relational import collect_bounded, create_small_dataframe
from forecourt.sources.scratch import materialize

MAX_YEARS = 100_000

_RESULT_SCHEMA = "year int, listings bigint, raw_mean double, kept bigint, trimmed_mean double, rounds int"


@dataclass(frozen=True)
class Moments:
    """Count, sum, sum of squares and range as exact integers, so rounding never excludes a boundary value."""

    count: int
    total: int
    squares: int
    lowest: int
    highest: int

    @property
    def mean(self) -> float:
        """The mean of the values."""
        return self.total / self.count

    def limits(self, num_stddevs: int) -> tuple[int, int]:
        """Return the current value range, clipped to ``num_stddevs`` standard deviations around the mean."""
        scaled_margin = isqrt(
            num_stddevs**2 * (self.count * self.squares - self.total**2)
        )
        low = -((scaled_margin - self.total) // self.count)
        high = (self.total + scaled_margin) // self.count
        return max(low, self.lowest), min(high, self.highest)


def trimmed_mean_mileage_by_year(
    listings: DataFrame, num_stddevs: int = 3
) -> DataFrame:
    """Return each year's mean actual mileage before and after iteratively removing all outliers.

    The listings are scanned once to build a histogram. Each iteration aggregates the bins that are
    still within their year's bounds, for the years that have not yet converged.
    """
    spark = listings.sparkSession
    histogram = materialize(
        listings.filter(
            (col("odometer_imputation") == ACTUAL_MILEAGE) & (col("odometer") > 0)
        )
        .groupBy("year", "odometer")
        .agg(F.count("*").alias("cars")),
        "mileages",
    )
    raw = _moments_by_year(histogram)
    trimmed = dict(raw)
    iterations = dict.fromkeys(raw, 0)
    while bounds := _compute_outlier_bounds(trimmed, num_stddevs):
        # Safe to broadcast: at most MAX_YEARS rows.
        bounds_df = broadcast(
            create_small_dataframe(spark, bounds, "year int, low bigint, high bigint")
        )
        inliers = histogram.join(bounds_df, "year").filter(
            col("odometer").between(col("low"), col("high"))
        )
        for year, moments in _moments_by_year(inliers).items():
            trimmed[year] = moments
            iterations[year] += 1
    rows = [
        (
            year,
            raw[year].count,
            raw[year].mean,
            trimmed[year].count,
            trimmed[year].mean,
            iterations[year],
        )
        for year in sorted(raw)
    ]
    return create_small_dataframe(spark, rows, _RESULT_SCHEMA)


def _compute_outlier_bounds(
    yearly_moments: dict[int, Moments], num_stddevs: int
) -> list[tuple[int, int, int]]:
    """Return (year, lower bound, upper bound) for each year that still has outliers."""
    return [
        (year, *moments.limits(num_stddevs))
        for year, moments in yearly_moments.items()
        if moments.limits(num_stddevs) != (moments.lowest, moments.highest)
    ]


def _moments_by_year(histogram: DataFrame) -> dict[int, Moments]:
    # Squaring can overflow even a decimal, so build each square from the value's high and low 32 bits.
    car_count = col("cars").cast("decimal(18,0)")
    miles = col("odometer")
    high_bits = shiftright(miles, 32)
    low_bits = miles % 2**32
    sums = histogram.groupBy("year").agg(
        F.sum("cars").alias("cars"),
        F.sum(car_count * miles).alias("total"),
        F.sum(car_count * high_bits * high_bits).alias("upper"),
        F.sum(car_count * high_bits * low_bits).alias("mixed"),
        F.sum(car_count * low_bits * low_bits).alias("lower"),
        F.min(miles).alias("lowest"),
        F.max(miles).alias("highest"),
    )
    return {
        row.year: Moments(
            count=row.cars,
            total=int(row.total),
            squares=(int(row.upper) << 64) + (int(row.mixed) << 33) + int(row.lower),
            lowest=row.lowest,
            highest=row.highest,
        )
        for row in collect_bounded(sums, MAX_YEARS, "model years")
    }
