"""Linear regression of price on model year and mileage, fitted from moments in a single pass."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, when

from forecourt.config import ACTUAL_MILEAGE
from forecourt.functions.aggregates import population_variance

BASE_YEAR = 2000
# Year and mileage are treated as collinear when less than this fraction of their variance is independent.
COLLINEARITY_TOLERANCE = 1e-12


def fit_depreciation(listings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of price on model year and actual mileage (in thousands) per generation.

    The ``intercept`` is the price of a zero-mileage car from the base year. All coefficients are null
    when year and mileage are collinear or either is constant.
    """
    cars = listings.filter(col("odometer_imputation") == ACTUAL_MILEAGE).dropna(
        subset=["odometer", "generation"]
    )
    variables = {
        "year": col("year").cast("double") - BASE_YEAR,
        "miles": col("odometer") / 1000,
        "price": col("price"),
    }
    mean = {name: avg(value) for name, value in variables.items()}
    variance = {name: population_variance(value) for name, value in variables.items()}
    cov_year_miles, cov_year_price, cov_miles_price = (
        covar_pop(*pair) for pair in combinations(variables.values(), 2)
    )

    determinant = variance["year"] * variance["miles"] - cov_year_miles**2
    safe_determinant = when(
        determinant > COLLINEARITY_TOLERANCE * variance["year"] * variance["miles"],
        determinant,
    )
    year_coef = (
        cov_year_price * variance["miles"] - cov_miles_price * cov_year_miles
    ) / safe_determinant
    miles_coef = (
        cov_miles_price * variance["year"] - cov_year_price * cov_year_miles
    ) / safe_determinant
    return cars.groupBy("generation").agg(
        count("*").alias("listings"),
        (mean["price"] - year_coef * mean["year"] - miles_coef * mean["miles"]).alias(
            "intercept"
        ),
        year_coef.alias("per_year"),
        miles_coef.alias("per_1000_miles"),
        try_divide(
            year_coef * cov_year_price + miles_coef * cov_miles_price, variance["price"]
        ).alias("r2"),
    )
