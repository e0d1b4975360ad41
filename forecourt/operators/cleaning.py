"""Clean observations into one valid listing per URL and impute missing mileage.

Step order matters. Per-year means are computed from all plausible observations, including those
filtered out later. Deduplication runs after validation, so an invalid row cannot displace a valid one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, max_by, when

from forecourt.config import DEFAULT_RULES, Rules
from forecourt.functions import fields
from forecourt.functions.mileage import mileage_flag
from forecourt.operators.preparation import with_date_parts
from forecourt.operators.relational import first_per_key
from forecourt.operators.skew import lookup_join
from forecourt.sources.schemas import FINISHED_HISTORY, OBSERVATION

VALID = "valid"
CLEANED_COLUMNS = [name for name in FINISHED_HISTORY.names if name != "hardtop_desc"]


def is_plausible_price(price: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check that a price is strictly within bounds, excluding placeholders such as $1 and outliers."""
    lower_bound, upper_bound = rules.price_bounds
    return (price > lower_bound) & (price < upper_bound)


def is_plausible_year(rules: Rules = DEFAULT_RULES) -> Column:
    """Check that ``year`` is within the model's production years."""
    return col("year").between(*rules.year_bounds)


def is_new_car(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the car is listed as new; false if ``condition`` is null."""
    return col("condition").eqNullSafe(rules.excluded_condition)


def with_dollars(observations: DataFrame) -> DataFrame:
    """Parse the ``price`` string into a numeric ``dollars`` column."""
    return observations.withColumn("dollars", fields.parse_price(col("price")))


def with_verdict(observations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``dollars`` and ``verdict``, which holds the first failed validation check or ``valid``."""
    validation_result = (
        when(col("price").isNull(), "no_price")
        .when(col("dollars").isNull(), "unreadable_price")
        .when(~is_plausible_price(col("dollars"), rules), "price_range")
        .when(~is_plausible_year(rules), "year_range")
        .when(col("post_time").isNull(), "no_post_time")
        .when(is_new_car(rules), "new_car")
        .otherwise(VALID)
    )
    return with_dollars(observations).withColumn("verdict", validation_result)


def filter_plausible(
    observations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``dollars`` and keep observations whose price and year are within bounds."""
    return with_dollars(observations).filter(
        is_plausible_year(rules) & is_plausible_price(col("dollars"), rules)
    )


def filter_valid(observations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep observations that pass all validation checks and convert ``price`` to a number."""
    return (
        filter_plausible(observations, rules)
        .filter(col("post_time").isNotNull() & ~is_new_car(rules))
        .withColumn("price", col("dollars"))
        .drop("dollars")
    )


def arrival_order_columns(observations: DataFrame) -> list[str]:
    """Return the available columns that define ingestion order: run, then commit, then row."""
    return [
        name
        for name in ("run_id", "commit_id", "row_id")
        if name in observations.columns
    ]


def get_first_valid_observations(
    observations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the earliest valid observation for each URL."""
    return first_per_key(
        filter_valid(observations, rules), ["url"], arrival_order_columns(observations)
    )


def get_mileage_readings(
    observations: DataFrame, rules: Rules = DEFAULT_RULES, *extra_cols: str
) -> DataFrame:
    """Select run, year and odometer from plausible observations, with a ``digest`` hash for deduplication."""
    digest = fields.fingerprint(*OBSERVATION.names).alias("digest")
    return filter_plausible(observations, rules).select(
        "run_id", "year", "odometer", digest, *extra_cols
    )


def aggregate_mileage(readings: DataFrame, *keys: str) -> DataFrame:
    """Count nonzero (``donors``) and zero (``missing``) readings per group, and sum ``total_miles`` exactly."""
    return readings.groupBy(*keys).agg(
        count_if(col("odometer") != 0).alias("donors"),
        count_if(col("odometer") == 0).alias("missing"),
        F.sum(col("odometer").cast("decimal(38,0)")).alias("total_miles"),
    )


def with_mean_odometer(totals: DataFrame) -> DataFrame:
    """Add ``mean_odometer``, the truncated mean of nonzero readings; null if there are none."""
    return totals.withColumn("mean_odometer", expr("total_miles div nullif(donors, 0)"))


def mean_odometer_by_year(
    observations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the mean mileage per model year, counting duplicate observations once."""
    readings = get_mileage_readings(observations, rules).drop("run_id").distinct()
    return with_mean_odometer(aggregate_mileage(readings, "year")).drop("total_miles")


def impute_odometer(mean_col: str) -> Column:
    """Return ``odometer``, falling back to ``mean_col`` when it is zero or null."""
    return when(col("odometer") != 0, col("odometer")).otherwise(col(mean_col))


def clean_listings(
    observations: DataFrame,
    rules: Rules = DEFAULT_RULES,
    means: DataFrame | None = None,
) -> DataFrame:
    """Return one valid row per URL, with imputed mileage, date parts and recoded categories.

    Missing mileage is imputed from ``means``, which defaults to ``mean_odometer_by_year`` of the input.
    """
    means = mean_odometer_by_year(observations, rules) if means is None else means
    # Safe to broadcast: at most one row per year within the year bounds, regardless of history size.
    means = broadcast(means.select("year", "mean_odometer"))
    listings = with_date_parts(get_first_valid_observations(observations, rules)).join(
        means, "year", "left"
    )
    return listings.withColumns(
        {
            "odometer_imputation": mileage_flag(col("odometer")),
            "odometer": impute_odometer("mean_odometer"),
            "transmission": fields.recode(
                col("transmission"), rules.transmission_recodes
            ),
            "condition": fields.recode(col("condition"), rules.condition_recodes),
            "condition_estimated": fields.condition_flag(col("condition")),
            "generation": fields.generation(col("year"), rules),
        }
    ).select(CLEANED_COLUMNS)


def with_hardtop(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``hardtop_desc``, a flag for whether ``post_text`` mentions a hardtop."""
    return listings.withColumn(
        "hardtop_desc", fields.hardtop_flag(col("post_text"), rules)
    )


def running_mean_odometer(
    observations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the cumulative ``mean_odometer`` and ``latest_mean`` for each year and run with a new reading."""
    first_readings = (
        get_mileage_readings(observations, rules)
        .groupBy("digest", "year", "odometer")
        .agg(F.min("run_id").alias("run_id"))
    )
    # Each window partition holds at most one row per run.
    cumulative_window = Window.partitionBy("year").orderBy("run_id")
    totals = aggregate_mileage(first_readings, "year", "run_id").withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("donors", "total_miles")
        }
    )
    latest_mean = max_by("mean_odometer", "run_id").over(Window.partitionBy("year"))
    return with_mean_odometer(totals).select(
        "year", "run_id", "mean_odometer", latest_mean.alias("latest_mean")
    )


def replay_curation(observations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reproduce the output of incremental cleaning after each run, in a single pass over all runs.

    Each URL is assigned to the run of its first valid observation and imputed with its model year's
    mean as of that run. ``current_odometer`` is the value a full recompute would produce.
    """
    means = running_mean_odometer(observations, rules)
    return lookup_join(
        get_first_valid_observations(observations, rules),
        means,
        ["year", "run_id"],
        "left",
    ).select(
        "url",
        "run_id",
        "price",
        "year",
        mileage_flag(col("odometer")).alias("odometer_imputation"),
        impute_odometer("mean_odometer").alias("odometer"),
        impute_odometer("latest_mean").alias("current_odometer"),
    )
