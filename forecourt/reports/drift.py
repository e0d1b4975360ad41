"""Feature drift between stored and new listings, which can indicate market changes or parsing errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, try_divide, when

from forecourt.config import ACTUAL_CONDITION, ACTUAL_MILEAGE
from forecourt.models import features
from forecourt.operators.ranges import with_running_totals
from forecourt.operators.relational import create_small_dataframe
from forecourt.sources.scratch import materialize

NUMBERS = ("price", *features.NUMBERS)
COMPARED_FEATURES = (*NUMBERS, *features.CATEGORIES)
DATASET_LABELS = ("stored", "new")


def compute_feature_drift(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the ``distance`` between two sets of listings for price and each price model feature.

    Numeric features use the Kolmogorov-Smirnov distance and categorical features the total variation distance.
    Both are exact and range from 0 to 1. ``unseen`` counts new listings outside the stored range or levels.
    Null and imputed values are excluded, and both metrics are null if either dataset has no values.
    """
    counts = materialize(_value_counts(stored, new), "values")
    running_counts = with_running_totals(
        counts,
        ["feature", "number", "level"],
        **{f"{side}_so_far": side for side in DATASET_LABELS},
    )
    running_counts = materialize(running_counts, "running-counts")
    stored_value = when(col("stored") > 0, col("number"))
    feature_stats = running_counts.groupBy("feature").agg(
        *(F.sum(side).alias(f"{side}_count") for side in DATASET_LABELS),
        *(
            F.min(col(f"{side}_so_far") - col(side)).alias(f"{side}_before")
            for side in DATASET_LABELS
        ),
        F.min(stored_value).alias("lowest"),
        F.max(stored_value).alias("highest"),
    )
    pmf = {side: try_divide(side, f"{side}_count") for side in DATASET_LABELS}
    cdf = {
        side: try_divide(col(f"{side}_so_far") - col(f"{side}_before"), f"{side}_count")
        for side in DATASET_LABELS
    }
    is_numeric = col("feature").isin(*NUMBERS)
    is_unseen = when(is_numeric, ~col("number").between(col("lowest"), col("highest")))
    ks_distance = F.max(F.abs(cdf["stored"] - cdf["new"]))
    l1_distance = F.sum(F.abs(pmf["stored"] - pmf["new"]))
    distance = when(is_numeric, ks_distance).otherwise(l1_distance / 2)
    unseen_count = F.sum(
        col("new") * is_unseen.otherwise(col("stored") == 0).cast("int")
    )
    # Safe to broadcast: one row per feature.
    metrics = running_counts.join(broadcast(feature_stats), "feature").groupBy(
        "feature", "stored_count", "new_count"
    )
    metrics = metrics.agg(
        distance.alias("distance"),
        when(distance.isNotNull(), unseen_count).alias("unseen"),
    )
    all_features = create_small_dataframe(
        stored.sparkSession, zip(COMPARED_FEATURES), "feature string"
    )
    return all_features.join(metrics, "feature", "left").fillna(
        0, ["stored_count", "new_count"]
    )


def _value_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Count each dataset's listings by ``feature`` and ``level``, with numeric levels also cast to ``number``."""
    observed_values = {name: col(name) for name in COMPARED_FEATURES} | {
        "odometer": when(col("odometer_imputation") == ACTUAL_MILEAGE, col("odometer")),
        "condition": when(
            col("condition_estimated") == ACTUAL_CONDITION, col("condition")
        ),
    }
    level_columns = [
        value.cast("string").alias(name) for name, value in observed_values.items()
    ]
    combined = stored.select(lit("stored").alias("side"), *level_columns).union(
        new.select(lit("new"), *level_columns)
    )
    grouped = (
        combined.unpivot("side", list(COMPARED_FEATURES), "feature", "level")
        .dropna()
        .groupBy("feature", "level")
    )
    counts = grouped.agg(
        *(count_if(col("side") == side).alias(side) for side in DATASET_LABELS)
    )
    return counts.withColumn(
        "number", when(col("feature").isin(*NUMBERS), col("level").try_cast("long"))
    )
