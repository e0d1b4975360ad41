"""Market segments: k-means clusters of listings by year, mileage and price."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    sqrt,
    struct,
)

from forecourt.functions.aggregates import population_variance
from forecourt.models.holdout import SEED
from forecourt.models.training import training_layout
from forecourt.sources.scratch import checkpoint, materialize

log = logging.getLogger(__name__)

DIMENSIONS = ("year", "odometer", "price")
MIN_ROWS_PER_TASK = 25_000
MAX_STARTS = 10


def assign_market_segments(listings: DataFrame, num_segments: int = 6) -> DataFrame:
    """Assign a ``segment`` to every listing with a mileage, numbering segments by ascending price.

    Features are standardised first so that mileage does not dominate year in the distance metric.
    """
    cars = materialize(listings.select("url", *DIMENSIONS).dropna(), "cars")
    stats = cars.agg(
        count("*").alias("cars"),
        *[
            struct(
                avg(name).alias("mean"), sqrt(population_variance(name)).alias("sd")
            ).alias(name)
            for name in DIMENSIONS
        ],
    ).first()
    if stats.cars == 0:
        return cars.withColumn("segment", lit(0))
    z_scores = [
        (col(name) - stats[name].mean) / stats[name].sd if stats[name].sd else lit(0.0)
        for name in DIMENSIONS
    ]
    features_df = cars.withColumn("features", array_to_vector(array(*z_scores)))
    train_df = checkpoint(
        training_layout(features_df, stats.cars, MIN_ROWS_PER_TASK).select("features")
    )
    num_varying_features = sum(stats[name].sd > 0 for name in DIMENSIONS)
    model = _fit_kmeans_with_restarts(
        train_df, num_segments, spread=stats.cars * num_varying_features
    )

    centroids = model.clusterCenters()
    clusters_by_price = sorted(
        range(len(centroids)),
        key=lambda cluster: centroids[cluster][DIMENSIONS.index("price")],
    )
    segment = array_position(lit(clusters_by_price), col("prediction")).cast("int") - 1
    return model.transform(features_df).select(*cars.columns, segment.alias("segment"))


def _fit_kmeans_with_restarts(
    train_df: DataFrame, num_segments: int, spread: float
) -> KMeansModel:
    """Fit k-means, retrying with more initialisation steps while clusters are empty or the cost is too high.

    The cost is too high when it exceeds half of ``spread``, the total sum of squares.
    """
    candidates = []
    for attempt in range(MAX_STARTS):
        model = KMeans(
            k=num_segments,
            seed=SEED + attempt,
            initSteps=2 + 4 * attempt,
            maxIter=100,
            tol=0.001,
        ).fit(train_df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        cost = model.summary.trainingCost
        candidates.append((-num_nonempty, cost, attempt, model))
        has_all_clusters = (
            num_nonempty == num_segments
            or num_nonempty == train_df.distinct().limit(num_segments).count()
        )
        if has_all_clusters and cost <= spread / 2:
            break
    else:
        log.warning(
            "none of %d starts filled all segments and explained half the spread; using the best",
            MAX_STARTS,
        )
    return min(candidates)[-1]
