"""Find each listing's nearest neighbours by mileage among cars of the same year and condition.

To avoid an all-pairs comparison, peers with equal mileage are grouped into one point that retains
only its first few URLs. Each point then searches a fixed number of adjacent points on either side.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lead,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from forecourt.config import ACTUAL_MILEAGE
from forecourt.operators.relational import top_n_per_key
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import materialize

# Width of each mileage band, which bounds the number of points in its window partition.
BAND_MILES = 16_384

_PEER_KEY = ["year", "condition"]
_POINT_KEY = [*_PEER_KEY, "odometer"]


def comparable_listings(
    listings: DataFrame, k: int = 5, band_miles: int = BAND_MILES
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each listing with actual mileage, breaking ties by lowest URL."""
    non_imputed = listings.filter(col("odometer_imputation") == ACTUAL_MILEAGE)
    cars = materialize(
        non_imputed.select("url", "price", *_POINT_KEY).dropna(subset=_POINT_KEY),
        "cars",
    )
    # Keep k + 1 candidates because a listing's match with itself is removed later.
    points = (
        top_n_per_key(cars, _POINT_KEY, ["url"], k + 1)
        .groupBy(_POINT_KEY)
        .agg(collect_list(struct("odometer", "url", "price")).alias("cars"))
    )
    neighbours = F.filter("closest", lambda car: car["comp_url"] != col("url"))
    return (
        lookup_join(cars, _find_nearest_per_point(points, k, band_miles), _POINT_KEY)
        .select("url", posexplode(F.slice(neighbours, 1, k)).alias("position", "other"))
        .select(
            "url",
            (col("position") + 1).alias("rank"),
            "other.comp_url",
            "other.miles_apart",
            "other.comp_price",
        )
    )


def _find_nearest_per_point(points: DataFrame, k: int, band_miles: int) -> DataFrame:
    """Find each point's nearest cars within its band, extending the search across bands for boundary points."""
    band_window = Window.partitionBy(
        *_PEER_KEY, floor(col("odometer") / band_miles)
    ).orderBy("odometer")
    banded = points.withColumn("nearby", _nearby_points(band_window, k))
    is_boundary = size("nearby") < 2 * k + 1
    cross_band_neighbours = _nearby_points(
        Window.partitionBy(*_PEER_KEY).orderBy("odometer"), k
    )
    boundaries = banded.filter(is_boundary).withColumn(
        "nearby", concat("nearby", cross_band_neighbours)
    )

    def score_candidate(car: Column) -> Column:
        distance = F.abs(car["odometer"] - col("odometer"))
        return struct(
            distance.alias("miles_apart"),
            car["url"].alias("comp_url"),
            car["price"].alias("comp_price"),
        )

    def select_nearest(df: DataFrame, candidates: Column) -> DataFrame:
        nearest = F.slice(sort_array(transform(candidates, score_candidate)), 1, k + 1)
        return df.select(*_POINT_KEY, nearest.alias("closest"))

    cars = flatten("nearby")
    return select_nearest(banded.filter(~is_boundary), cars).unionByName(
        select_nearest(boundaries, array_distinct(cars))
    )


def _nearby_points(window: WindowSpec, radius: int) -> Column:
    """Collect the ``cars`` arrays of the current point and up to ``radius`` points on either side."""
    return array_compact(
        array(
            *[
                lead("cars", offset).over(window)
                for offset in range(-radius, radius + 1)
            ]
        )
    )
