"""Detect duplicate listings that advertise the same car under different URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from forecourt.config import ACTUAL_MILEAGE
from forecourt.functions.fields import phone_number
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import materialize, release


def same_car_groups(listings: DataFrame) -> DataFrame:
    """Cluster transitively matching listings, returning each one's minimum URL (``car_url``) and cluster size (``ads``).

    To avoid a pairwise self-join, each ad is mapped to the minimum URL sharing its match key, so a
    dealer's phone number on a million ads produces only a million rows. An edge is created only when
    an ad's two match keys map to different URLs, which keeps the graph small.
    """
    match_keys = materialize(_build_match_keys(listings), "clues")
    non_null_keys = match_keys.filter(col("clue").isNotNull())
    canonical_urls = non_null_keys.groupBy("clue").agg(
        F.min("url").alias("leader"), count("*").alias("count")
    )
    canonical_urls = materialize(canonical_urls, "leaders")
    url_mapping = materialize(
        lookup_join(non_null_keys, canonical_urls, ["clue"], counts=canonical_urls)
        .groupBy("url")
        .agg(F.min("leader").alias("low"), F.max("leader").alias("high")),
        "pointers",
    )
    release(canonical_urls)
    roots = connected_components(
        url_mapping.filter(col("low") != col("high")).select("high", "low")
    )
    clusters = lookup_join(
        url_mapping, roots.withColumnRenamed("node", "low"), ["low"], "left"
    ).select("url", coalesce("root", "low").alias("car_url"))
    cluster_sizes = clusters.groupBy("car_url").agg(count("*").alias("ads"))
    unkeyed = match_keys.filter(col("clue").isNull()).select(
        "url", col("url").alias("car_url"), lit(1).alias("ads")
    )
    return unkeyed.unionByName(lookup_join(clusters, cluster_sizes, ["car_url"]))


def _build_match_keys(listings: DataFrame) -> DataFrame:
    """Return up to two match key (``clue``) rows per ``url``, or one row with a null key if none applies."""
    phone_key = when(col("phone").isNotNull(), to_json(struct("year", "phone")))
    # Mileages that are multiples of 1,000 are too common to identify a car.
    is_exact = (col("odometer_imputation") == ACTUAL_MILEAGE) & (
        col("odometer") % 1000 != 0
    )
    mileage_key = when(
        is_exact & col("state").isNotNull(),
        to_json(struct("title", "state", "odometer")),
    )
    return listings.withColumn("phone", phone_number(col("post_text"))).select(
        "url", explode_outer(array_compact(array(phone_key, mileage_key))).alias("clue")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    Every edge is directed from ``high`` to a smaller ``low``. Alternating large-star and small-star
    operations reduce each component to a star, in a number of iterations logarithmic in its size
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        for star_operation in (_large_star, _small_star):
            lowest = materialize(
                edges.groupBy(col("high").alias("node")).agg(
                    F.min("low").alias("lowest")
                ),
                "lowest",
            )
            next_edges = materialize(star_operation(edges, lowest), "edges")
            release(edges, lowest)
            edges = next_edges
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _with_min_neighbour(
    edges: DataFrame, lowest: DataFrame, endpoint_col: str
) -> DataFrame:
    """Add ``lowest``, the minimum neighbour of the node in ``endpoint_col``; null if it has no smaller neighbour."""
    keyed = edges.withColumn("node", col(endpoint_col))
    return lookup_join(
        keyed,
        lowest,
        ["node"],
        "left",
        struct("high", "low"),
        keyed.groupBy("node").count(),
    )


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its ``low`` endpoint, if a smaller one exists."""
    return (
        _with_min_neighbour(edges, lowest, "low")
        .select("high", coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbour(edges, lowest, "high")
        .select(source.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), count("*").alias("degree")
    )
    return degrees.filter((col("points_down") == 1) & (col("degree") > 1)).isEmpty()
