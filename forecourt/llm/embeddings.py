"""Find near-duplicate embeddings with multi-probe E8 lattice hashing, verified by cosine similarity."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    first,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from forecourt.llm.arrays import (
    get_list_offsets,
    iter_segments,
    reduce_segments,
    to_list_array,
)
from forecourt.llm.batches import Array, map_batches
from forecourt.llm.candidates import (
    TILE_KEY,
    assign_block,
    replicate_to_tiles,
    find_anchors,
    find_component_roots,
    label_components,
    explode_memberships,
    get_candidate_pairs,
    with_duplicate_class,
)
from forecourt.llm.corpus import materialize_with_cleanup
from forecourt.llm.lattice import LatticeHash
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import release

THRESHOLD = 0.95
BLOCK_VECTORS = 512
# The cells of all hash tables are much larger than the vectors, so limit how many tables are on disk at once.
TABLES_PER_PASS = 4


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = THRESHOLD, method: LatticeHash | None = None
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, computed in double precision, is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (number of other rows linked to it), ``component_id`` (lowest id
    in its connected component) and ``kept`` (whether the two ids are equal). There are no false positives.
    With the default ``method``, recall is 99% for pairs exactly at the threshold and higher above it.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked, nor
    are vectors of different dimensions. Identical rows count as ordinary duplicates. ``component_id`` is
    null only if every id in the component is null.
    """
    input_df = vectors.select("vec_id", "embedding")
    # Upcast float32 only inside tasks, which halves the data stored and shuffled.
    if dict(input_df.dtypes)["embedding"] != "array<float>":
        input_df = input_df.withColumn(
            "embedding", col("embedding").cast("array<double>")
        )
    rows = map_batches(
        input_df, _add_vector_digests, f"{input_df.schema.toDDL()}, node binary"
    )
    rows = materialize_with_cleanup(
        rows.withColumn("row", monotonically_increasing_id()), "vectors"
    )
    valid_rows = rows.filter(col("node").isNotNull())
    nodes = valid_rows.groupBy("node").agg(
        F.min("vec_id").alias("first_id"),
        count("*").alias("count"),
        first("embedding").alias("embedding"),
    )
    nodes = materialize_with_cleanup(nodes, "nodes")
    links = _find_links(
        nodes, threshold, method or LatticeHash.tuned(nodes.count(), threshold)
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_degree = nodes.drop("embedding").join(degrees, "node", "left")
    classified = with_duplicate_class(nodes_with_degree, find_component_roots(links))
    release(nodes, links)
    valid_results = lookup_join(
        valid_rows.drop("embedding"),
        classified,
        ["node"],
        spread_by="row",
        counts=classified,
    ).select(
        "vec_id",
        (coalesce("links", lit(0)) + col("count") - 1).alias("n_links"),
        col("class_id").alias("component_id"),
    )
    invalid_singletons = rows.filter(col("node").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    return valid_results.union(invalid_singletons).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _add_vector_digests(batch: pa.RecordBatch) -> Iterator[list[Array]]:
    """Append a digest for each finite, nonzero vector, and null for all others."""
    values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
    offsets = get_list_offsets(batch["embedding"])
    is_valid = (reduce_segments(values != 0, offsets) > 0) & (
        reduce_segments(~np.isfinite(values), offsets) == 0
    )
    digests = [
        xxhash.xxh3_128_digest(vector) for vector in iter_segments(values, offsets)
    ]
    yield [*batch.columns, pa.array(digests, pa.binary(), mask=~is_valid)]


def _scale_embeddings(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as matrix rows and their norms, scaled by powers of two to avoid over/underflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _find_anchors_for_tables(
    nodes: DataFrame, method: LatticeHash, tables: slice
) -> DataFrame:
    """Find and materialize the ``anchors`` of each ``node`` for a slice of the hash tables."""

    def assign_cells(batch: pa.RecordBatch) -> Iterator[list[Array]]:
        dims = np.diff(get_list_offsets(batch["embedding"]))
        for dim in np.unique(dims):
            same_dim_rows = batch.filter(dims == dim)
            for start in range(0, len(same_dim_rows), BLOCK_VECTORS):
                block = same_dim_rows.slice(start, BLOCK_VECTORS)
                matrix, norms = _scale_embeddings(block["embedding"])
                cells = method.cells(matrix / norms[:, None], tables)
                yield [
                    block["node"],
                    to_list_array(
                        cells.ravel(), np.arange(len(block) + 1) * cells[0].size
                    ),
                ]

    node_cells = materialize_with_cleanup(
        map_batches(
            nodes.select("node", "embedding"),
            assign_cells,
            "node binary, cells array<long>",
        ),
        "cells",
    )
    entries = node_cells.select("node", posexplode("cells").alias("place", "bucket"))
    anchors = find_anchors(
        entries.withColumn("is_home", col("place") % (1 + method.probes) == 0)
    )
    release(node_cells)
    return anchors


def _find_links(nodes: DataFrame, threshold: float, method: LatticeHash) -> DataFrame:
    """Materialize the match count (``links``) and lowest connected node (``peer``) per ``node`` and tile."""
    starts = range(0, method.tables, TABLES_PER_PASS)
    anchors_per_pass = [
        _find_anchors_for_tables(nodes, method, slice(start, start + TABLES_PER_PASS))
        for start in starts
    ]
    merged_anchors = sort_array(array_distinct(flatten(collect_list("anchors")))).alias(
        "anchors"
    )
    anchors = materialize_with_cleanup(
        reduce(DataFrame.union, anchors_per_pass).groupBy("node").agg(merged_anchors),
        "anchors",
    )
    release(*anchors_per_pass)

    group_sizes = materialize_with_cleanup(
        explode_memberships(anchors).groupBy("anchor").count(), "groups"
    )
    candidates = anchors.join(
        nodes.select("node", "embedding", col("count").alias("copies")), "node"
    )
    members = lookup_join(
        explode_memberships(candidates),
        group_sizes,
        ["anchor"],
        spread_by="node",
        counts=group_sizes,
    )
    num_blocks = ceil(col("count") / BLOCK_VECTORS)
    tiles = replicate_to_tiles(
        members.withColumn("block", assign_block(num_blocks)), num_blocks
    )
    links = tiles.groupBy(TILE_KEY).applyInArrow(
        lambda tile: _compare_tile(tile, threshold),
        "node binary, links long, peer binary",
    )
    links = materialize_with_cleanup(links, "links")
    release(anchors, group_sizes)
    return links


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    left, right, is_candidate = get_candidate_pairs(tile)
    matrix, norms = _scale_embeddings(tile["embedding"].combine_chunks())
    similarities = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
    rows, columns = np.nonzero(is_candidate & (similarities >= threshold))
    src = np.append(left[rows], right[columns])
    dst = np.append(right[columns], left[rows])
    degrees = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    peers = tile["node"].take(label_components(len(tile), left[rows], right[columns]))
    return pa.table({"node": tile["node"], "links": degrees, "peer": peers}).filter(
        degrees > 0
    )
