"""Generate bounded batches of candidate pairs from hash buckets, and cluster matches into duplicate classes.

A *node* is a content digest, so exact duplicates share one node. Its *anchors* are the minimum
nodes of the buckets it shares with other nodes. Nodes with the same anchor form a *group*. Similar
nodes share many buckets but few groups, so their contents are shuffled only a few times.
Groups are compared in *tiles* (pairs of bounded blocks), so pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from forecourt.llm.arrays import factorize, get_list_offsets, segment_ids
from forecourt.llm.corpus import materialize_with_cleanup
from forecourt.operators.duplicates import connected_components
from forecourt.operators.skew import estimate_size_bytes, lookup_join
from forecourt.sources.scratch import release

TILE_KEY = ["anchor", "left_block", "right_block"]
MAX_EDGES_PER_BATCH = 500_000
EDGE_BYTES_PER_TASK = 8 << 20


def find_anchors(entries: DataFrame) -> DataFrame:
    """Return the sorted ``anchors`` of each ``node`` that shares a bucket with another node.

    ``entries`` has columns ``node``, ``bucket`` and ``is_home``, and is scanned twice. Buckets that
    contain only probe entries (``is_home`` is false) are skipped.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("anchor"),
        F.max("is_home").alias("has_resident"),
        count("*").alias("count"),
    )
    shared_buckets = materialize_with_cleanup(
        buckets.filter(col("has_resident") & (col("count") > 1)), "buckets"
    )
    members = lookup_join(
        entries, shared_buckets, ["bucket"], spread_by="node", counts=shared_buckets
    )
    anchors = materialize_with_cleanup(
        members.groupBy("node").agg(sort_array(collect_set("anchor")).alias("anchors")),
        "anchors",
    )
    release(shared_buckets)
    return anchors


def explode_memberships(nodes: DataFrame) -> DataFrame:
    """Explode to one row per node and ``anchor``, with the node's preceding anchors in ``earlier``."""
    exploded = nodes.select("*", posexplode("anchors").alias("place", "anchor"))
    return exploded.withColumn("earlier", F.slice("anchors", 1, col("place"))).drop(
        "anchors", "place"
    )


def assign_block(num_blocks: Column | str) -> Column:
    """Hash-partition the nodes of a group into ``num_blocks`` blocks."""
    return pmod(xxhash64("node"), num_blocks)


def replicate_to_tiles(members: DataFrame, num_paired_blocks: Column) -> DataFrame:
    """Replicate each row to the tiles pairing its ``block`` with its group's first ``num_paired_blocks`` blocks."""
    paired = members.withColumn(
        "partner", explode(sequence(lit(0), num_paired_blocks - 1))
    )
    return paired.withColumns(
        {
            "left_block": least("block", "partner"),
            "right_block": greatest("block", "partner"),
        }
    ).drop("partner")


def get_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right blocks, and a mask of the pairs to compare.

    Each pair is assigned to the first group that contains both nodes, so it is compared exactly once.
    """
    block_ids = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )
    earlier_anchors = tile["earlier"].combine_chunks()
    anchors, anchor_codes = factorize(earlier_anchors.flatten())
    membership = np.zeros((len(block_ids), len(anchors)), np.float32)
    membership[segment_ids(get_list_offsets(earlier_anchors)), anchor_codes] = 1
    is_candidate = membership[left] @ membership[right].T == 0
    return (
        left,
        right,
        np.triu(is_candidate, 1) if np.array_equal(left, right) else is_candidate,
    )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``num_nodes`` nodes with the lowest node index in its connected component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return the component ``root`` of each non-root node, given materialized ``node``-``peer`` edges.

    Each task first contracts its local edges into star graphs, which avoids most passes over the full graph.
    """
    num_partitions = max(math.ceil(estimate_size_bytes(links) / EDGE_BYTES_PER_TASK), 1)
    edges = (
        links.select("node", "peer")
        .filter(col("node") != col("peer"))
        .coalesce(num_partitions)
    )
    return connected_components(
        edges.mapInArrow(_contract_edges, "high binary, low binary")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_PER_BATCH:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    labels = label_components(
        len(nodes),
        *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
    )
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.record_batch(
        {"high": nodes.take(non_roots), "low": nodes.take(labels[non_roots])}
    )


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's node. The join does not handle skew, so each node should have few rows."""
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def with_duplicate_class(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``class_id`` and ``class_size`` to distinct nodes and materialize the result.

    These are the minimum ``first_id`` and the total ``count`` over all nodes with the same root.
    """
    nodes_with_root = materialize_with_cleanup(with_root(nodes, roots), "rooted")
    classes = nodes_with_root.groupBy("root").agg(
        F.min("first_id").alias("class_id"), F.sum("count").alias("class_size")
    )
    classes = materialize_with_cleanup(classes, "classes")
    classified = materialize_with_cleanup(
        lookup_join(nodes_with_root, classes, ["root"], spread_by="node"), "classified"
    )
    release(nodes_with_root, classes)
    return classified
