"""Cluster near-duplicate documents using candidate buckets and an expensive pairwise comparison.

Each group member is first compared with its anchor, which resolves a group of near duplicates with
one comparison per member. Only members that remain in different classes are then compared in tiles.
The resulting classes are the same as if every pair in every group had been compared.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from forecourt.llm.arrays import (
    lengths_to_offsets,
    factorize,
    to_hash_arrays,
    disambiguate_repeated_hashes,
    iter_segments,
    reduce_segments,
    to_list_array,
)
from forecourt.llm.batches import Array, map_batches, map_texts
from forecourt.llm.candidates import (
    TILE_KEY,
    assign_block,
    replicate_to_tiles,
    find_anchors,
    find_component_roots,
    explode_memberships,
    get_candidate_pairs,
    with_duplicate_class,
    with_root,
)
from forecourt.llm.corpus import (
    DOCUMENT_KEY,
    deduplicate_documents,
    key_columns,
    materialize_with_cleanup,
)
from forecourt.operators.skew import lookup_join, repartition_small_input
from forecourt.sources.scratch import release

# Target documents per block. Blocks that reach BLOCK_ITEMS items hold fewer, down to about four.
BLOCK_DOCUMENTS = 128
BLOCK_ITEMS = 40_000
# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Matcher:
    """A strategy for matching near duplicates.

    ``items`` maps texts to a ragged array of hashes, at least one per text. ``buckets`` returns the buckets
    for one text's items. ``accepts`` compares two texts' items and must reject any pair whose overlap ratio
    is below ``threshold`` for either text, since those pairs may be filtered out before it is called.
    """

    items: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    buckets: Callable[[np.ndarray], np.ndarray]
    accepts: Callable[[np.ndarray, np.ndarray], bool]
    threshold: float


def find_duplicate_classes(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (lowest id in its class), ``class_size`` in rows, and ``kept``.

    ``kept`` is true for exactly one row per class, whose id equals ``class_id``. Null ids sort last.
    """
    rows, nodes = _assign_classes(docs, matcher)
    canonical = col("class_id")
    return lookup_join(
        rows.select("node", "doc_id", "row"),
        nodes,
        ["node"],
        spread_by="row",
        counts=nodes,
    ).select(
        "doc_id",
        canonical["doc_id"].alias("class_id"),
        "class_size",
        (canonical["row"] == col("row")).alias("kept"),
    )


def drop_duplicates(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the unmodified row of each class that ``find_duplicate_classes`` marks as ``kept``."""
    rows, nodes = _assign_classes(docs, matcher)
    release(rows)
    canonical_keys = (
        nodes.filter(col("node") == col("root"))
        .select("class_id.*")
        .select(DOCUMENT_KEY)
    )
    return (
        deduplicate_documents(docs)
        .join(canonical_keys, DOCUMENT_KEY)
        .select("document.*")
    )


def _assign_classes(docs: DataFrame, matcher: Matcher) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their row ids and nodes, and the nodes with the canonical row of their class."""

    def compute_sketches(texts: pa.Array) -> list[Array]:
        items = list(iter_segments(*matcher.items(texts)))
        buckets = [matcher.buckets(doc_items) for doc_items in items]
        digests = [xxhash.xxh3_128_digest(doc_items) for doc_items in items]
        return [
            digests,
            to_list_array(
                np.concatenate(buckets),
                lengths_to_offsets([len(doc_buckets) for doc_buckets in buckets]),
            ),
        ]

    docs = docs.select("doc_id", "text")
    sketches = map_texts(
        repartition_small_input(docs).select(*key_columns(), "*"),
        compute_sketches,
        "node binary, buckets array<long>",
    )
    rows = materialize_with_cleanup(
        sketches.withColumn("row", monotonically_increasing_id()), "sketches"
    )
    nodes = rows.groupBy("node").agg(
        F.min(struct(*DOCUMENT_KEY, "row", "doc_id")).alias("first_id"),
        count("*").alias("count"),
        first("buckets").alias("buckets"),
    )
    nodes = materialize_with_cleanup(nodes, "nodes")
    anchors = find_anchors(
        nodes.select(
            "node", explode("buckets").alias("bucket"), lit(True).alias("is_home")
        )
    )
    candidates = anchors.join(nodes.select("node", "first_id.*"), "node")
    texts = (
        deduplicate_documents(docs)
        .join(candidates, DOCUMENT_KEY)
        .select("node", "anchors", "document.text")
    )
    node_items = materialize_with_cleanup(
        map_texts(
            texts,
            lambda batch: [to_list_array(*matcher.items(batch))],
            "items array<long>",
        ),
        "contents",
    )

    anchor_links = materialize_with_cleanup(
        _link_to_anchors(node_items, matcher), "links"
    )
    roots = find_component_roots(anchor_links)
    tile_links = _link_in_tiles(node_items, roots, matcher)
    if not tile_links.isEmpty():
        roots = find_component_roots(anchor_links.unionByName(tile_links))
    classified = with_duplicate_class(nodes.drop("buckets"), roots)
    release(nodes, anchors, node_items, anchor_links, tile_links)
    return rows, classified


def _link_to_anchors(node_items: DataFrame, matcher: Matcher) -> DataFrame:
    def verify_pairs(pairs: pa.RecordBatch) -> Iterator[list[Array]]:
        is_match = list(
            map(
                matcher.accepts,
                to_hash_arrays(pairs["items"]),
                to_hash_arrays(pairs["anchor_items"]),
            )
        )
        yield pairs.select(["node", "anchor"]).filter(
            pa.array(is_match, pa.bool_())
        ).columns

    members = (
        explode_memberships(node_items)
        .filter(col("node") != col("anchor"))
        .drop("earlier")
    )
    anchors = node_items.filter(array_contains("anchors", col("node")))
    anchors = anchors.select(
        col("node").alias("anchor"), col("items").alias("anchor_items")
    )
    pairs = lookup_join(
        members,
        anchors,
        ["anchor"],
        spread_by="node",
        counts=members.groupBy("anchor").count(),
    )
    return map_batches(pairs, verify_pairs, "node binary, peer binary")


def _link_in_tiles(
    node_items: DataFrame, roots: DataFrame, matcher: Matcher
) -> DataFrame:
    """Find and materialize the links between classes that share a group.

    A group's *core* is its class with the highest load. It takes the last blocks, which are not paired with each other.
    """
    load = greatest(
        lit(1 / BLOCK_DOCUMENTS), least(size("items") / BLOCK_ITEMS, lit(0.25))
    )
    node_loads = with_root(
        node_items.select("node", "anchors", load.alias("load")), roots
    )
    classes = explode_memberships(node_loads).groupBy("anchor", "root")
    groups = classes.agg(
        F.sum("load").alias("load"), count("*").alias("count")
    ).groupBy("anchor")
    groups = groups.agg(
        max_by("root", "load").alias("core"),
        ceil(F.max("load")).alias("core_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("other_blocks"),
        F.sum("count").alias("count"),
    )
    unresolved_groups = materialize_with_cleanup(
        groups.filter(col("other_blocks") > 0), "groups"
    )

    members = explode_memberships(with_root(node_items, roots))
    members = lookup_join(
        members,
        unresolved_groups,
        ["anchor"],
        spread_by="node",
        counts=unresolved_groups,
    )
    in_core = col("root") == col("core")
    num_other_blocks = col("other_blocks")
    block = when(in_core, num_other_blocks + assign_block("core_blocks")).otherwise(
        assign_block(num_other_blocks)
    )
    num_paired_blocks = num_other_blocks + when(in_core, 0).otherwise(
        col("core_blocks")
    )
    tiles = replicate_to_tiles(members.withColumn("block", block), num_paired_blocks)
    tiles = tiles.select(*TILE_KEY, "block", "earlier", "root", "items").groupBy(
        TILE_KEY
    )
    links = materialize_with_cleanup(
        tiles.applyInArrow(
            lambda tile: _merge_classes(tile, matcher), "node binary, peer binary"
        ),
        "links",
    )
    release(unresolved_groups)
    return links


def _merge_classes(tile: pa.Table, matcher: Matcher) -> pa.Table:
    """Compare a tile's candidate pairs and return one link for each merge of two classes."""
    left, right, is_candidate = get_candidate_pairs(tile)
    roots, classes = factorize(tile["root"].combine_chunks())
    items = to_hash_arrays(tile["items"].combine_chunks())
    sizes = np.array([len(doc_items) for doc_items in items])
    offsets = lengths_to_offsets(sizes)
    distinct_items, codes = factorize(
        np.concatenate([disambiguate_repeated_hashes(doc_items) for doc_items in items])
    )
    merged_pairs = []
    for row, row_mask in zip(left, is_candidate, strict=True):
        candidates = right[row_mask & (classes[right] != classes[row])]
        if not len(candidates):
            continue
        row_has_item = np.zeros(len(distinct_items), bool)
        row_has_item[codes[offsets[row] : offsets[row + 1]]] = True
        overlaps = reduce_segments(row_has_item.take(codes), offsets)[
            candidates
        ] / np.maximum(sizes[candidates], sizes[row])
        for candidate in candidates[overlaps >= matcher.threshold - TOLERANCE]:
            if classes[candidate] != classes[row] and matcher.accepts(
                items[row], items[candidate]
            ):
                merged_pairs.append((classes[candidate], classes[row]))
                classes = np.where(classes == classes[candidate], classes[row], classes)
    nodes, peers = np.array(merged_pairs, int).reshape(-1, 2).T
    return pa.table({"node": roots.take(nodes), "peer": roots.take(peers)})
