"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Articles and forms of "to be" are frequent in prose and rare in menus and banners. Each such *anchor*
and the chain of content words after it form one signature; a fingerprint is the set of a text's
signatures. The first word is also an anchor. After a long gap without anchors, as in tables or
other languages, fallback anchors are selected by hash so that the fingerprint covers the whole text.

Case and punctuation are ignored. A text without words gets one signature, a hash of its bytes, and null is
treated as the empty string. Equal texts therefore have equal fingerprints, and no fingerprint is empty.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    log,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, LongType

from forecourt.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    segment_ids,
    iter_segments,
    reduce_segments,
    mix64,
    to_list_array,
)
from forecourt.llm.batches import apply_text_udf
from forecourt.llm.duplicate_classes import TOLERANCE, Matcher, find_duplicate_classes
from forecourt.llm.words import (
    ARTICLES_AND_COPULAS,
    FUNCTION_WORDS,
    tokenize_words,
    fill_empty_with_text_hash,
)

SIGNATURE_BITS = 48
# Number of most frequent signatures to rank for prefix filtering. The ordering does not affect the matches.
RANKED_SIGNATURES = 50_000


@dataclass(frozen=True)
class SpotSigs:
    """Signature extraction settings and the Jaccard similarity threshold for near duplicates."""

    anchors: tuple[str, ...] = tuple(ARTICLES_AND_COPULAS)
    # Words skipped when building chains.
    stop_words: tuple[str, ...] = tuple(FUNCTION_WORDS)
    chain_length: int = 3
    spot_distance: int = 1
    # After this many words without an anchor, one in ``stand_in_rate`` words becomes a fallback anchor.
    max_gap: int = 32
    stand_in_rate: int = 6
    threshold: float = 0.8

    def signatures(self, text: Column | str) -> Column:
        """Return a text's distinct signatures as a sorted array."""
        return apply_text_udf(
            text,
            lambda texts: to_list_array(*self.extract(texts)),
            ArrayType(LongType()),
        )

    def length_partition(self, signatures: Column | str) -> Column:
        """Return a signature set's length partition. Near duplicates fall in the same or adjacent partitions."""
        return floor(log(size(signatures)) / self._partition_width())

    def are_near_duplicates(self, left: Column | str, right: Column | str) -> Column:
        """Check whether two signature sets meet the threshold, skipping pairs more than one length partition apart."""
        is_candidate = (
            F.abs(self.length_partition(left) - self.length_partition(right)) <= 1
        )
        return is_candidate & (likeness(left, right, self.threshold) >= self.threshold)

    def extract(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract each text's sorted, distinct signatures as a ragged array of (values, offsets)."""
        words = tokenize_words(texts)
        hashes = words.hashes()
        text_ids = segment_ids(words.bounds)
        positions = np.arange(len(hashes))
        is_anchor = (words.places_in(list(self.anchors)) >= 0) | (
            positions == words.bounds[text_ids]
        )
        gaps = positions - np.maximum.accumulate(np.where(is_anchor, positions, 0))
        anchor_positions = np.flatnonzero(
            is_anchor | ((gaps > self.max_gap) & (hashes % self.stand_in_rate == 0))
        )

        content_positions = np.append(
            np.flatnonzero(words.places_in(list(self.stop_words)) < 0), len(hashes)
        )
        base_indices = (
            np.searchsorted(content_positions, anchor_positions, side="right") - 1
        )
        chain_hashes = hashes[anchor_positions]
        text_ends = words.bounds[text_ids[anchor_positions] + 1]
        for step in range(1, self.chain_length + 1):
            next_positions = content_positions.take(
                base_indices + step * self.spot_distance, mode="clip"
            )
            chain_hashes = chain_hashes * GOLDEN_RATIO_64 + hashes.take(
                next_positions, mode="clip"
            ) * (next_positions < text_ends)

        chain_hashes, offsets = fill_empty_with_text_hash(
            texts, chain_hashes, np.searchsorted(anchor_positions, words.bounds)
        )
        signatures = mix64(chain_hashes) >> (64 - SIGNATURE_BITS)
        for segment in iter_segments(signatures, offsets):
            segment.sort()
        is_first_occurrence = np.append(True, signatures[1:] != signatures[:-1])
        is_first_occurrence[offsets[:-1]] = True
        return signatures[is_first_occurrence], lengths_to_offsets(
            reduce_segments(is_first_occurrence, offsets)
        )

    def buckets(
        self, signatures: np.ndarray, frequencies: dict[int, int]
    ) -> np.ndarray:
        """Return a set's inverted index keys: its rarest signatures, combined with its length partition and the next.

        Any two sets that meet the threshold share a key, so this prefix filter has no false negatives.
        """
        by_frequency = sorted(
            signatures.tolist(), key=lambda signature: frequencies.get(signature, 0)
        )
        min_overlap = math.ceil(self.threshold * len(by_frequency) - TOLERANCE)
        prefix = np.array(
            by_frequency[: len(by_frequency) - min_overlap + 1], np.uint64
        )
        partition = int(math.log(len(by_frequency)) / self._partition_width())
        return (prefix + mix64(np.array([partition, partition + 1]))[:, None]).ravel()

    def accepts(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two signature sets meet the threshold, returning early if their sizes rule out a match."""
        min_size, max_size = sorted((len(left), len(right)))
        if min_size / max_size < self.threshold:
            return False
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap / (min_size + max_size - overlap) >= self.threshold

    def _partition_width(self) -> float:
        return 0.001 - math.log(self.threshold)


DEFAULT_SPOTS = SpotSigs()


def format_fingerprint(signatures: Column | str) -> Column:
    """Format a signature set as space-separated hexadecimal numbers."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def likeness(
    left: Column | str, right: Column | str, min_size_ratio: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if their size ratio is below ``min_size_ratio``."""
    sizes = size(left), size(right)
    overlap = size(array_intersect(left, right))
    return when(
        least(*sizes) / greatest(*sizes) >= min_size_ratio,
        overlap / (sum(sizes) - overlap),
    ).otherwise(0.0)


def compare_texts(
    df: DataFrame, other_columns: list[str], spotsigs: SpotSigs = DEFAULT_SPOTS
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_columns``.

    Each of these columns is replaced by a struct of ``text``, ``fingerprint`` and ``length_partition``.
    The ``other_columns`` structs also include ``likeness`` (Jaccard similarity to ``text``) and ``is_near_duplicate``.
    """

    def build_signature_struct(name: str) -> Column:
        return struct(
            col(name).alias("text"), spotsigs.signatures(name).alias("signatures")
        )

    def build_result_struct(name: str) -> Column:
        signatures = col(name)["signatures"]
        reference = col("text")["signatures"]
        fields = {
            "text": col(name)["text"],
            "fingerprint": format_fingerprint(signatures),
            "length_partition": spotsigs.length_partition(signatures),
        }
        if name in other_columns:
            fields |= {
                "likeness": likeness(reference, signatures),
                "is_near_duplicate": spotsigs.are_near_duplicates(
                    reference, signatures
                ),
            }
        return struct(*(value.alias(field) for field, value in fields.items()))

    text_columns = ["text", *other_columns]
    df = df.withColumns({name: build_signature_struct(name) for name in text_columns})
    return df.withColumns({name: build_result_struct(name) for name in text_columns})


def find_matching_classes(
    docs: DataFrame, spotsigs: SpotSigs = DEFAULT_SPOTS
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` (true for one row per class) for each row.

    Classes are the connected components of all pairs whose fingerprints meet the similarity threshold.
    """
    counts = (
        docs.select(explode(spotsigs.signatures("text")).alias("signature"))
        .groupBy("signature")
        .count()
    )
    top_signatures = (
        counts.filter(col("count") > 1)
        .orderBy(desc("count"), "signature")
        .limit(RANKED_SIGNATURES)
    )
    frequencies = dict(zip(*top_signatures.toArrow().to_pydict().values(), strict=True))
    matcher = Matcher(
        spotsigs.extract,
        lambda signatures: spotsigs.buckets(signatures, frequencies),
        spotsigs.accepts,
        spotsigs.threshold,
    )
    return find_duplicate_classes(docs, matcher)
