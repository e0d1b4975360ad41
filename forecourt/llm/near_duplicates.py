"""Near-duplicate detection using Order MinHash (Marçais et al., 2019), verified by banded alignment.

For each hash table, the sketch selects the few shingles with the lowest hashes, treating repeated
occurrences as distinct, and records them in text order. Texts therefore collide in a table only if they
share shingles *and* their order. Candidates are linked if their word-level edit similarity,
``1 - distance / max_length``, reaches the threshold. Each connected component is a duplicate class.

For a pair whose shingles have Jaccard similarity J and appear in the same order, the false negative
probability is ``(1 - J ** minima) ** tables``: by default 3e-8 at 0.8 and 4% at 0.5.

Case, punctuation and whitespace are ignored. A text shorter than the shingle size forms a single shingle.
A text without words matches only exact duplicates, and null is treated as an empty string.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.alignment import edit_distance
from forecourt.llm.arrays import hash_ngrams, disambiguate_repeated_hashes, mix64
from forecourt.llm.duplicate_classes import (
    TOLERANCE,
    Matcher,
    drop_duplicates,
    find_duplicate_classes,
)
from forecourt.llm.words import tokenize_words, fill_empty_with_text_hash


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch parameters and the edit similarity threshold for near duplicates."""

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 3
    tables: int = 24

    def sketch(self, token_hashes: np.ndarray) -> np.ndarray:
        """Compute one LSH bucket per table from a text's word hashes."""
        shingles = mix64(
            disambiguate_repeated_hashes(
                hash_ngrams(token_hashes, min(self.shingle_words, len(token_hashes)))
            )
        )
        permuted_hashes = self._orders[:, None] * shingles.astype(np.uint32)
        min_indices = np.empty((self.tables, min(self.minima, len(shingles))), int)
        for indices in min_indices.T:
            indices[:] = permuted_hashes.argmin(axis=1)
            permuted_hashes[np.arange(self.tables), indices] = 0xFFFFFFFF
        min_indices.sort(axis=1)
        return (
            shingles[min_indices] @ self._place_factors[: min_indices.shape[1]]
            + self._orders
        )

    def accepts(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sequences of word hashes meet the edit similarity threshold."""
        max_distance = int(
            (1 - self.threshold + TOLERANCE) * max(len(left), len(right))
        )
        return edit_distance(left, right, max_distance) is not None

    def matcher(self) -> Matcher:
        """Build the ``Matcher`` that tokenizes, sketches and verifies documents."""
        return Matcher(word_hashes, self.sketch, self.accepts, self.threshold)

    @cached_property
    def _orders(self) -> np.ndarray:
        """One multiplier per table. Each is odd, so multiplying by it permutes the hashes."""
        return mix64(np.arange(self.tables)).astype(np.uint32) | 1

    @cached_property
    def _place_factors(self) -> np.ndarray:
        return mix64(self.tables + np.arange(self.minima)) | 1


DEFAULT_SKETCH = OrderMinHash()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes as a ragged array of values and offsets."""
    words = tokenize_words(texts)
    return fill_empty_with_text_hash(texts, words.hashes(), words.bounds)


def find_near_duplicate_classes(
    docs: DataFrame, minhash: OrderMinHash = DEFAULT_SKETCH
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the lowest id in the class), ``class_size`` and ``kept`` for each row.

    Exactly one row per class is kept, even with duplicate rows or ids. Null ids sort last.
    """
    return find_duplicate_classes(docs, minhash.matcher())


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = DEFAULT_SKETCH
) -> DataFrame:
    """Keep one row per near-duplicate class, preserving all columns."""
    return drop_duplicates(docs, minhash.matcher())
