"""Input features for the toxicity network: whole words and their character n-grams.

Each feature has a learned embedding and a fixed *evidence* score, the log ratio of its frequency in
toxic versus clean training texts. Labels apply to whole texts, in which only a few words may be
toxic, so evidence gives the network a word-level signal from the first training step.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    hash_ngrams,
    hash_strings,
    segment_ids,
    reduce_segments,
    mix64,
    is_duplicate,
    get_string_buffers,
)
from forecourt.llm.words import Words

# N-gram lengths in UTF-8 bytes. Words are first wrapped in the boundary markers "<" and ">".
NGRAM_LENGTHS = (3, 4, 5)
SLOT_BITS = 18
UNKNOWN_SLOT = 1 << SLOT_BITS
EMBEDDING_WIDTH = 4
# Word and n-gram embeddings, word evidence, and the maximum and combined n-gram evidence.
INPUT_WIDTH = 2 * EMBEDDING_WIDTH + 3
# Minimum document frequency. Rarer features would only help memorise the training texts.
MIN_TEXTS = 3
# Evidence is smoothed as if each feature also occurred in this many average texts.
PRIOR_TEXTS = 8


def _hash_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, n-gram hashes by length and start byte (0 if none), and per-word byte offsets."""
    data, offsets = get_string_buffers(pc.binary_join_element_wise("<", words, ">", ""))
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    ngram_hashes = np.zeros((len(NGRAM_LENGTHS), len(data)), np.uint64)
    for row, length in zip(ngram_hashes, NGRAM_LENGTHS, strict=True):
        hashes = hash_ngrams(data, length)
        row[: len(hashes)] = hashes
        row *= remaining_bytes >= length
    return hash_strings(words), ngram_hashes, offsets


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0xD6E8FEB86659FD93) >> (64 - SLOT_BITS)).view(np.int64)


def _document_frequencies(chunks: list[Words]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct feature hashes and the number of texts containing each."""
    partial_counts = []
    for words in chunks:
        text_ids = segment_ids(words.bounds)
        is_first = ~is_duplicate(text_ids * len(words.vocabulary) + words.index)
        word_hashes, ngram_hashes, offsets = _hash_features(
            words.vocabulary.take(words.index[is_first])
        )
        word_salts = mix64(text_ids[is_first])
        for hashes, salts in [
            (word_hashes, word_salts),
            *((row, np.repeat(word_salts, np.diff(offsets))) for row in ngram_hashes),
        ]:
            partial_counts.append(
                np.unique_counts(hashes[(hashes != 0) & ~is_duplicate(hashes + salts)])
            )
    features, indices = np.unique_inverse(
        np.concatenate([part.values for part in partial_counts])
    )
    return features, np.bincount(
        indices, np.concatenate([part.counts for part in partial_counts])
    )


def count_features(
    clean: list[Words], toxic: list[Words]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hash table and the clean and toxic document frequencies of each slot.

    On a slot collision, the feature with the highest evidence is kept.
    """
    frequencies_by_label = [_document_frequencies(clean), _document_frequencies(toxic)]
    features = np.unique_counts(
        np.concatenate([hashes for hashes, _ in frequencies_by_label])
    ).values
    counts = np.zeros((2, len(features)), np.float32)
    for row, (hashes, frequencies) in zip(counts, frequencies_by_label, strict=True):
        row[np.searchsorted(features, hashes)] = frequencies
    ranked = np.argsort(-compute_toxicity_evidence(counts), kind="stable")
    ranked = ranked[counts.sum(axis=0)[ranked] >= MIN_TEXTS]
    slots, best_ranks = np.unique(_hash_to_slots(features[ranked]), return_index=True)
    table = np.zeros(UNKNOWN_SLOT + 1, np.uint64)
    table_counts = np.zeros((2, UNKNOWN_SLOT + 1), np.float32)
    # Hash 0 is the sentinel for "no n-gram", so looking it up must not match.
    table[0] = 1
    table[slots], table_counts[:, slots] = (
        features[ranked[best_ranks]],
        counts[:, ranked[best_ranks]],
    )
    return table, table_counts


def compute_toxicity_evidence(
    counts: np.ndarray, leave_out_label: int | None = None
) -> np.ndarray:
    """Return each feature's smoothed toxic-to-clean log frequency ratio, floored at 0.

    For a training text, pass its label as ``leave_out_label`` to use leave-one-out counts. The network
    then learns how well the evidence generalises to unseen texts.
    """
    toxic_share = (counts[1].sum() + 1) / (counts.sum() + 2)
    clean, toxic = (
        np.maximum(row - (label == leave_out_label), 0)
        for label, row in enumerate(counts)
    )
    return np.maximum(
        np.log(
            (toxic / toxic_share + PRIOR_TEXTS)
            / (clean / (1 - toxic_share) + PRIOR_TEXTS)
        ),
        0,
    )


@dataclass(frozen=True)
class Spelling:
    """Hash table slots for a batch of words (``whole``) and their character n-grams (``runs``)."""

    whole: np.ndarray
    runs: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, table: np.ndarray) -> "Spelling":
        """Look up the features of ``words`` in the hash table built by ``count_features``."""

        def lookup_slots(hashes: np.ndarray) -> np.ndarray:
            slots = _hash_to_slots(hashes)
            return np.where(table.take(slots) == hashes, slots, UNKNOWN_SLOT)

        word_hashes, ngram_hashes, offsets = _hash_features(words)
        return cls(lookup_slots(word_hashes), lookup_slots(ngram_hashes), offsets)

    def inputs(self, embeddings: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        """Return one row of ``INPUT_WIDTH`` values per word, plus a final row of zeros for padding."""
        ngram_embeddings = (
            reduce_segments(embeddings.take(self.runs, axis=0).sum(axis=0), self.bounds)
            / self._lengths()
        )
        ngram_evidence = evidence.take(self.runs)
        max_evidence = reduce_segments(
            ngram_evidence.max(axis=0), self.bounds, np.maximum
        )
        combined_evidence = np.log1p(
            reduce_segments(
                np.square(np.square(ngram_evidence)).sum(axis=0), self.bounds
            )
        )
        columns = [
            embeddings[self.whole],
            ngram_embeddings,
            evidence[self.whole],
            max_evidence,
            combined_evidence,
        ]
        return np.pad(np.column_stack(columns), ((0, 1), (0, 0)))

    def adjust(self, embeddings: np.ndarray, input_delta: np.ndarray) -> None:
        """Backpropagate the per-word ``input_delta`` to the embeddings, updating them in place."""
        ngram_delta = (
            input_delta[:, EMBEDDING_WIDTH : 2 * EMBEDDING_WIDTH] / self._lengths()
        )
        np.add.at(embeddings, self.whole, input_delta[:, :EMBEDDING_WIDTH])
        for column, delta in zip(embeddings.T, ngram_delta.T, strict=True):
            np.add.at(
                column,
                self.runs.ravel(),
                np.tile(np.repeat(delta, np.diff(self.bounds)), len(self.runs)),
            )
        embeddings[UNKNOWN_SLOT] = 0

    def _lengths(self) -> np.ndarray:
        return np.diff(self.bounds).astype(np.float32)[:, None]
