"""Heuristic labelling functions for text quality. Each votes good or bad, or abstains; none is reliable alone."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import (
    hash_ngrams,
    segment_ids,
    reduce_segments,
    mix64,
    is_duplicate,
    get_string_buffers,
)
from forecourt.llm.words import (
    FUNCTION_WORDS,
    MARK,
    OTHER,
    SPACE,
    UPPER,
    Words,
    classify_bytes,
    tokenize_words,
)

BAD, ABSTAIN, GOOD = range(3)
# Punctuation that is common in ordinary prose, so it is not counted as symbols.
PUNCTUATION = b".,;:'\"()-?"


@dataclass(frozen=True)
class Labeller:
    """Labelling function that votes good or bad when a metric reaches or passes the corresponding threshold."""

    measure: str
    good: float
    bad: float
    # Abstain on shorter texts, where the metric is unreliable.
    min_words: int = 1

    def vote(self, metrics: dict[str, np.ndarray]) -> np.ndarray:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN`` for each text."""
        normalized = (metrics[self.measure] - self.good) / (self.bad - self.good)
        is_short = metrics["words"] < self.min_words
        return np.select(
            [is_short, normalized <= 0, normalized >= 1], [ABSTAIN, GOOD, BAD], ABSTAIN
        )


# The overlap is intentional: the label model estimates accuracies from agreement between labellers.
LABELLERS = (
    Labeller("letters", good=0.92, bad=0.88, min_words=5),
    Labeller("symbols", good=0.01, bad=0.04),
    Labeller("words_after_symbols", good=0.03, bad=0.2),
    Labeller("doubled_marks", good=0.005, bad=0.04),
    Labeller("capitals", good=0.1, bad=0.4, min_words=3),
    Labeller("function_words", good=0.15, bad=0.08, min_words=15),
    Labeller("repeated_words", good=0.7, bad=0.85, min_words=10),
    Labeller("echoed_words", good=0.2, bad=0.35, min_words=10),
    Labeller("repeated_phrases", good=0.1, bad=0.3, min_words=10),
    Labeller("repeated_lines", good=0.05, bad=0.3, min_words=10),
)


def is_repeated_ngram(words: Words, hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return whether the n-gram ending at each word occurred earlier in the same text."""
    salted = hashes + mix64(segment_ids(words.bounds))
    return is_duplicate(hash_ngrams(np.pad(salted, (ngram_size - 1, 0)), ngram_size))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute each text's word count (``words``) and quality metrics, as fractions of non-whitespace bytes or words."""
    words, (data, offsets) = tokenize_words(texts), get_string_buffers(texts)
    byte_classes = classify_bytes(data)
    hashes = words.hashes()
    text_ids = segment_ids(words.bounds)
    is_punct_or_symbol = byte_classes == OTHER
    is_symbol = is_punct_or_symbol & (data < 0x80)
    is_symbol[is_symbol] = ~np.isin(data[is_symbol], list(PUNCTUATION))
    is_doubled = is_punct_or_symbol & (data == np.roll(data, 1))
    is_doubled[offsets[offsets < len(data)]] = False
    after_symbol = words.follow(is_symbol)
    after_symbol[words.bounds] = False

    text_word_keys = text_ids * len(words.vocabulary) + words.index
    is_nearby_repeat = np.zeros(len(hashes), bool)
    for distance in (1, 2, 3, 4):
        is_nearby_repeat[distance:] |= (
            text_word_keys[distance:] == text_word_keys[:-distance]
        )
    line_offsets = np.flatnonzero(words.follow(data == ord("\n")))
    is_duplicate_line = is_duplicate(
        reduce_segments(mix64(text_word_keys), line_offsets)
    )

    byte_flags = {
        "letters": byte_classes <= MARK,
        "capitals": byte_classes == UPPER,
        "symbols": is_symbol,
        "doubled_marks": is_doubled,
    }
    word_flags = {
        "words_after_symbols": after_symbol[:-1],
        "function_words": words.places_in(FUNCTION_WORDS) >= 0,
        "repeated_words": is_duplicate(text_word_keys),
        "echoed_words": is_nearby_repeat,
        "repeated_phrases": is_repeated_ngram(words, hashes, 3),
        "repeated_lines": np.repeat(is_duplicate_line, np.diff(line_offsets)),
    }
    non_space_counts = np.maximum(reduce_segments(byte_classes != SPACE, offsets), 1)
    word_counts = np.diff(words.bounds)
    return (
        {"words": word_counts}
        | {
            name: reduce_segments(flags, offsets) / non_space_counts
            for name, flags in byte_flags.items()
        }
        | {
            name: reduce_segments(flags, words.bounds) / np.maximum(word_counts, 1)
            for name, flags in word_flags.items()
        }
    )


def compute_vote_patterns(
    texts: pa.Array, labellers: tuple[Labeller, ...]
) -> np.ndarray:
    """Encode each text's votes as a base-3 integer, with the first labeller as the least significant digit."""
    metrics = measure(texts)
    return sum(labeller.vote(metrics) * 3**i for i, labeller in enumerate(labellers))
