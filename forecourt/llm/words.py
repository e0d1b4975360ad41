"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from forecourt.llm.arrays import (
    lengths_to_offsets,
    factorize,
    hash_strings,
    get_string_buffers,
    to_string_array,
)

# Character classes. Classes up to MARK count as letters, and those up to DIGIT as word characters.
UPPER, LETTER, MARK, DIGIT, SPACE, OTHER = range(6)
_CHAR_CLASS_PATTERN = regex.compile(
    r"(\p{Lu})|(\p{L})|(\p{M})|(\p{N})|(\p{White_Space})|(.)"
)
_ANY_LETTER = regex.compile(r"\p{L}")

# Articles and forms of "to be" in English, German, French and Spanish.
ARTICLES_AND_COPULAS = (
    "the a an is are was were be "
    "der die das den ein eine ist sind "
    "le la les un une des est sont "
    "el los las una es son"
).split()
# The above plus the most common prepositions, conjunctions and pronouns in the same languages.
FUNCTION_WORDS = (
    ARTICLES_AND_COPULAS
    + (
        "of and to in that it for on with as by this at from or not "
        "und zu von mit sich auf für im dem nicht "
        "de et à en du que qui pour dans par au "
        "y se del por con para su al lo"
    ).split()
)


def _classify_code_points(code_points: list[int] | range) -> np.ndarray:
    return np.array(
        [
            _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex - 1
            for code_point in code_points
        ],
        np.uint8,
    )


_ASCII_CHAR_CLASSES = _classify_code_points(range(256)).tobytes()


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = decode_code_points(data[non_ascii])
    distinct, indices = factorize(code_points)
    char_classes[non_ascii] = np.repeat(
        _classify_code_points(distinct.to_pylist())[indices],
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return char_classes


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order. ``bounds`` holds the per-text offsets."""

    vocabulary: pa.Array
    # For each word, its vocabulary index and its starting byte offset in the concatenated texts.
    index: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.index]

    def places_in(self, terms: list[str]) -> np.ndarray:
        """Return each word's index in ``terms``, or -1 if it is absent."""
        return (
            pc.index_in(self.vocabulary, pa.array(terms, pa.string()))
            .fill_null(-1)
            .to_numpy()[self.index]
        )

    def follow(self, is_separator: np.ndarray, min_separators: int = 1) -> np.ndarray:
        """Flag words that start a text or follow at least ``min_separators`` separator bytes since the previous word.

        An extra trailing entry, always true, marks the end of the last text.
        """
        next_words = np.searchsorted(self.starts, np.flatnonzero(is_separator))
        is_boundary = (
            np.bincount(next_words, minlength=len(self.index) + 1) >= min_separators
        )
        is_boundary[self.bounds] = True
        return is_boundary


def split_words_by_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    """Extract each contiguous run of bytes selected by ``word_mask`` as a word, preserving case."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = word_mask[boundaries[:-1]]
    starts = boundaries[:-1][is_word]
    vocabulary, indices = factorize(
        to_string_array(
            data[word_mask], lengths_to_offsets(np.diff(boundaries)[is_word])
        )
    )
    return Words(vocabulary, indices, starts, np.searchsorted(starts, offsets))


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words made up of Unicode letters and digits."""
    data, offsets = get_string_buffers(texts)
    cased_words = split_words_by_mask(data, offsets, classify_bytes(data) <= DIGIT)
    vocabulary, lowercase_indices = factorize(pc.utf8_lower(cased_words.vocabulary))
    return Words(
        vocabulary,
        lowercase_indices[cased_words.index],
        cased_words.starts,
        cased_words.bounds,
    )


def fill_empty_with_text_hash(
    texts: pa.Array, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fill each empty segment of the ragged ``hashes`` with its full text's hash; return the new hashes and offsets."""
    lengths = np.diff(offsets)
    empty_indices = np.flatnonzero(lengths == 0)
    return np.insert(
        hashes, offsets[empty_indices], hash_strings(texts.take(empty_indices))
    ), lengths_to_offsets(np.maximum(lengths, 1))


def has_letter(texts: pa.Array) -> np.ndarray:
    """Return whether each text contains a Unicode letter."""
    return np.array(
        [_ANY_LETTER.search(text) is not None for text in texts.to_pylist()], bool
    )
