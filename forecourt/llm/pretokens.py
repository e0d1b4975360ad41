r"""BPE pre-tokenisation: split texts into the pre-tokens within which byte pairs are merged.

The output equals the matches of ``SPLIT_PATTERN``. Boundaries depend only on the classes of adjacent
characters, so splitting is vectorised across texts, which is several times faster than regex matching.
"""

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import factorize, get_string_buffers, to_string_array
from forecourt.llm.words import LETTER, MARK, OTHER, SPACE, UPPER, Words, classify_bytes

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_PATTERN_CHAR_CLASSES = bytes.maketrans(bytes([UPPER, MARK]), bytes([LETTER, OTHER]))


def pretokenize(texts: pa.Array) -> Words:
    """Split ``texts`` into pre-tokens. Concatenating the pre-tokens reproduces the input."""
    data, offsets = get_string_buffers(texts)
    char_classes = np.frombuffer(
        classify_bytes(data).tobytes().translate(_PATTERN_CHAR_CLASSES), np.uint8
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_start[offsets] = False

    # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
    last_spaces = np.flatnonzero(is_start[1:] & (char_classes == SPACE))
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = is_start[offsets] = True

    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    remaining_bytes = (
        offsets[np.searchsorted(offsets, apostrophes, side="right")] - apostrophes
    )
    for contraction in CONTRACTIONS:
        candidates = apostrophes[remaining_bytes >= len(contraction)]
        matches = candidates[
            (
                data[candidates[:, None] + np.arange(len(contraction))]
                == list(contraction)
            ).all(axis=1)
        ]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True

    boundaries = np.flatnonzero(is_start)
    return Words(
        *factorize(to_string_array(data, boundaries, binary=True)),
        boundaries[:-1],
        np.searchsorted(boundaries, offsets),
    )
