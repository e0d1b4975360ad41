"""NumPy helpers for hashing and ragged arrays.

A ragged array is a flat array plus ``offsets``: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute an order-dependent hash of each n-gram in an array of unsigned values."""
    n_ngrams = max(len(values) - ngram_size + 1, 0)
    hashes = np.full(n_ngrams, ngram_size, np.uint64)
    for offset in range(ngram_size):
        hashes *= GOLDEN_RATIO_64
        hashes += values[offset : offset + n_ngrams]
    return hashes


def disambiguate_repeated_hashes(hashes: np.ndarray) -> np.ndarray:
    """Make duplicate hashes distinct by adding their occurrence index, giving set operations multiset semantics."""
    sorted_hashes = np.sort(hashes)
    is_repeat = sorted_hashes[1:] == sorted_hashes[:-1]
    if not is_repeat.any():
        return hashes
    indices = np.arange(len(hashes), dtype=np.uint64)
    run_starts = np.maximum.accumulate(
        np.where(np.append(False, is_repeat), 0, indices)
    )
    unique_hashes = hashes.copy()
    unique_hashes[np.argsort(hashes, kind="stable")] += indices - run_starts
    return unique_hashes


def factorize(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index into them."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def is_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking duplicates after their first occurrence."""
    running_max = np.maximum.accumulate(factorize(values)[1])
    return np.diff(running_max, prepend=-1) == 0


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Return each value's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def iter_segments(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over the segments of a ragged array."""
    return (values[start:end] for start, end in pairwise(offsets.tolist()))


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment with ``ufunc`` (sum by default); zero for empty segments. Booleans are cast to integers."""
    dtype = np.int32 if values.dtype == bool else values.dtype
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_segments = np.flatnonzero(np.diff(offsets))
    if len(nonempty_segments):
        result[nonempty_segments] = ufunc.reduceat(
            values, offsets[nonempty_segments], dtype=dtype
        )
    return result


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to Arrow lists, reinterpreting uint64 as int64 since Spark has no unsigned integers."""
    if isinstance(values, np.ndarray):
        values = pa.array(
            values.view(np.int64) if values.dtype == np.uint64 else values
        )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(list_array: pa.ListArray) -> np.ndarray:
    """Return the offsets into ``list_array.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(list_array.value_lengths().fill_null(0).to_numpy())


def to_hash_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    """Convert the output of ``to_list_array`` back to one uint64 hash array per list."""
    return list(
        iter_segments(
            list_array.flatten().to_numpy().view(np.uint64),
            get_list_offsets(list_array),
        )
    )


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, binary: bool = False
) -> pa.Array:
    """Wrap a ragged byte array as an Arrow string or binary array without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary() if binary else pa.string(), len(offsets) - 1, buffers
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string array. The array must not contain nulls."""
    _, raw_offsets, data = strings.buffers()
    dtype = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(raw_offsets, dtype, strings.offset + len(strings) + 1)[
        strings.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
