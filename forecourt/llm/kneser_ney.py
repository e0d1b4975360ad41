"""Interpolated Kneser-Ney character n-gram models, trained with Spark and evaluated in NumPy.

The probability of a character ``c`` given the context ``h`` is

    P(c | h) = (mass(hc) + reserve(h) * P(c | h without its first character)) / total(h)

``mass`` is an n-gram's discounted count, and ``reserve`` is the sum of a context's discounts. Highest-order
n-grams use raw counts; lower orders use continuation counts (the number of distinct preceding characters).

A model is two sorted arrays of hashes with their values. Hashing into a fixed number of slots bounds the
model size regardless of corpus size. No n-gram is pruned; values are summed on hash collisions.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    right,
    sequence,
    substring,
    when,
)

from forecourt.llm.arrays import (
    lengths_to_offsets,
    factorize,
    hash_ngrams,
    reduce_segments,
    get_string_buffers,
    to_string_array,
)
from forecourt.llm.words import MARK, classify_bytes, decode_code_points

Model = dict[str, np.ndarray]

_HASH_MODULUS = 2**31 - 1
_HASH_MULTIPLIER = 1_103_515_245
# Base probability for the interpolation, which also covers unseen characters.
UNIFORM_PROBABILITY = 1 / 65_536


def extract_char_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract character n-grams of length ``order``.

    Returns the distinct n-grams as rows of code points, the index of the n-gram ending at each character,
    and per-text offsets. Texts are lowercased and space-padded, and consecutive non-letters collapse to one space.
    """
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(pc.utf8_lower(texts), " ", "")
    )
    is_letter = classify_bytes(data) <= MARK
    keep_mask = is_letter | np.append(False, is_letter[:-1])
    normalized = to_string_array(
        np.where(is_letter, data, ord(" "))[keep_mask],
        lengths_to_offsets(reduce_segments(keep_mask, offsets)),
    )
    lengths = pc.utf8_length(normalized).to_numpy()
    code_points = decode_code_points(
        get_string_buffers(
            pc.binary_join_element_wise(" " * (order - 1), normalized, "")
        )[0]
    )

    starts = np.arange(lengths.sum()) + np.repeat(
        (order - 1) * np.arange(len(texts)), lengths
    )
    unique_hashes, ngram_ids = factorize(hash_ngrams(code_points, order)[starts])
    representative_starts = np.empty(len(unique_hashes), int)
    representative_starts[ngram_ids] = starts
    return (
        code_points[representative_starts[:, None] + np.arange(order)],
        ngram_ids,
        lengths_to_offsets(lengths),
    )


def estimate_parameters(
    counts_df: DataFrame, model_keys: Sequence[str], order: int, num_slots: int
) -> DataFrame:
    """Estimate ``mass``, ``reserve`` and ``total`` for each model and hash ``slot``.

    ``counts_df`` holds the ``count`` of each distinct n-gram (``run``) per model, and ``model_keys`` names the
    columns that identify a model. A value is null if no corresponding n-gram or context hashes to the slot.
    """
    length, count = col("length"), col("count")
    exploded_df = counts_df.withColumn("length", explode(sequence(lit(1), lit(order))))
    extended_df = exploded_df.groupBy(
        *model_keys, length, right("run", length + 1).alias("run")
    ).agg(F.sum(count).alias("count"))
    adjusted_counts = extended_df.groupBy(
        *model_keys, length, right("run", length).alias("run")
    )
    adjusted_counts = adjusted_counts.agg(
        F.sum(when(length == order, count).otherwise(1)).alias("count")
    )

    n1, n2 = (count_if(count == frequency) + 1 for frequency in (1, 2))
    # Small enough to broadcast: one row per model and n-gram length.
    discounts_df = broadcast(
        adjusted_counts.groupBy(*model_keys, length).agg(
            (n1 / (n1 + 2 * n2)).alias("discount")
        )
    )
    hashes = array(
        _hash_ngram_prefix(length, order), _hash_ngram_prefix(length - 1, order)
    )
    hashed_df = adjusted_counts.select(
        *model_keys, length, count, posexplode(hashes).alias("role", "hash")
    )
    is_context = col("role") == 1
    return (
        hashed_df.join(discounts_df, [*model_keys, "length"])
        .groupBy(*model_keys, (col("hash") % num_slots).cast("int").alias("slot"))
        .agg(
            F.sum(when(~is_context, count - col("discount")))
            .cast("float")
            .alias("mass"),
            F.sum(when(is_context, col("discount"))).cast("float").alias("reserve"),
            F.sum(when(is_context, count)).cast("float").alias("total"),
        )
    )


def _hash_ngram_prefix(length: Column, order: int) -> Column:
    """Hash the first ``length`` characters of ``run``. Must match the hash in ``compute_ngram_slots``."""
    prefix_hashes = [lit(1).cast("long")]
    for position in range(1, order + 1):
        prefix_hashes.append(
            (prefix_hashes[-1] + F.ascii(substring("run", position, 1)))
            * _HASH_MULTIPLIER
            % _HASH_MODULUS
        )
    return array(*prefix_hashes)[length]


def compute_ngram_slots(
    ngrams: np.ndarray, num_slots: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the context slots and n-gram slots for each suffix length of ``ngrams``, shortest first."""
    slots_by_order = []
    for length in range(1, ngrams.shape[1] + 1):
        hashes = np.ones(len(ngrams), np.int64)
        for code_points in ngrams.T[-length:]:
            context_hashes = hashes
            hashes = (hashes + code_points) * _HASH_MULTIPLIER % _HASH_MODULUS
        slots_by_order.append(
            (
                (context_hashes % num_slots).astype(np.int32),
                (hashes % num_slots).astype(np.int32),
            )
        )
    return slots_by_order


def build_model(params: pa.Table) -> Model:
    """Convert one model's rows from ``estimate_parameters`` to arrays sorted by slot."""
    params = params.sort_by("slot")
    ngrams, contexts = (
        params.filter(pc.is_valid(params[name])) for name in ("mass", "total")
    )
    columns = {
        "runs": ngrams["slot"],
        "contexts": contexts["slot"],
        "mass": ngrams["mass"],
    }
    columns |= {name: contexts[name] for name in ("reserve", "total")}
    return {name: column.to_numpy() for name, column in columns.items()}


def ngram_probabilities(
    model: Model, slots_by_order: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return P(last character | context) for each n-gram, using the slots from ``compute_ngram_slots``."""

    def lookup(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
        return indices, keys[indices] == queries

    probabilities = np.full(len(slots_by_order[0][0]), UNIFORM_PROBABILITY)
    active_idx = np.arange(len(probabilities))
    for context_slots, ngram_slots in slots_by_order:
        context_idx, has_context = lookup(model["contexts"], context_slots[active_idx])
        active_idx = active_idx[has_context]
        context_idx = context_idx[has_context]
        ngram_idx, has_ngram = lookup(model["runs"], ngram_slots[active_idx])
        numerator = (
            model["mass"][ngram_idx] * has_ngram
            + model["reserve"][context_idx] * probabilities[active_idx]
        )
        probabilities[active_idx] = np.minimum(
            numerator / model["total"][context_idx], 1
        )
    return probabilities
