"""Byte-level BPE tokenization of a corpus that encodes each distinct word only once.

1. Split texts into pre-tokens (called words here) and group by word.
2. Encode each distinct word. The result is the *lexicon*, a table of unbounded size.
3. Join the token ids back. Word frequencies are highly skewed, so a bounded set of the most frequent
   words is broadcast, while the remaining rare words are exploded with their positions and shuffled.
4. Reassemble each document by position. Documents are shuffled as varint-encoded word indices (the
   ``outline`` column, about two bytes per word), so neither texts nor token ids are shuffled in full.

Decoding looks up ids in a broadcast table of token bytes, whose size is bounded by the vocabulary.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    first,
    floor,
    greatest,
    inline,
    lit,
    log2,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
)

from forecourt.llm import arrays
from forecourt.llm.batches import (
    Array,
    chunk_slices,
    limit_arrow_batch_size,
    map_batches,
    map_texts,
    sanitize_text,
)
from forecourt.llm.corpus import DOCUMENT_KEY, key_columns, materialize_with_cleanup
from forecourt.llm.pretokens import pretokenize
from forecourt.llm.ranks import Ranks, encode_word
from forecourt.llm.words import Words
from forecourt.operators.skew import lookup_join, repartition_small_input
from forecourt.sources.scratch import release

# Memory budget for the broadcast words and their token ids.
COMMON_BYTES = 48 << 20
# Common words are identified by their index in the broadcast table. Index 0 is reserved for rare words.
RARE = 0
# Chunk size for encoded word indices, equivalent to about 1 MB of text.
OUTLINE_BYTES = 300_000
# Each word occurrence is hashed by text and position into PLACE_MARKS buckets; SEVERAL_PLACES means multiple buckets.
PLACE_MARKS = 256
SEVERAL_PLACES = -1


def encode_documents(
    docs: DataFrame, ranks: Ranks, max_broadcast_bytes: int = COMMON_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text. Null or empty text has no tokens.

    Special tokens are not recognized. ``doc_id`` may be null or non-unique, and duplicate rows are preserved.
    ``max_broadcast_bytes`` affects only the query plan. ``docs`` is scanned three times.
    """
    return _encode(
        docs, ranks, max_broadcast_bytes, lambda ids: [ids], "ids array<int>"
    )


def encode_and_decode(
    docs: DataFrame, ranks: Ranks, max_broadcast_bytes: int = COMMON_BYTES
) -> DataFrame:
    """Like ``encode_documents``, but also return the ``packed`` token ids and the ``decoded`` bytes.

    Packed ids are little-endian unsigned 32-bit integers, matching the token file format. Decoding in the
    same step avoids a second Python worker per task.
    """
    tokens = _broadcast_tokens(docs.sparkSession, ranks)

    def build_output(ids: pa.ListArray) -> list[Array]:
        packed = arrays.to_string_array(
            ids.flatten().to_numpy().astype("<u4"),
            4 * arrays.get_list_offsets(ids),
            binary=True,
        )
        return [ids, packed, _join_tokens(ids, tokens.value)]

    return _encode(
        docs,
        ranks,
        max_broadcast_bytes,
        build_output,
        "ids array<int>, packed binary, decoded binary",
    )


def _encode(
    docs: DataFrame,
    ranks: Ranks,
    max_broadcast_bytes: int,
    build_output: Callable[[pa.ListArray], list[Array]],
    output_schema: str,
) -> DataFrame:
    """Return each row's ``doc_id`` and the columns that ``build_output`` derives from its token ids."""
    docs = repartition_small_input(docs.select("doc_id", "text"))
    lexicon = materialize_with_cleanup(build_lexicon(docs, ranks), "lexicon")
    is_common = _is_common_word(lexicon, max_broadcast_bytes)
    common = _broadcast_words(lexicon.filter(is_common))
    rare_lexicon = materialize_with_cleanup(lexicon.filter(~is_common), "rare-words")
    release(lexicon)

    keyed_docs = docs.select(*key_columns(), "*")
    rare_words = map_texts(
        keyed_docs,
        lambda texts: _extract_rare_words(texts, common),
        "rare array<struct<position: int, word: binary>>",
    )
    occurrences = rare_words.select(*DOCUMENT_KEY, inline("rare"))
    occurrences = lookup_join(
        occurrences,
        rare_lexicon,
        ["word"],
        spread_by=struct(*DOCUMENT_KEY, "position"),
        counts=rare_lexicon,
    )
    rare_ids = occurrences.groupBy(DOCUMENT_KEY).agg(
        sort_array(collect_set(struct("position", "ids")))["ids"].alias("rare")
    )

    indexed_docs = map_texts(
        keyed_docs, lambda texts: _encode_word_indices(texts, common), "outline binary"
    ).groupBy(DOCUMENT_KEY)
    indexed_docs = indexed_docs.agg(
        *(first(name).alias(name) for name in ("doc_id", "outline")),
        F.count("*").alias("rows"),
    )
    copy_index = explode(sequence(lit(1), "rows"))
    joined = indexed_docs.join(rare_ids, DOCUMENT_KEY, "left").select(
        "doc_id", "outline", "rare", copy_index
    )

    def reassemble(batch: pa.RecordBatch) -> Iterator[list[Array]]:
        for chunk in chunk_slices(batch["outline"], OUTLINE_BYTES):
            yield [
                batch["doc_id"][chunk],
                *build_output(
                    _assemble_token_ids(
                        batch["outline"][chunk], batch["rare"][chunk], common
                    )
                ),
            ]

    return map_batches(
        joined, reassemble, f"{docs.select('doc_id').schema.toDDL()}, {output_schema}"
    )


def build_lexicon(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Return each distinct ``word`` in the corpus, as bytes, with its ``count`` and token ``ids``.

    ``recurs`` flags words that occur more than once, ignoring duplicate texts. Occurrences are distinguished
    by a short hash, so collisions can cause false negatives for words with very few occurrences.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def count_words(batch: pa.RecordBatch) -> Iterator[list[Array]]:
        for chunk in chunk_slices(batch[0]):
            words = pretokenize(batch[0][chunk])
            hashes = batch["hash"][chunk].to_numpy()[arrays.segment_ids(words.bounds)]
            buckets = (hashes + arrays.positions_in_segment(words.bounds)) % PLACE_MARKS
            bucket_by_word = np.empty(len(words.vocabulary), buckets.dtype)
            bucket_by_word[words.index] = buckets
            bucket_by_word[words.index[buckets != bucket_by_word[words.index]]] = (
                SEVERAL_PLACES
            )
            yield [words.vocabulary, np.bincount(words.index), bucket_by_word]

    def encode_words(batch: pa.RecordBatch) -> Iterator[list[Array]]:
        local_ranks = broadcast_ranks.value
        yield [
            *batch.columns,
            [
                encode_word(word, local_ranks)
                for word in batch["word"].to_numpy(zero_copy_only=False)
            ],
        ]

    hashed = docs.select(sanitize_text(), F.hash("text").alias("hash"))
    partial_counts = map_batches(
        hashed, count_words, "word binary, count long, mark int"
    )
    is_repeated = (F.min("mark") == SEVERAL_PLACES) | (F.min("mark") < F.max("mark"))
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), is_repeated.alias("recurs")
    )
    return map_batches(
        word_counts,
        encode_words,
        "word binary, count long, recurs boolean, ids array<int>",
    )


def decoded_bytes(ids: Column | str, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. Return null if it is null or contains a null or unknown id."""
    spark = SparkSession.active()
    limit_arrow_batch_size(spark)
    tokens = _broadcast_tokens(spark, ranks)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _join_tokens(id_lists, tokens.value)

    return decode(ids)


def _broadcast_tokens(spark: SparkSession, ranks: Ranks) -> Broadcast:
    """Broadcast the token bytes indexed by id, with a trailing null entry for out-of-range ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return spark.sparkContext.broadcast(
        pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary())
    )


def _join_tokens(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    # Viewed as unsigned, negative ids are also out of range and get clamped to the null entry.
    indices = np.minimum(
        id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32), len(tokens) - 1
    )
    joined = pc.binary_join(
        arrays.to_list_array(tokens.take(indices), arrays.get_list_offsets(id_lists)),
        b"",
    )
    return pc.if_else(id_lists.is_valid(), joined, None)


def _is_common_word(lexicon: DataFrame, max_bytes: int) -> Column:
    """Build the predicate for words to broadcast. Words that occur once, ignoring duplicate texts, never qualify."""
    return col("recurs") & (
        col("count") >= _min_broadcast_count(lexicon.filter("recurs"), max_bytes)
    )


def _min_broadcast_count(lexicon: DataFrame, max_bytes: int) -> int:
    """Return the lowest count threshold at which all qualifying words fit in ``max_bytes``."""
    entry_bytes = octet_length("word") + 4 * size("ids") + 20
    # Bin counts by their six most significant bits, which keeps the histogram under 2,000 bins.
    bin_width = F.pow(2, greatest(floor(log2("count")) - 5, lit(0))).cast("long")
    histogram = lexicon.groupBy(col("count") - col("count") % bin_width).agg(
        F.sum(entry_bytes)
    )
    histogram = sorted(histogram.collect(), reverse=True)
    cumulative_bytes = accumulate(bin_bytes for _, bin_bytes in histogram)
    return min(
        (
            count
            for (count, _), total in zip(histogram, cumulative_bytes, strict=True)
            if total <= max_bytes
        ),
        default=2**63 - 1,
    )


def _broadcast_words(common: DataFrame) -> Broadcast:
    """Broadcast ``word`` and ``ids``, most frequent first, as compressed Parquet for ``_load_common_words``."""
    table = (
        common.toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
        .select(["word", "ids"])
    )
    table = pa.concat_tables([pa.table([[b""], [[]]], schema=table.schema), table])
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression="zstd")
    return common.sparkSession.sparkContext.broadcast(
        {"packed": sink.getvalue().to_pybytes()}
    )


def _load_common_words(common: Broadcast) -> dict:
    """Deserialize the common words once per worker, adding sorted ``hashes`` and their row indices (``numbers``)."""
    cache = common.value
    if "packed" in cache:
        file = pq.ParquetFile(pa.BufferReader(cache.pop("packed")))
        cache |= {
            name: file.read([name], use_threads=False)[name].combine_chunks()
            for name in ("word", "ids")
        }
        hashes = np.concatenate(
            [
                arrays.hash_strings(cache["word"][chunk])
                for chunk in chunk_slices(cache["word"])
            ]
        )
        cache |= {
            "hashes": np.sort(hashes),
            "numbers": np.argsort(hashes).astype(np.int32),
        }
        pa.default_memory_pool().release_unused()
    return cache


def _index_words(texts: pa.Array, common: Broadcast) -> tuple[Words, np.ndarray]:
    """Pre-tokenize ``texts`` and return the words with their broadcast table indices (``RARE`` if absent)."""
    words = pretokenize(texts)
    table = _load_common_words(common)
    hashes = arrays.hash_strings(words.vocabulary)
    indices = np.full(len(hashes), RARE, np.int32)
    pending = np.argsort(hashes)
    positions = np.searchsorted(table["hashes"], hashes[pending])
    # Additional iterations are needed only on hash collisions.
    while len(pending):
        is_hash_match = (positions < len(table["hashes"])) & (
            table["hashes"].take(positions, mode="clip") == hashes[pending]
        )
        pending = pending[is_hash_match]
        positions = positions[is_hash_match]
        candidates = table["numbers"][positions]
        is_word_match = pc.equal(
            table["word"].take(candidates), words.vocabulary.take(pending)
        ).to_numpy(zero_copy_only=False)
        indices[pending[is_word_match]] = candidates[is_word_match]
        pending = pending[~is_word_match]
        positions = positions[~is_word_match] + 1
    return words, indices[words.index]


def _extract_rare_words(texts: pa.Array, common: Broadcast) -> list[Array]:
    words, indices = _index_words(texts, common)
    positions = np.flatnonzero(indices == RARE)
    offsets = np.searchsorted(positions, words.bounds)
    fields = [
        positions - words.bounds[arrays.segment_ids(offsets)],
        words.vocabulary.take(words.index[positions]),
    ]
    return [
        arrays.to_list_array(
            pa.StructArray.from_arrays(fields, ["position", "word"]), offsets
        )
    ]


def _encode_word_indices(texts: pa.Array, common: Broadcast) -> list[Array]:
    """Encode each text's word indices as varints: seven data bits per byte, plus a high continuation bit."""
    words, indices = _index_words(texts, common)
    offsets = arrays.lengths_to_offsets(
        1 + sum(indices >= 1 << bits for bits in (7, 14, 21, 28))
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(indices):
        has_more = indices > 0x7F
        data[positions] = indices & 0x7F | has_more << 7
        indices, positions = indices[has_more] >> 7, positions[has_more] + 1
    return [arrays.to_string_array(data, offsets[words.bounds], binary=True)]


def _decode_word_indices(encoded_indices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.get_string_buffers(encoded_indices)
    varint_offsets = np.append(0, np.flatnonzero(data <= 0x7F) + 1)
    indices = arrays.reduce_segments(
        (data & 0x7F) << 7 * arrays.positions_in_segment(varint_offsets), varint_offsets
    )
    return indices, np.searchsorted(varint_offsets, offsets)


def _assemble_token_ids(
    encoded_indices: pa.Array, rare_ids: pa.ListArray, common: Broadcast
) -> pa.ListArray:
    """Assemble each text's token ids from its encoded word indices and the ordered ids of its rare words."""
    indices, offsets = _decode_word_indices(encoded_indices)
    common_tokens = _load_common_words(common)["ids"].take(indices)
    rare_tokens = rare_ids.flatten()
    is_rare = indices == RARE
    lengths = np.diff(arrays.get_list_offsets(common_tokens))
    lengths[is_rare] = np.diff(arrays.get_list_offsets(rare_tokens))
    rare_token_mask = np.repeat(is_rare, lengths)
    ids = np.empty(len(rare_token_mask), np.int32)
    ids[rare_token_mask], ids[~rare_token_mask] = (
        rare_tokens.flatten().to_numpy(),
        common_tokens.flatten().to_numpy(),
    )
    return arrays.to_list_array(ids, arrays.lengths_to_offsets(lengths)[offsets])
