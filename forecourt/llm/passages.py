"""Passage-level deduplication by hashing lines or paragraphs.

Each unit (line or paragraph) is normalised to lower-case words and hashed. Digests are grouped across the
corpus. The earliest occurrence, by id and then offset, is kept and the rest are marked as repeats. Adjacent
repeats are merged into a passage, which is removed if it is too long to be a heading or a stock phrase.

Line hashes miss a passage pasted into the middle of a line, so fixed-length word shingles (``stretch`` in
setting and column names) are hashed too. Winnowing (Schleimer et al., 2003) selects shingles by content, so
every occurrence of a passage selects the same ones. A second pass hashes every shingle at the start and end
of each run of repeated shingles, which locates the passage's exact word boundaries.
A fragment shorter than one shingle can remain at a boundary only where passages from different sources overlap.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    size,
    struct,
    when,
)

from forecourt.llm.arrays import (
    hash_ngrams,
    get_list_offsets,
    segment_ids,
    iter_segments,
    mix64,
    get_string_buffers,
    to_list_array,
)
from forecourt.llm.batches import (
    Array,
    chunk_slices,
    map_batches,
    map_texts,
    sanitize_text,
)
from forecourt.llm.corpus import (
    DOCUMENT_KEY,
    deduplicate_documents,
    key_columns,
    materialize_with_cleanup,
)
from forecourt.llm.words import Words, tokenize_words
from forecourt.operators.skew import lookup_join, repartition_small_input
from forecourt.sources.scratch import release

# Number of newlines between two words that marks a unit boundary.
LINES, PARAGRAPHS = 1, 2
DIGEST_BYTES = 12

_UNITS_SCHEMA = (
    "units array<struct<digest: binary, first: int, words: int, is_stretch: boolean>>"
)
_REMOVAL_SCHEMA = "struct<text: string, spans: array<struct<start: int, end: int>>>"
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})


@dataclass(frozen=True)
class PassageSettings:
    """Hashing granularity and minimum passage length for deduplication."""

    unit: int = LINES
    # Set to 1 to remove every repeated unit.
    min_words: int = 20
    # Shingle size. Passages twice this long from an earlier document are found at any offset. None: whole units only.
    stretch_words: int | None = 25


DEFAULT_PASSAGES = PassageSettings()


def repeated_passages(
    docs: DataFrame, settings: PassageSettings = DEFAULT_PASSAGES
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``removed_spans`` and ``removed_chars`` for each document.

    A span's ``start`` and exclusive ``end`` are zero-based code point offsets into the original text.
    Null texts and texts without repeats are unchanged. Rows with the same id and text produce a single
    output row. Null ids sort last, and ties on id are broken by text hash.
    """
    removed_chars = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return _strip_document_passages(docs.select("doc_id", "text"), settings).select(
        "document.*",
        col("spans").alias("removed_spans"),
        removed_chars.cast("long").alias("removed_chars"),
    )


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = DEFAULT_PASSAGES
) -> DataFrame:
    """Remove repeated passages, keeping all columns and dropping documents left blank by the removal."""
    stripped = _strip_document_passages(docs, settings)
    # Explode instead of filtering: a filter would be pushed down and evaluate the removal UDF twice.
    should_keep = (size("spans") == 0) | col("document.text").rlike(r"\S")
    return stripped.select(inline(when(should_keep, array("document"))))


def _strip_document_passages(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return each ``document`` without its repeated passages, along with the removed ``spans``."""

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = [
            row
            for chunk in chunk_slices(texts)
            for row in _remove_spans(texts[chunk], repeats[chunk], settings)
        ]
        return pa.array(
            rows, pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
        )

    with_repeats = deduplicate_documents(docs).join(
        _find_repeats(docs, settings), DOCUMENT_KEY, "left"
    )
    affected_text = when(col("repeats").isNotNull(), col("document.text"))
    return with_repeats.withColumn(
        "cut", remove_spans_udf(sanitize_text(affected_text), "repeats")
    ).select(
        col("document")
        .withField("text", coalesce("cut.text", "document.text"))
        .alias("document"),
        coalesce("cut.spans", array()).alias("spans"),
    )


def _find_repeats(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Materialise ``repeats`` (word offset, word count) for each document that may have a removable passage."""
    docs = docs.select("doc_id", "text")
    keyed = repartition_small_input(docs).select(*key_columns(), "text")
    duplicate_dfs = [
        _find_duplicate_units(
            map_texts(keyed, lambda texts: _hash_units(texts, settings), _UNITS_SCHEMA)
        )
    ]
    if settings.stretch_words:
        duplicate_dfs.append(
            _find_duplicate_units(
                _hash_boundary_shingles(docs, duplicate_dfs[0], settings.stretch_words)
            )
        )
    duplicates = reduce(DataFrame.unionByName, duplicate_dfs)
    repeats = duplicates.groupBy(DOCUMENT_KEY).agg(
        collect_set(struct("first", "words")).alias("repeats"), F.sum("words")
    )
    repeats = materialize_with_cleanup(
        repeats.filter(col("sum(words)") >= settings.min_words).select(
            *DOCUMENT_KEY, "repeats"
        ),
        "repeats",
    )
    release(*duplicate_dfs)
    return repeats


def _find_duplicate_units(hashed: DataFrame) -> DataFrame:
    """Materialise the duplicate ``units``, each with its ``earliest`` occurrence.

    Shingles overlap, so they only count as duplicates of shingles in other documents.
    """
    hashed = materialize_with_cleanup(hashed, "units")
    units = hashed.select(*DOCUMENT_KEY, inline("units"))
    sort_key = struct(*DOCUMENT_KEY, "first")
    digest_stats = units.groupBy("digest").agg(
        F.min(sort_key).alias("earliest"), count("*").alias("count")
    )
    shared_digests = materialize_with_cleanup(
        digest_stats.filter(col("count") > 1), "digests"
    )
    is_cross_document = struct(*DOCUMENT_KEY) != col("earliest").dropFields("first")
    is_duplicate = when(col("is_stretch"), is_cross_document).otherwise(
        sort_key != col("earliest")
    )
    duplicates = lookup_join(
        units, shared_digests, ["digest"], spread_by=sort_key, counts=shared_digests
    ).filter(is_duplicate)
    duplicates = materialize_with_cleanup(
        duplicates.drop("digest", "count").distinct(), "later"
    )
    release(hashed, shared_digests)
    return duplicates


def _hash_boundary_shingles(
    docs: DataFrame, duplicates: DataFrame, shingle_size: int
) -> DataFrame:
    """Return as ``units`` all shingles bordering each run of duplicate shingles, in both the copy and its source."""
    start = col("first")
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first")
    is_run_start = ~(start - lag(start).over(window) <= shingle_size).eqNullSafe(True)
    is_run_end = ~(lead(start).over(window) - start <= shingle_size).eqNullSafe(True)
    with_shifts = duplicates.filter("is_stretch").withColumn(
        "shifts", array(when(is_run_start, 1 - shingle_size), when(is_run_end, 1))
    )
    boundaries = with_shifts.withColumn("shift", explode("shifts")).dropna(
        subset="shift"
    )
    occurrences = boundaries.select(
        "shift", inline(array(struct(*DOCUMENT_KEY, start), "earliest"))
    )
    positions_by_doc = occurrences.groupBy(DOCUMENT_KEY).agg(
        collect_set(start + col("shift")).alias("edges")
    )
    texts = (
        deduplicate_documents(docs)
        .join(positions_by_doc, DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, "edges", sanitize_text("document.text").alias("text"))
    )

    def hash_batch(batch: pa.RecordBatch) -> Iterator[list[Array]]:
        *keys, positions, batch_texts = batch.columns
        for chunk in chunk_slices(batch_texts):
            yield [
                *(key[chunk] for key in keys),
                _hash_shingles_at(batch_texts[chunk], positions[chunk], shingle_size),
            ]

    return map_batches(
        texts,
        hash_batch,
        f"{texts.select(DOCUMENT_KEY).schema.toDDL()}, {_UNITS_SCHEMA}",
    )


def _hash_units(texts: pa.Array, settings: PassageSettings) -> list[Array]:
    words = tokenize_words(texts)
    data = get_string_buffers(texts)[0]
    boundaries = np.flatnonzero(words.follow(data == ord("\n"), settings.unit))
    starts, ends = boundaries[:-1], boundaries[1:]
    if settings.stretch_words:
        shingle_starts = _winnow(words, settings.stretch_words)
        starts = np.append(starts, shingle_starts)
        ends = np.append(ends, shingle_starts + settings.stretch_words)
    order = np.argsort(starts, kind="stable")
    return [
        _build_units(
            words, starts[order], ends[order], is_stretch=order >= len(boundaries) - 1
        )
    ]


def _winnow(words: Words, shingle_size: int) -> np.ndarray:
    """Return the word offsets of shingles with the minimum hash in a window of ``shingle_size`` shingles."""
    hashes = mix64(hash_ngrams(words.hashes(), shingle_size))
    # Pack the position into the low 32 bits so that the minimum also gives the argmin.
    packed = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    minima = packed[shingle_size - 1 :].copy()
    for offset in range(shingle_size - 1):
        np.minimum(minima, packed[offset : offset + len(minima)], out=minima)
    text_ids = segment_ids(words.bounds)
    starts = (
        minima[text_ids[: len(minima)] == text_ids[2 * shingle_size - 2 :]] & 0xFFFFFFFF
    ).astype(np.int64)
    return starts[np.diff(starts, prepend=-1) > 0]


def _hash_shingles_at(
    texts: pa.Array, positions: pa.ListArray, shingle_size: int
) -> pa.ListArray:
    """Hash ``shingle_size - 1`` consecutive shingles from each position, skipping any that extend outside the text."""
    words = tokenize_words(texts)
    text_ids = segment_ids(get_list_offsets(positions))[:, None]
    candidates = (
        words.bounds[text_ids]
        + positions.flatten().to_numpy()[:, None]
        + np.arange(shingle_size - 1)
    )
    starts = np.unique(
        candidates[
            (candidates >= words.bounds[text_ids])
            & (candidates + shingle_size <= words.bounds[text_ids + 1])
        ]
    )
    return _build_units(
        words, starts, starts + shingle_size, is_stretch=np.ones(len(starts), bool)
    )


def _build_units(
    words: Words, starts: np.ndarray, ends: np.ndarray, is_stretch: np.ndarray
) -> pa.ListArray:
    """Hash each word range and group the resulting units by text. ``starts`` must be in ascending order."""
    hashes = memoryview(words.hashes())
    ranges = zip(starts.tolist(), ends.tolist(), strict=True)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])[:DIGEST_BYTES]
        for start, end in ranges
    ]
    offsets = np.searchsorted(starts, words.bounds)
    fields = [
        pa.array(digests, pa.binary()),
        starts - words.bounds[segment_ids(offsets)],
        ends - starts,
        is_stretch,
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["digest", "first", "words", "is_stretch"]),
        offsets,
    )


def _merge_repeated_spans(
    words: Words, repeats: pa.ListArray, min_words: int
) -> np.ndarray:
    """Merge overlapping or adjacent repeats and return the (start, end) word ranges of at least ``min_words``."""
    units = repeats.flatten()
    starts = (
        units.field("first").to_numpy()
        + words.bounds[segment_ids(get_list_offsets(repeats))]
    )
    ends = starts + units.field("words").to_numpy()
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words.index) + 1)
        for positions in (starts, ends)
    )
    is_repeated = np.cumsum(start_counts - end_counts) > 0
    boundaries = np.union1d(
        np.flatnonzero(np.diff(is_repeated, prepend=False)), words.bounds
    )
    runs = np.column_stack([boundaries[:-1], boundaries[1:]])
    return runs[is_repeated[boundaries[:-1]] & (np.diff(boundaries) >= min_words)]


def _remove_spans(
    texts: pa.Array, repeats: pa.ListArray, settings: PassageSettings
) -> Iterator[tuple[str | None, list]]:
    """Yield the remaining text (None if unchanged) and the removed spans for each text."""
    words, (data, offsets) = tokenize_words(texts), get_string_buffers(texts)
    is_unit_start = words.follow(data == ord("\n"), settings.unit)
    passages = _merge_repeated_spans(words, repeats, settings.min_words)
    raw = data.tobytes()
    for text_id, text_passages in enumerate(
        iter_segments(passages, np.searchsorted(passages[:, 0], words.bounds))
    ):
        cursor = offsets[text_id]
        char_offset = 0
        kept_parts = []
        spans = []
        for start_word, end_word in text_passages:
            start_byte = words.starts[start_word]
            end_byte = (
                words.starts[end_word]
                if end_word < words.bounds[text_id + 1]
                else offsets[text_id + 1]
            )
            if is_unit_start[start_word]:
                start_byte = max(raw.rfind(b"\n", cursor, start_byte) + 1, cursor)
            # Remove trailing newlines with whole units, but keep them if the passage starts mid-unit.
            find_newline = raw.rfind if is_unit_start[start_word] else raw.find
            if (
                is_unit_start[end_word]
                and (
                    newline_pos := find_newline(
                        b"\n", words.starts[end_word - 1], end_byte
                    )
                )
                >= 0
            ):
                end_byte = newline_pos + is_unit_start[start_word]
            kept_parts.append(raw[cursor:start_byte].decode())
            char_offset += len(kept_parts[-1])
            spans.append(
                (
                    char_offset,
                    char_offset := char_offset + len(raw[start_byte:end_byte].decode()),
                )
            )
            cursor = end_byte
        yield (
            "".join([*kept_parts, raw[cursor : offsets[text_id + 1]].decode()])
            if spans
            else None
        ), spans
