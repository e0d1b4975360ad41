"""Licence notice detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains at least a threshold fraction of the template's distinct
tokens, in any order. Blocks are sliding windows two strides wide, and a template's stride is at least
its length. Every notice is therefore fully contained in some block, regardless of line wrapping.

The join uses PPJoin (Xiao et al., 2008). Tokens are sorted by ascending corpus frequency. Sets with
enough overlap must share a prefix token, so only prefixes are joined; length and positional filters
then prune most candidates before the exact overlap is computed.

Only A to Z are lowercased. Tokens are sequences of ASCII letters, digits and non-ASCII characters.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
)

from forecourt.llm.arrays import (
    segment_ids,
    iter_segments,
    positions_in_segment,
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
from forecourt.llm.corpus import materialize_with_cleanup
from forecourt.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from forecourt.llm.words import Words, split_words_by_mask
from forecourt.operators.relational import create_small_dataframe
from forecourt.operators.skew import repartition_small_input

THRESHOLD = 0.9
MIN_STRIDE = 4

_SCAN_SCHEMA = (
    "n_words long, places array<struct<start: long, label: string>>, "
    "blocks array<struct<stride: int, start: long, tokens: array<int>>>"
)


@dataclass(frozen=True)
class _TemplateEntry:
    """A template encoded as the sorted ranks of its distinct tokens. ``needs`` is the minimum overlap for a match."""

    template: LicenseTemplate
    stride: int
    tokens: list[int]
    needs: int

    def prefix(self) -> list[int]:
        return self.tokens[: len(self.tokens) - self.needs + 1]


def find_license_blocks(
    docs: DataFrame,
    templates: tuple[LicenseTemplate, ...] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each block-template match: ``doc_id``, ``start`` and ``end`` word offsets, and the match details."""
    matches_df = _join_templates(*_scan_documents(docs, templates, threshold, {}))
    end = least(col("start") + 2 * col("stride"), "n_words").alias("end")
    return matches_df.select("doc_id", "start", end, "label", "template", "containment")


def scan_licenses(
    docs: DataFrame,
    templates: tuple[LicenseTemplate, ...] = TEMPLATES,
    threshold: float = THRESHOLD,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected licences for each row.

    ``n_base`` counts the matches of ``phrases``, and ``first_word`` and ``last_word`` are their first and last
    start offsets (zero-based; null without a match). ``base_labels`` lists their labels, and ``labels`` adds
    those of matching templates; both are deduplicated, sorted and comma-separated. ``score`` is 1 if a phrase
    matches, otherwise the highest containment, or 0 if nothing matches. Null text is treated as empty.
    Duplicate rows and ids are scanned independently.
    """
    scanned_df, entries = _scan_documents(docs, templates, threshold, phrases)
    # A block that truncates a notice may match only a less specific template in the same family,
    # so compare it with neighbouring blocks too.
    match_score = struct("containment", size("template_tokens"))
    window = Window.partitionBy("row", "family").orderBy("start")
    window = window.rangeBetween(
        *(
            sign * max((entry.stride for entry in entries), default=0)
            for sign in (-1, 1)
        )
    )
    best_matches_df = (
        _join_templates(scanned_df, entries)
        .withColumn("is_best", match_score == F.max(match_score).over(window))
        .filter("is_best")
    )
    labels_df = best_matches_df.groupBy("row").agg(
        collect_set("label").alias("found"), F.max("containment").alias("containment")
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scanned_df.join(labels_df, "row", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", coalesce("found", array()))).alias(
            "labels"
        ),
        when(size("places") > 0, 1.0)
        .otherwise(coalesce("containment", lit(0.0)))
        .alias("score"),
    )


def _tokenize_license_text(texts: pa.Array) -> Words:
    data, offsets = get_string_buffers(pc.ascii_lower(texts))
    return split_words_by_mask(
        data, offsets, (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    )


def _to_token_lists(texts: list[str]) -> list[list[str]]:
    words = _tokenize_license_text(pa.array(texts, pa.string()))
    token_lists = [
        words.vocabulary.take(token_ids).to_pylist()
        for token_ids in iter_segments(words.index, words.bounds)
    ]
    if not all(token_lists):
        raise ValueError("every template and phrase needs at least one word")
    return token_lists


def _sort_by_frequency(docs: DataFrame, tokens: list[str]) -> list[str]:
    """Sort ``tokens`` by ascending corpus frequency. Other tokens are ignored, as they cannot add to an overlap."""

    def count_tokens(batch: pa.RecordBatch) -> Iterator[list[Array]]:
        for chunk in chunk_slices(batch[0]):
            token_ids = _tokenize_license_text(batch[0][chunk]).places_in(tokens)
            yield [tokens, np.bincount(token_ids + 1, minlength=len(tokens) + 1)[1:]]

    counts_df = map_batches(
        docs.select(sanitize_text()), count_tokens, "token string, count long"
    )
    frequencies = dict(counts_df.groupBy("token").sum("count").collect())
    return sorted(tokens, key=lambda token: (frequencies.get(token, 0), token))


def _scan_documents(
    docs: DataFrame,
    templates: tuple[LicenseTemplate, ...],
    threshold: float,
    phrases: Mapping[str, str],
) -> tuple[DataFrame, list[_TemplateEntry]]:
    """Find the phrase matches (``places``) and candidate ``blocks`` in each document.

    Returns the materialized results, each with a unique ``row`` id, and the encoded templates.
    """
    docs = repartition_small_input(docs.select("doc_id", "text"))
    tokenized_templates = _to_token_lists([template.text for template in templates])
    vocabulary = _sort_by_frequency(
        docs,
        sorted(
            {word for template_words in tokenized_templates for word in template_words}
        ),
    )
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    entries = []
    for template, template_words in zip(templates, tokenized_templates, strict=True):
        tokens = sorted({ranks[word] for word in template_words})
        stride = max(MIN_STRIDE, 1 << (len(template_words) - 1).bit_length())
        entries.append(
            _TemplateEntry(
                template,
                stride,
                tokens,
                max(math.ceil(round(threshold * len(tokens), 9)), 1),
            )
        )
    tokenized_phrases = list(
        zip(_to_token_lists(list(phrases)), phrases.values(), strict=True)
    )

    def scan(texts: pa.Array) -> list[Array]:
        words = _tokenize_license_text(texts)
        return [
            np.diff(words.bounds),
            _find_phrase_positions(words, tokenized_phrases),
            _build_candidate_blocks(words, words.places_in(vocabulary), entries),
        ]

    scanned_df = map_texts(docs, scan, _SCAN_SCHEMA).withColumn(
        "row", monotonically_increasing_id()
    )
    return materialize_with_cleanup(scanned_df, "blocks"), entries


def _find_phrase_positions(
    words: Words, phrases: list[tuple[list[str], str]]
) -> list[list[tuple[int, str]]]:
    vocabulary = sorted({word for phrase, _ in phrases for word in phrase})
    token_ids = words.places_in(vocabulary)
    matches = [[] for _ in words.bounds[1:]]
    for phrase, label in phrases:
        pattern = [vocabulary.index(word) for word in phrase]
        starts = np.flatnonzero(token_ids == pattern[0])
        starts = starts[
            (
                token_ids.take(starts[:, None] + np.arange(len(pattern)), mode="clip")
                == pattern
            ).all(axis=1)
        ]
        for start, text_id in zip(
            starts, np.searchsorted(words.bounds, starts, side="right") - 1, strict=True
        ):
            if start + len(pattern) <= words.bounds[text_id + 1]:
                matches[text_id].append((start - words.bounds[text_id], label))
    return matches


def _build_candidate_blocks(
    words: Words, ranks: np.ndarray, entries: list[_TemplateEntry]
) -> pa.ListArray:
    """Build each text's blocks as sorted token ranks, skipping those with no template prefix token or too few tokens."""
    text_ids = segment_ids(words.bounds)
    offsets = positions_in_segment(words.bounds)
    candidates = []
    for stride in sorted({entry.stride for entry in entries}):
        stride_entries = [entry for entry in entries if entry.stride == stride]
        hits = np.flatnonzero(
            np.isin(
                ranks, [token for entry in stride_entries for token in entry.prefix()]
            )
        )
        aligned_starts = hits - offsets[hits] % stride
        starts = np.union1d(
            aligned_starts, aligned_starts[offsets[aligned_starts] > 0] - stride
        )
        positions = starts[:, None] + np.arange(2 * stride)
        block_ranks = np.sort(
            np.where(
                positions < words.bounds[text_ids[starts] + 1, None],
                ranks.take(positions, mode="clip"),
                -1,
            )
        )
        is_distinct = np.diff(block_ranks, prepend=-1) > 0
        for block in np.flatnonzero(
            is_distinct.sum(axis=1) >= min(entry.needs for entry in stride_entries)
        ):
            candidates.append(
                (starts[block], stride, block_ranks[block, is_distinct[block]].tolist())
            )
    candidates.sort()
    block_type = pa.struct(
        {"stride": pa.int32(), "start": pa.int64(), "tokens": pa.list_(pa.int32())}
    )
    blocks = pa.array(
        [(stride, offsets[start], tokens) for start, stride, tokens in candidates],
        block_type,
    )
    return to_list_array(
        blocks, np.searchsorted([start for start, _, _ in candidates], words.bounds)
    )


def _join_templates(scanned_df: DataFrame, entries: list[_TemplateEntry]) -> DataFrame:
    """Return one row per matching block-template pair, with its ``containment``."""
    postings = [
        (
            entry.stride,
            token,
            position,
            entry.tokens,
            entry.needs,
            *vars(entry.template).values(),
        )
        for entry in entries
        for position, token in enumerate(entry.prefix())
    ]
    schema = (
        "stride int, token int, template_place int, template_tokens array<int>, needs int, "
        "label string, family string, template string"
    )
    # Safe to broadcast: the inverted index grows with the templates, not with the corpus.
    index_df = broadcast(
        create_small_dataframe(scanned_df.sparkSession, postings, schema)
    )
    blocks_df = scanned_df.select("row", "doc_id", "n_words", inline("blocks"))
    candidates_df = blocks_df.select(
        "*", posexplode("tokens").alias("place", "token")
    ).join(index_df, ["stride", "token"])

    block_size = size("tokens")
    template_size = size("template_tokens")
    min_overlap = col("needs")
    length_filter = block_size >= min_overlap
    positional_filter = (
        least(block_size - col("place"), template_size - col("template_place"))
        >= min_overlap
    )
    shared_tokens = array_intersect("tokens", "template_tokens")
    # A pair may join on several tokens. Deduplicate by keeping the row for its rarest shared token.
    is_match = (size(shared_tokens) >= min_overlap) & (
        array_min(shared_tokens) == col("token")
    )
    matches_df = candidates_df.filter(length_filter & positional_filter & is_match)
    return matches_df.withColumn("containment", size(shared_tokens) / template_size)
