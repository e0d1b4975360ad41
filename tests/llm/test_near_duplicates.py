import re
from collections import Counter
from itertools import combinations

import hypothesis
import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import duplicate_classes, near_duplicates
from forecourt.llm.alignment import edit_distance
from forecourt.llm.arrays import iter_segments
from forecourt.llm.near_duplicates import (
    DEFAULT_SKETCH,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from forecourt.operators import skew
from tests.llm.support import (
    find_connected_components,
    make_corpus_df,
    apply_random_edits,
    generate_text,
)
from tests.support import settings


def reference_edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def are_similar(left: str, right: str) -> bool:
    left, right = (re.findall(r"\w+", text.lower()) for text in (left, right))
    return 5 * reference_edit_distance(left, right) <= max(len(left), len(right))


@hypothesis.settings(max_examples=500)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=25),
    st.integers(0, 30),
)
def test_banded_edit_distance_matches_reference(left, right, max_distance):
    distance = reference_edit_distance(left, right)
    for band, strip in [(512, 1_024), (1, 1), (3, 4)]:
        actual = edit_distance(
            np.array(left), np.array(right), max_distance, band, strip
        )
        assert actual == (distance if distance <= max_distance else None)


def test_sketches_are_sensitive_to_order_and_repetition():
    blocks = [generate_text(seed, 200) for seed in range(8)]
    texts = [
        " ".join(blocks),
        apply_random_edits(" ".join(blocks), 1, 8),
        " ".join(reversed(blocks)),
        " ".join(blocks * 5),
    ]
    original, *variants = map(
        DEFAULT_SKETCH.sketch,
        iter_segments(*near_duplicates.word_hashes(pa.array(texts))),
    )
    edited_similarity, reordered_similarity, repeated_similarity = (
        (original == variant).mean() for variant in variants
    )
    assert (
        edited_similarity > 0.7
        and reordered_similarity < 0.2
        and repeated_similarity < 0.2
    )


def test_classes_match_brute_force_with_small_blocks_and_salted_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(duplicate_classes, "BLOCK_DOCUMENTS", 3)
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 5)
    chain = [generate_text(1, 60)]
    for step in range(14):
        chain.append(apply_random_edits(chain[-1], step, 1))
    templated = [
        generate_text(2, 40) + " " + generate_text(seed, 20) for seed in range(10, 22)
    ]
    swapped = [
        generate_text(4, 30) + " " + generate_text(5, 30),
        generate_text(5, 30) + " " + generate_text(4, 30),
    ]
    texts = (
        chain
        + templated
        + [apply_random_edits(text, 3, 1) for text in templated]
        + swapped
        + [generate_text(3, 30)] * 20
    )
    similar_pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if are_similar(*(texts[doc_id] for doc_id in pair))
    ]
    expected = find_connected_components(range(len(texts)), similar_pairs)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = find_near_duplicate_classes(
            make_corpus_df(spark, enumerate(texts))
        ).collect()
    class_sizes = Counter(expected.values())
    assert sorted(map(tuple, actual)) == [
        (doc_id, root, class_sizes[root], doc_id == root)
        for doc_id, root in expected.items()
    ]


def test_near_duplicate_cluster_needs_few_alignments_per_document(spark):
    alignment_count = spark.sparkContext.accumulator(0)

    def count_and_verify(left, right):
        alignment_count.add(1)
        return DEFAULT_SKETCH.accepts(left, right)

    matcher = duplicate_classes.Matcher(
        near_duplicates.word_hashes, DEFAULT_SKETCH.sketch, count_and_verify, 0.8
    )
    docs = make_corpus_df(
        spark,
        [
            (seed, apply_random_edits(generate_text(1, 200), seed, 2))
            for seed in range(600)
        ],
    )
    assert {
        row.class_id
        for row in duplicate_classes.find_duplicate_classes(docs, matcher).collect()
    } == {0}
    assert alignment_count.value < 6 * 600


def test_handles_edge_case_rows(spark):
    long_text = generate_text(9, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Hi there"),
        (4, "Hi there"),
        (None, "hi,  THERE!"),
        (None, "alone"),
    ]
    rows += [
        (5, long_text),
        (6, apply_random_edits(long_text, 1, 300)),
        (7, generate_text(7, 50)),
        (7, generate_text(8, 50)),
    ]
    docs = make_corpus_df(spark, rows)
    assert Counter(map(tuple, find_near_duplicate_classes(docs).collect())) == Counter(
        [
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 1, True),
            (None, None, 1, True),
            (7, 7, 1, True),
            (7, 7, 1, True),
        ]
        + [
            (4, 4, 3, True),
            (4, 4, 3, False),
            (None, 4, 3, False),
            (5, 5, 2, True),
            (6, 5, 2, False),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        rows[i] for i in (0, 2, 3, 6, 7, 9, 10)
    )
