from itertools import combinations

import pyarrow as pa
import pytest

from forecourt.llm.arrays import iter_segments
from forecourt.llm.spotsigs import (
    DEFAULT_SPOTS,
    SpotSigs,
    compare_texts,
    find_matching_classes,
)
from tests.llm.support import (
    collect_by_id,
    find_connected_components,
    make_corpus_df,
    apply_random_edits,
    generate_text,
    generate_words,
)

PAIRS = "doc_id long, text string, other string"


def extract_signature_sets(
    texts: list[str], extractor: SpotSigs = DEFAULT_SPOTS
) -> list[set[int]]:
    return [
        set(signatures.tolist())
        for signatures in iter_segments(*extractor.extract(pa.array(texts)))
    ]


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("distance", [1, 2])
def test_signatures_are_chains_of_content_words_after_anchors(distance):
    extractor = SpotSigs(spot_distance=distance, max_gap=10**6)
    texts = [
        " ".join(generate_words(1, 200) * 2),
        apply_random_edits(" ".join(generate_words(1, 200)), 2, 15),
        "the of a",
        "alone",
    ]
    expected = [
        {
            (
                word,
                *[
                    next_word
                    for next_word in words[i + 1 :]
                    if next_word not in extractor.stop_words
                ][distance - 1 :: distance][:3],
            )
            for i, word in enumerate(words)
            if i == 0 or word in extractor.anchors
        }
        for words in map(str.split, texts)
    ]
    actual = extract_signature_sets(texts, extractor)
    assert list(map(len, actual)) == list(map(len, expected)) and jaccard(
        *actual[:2]
    ) == jaccard(*expected[:2])


def test_pairwise_similarity_matches_jaccard_including_edge_cases(spark):
    long_text = generate_text(1, 100_000)
    unanchored_text = generate_text(2, 600, "fi")
    rows = [
        (1, None, ""),
        (2, "?!", "!?"),
        (3, generate_text(3, 200), generate_text(3, 200).upper()),
        (4, generate_text(3, 200), generate_text(4, 200)),
        (5, long_text, long_text + " The very last words."),
        (
            None,
            unanchored_text,
            unanchored_text[: len(unanchored_text) // 2] + generate_text(5, 300, "fi"),
        ),
    ]
    comparison_df = compare_texts(make_corpus_df(spark, rows, PAIRS), ["other"])
    actual = collect_by_id(comparison_df)
    for doc_id, *texts in rows:
        expected = jaccard(*extract_signature_sets([text or "" for text in texts]))
        row = actual[doc_id]
        assert (row.other.likeness, row.other.is_near_duplicate) == (
            expected,
            expected >= 0.8,
        )
        assert expected == jaccard(
            set(row.text.fingerprint.split()), set(row.other.fingerprint.split())
        )
    assert [actual[doc_id].other.likeness for doc_id in (1, 2, 3, 4)] == [1, 0, 1, 0]
    assert (
        0.99 < actual[5].other.likeness < 1 and 0.2 < actual[None].other.likeness < 0.5
    )


def test_classes_match_brute_force(spark):
    texts = [
        apply_random_edits(
            generate_text(seed % 6, 150 + 10 * (seed % 7)), seed, seed % 5
        )
        for seed in range(90)
    ] + ["", "?", "?"]
    signature_sets = extract_signature_sets(texts)
    similar_pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if jaccard(*(signature_sets[doc_id] for doc_id in pair)) >= 0.8
    ]
    actual = collect_by_id(
        find_matching_classes(make_corpus_df(spark, [*enumerate(texts), (None, None)]))
    )
    assert {
        doc_id: row.class_id for doc_id, row in actual.items()
    } == find_connected_components(range(93), similar_pairs) | {None: 90}
    assert 8 < sum(row.kept for row in actual.values()) < 60
