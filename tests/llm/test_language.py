from collections import Counter

import numpy as np
import pytest

from forecourt.llm import kneser_ney, language
from forecourt.operators.relational import create_small_dataframe
from tests.llm.support import collect_by_id, make_corpus_df, generate_text

SCHEMA = "doc_id long, text string, lang string"
TRAINING_LANGUAGES = ("de", "en", "ru")


def reference_probability(counts: Counter, ngram: str) -> float:
    """Compute the interpolated Kneser-Ney probability for a trigram model directly from its definition."""
    if not ngram:
        return kneser_ney.UNIFORM_PROBABILITY
    adjusted_counts = (
        counts
        if len(ngram) == 3
        else Counter(
            suffix[1:] for suffix in {gram[-len(ngram) - 1 :] for gram in counts}
        )
    )
    count_of_counts = Counter(adjusted_counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
    )
    context_counts = [
        count for gram, count in adjusted_counts.items() if gram[:-1] == ngram[:-1]
    ]
    backoff_prob = reference_probability(counts, ngram[1:])
    return (
        (
            max(adjusted_counts[ngram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        )
        / sum(context_counts)
        if context_counts
        else backoff_prob
    )


def make_labelled_rows(ids: range) -> list[tuple]:
    return [
        (
            seed,
            generate_text(seed, 10 + seed % 70, TRAINING_LANGUAGES[seed % 3]),
            TRAINING_LANGUAGES[seed % 3],
        )
        for seed in ids
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    edge_cases = [
        (None, generate_text(1, 20), "en"),
        (1, None, "xx"),
        (2, "12 34", "yy"),
        (3, generate_text(3, 50, "fi"), None),
    ]
    return language.fit_language_identifier(
        make_corpus_df(
            spark, make_labelled_rows(range(900)) + edge_cases + edge_cases, SCHEMA
        )
    )


def test_kneser_ney_probabilities_match_reference(spark):
    text = generate_text(1, 80, "de").lower() + "😀𝒶字"
    counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
    counts_df = create_small_dataframe(
        spark,
        [("de", *item) for item in counts.items()],
        "lang string, run string, count long",
    )
    model = kneser_ney.build_model(
        kneser_ney.estimate_parameters(counts_df, ["lang"], 3, 2**31 - 1).toArrow()
    )
    ngrams = [*counts, "scx", "xch", "xxe", "xxx"]
    code_points = np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)
    actual = kneser_ney.ngram_probabilities(
        model, kneser_ney.compute_ngram_slots(code_points, 2**31 - 1)
    )
    assert actual == pytest.approx(
        [reference_probability(counts, ngram) for ngram in ngrams], rel=1e-5
    )


def test_identifies_language_of_unseen_texts(spark, identifier):
    rows = make_labelled_rows(range(1_000, 1_300))
    predictions = collect_by_id(
        identifier.identify(
            make_corpus_df(spark, [(*row[:2], "misleading") for row in rows], SCHEMA)
        )
    )
    assert all(
        predictions[doc_id].lang_pred == lang and predictions[doc_id].score > 0.9
        for doc_id, _, lang in rows
    )
    assert sum(row.rejected for row in predictions.values()) <= 15


def test_rejects_unknown_language(spark, identifier):
    predictions = identifier.identify(
        make_corpus_df(
            spark, [(seed, generate_text(seed, 40, "fi")) for seed in range(20)]
        )
    ).collect()
    assert all(
        row.rejected and row.lang_pred in TRAINING_LANGUAGES for row in predictions
    )


def test_handles_edge_case_rows(spark, identifier):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (4, "字"),
        (None, generate_text(1, 50) + generate_text(2, 100_000, "ru")),
    ]
    predictions = collect_by_id(identifier.identify(make_corpus_df(spark, rows)))
    assert tuple(identifier.models) == TRAINING_LANGUAGES
    assert all(
        predictions[doc_id][1:] == ("und", 0, None, True) for doc_id in (1, 2, 3)
    )
    assert (
        predictions[4].lang_pred in TRAINING_LANGUAGES
        and 0 < predictions[4].score <= 1
        and predictions[None].lang_pred == "ru"
    )


@pytest.mark.parametrize(
    "training, expected", [([], ("und", 0, True)), ([(1, "a", "en")], ("en", 1, False))]
)
def test_handles_insufficient_calibration_data(spark, training, expected):
    predictions_df = language.fit_language_identifier(
        make_corpus_df(spark, training, SCHEMA)
    ).identify(make_corpus_df(spark, [(1, "word")]))
    assert (
        tuple(predictions_df.select("lang_pred", "score", "rejected").first())
        == expected
    )
