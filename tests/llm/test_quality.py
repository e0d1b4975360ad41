import numpy as np
import pytest

from forecourt.llm import quality
from forecourt.llm.heuristics import ABSTAIN, BAD, GOOD
from tests.llm.support import (
    collect_by_id,
    make_corpus_df,
    generate_text,
    generate_words,
)

# Transformations that turn synthetic word lists into low-quality text.
TEXT_CORRUPTIONS = (
    lambda words: " | ".join(word for word in words if len(word) > 3),
    lambda words: " ".join(word.upper() + "!!" for word in words),
    lambda words: " ".join(word + "$$$" for word in words),
    lambda words: " ".join(words[:1] * 60 + words[1:2] * 60),
    lambda words: "\n".join([" ".join(words[:4])] * 30),
)


def make_mixed_quality_corpus(ids: range) -> list[tuple[int, str]]:
    return [
        (
            seed,
            (
                generate_text(seed, 120)
                if seed % 4
                else TEXT_CORRUPTIONS[seed % 5](generate_words(seed, 120))
            ),
        )
        for seed in ids
    ]


def test_label_model_recovers_known_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where((rng.random((50_000, 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = quality.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.015)
    assert model.shares[1] == pytest.approx(0.7, abs=0.015)


def test_classifies_quality_of_unseen_texts(spark):
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, "..."),
        (None, generate_text(1, 30)),
        (-4, generate_text(2, 100_000)),
    ]
    model = quality.fit_quality_model(
        make_corpus_df(
            spark, make_mixed_quality_corpus(range(300)) + edge_cases + edge_cases
        )
    )
    predictions = collect_by_id(
        quality.score_quality(
            make_corpus_df(
                spark, make_mixed_quality_corpus(range(1_000, 1_100)) + edge_cases
            ),
            model,
        )
    )
    assert all(predictions[seed].keep == bool(seed % 4) for seed in range(1_000, 1_100))
    assert [predictions[doc_id].score for doc_id in (-1, -2, -3)] == [0, 0, 0]
    assert predictions[None].keep and predictions[-4].keep


def test_untrained_model_keeps_texts_with_words(spark):
    model = quality.fit_quality_model(make_corpus_df(spark, [(1, None), (2, "")]))
    assert tuple(
        quality.score_quality(make_corpus_df(spark, [(1, "word")]), model).first()
    ) == (1, 0.5, True)
