import random

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import network, toxicity
from forecourt.llm.words import tokenize_words
from tests.llm.support import collect_by_id, make_corpus_df, generate_text

LABELS = "doc_id long, toxic int"
# Synthetic insults: one fixed word, and a stem with multiple suffixes.
INSULTS = [
    "blorx",
    *(f"zug{suffix}" for suffix in "ba ci fo ju ka mi pu sy vo".split()),
]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 120).split(" ")
    for _ in range(2):
        words.insert(
            rng.randrange(len(words)), rng.choice(["blorx", rng.choice(INSULTS)])
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 4 == 0
                else generate_text(doc_id, 120)
            ),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0 or doc_id == 1)) for doc_id in range(400)]
    edge_case_labels = [(None, 1), (2, None), (4, 0), (400, 1), (999, 1)]
    return toxicity.fit_toxicity_model(
        make_corpus_df(spark, [*rows, *rows[:9], (400, None), (None, "no id")]),
        make_corpus_df(spark, labels + edge_case_labels, LABELS),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape) / 2
        for name, values in network.init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    d_logits = rng.normal(size=2)
    gradients, d_inputs = network.forward(weights, inputs, mask, learning=True)[1](
        d_logits
    )
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        base_logits = network.forward(weights, inputs, mask, False)[0]
        step = 1e-7 * rng.normal(size=values.shape)
        values += step
        finite_difference = (
            network.forward(weights, inputs, mask, False)[0] - base_logits
        ) @ d_logits
        assert finite_difference == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-13
        )


@pytest.mark.parametrize("length", [0, 1, 32, 33, 56, 57, 500])
def test_windows_overlap_and_cover_every_word(length):
    words = tokenize_words(pa.array([" ".join(map(str, range(length)))]))
    windows, _ = toxicity.split_into_windows(words, toxicity.DEFAULT_TOXICITY)
    assert set(windows.ravel()) - {toxicity.PADDING} == set(range(length))
    assert (windows[:-1, -8:] == windows[1:, :8]).all()


def test_classifies_toxicity_of_unseen_texts(spark, model):
    rows = [
        (
            doc_id,
            generate_toxic_text(doc_id) if doc_id % 2 else generate_text(doc_id, 120),
        )
        for doc_id in range(1_000, 1_200)
    ]
    predictions = toxicity.score_toxicity(make_corpus_df(spark, rows), model).collect()
    assert sum(row.predicted == row.doc_id % 2 for row in predictions) >= 196


def test_handles_edge_case_rows_and_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_text(5_000, 200) * 1_000
    rows = [(1, None), (2, ""), (3, "?!"), (4, long_text), (5, long_text + " Blorx")]
    rows += [(6, generate_text(7, 40) + " zugxe"), (None, "blorx")]
    predictions = collect_by_id(
        toxicity.score_toxicity(make_corpus_df(spark, rows), model)
    )
    assert [predictions[doc_id].score for doc_id in (1, 2, 3)] == [0, 0, 0]
    assert [predictions[doc_id].predicted for doc_id in (4, 5, 6, None)] == [0, 1, 1, 1]
    duplicated_df = make_corpus_df(spark, rows + rows)
    non_toxic_df = toxicity.drop_toxic(duplicated_df, model)
    assert non_toxic_df.columns == duplicated_df.columns and sorted(
        row.doc_id for row in non_toxic_df.collect()
    ) == [1, 1, 2, 2, 3, 3, 4, 4]


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs = make_corpus_df(spark, [(1, "blorx")])
    untrained_model = toxicity.fit_toxicity_model(
        docs, make_corpus_df(spark, labels, LABELS)
    )
    assert [
        tuple(row) for row in toxicity.score_toxicity(docs, untrained_model).collect()
    ] == [(1, 0.0, 0)]
