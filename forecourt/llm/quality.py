"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labellers vote on every document. Expectation-maximisation over the vote pattern counts
estimates each labeller's vote probabilities on good and bad text (Dawid and Skene, 1979). The resulting
posteriors are soft labels for a linear scorer over hashed features, which also scores texts on
which the labellers abstain or disagree.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, octet_length
from pyspark.sql.types import DoubleType

from forecourt.llm.arrays import segment_ids, reduce_segments, mix64, get_string_buffers
from forecourt.llm.batches import chunk_slices, map_texts, apply_text_udf
from forecourt.llm.corpus import (
    materialize_with_cleanup,
    text_hash,
    collect_training_sample,
)
from forecourt.llm.heuristics import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLERS,
    Labeller,
    is_repeated_ngram,
    compute_vote_patterns,
)
from forecourt.llm.network import Adam, sigmoid
from forecourt.llm.words import OTHER, classify_bytes, tokenize_words
from forecourt.operators.relational import create_small_dataframe
from forecourt.operators.skew import repartition_small_input
from forecourt.sources.scratch import release

THRESHOLD = 0.5
SLOT_BITS = 18
# Pseudocount for additive smoothing of the label model's estimates.
PRIOR_VOTES = 0.5
MAX_EM_STEPS = 1_000
# Added to the denominator of feature frequencies so that a few words cannot give a short text a very low score.
PRIOR_LENGTH = 40


@dataclass(frozen=True)
class QualitySettings:
    """Labellers and training hyperparameters for the quality model."""

    labellers: tuple[Labeller, ...] = LABELLERS
    # Size limits for the soft-labelled training sample; half of each limit is reserved for bad texts.
    max_training_rows: int = 4_000
    max_training_bytes: int = 12_000_000
    steps: int = 300
    learning_rate: float = 0.3
    penalty: float = 1e-4


DEFAULT_QUALITY = QualitySettings()


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: class priors for bad and good text, and each labeller's vote probabilities per class."""

    shares: np.ndarray
    vote_rates: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model by expectation-maximisation on the rows of ``votes``, weighted by ``counts``.

        Texts with at least two ``BAD`` votes are initialised as bad.
        """
        one_hot_votes = votes[:, :, None] == np.arange(3)
        p_good = ((votes == BAD).sum(axis=1) < 2).astype(float)
        for _ in range(MAX_EM_STEPS):
            soft_counts = np.stack([1 - p_good, p_good]) * counts
            vote_counts = (
                np.einsum("cp,plv->clv", soft_counts, one_hot_votes) + PRIOR_VOTES
            )
            class_counts = soft_counts.sum(axis=1) + PRIOR_VOTES
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-8):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good for each row of ``votes``."""
        log_odds = np.log(self.vote_rates[1] / self.vote_rates[0])[
            np.arange(votes.shape[1]), votes
        ]
        return sigmoid(log_odds.sum(axis=1) + self.prior_odds())

    def prior_odds(self) -> float:
        """Return the prior log odds that a text is good, which also serve as the scorer's intercept."""
        return float(np.log(self.shares[1] / self.shares[0]))

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint_bad, joint_good = self.shares[:, None, None] * self.vote_rates
        return (joint_bad[:, BAD] + joint_good[:, GOOD]) / (
            1 - joint_bad[:, ABSTAIN] - joint_good[:, ABSTAIN]
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the scorer's weights (2 MB)."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good, or 0 if it is null or has no words."""
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)
        intercept = self.label_model.prior_odds()
        return apply_text_udf(
            text,
            lambda texts: _score_texts(texts, broadcast_weights.value, intercept),
            DoubleType(),
        )


def fit_quality_model(
    docs: DataFrame, settings: QualitySettings = DEFAULT_QUALITY
) -> QualityModel:
    """Fit the label model on the votes for all texts, then fit the scorer on a bounded sample of its soft labels.

    Null texts and texts on which all labellers abstain are ignored. Votes on duplicate rows count once per row.
    """
    labellers = settings.labellers
    texts = docs.select("text").dropna()
    place_values = 3 ** np.arange(len(labellers))
    with_sizes = repartition_small_input(texts).select(
        text_hash(), octet_length("text").alias("bytes"), "text"
    )
    votes_df = map_texts(
        with_sizes,
        lambda batch: [compute_vote_patterns(batch, labellers)],
        "pattern long",
    )
    votes_df = materialize_with_cleanup(
        votes_df.filter(col("pattern") != int(ABSTAIN * place_values.sum())), "votes"
    )

    # Safe to collect: there are at most 3 ** len(labellers) patterns, regardless of corpus size.
    pattern_counts = votes_df.groupBy("pattern").count().toArrow().sort_by("pattern")
    patterns, counts = (column.to_numpy() for column in pattern_counts.columns)
    votes = patterns[:, None] // place_values % 3
    label_model = LabelModel.fit(votes, counts)
    posteriors = zip(
        patterns.tolist(), label_model.posterior(votes).tolist(), strict=True
    )
    labels = broadcast(
        create_small_dataframe(
            docs.sparkSession, posteriors, "pattern long, label double"
        )
    )
    labelled = votes_df.join(labels, "pattern")
    sample = collect_training_sample(
        texts, labelled, settings.max_training_rows, settings.max_training_bytes
    )
    release(votes_df)
    return QualityModel(
        label_model, _fit_scorer(sample, label_model.prior_odds(), settings)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and a ``keep`` flag (``score >= threshold``) for each row."""
    scored = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", model.score().alias("score")
    )
    return scored.withColumn("keep", col("score") >= threshold)


def _extract_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ragged arrays of hashed feature ids for three groups: words, word/trigram repetition and byte bigram shapes.

    A feature's value is its relative frequency within its group in the text.
    """
    words, (data, offsets) = tokenize_words(texts), get_string_buffers(texts)
    hashes = words.hashes()
    char_classes = classify_bytes(data)
    shapes = np.where(char_classes == OTHER, data, char_classes).astype(np.uint16)
    prev_shapes = np.roll(shapes, 1)
    prev_shapes[offsets[offsets < len(data)]] = OTHER

    def hash_features(values: np.ndarray) -> np.ndarray:
        return (mix64(values) >> (64 - SLOT_BITS)).view(np.int64)

    repetition_levels = is_repeated_ngram(words, hashes, 1).astype(
        int
    ) + is_repeated_ngram(words, hashes, 3)
    return [
        (hash_features(hashes), words.bounds),
        (hash_features(np.arange(-3, 0))[repetition_levels], words.bounds),
        (hash_features(np.arange(1 << 16))[prev_shapes << 8 | shapes], offsets),
    ]


def _smoothed_lengths(offsets: np.ndarray) -> np.ndarray:
    return np.diff(offsets) + PRIOR_LENGTH


def _score_texts(texts: pa.Array, weights: np.ndarray, intercept: float) -> np.ndarray:
    feature_groups = _extract_features(texts)
    logits = sum(
        reduce_segments(weights[feature_ids], offsets) / _smoothed_lengths(offsets)
        for feature_ids, offsets in feature_groups
    )
    has_words = np.diff(feature_groups[0][1]) > 0
    return sigmoid(logits + intercept) * has_words


def _fit_scorer(
    sample: pa.Table, intercept: float, settings: QualitySettings
) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft labels. With no training data, weights are zero and scores are 0.5."""
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    weights = np.zeros(1 << SLOT_BITS)
    if not len(texts):
        return weights
    sparse_entries = []
    for chunk in chunk_slices(texts):
        for feature_ids, offsets in _extract_features(texts[chunk]):
            flat_indices, counts = np.unique_counts(
                segment_ids(offsets) << SLOT_BITS | feature_ids
            )
            text_ids, column_ids = np.divmod(flat_indices, len(weights))
            sparse_entries.append(
                (
                    text_ids + chunk.start,
                    column_ids,
                    counts / _smoothed_lengths(offsets)[text_ids],
                )
            )
    rows, columns, values = map(np.concatenate, zip(*sparse_entries, strict=True))
    active_features, columns = np.unique_inverse(columns)
    active_weights = np.zeros(len(active_features))
    optimiser = Adam({"all": active_weights}, settings.learning_rate)
    for _ in range(settings.steps):
        errors = (
            sigmoid(
                np.bincount(rows, values * active_weights[columns], len(texts))
                + intercept
            )
            - labels
        )
        optimiser.step(
            {
                "all": np.bincount(columns, values * errors[rows]) / len(texts)
                + settings.penalty * active_weights
            }
        )
    weights[active_features] = active_weights
    return weights
