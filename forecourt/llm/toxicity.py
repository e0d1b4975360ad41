"""Toxicity scoring using a bidirectional GRU with attention over word and character features.

Each text is fully covered by overlapping word windows, and its score is the maximum window score.
The network is trained on a bounded sample and then broadcast, so scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.types import DoubleType

from forecourt.llm.arrays import (
    lengths_to_offsets,
    factorize,
    segment_ids,
    iter_segments,
    positions_in_segment,
    reduce_segments,
)
from forecourt.llm.batches import chunk_slices, apply_text_udf
from forecourt.llm.corpus import text_hash, collect_training_sample
from forecourt.llm.network import Adam, Weights, forward, init_weights, sigmoid
from forecourt.llm.word_inputs import (
    EMBEDDING_WIDTH,
    INPUT_WIDTH,
    Spelling,
    count_features,
    compute_toxicity_evidence,
)
from forecourt.llm.words import Words, tokenize_words
from forecourt.operators.skew import lookup_join, repartition_small_input

THRESHOLD = 0.7
PADDING = -1
# Windows per forward pass, sized so that the network's arrays fit in the CPU cache.
WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class ToxicitySettings:
    """Network architecture and training hyperparameters."""

    window: int = 32
    stride: int = 24
    hidden: int = 12
    # Size limits for the labelled training sample; half of each is reserved for toxic texts.
    max_training_rows: int = 3_000
    max_training_bytes: int = 8_000_000
    # Each text's most toxic window is reselected before every epoch.
    epochs: int = 2
    steps_per_epoch: int = 120
    windows_per_label: int = 32
    learning_rate: float = 0.007
    embedding_rate: float = 0.05
    # Assumed fraction of incorrect labels, which keeps the network from overfitting to them.
    label_noise: float = 0.05
    seed: int = 1


DEFAULT_TOXICITY = ToxicitySettings()


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its lookup tables (about 7 MB). If ``weights`` is None, every text scores 0."""

    weights: Weights | None
    settings: ToxicitySettings = DEFAULT_TOXICITY

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, or 0 if it is null or has no words."""
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)
        settings = self.settings
        return apply_text_udf(
            text,
            lambda texts: score_texts(texts, broadcast_weights.value, settings),
            DoubleType(),
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = DEFAULT_TOXICITY
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null ids, labels and texts are ignored, and a text with conflicting labels counts as toxic. If either
    class has no words to train on, the model scores every text 0.
    """
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    valid_docs = docs.select("doc_id", "text").dropna()
    sizes = valid_docs.select(
        "doc_id", text_hash(), octet_length("text").alias("bytes")
    )
    labelled = lookup_join(sizes, doc_labels, ["doc_id"], spread_by="text_hash")
    sample = collect_training_sample(
        valid_docs, labelled, settings.max_training_rows, settings.max_training_bytes
    )
    return ToxicityModel(
        train(sample["text"].combine_chunks(), sample["label"].to_numpy(), settings),
        settings,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0) per row."""
    scored = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score() < threshold)


def score_texts(
    texts: pa.Array, weights: Weights | None, settings: ToxicitySettings
) -> np.ndarray:
    """Return the maximum toxicity probability across each text's windows."""
    if weights is None:
        return np.zeros(len(texts))
    words = tokenize_words(texts)
    windows, offsets = split_into_windows(words, settings)
    inputs = Spelling.of(words.vocabulary, weights["table"]).inputs(
        weights["embeddings"], weights["evidence"]
    )
    return reduce_segments(
        sigmoid(_compute_logits(weights, inputs, windows)), offsets, np.maximum
    )


def split_into_windows(
    words: Words, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows covering every word, as rows of vocabulary indices, and their per-text offsets."""
    lengths = np.diff(words.bounds)
    offsets = lengths_to_offsets(
        (lengths > 0)
        + np.ceil(np.maximum(lengths - settings.window, 0) / settings.stride).astype(
            int
        )
    )
    text_ids = segment_ids(offsets)
    positions = (
        words.bounds[text_ids] + positions_in_segment(offsets) * settings.stride
    )[:, None] + np.arange(settings.window)
    return (
        np.where(
            positions < words.bounds[text_ids + 1, None],
            words.index.take(positions, mode="clip"),
            PADDING,
        ),
        offsets,
    )


def _compute_logits(
    weights: Weights, inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    logits = np.empty(len(windows))
    for start in range(0, len(windows), WINDOW_BATCH_SIZE):
        token_ids = windows[start : start + WINDOW_BATCH_SIZE].T
        batch_logits, _ = forward(
            weights,
            inputs.take(token_ids, axis=0),
            token_ids != PADDING,
            learning=False,
        )
        logits[start : start + WINDOW_BATCH_SIZE] = batch_logits
    return logits


def train(
    texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings
) -> Weights | None:
    """Minimise the log loss of each text's most toxic window, using class-balanced batches."""
    texts_by_label = [texts.filter(labels == label) for label in (0, 1)]
    chunks_by_label = [
        [tokenize_words(subset[chunk]) for chunk in chunk_slices(subset)]
        for subset in texts_by_label
    ]
    if not all(any(len(words.index) for words in chunks) for chunks in chunks_by_label):
        return None
    rng = np.random.default_rng(settings.seed)
    table, counts = count_features(*chunks_by_label)
    optimiser = Adam(
        init_weights(INPUT_WIDTH, settings.hidden, rng), settings.learning_rate
    )
    embeddings = np.zeros((len(table), EMBEDDING_WIDTH), np.float32)
    weights = optimiser.weights | {
        "table": table,
        "embeddings": embeddings,
        "evidence": compute_toxicity_evidence(counts),
    }
    evidence_by_label = [compute_toxicity_evidence(counts, label) for label in (0, 1)]

    for epoch in range(settings.epochs):
        pools = [
            _select_most_toxic_windows(
                chunks_by_label[label],
                weights,
                evidence_by_label[label],
                settings,
                epoch > 0,
            )
            for label in (0, 1)
        ]
        for _ in range(settings.steps_per_epoch):
            batch = [
                pool.take(rng.integers(len(pool), size=settings.windows_per_label))
                for pool in pools
            ]
            optimiser.step(_train_step(batch, weights, evidence_by_label, settings))
    return weights


def _select_most_toxic_windows(
    chunks: list[Words],
    weights: Weights,
    evidence: np.ndarray,
    settings: ToxicitySettings,
    use_network: bool,
) -> pa.FixedSizeListArray:
    """Return each text's top window, by logit if ``use_network`` or else by evidence, as words padded with ""."""
    selected = []
    for words in chunks:
        windows, offsets = split_into_windows(words, settings)
        inputs = Spelling.of(words.vocabulary, weights["table"]).inputs(
            weights["embeddings"], evidence
        )
        scores = (
            _compute_logits(weights, inputs, windows)
            if use_network
            else inputs[:, -1][windows].max(axis=1)
        )
        top_indices = [
            start + segment.argmax()
            for start, segment in zip(
                offsets, iter_segments(scores, offsets), strict=False
            )
            if len(segment)
        ]
        token_ids = windows[top_indices].ravel()
        selected.append(
            words.vocabulary.take(
                pa.array(token_ids, mask=token_ids == PADDING)
            ).fill_null("")
        )
    return pa.FixedSizeListArray.from_arrays(
        pa.concat_arrays(selected), settings.window
    )


def _train_step(
    batch: list[pa.FixedSizeListArray],
    weights: Weights,
    evidence_by_label: list[np.ndarray],
    settings: ToxicitySettings,
) -> Weights:
    """Update the embeddings in place on a batch of clean and toxic windows, and return the network's gradients."""
    gradients = []
    for label, windows in enumerate(batch):
        vocabulary, indices = factorize(windows.flatten())
        token_ids = indices.reshape(-1, settings.window).T
        features = Spelling.of(vocabulary, weights["table"])
        inputs = features.inputs(weights["embeddings"], evidence_by_label[label])
        logits, backward = forward(
            weights,
            inputs[token_ids],
            token_ids != vocabulary.index("").as_py(),
            learning=True,
        )
        error = sigmoid(logits) - label
        scaled_likelihood = (1 - 2 * settings.label_noise) * (1 - np.abs(error))
        weight_grads, token_grads = backward(
            error
            * scaled_likelihood
            / (scaled_likelihood + settings.label_noise)
            / (2 * len(windows))
        )
        input_grads = np.zeros_like(inputs)
        np.add.at(input_grads, token_ids, token_grads)
        features.adjust(
            weights["embeddings"], -settings.embedding_rate * input_grads[:-1]
        )
        gradients.append(weight_grads)
    return {name: gradients[0][name] + gradients[1][name] for name in gradients[0]}
