"""Language identification using one Kneser-Ney character model per language.

The predicted language has the lowest cross-entropy (bits per character). Two things are calibrated on a
10% holdout, scored by models trained on the remaining texts: the softmax temperature that converts
cross-entropies to probabilities, and how far a text may exceed a language's median cross-entropy before
it is rejected as an unknown language. The final models are trained on all texts in full, including the holdout.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    col,
    count,
    exp,
    explode,
    get,
    least,
    lit,
    log,
    percentile_approx,
    pmod,
    size,
    sqrt,
    when,
)

from forecourt.llm import kneser_ney
from forecourt.llm.arrays import reduce_segments, to_list_array
from forecourt.llm.batches import (
    Array,
    chunk_slices,
    map_batches,
    map_texts,
    sanitize_text,
)
from forecourt.llm.corpus import materialize_with_cleanup, text_hash
from forecourt.llm.kneser_ney import Model, extract_char_ngrams
from forecourt.llm.words import has_letter
from forecourt.operators.skew import repartition_small_input
from forecourt.sources.scratch import release

UNDETERMINED = "und"
INVERSE_TEMPERATURES = (4.0, 2.0, 1.0, 0.5, 0.25, 0.12, 0.06, 0.03)
# Sampling noise drives cross-entropy variance in short texts. Beyond this length, content dominates.
STEADY_LENGTH = 400
# With fewer holdout texts, calibration is skipped: the defaults apply and there is no rejection threshold.
MIN_CALIBRATION_TEXTS = 10


@dataclass(frozen=True)
class LanguageSettings:
    """N-gram order, model size and the allowed false rejection rate for texts in a trained language."""

    order: int = 4
    # Hash slots, split evenly across languages. An occupied slot takes 8 to 20 bytes; empty slots take no space.
    slots: int = 1 << 24
    rejection_rate: float = 0.005


DEFAULT_LANGUAGE = LanguageSettings()


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained per-language models and their calibration parameters."""

    models: dict[str, Model]
    order: int
    slots_per_model: int
    sharpness: float = 1.0
    usual_bits: dict[str, float] = field(default_factory=dict)
    max_excess: float = float("inf")

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` (its probability), ``cross_entropy`` and ``rejected`` per row.

        Rejected texts still report the closest language, with ties broken by code point order. Null texts and
        texts without letters are rejected as ``und`` with score 0, as is every text if there are no models.
        """
        min_entropy = array_min("bits")
        has_scores = size("bits") > 0
        return self.measure(
            repartition_small_input(docs.select("doc_id", "text"))
        ).select(
            "doc_id",
            when(has_scores, self._nearest())
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(has_scores, _posterior(min_entropy, self.sharpness))
            .otherwise(0.0)
            .alias("score"),
            min_entropy.alias("cross_entropy"),
            when(has_scores, (self._excess() > self.max_excess).eqNullSafe(True))
            .otherwise(True)
            .alias("rejected"),
        )

    def measure(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``length`` and ``bits``, its cross-entropy per language (empty if it has no letters)."""
        broadcast_models = df.sparkSession.sparkContext.broadcast(
            list(self.models.values())
        )
        order = self.order
        slots_per_model = self.slots_per_model

        def compute_cross_entropies(texts: pa.Array) -> list[Array]:
            ngrams, ngram_ids, offsets = extract_char_ngrams(texts, order)
            slots = kneser_ney.compute_ngram_slots(ngrams, slots_per_model)
            lengths = np.diff(offsets)
            bits = np.empty((len(texts), len(broadcast_models.value)))
            for model_bits, model in zip(bits.T, broadcast_models.value, strict=True):
                model_bits[:] = reduce_segments(
                    (-np.log2(kneser_ney.ngram_probabilities(model, slots))).take(
                        ngram_ids
                    ),
                    offsets,
                )
            is_scorable = has_letter(texts)
            bits = bits[is_scorable] / lengths[is_scorable, None]
            return [
                lengths,
                to_list_array(
                    bits.ravel(), np.append(0, np.cumsum(is_scorable)) * bits.shape[1]
                ),
            ]

        return map_texts(df, compute_cross_entropies, "length long, bits array<double>")

    def calibrated(
        self, holdout_df: DataFrame, rejection_rate: float
    ) -> "LanguageIdentifier":
        """Return a copy calibrated on the ``text`` and ``lang`` of rows held out from training."""
        scored_df = materialize_with_cleanup(
            self.measure(holdout_df).filter(size("bits") > 0), "calibration"
        )
        label_entropy = get(
            "bits", (array_position(self._languages(), col("lang")) - 1).cast("int")
        )
        losses = [
            avg(-log(_posterior(label_entropy, inverse_temperature) + 1e-6))
            for inverse_temperature in INVERSE_TEMPERATURES
        ]
        num_texts, *losses = scored_df.agg(count(label_entropy), *losses).first()
        result = self
        if num_texts >= MIN_CALIBRATION_TEXTS:
            medians_df = scored_df.groupBy(self._nearest()).agg(
                percentile_approx(array_min("bits"), 0.5)
            )
            result = replace(
                self,
                sharpness=INVERSE_TEMPERATURES[np.argmin(losses)],
                usual_bits=dict(medians_df.collect()),
            )
            threshold = scored_df.agg(
                percentile_approx(result._excess(), 1 - rejection_rate)
            ).first()[0]
            result = replace(result, max_excess=threshold)
        release(scored_df)
        return result

    def _languages(self) -> Column:
        return lit(list(self.models)).cast("array<string>")

    def _place(self) -> Column:
        return (array_position("bits", array_min("bits")) - 1).cast("int")

    def _nearest(self) -> Column:
        return get(self._languages(), self._place())

    def _excess(self) -> Column:
        """Return the cross-entropy above the closest language's median, scaled to be comparable across lengths."""
        medians = lit([self.usual_bits.get(language) for language in self.models]).cast(
            "array<double>"
        )
        return (array_min("bits") - get(medians, self._place())) * sqrt(
            least("length", lit(STEADY_LENGTH))
        )


def _posterior(cross_entropy: Column, inverse_temperature: float) -> Column:
    """Return the softmax probability of the language with ``cross_entropy``. Logits scale with sqrt(length)."""

    def softmax_weight(bits: Column) -> Column:
        return exp((array_min("bits") - bits) * sqrt("length") * inverse_temperature)

    return softmax_weight(cross_entropy) / aggregate(
        "bits", lit(0.0), lambda acc, bits: acc + softmax_weight(bits)
    )


def fit_language_identifier(
    docs: DataFrame, settings: LanguageSettings = DEFAULT_LANGUAGE
) -> LanguageIdentifier:
    """Fit an identifier on all rows with non-null ``text`` and ``lang``. Rows are not deduplicated."""
    labelled_df = repartition_small_input(docs.select("lang", "text").dropna())
    is_holdout = (pmod(text_hash(), 10) == 0).alias("is_spare")
    counts_df = map_batches(
        labelled_df.select("lang", is_holdout, sanitize_text().alias("text")),
        lambda batch: _count_ngrams(batch, settings.order),
        "lang string, is_spare boolean, run string, count long",
    )
    counts_df = materialize_with_cleanup(
        counts_df.groupBy("lang", "is_spare", "run").agg(F.sum("count").alias("count")),
        "runs",
    )
    slots_per_model = max(
        settings.slots // max(counts_df.select("lang").distinct().count(), 1), 1
    )

    final_flag = explode(
        when(col("is_spare"), lit([True])).otherwise(lit([True, False]))
    )
    model_counts_df = (
        counts_df.withColumn("is_final", final_flag)
        .groupBy("is_final", "lang", "run")
        .agg(F.sum("count").alias("count"))
    )
    params = kneser_ney.estimate_parameters(
        model_counts_df, ["is_final", "lang"], settings.order, slots_per_model
    ).toArrow()
    release(counts_df)
    calibration_models, final_models = (
        _build_language_models(params.filter(pc.field("is_final") == is_final))
        for is_final in (False, True)
    )
    identifier = LanguageIdentifier(calibration_models, settings.order, slots_per_model)
    return replace(
        identifier.calibrated(labelled_df.filter(is_holdout), settings.rejection_rate),
        models=final_models,
    )


def _count_ngrams(batch: pa.RecordBatch, order: int) -> Iterator[list[Array]]:
    groups = (
        pa.table(batch)
        .group_by(["lang", "is_spare"], use_threads=False)
        .aggregate([("text", "list")])
    )
    for language, is_holdout, texts in zip(
        groups["lang"], groups["is_spare"], groups["text_list"], strict=True
    ):
        for chunk in chunk_slices(texts.values):
            ngrams, ngram_ids, _ = extract_char_ngrams(texts.values[chunk], order)
            ngram_strings = ngrams.view(f"<U{order}").ravel().tolist()
            yield [
                pa.repeat(language, len(ngrams)),
                pa.repeat(is_holdout, len(ngrams)),
                ngram_strings,
                np.bincount(ngram_ids),
            ]


def _build_language_models(params: pa.Table) -> dict[str, Model]:
    languages = sorted(params["lang"].unique().to_pylist())
    return {
        language: kneser_ney.build_model(params.filter(pc.field("lang") == language))
        for language in languages
    }
