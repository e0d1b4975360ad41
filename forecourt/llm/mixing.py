"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time
is its source's cumulative word count divided by the source's target. Sorting by finish time interleaves
the sources proportionally, so any prefix has the target mix; the result is truncated at the word budget.

Only ids and sizes are sorted. Running totals use range partitioning, so a large source is spread across
many tasks and the number of sources is not limited.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    xxhash64,
)

from forecourt.llm.corpus import (
    DOCUMENT_KEY,
    deduplicate_documents,
    key_columns,
    materialize_with_cleanup,
)
from forecourt.operators.ranges import with_running_totals
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import release

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """The sampling budget and the maximum number of times a document can be sampled."""

    # Number of words to sample, as a multiple of the corpus word count.
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 1


DEFAULT_MIX = MixSettings()


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: which rows of ``docs`` are sampled, how many times and in what order."""

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    queue: DataFrame

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, word count (``size``), source size and ``target``, and sampled words (``taken``)."""
        copy_counts_df = self.queue.groupBy("row").agg(count("*").alias("copies"))
        report_df = lookup_join(
            self.sizes,
            self.targets,
            ["source_key"],
            spread_by="row",
            counts=self.targets,
        )
        report_df = report_df.join(copy_counts_df, "row", "left").fillna(0, ["copies"])
        sampled_words = (col("copies") * col("size")).alias("taken")
        return report_df.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def positioned(self) -> DataFrame:
        """Return each sampled copy as a ``document`` struct with its ``position``, the word offset in the mix.

        Rows with the same id, text and source share a single representative row.
        """
        deduplicated_df = deduplicate_documents(self.docs, [_source_key()])
        return deduplicated_df.join(self.queue, [*DOCUMENT_KEY, "source_key"]).select(
            "position", "document"
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows unchanged, with one row per sampled copy."""
        return self.positioned().select("document.*")


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    ranked_df = with_running_totals(
        docs.select("source").distinct(), [asc_nulls_last("source")], rank=lit(1)
    )
    return ranked_df.select(
        "source",
        lit(list(weights))[((col("rank") - 1) % len(weights)).cast("int")].alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame, weights_df: DataFrame, settings: MixSettings = DEFAULT_MIX
) -> MixPlan:
    """Allocate the word budget across the sources of ``docs`` in proportion to the ``weight`` of each ``source``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by
    weight. Null is a valid source; sources without a positive weight get no allocation. Null and blank
    texts have no words and are never sampled. Duplicate rows count as separate documents. The result is
    deterministic for the same rows and seed, regardless of row order or partitioning.
    """
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    sizes_df = docs.select(
        "doc_id", "source", _source_key(), *key_columns(), word_count
    )
    sizes_df = materialize_with_cleanup(
        sizes_df.withColumn("row", monotonically_increasing_id()), "sizes"
    )
    targets_df, budget = _compute_source_targets(sizes_df, weights_df, settings)

    epochs = explode(sequence(lit(1), lit(settings.max_epochs))).alias("epoch")
    queued_df = sizes_df.filter(col("size") > 0).select(
        "source_key", *DOCUMENT_KEY, "row", "size", epochs
    )
    queued_df = queued_df.withColumn(
        "draw", xxhash64(lit(settings.seed), "epoch", *DOCUMENT_KEY)
    )
    queued_df = with_running_totals(
        queued_df, ["source_key", "epoch", "draw", *DOCUMENT_KEY, "row"], queued="size"
    )
    scheduled_df = lookup_join(
        queued_df, targets_df, ["source_key"], spread_by="row", counts=targets_df
    ).filter(col("target") > 0)
    finish_time = ((col("queued") - col("queued_before")) / col("target")).alias(
        "finish"
    )
    scheduled_df = materialize_with_cleanup(
        scheduled_df.select("source_key", *DOCUMENT_KEY, "row", "size", finish_time),
        "timed",
    )
    sampled_df = with_running_totals(
        scheduled_df, ["finish", "source_key"], served="size"
    ).filter(col("served") <= budget)
    release(scheduled_df)
    position = (col("served") - col("size")).alias("position")
    return MixPlan(
        docs,
        sizes_df,
        targets_df,
        sampled_df.select("source_key", *DOCUMENT_KEY, "row", position),
    )


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")


def _compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, settings: MixSettings
) -> tuple[DataFrame, float]:
    """Return the materialized ``target`` and queue offset (``queued_before``) per source, and the word budget.

    Uses water-filling: a target is the source's weight times a common level, capped at its capacity.
    Sources saturate in order of capacity / weight. Assuming that all sources before a given one are
    saturated yields a candidate level that never exceeds the true level, so the maximum is used.
    """
    weight = col("weight")
    capacity = col("capacity")
    source_weights_df = (
        weights_df.filter(weight > 0)
        .groupBy(_source_key())
        .agg(F.sum(weight.cast("double")).alias("weight"))
    )
    sources_df = sizes_df.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("count")
    )
    sources_df = sources_df.join(source_weights_df, "source_key", "left").fillna(
        0, ["weight"]
    )
    sources_df = materialize_with_cleanup(
        sources_df.withColumn("capacity", col("source_size") * settings.max_epochs),
        "sources",
    )
    total_words, total_weight = (
        total or 0
        for total in sources_df.agg(F.sum("source_size"), F.sum(weight)).first()
    )
    budget = settings.budget * total_words

    saturation_df = sources_df.filter(weight > 0).withColumn(
        "fills_at", capacity / weight
    )
    saturation_df = with_running_totals(
        saturation_df, ["fills_at", "source_key"], held="capacity", weighed="weight"
    )
    level = (budget - col("held") + capacity) / greatest(
        total_weight - col("weighed") + weight, weight
    )
    level = saturation_df.agg(F.max(level)).first()[0] or 0.0
    targets_df = with_running_totals(
        sources_df, ["source_key"], queued="capacity"
    ).select(
        "source_key",
        "source_size",
        "count",
        least(capacity, level * weight).alias("target"),
        (col("queued") - capacity).alias("queued_before"),
    )
    release(sources_df)
    return materialize_with_cleanup(targets_df, "targets"), budget
