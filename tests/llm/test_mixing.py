import random
from collections import Counter

import pytest

from forecourt.llm import mixing
from forecourt.operators.relational import create_small_dataframe
from tests.llm.support import make_corpus_df
from tests.support import get_physical_plan, settings

SCHEMA = "doc_id long, text string, source string"
# Sources are sorted by code point, nulls last.
SOURCE_SIZES = {"": 20, "B": 300, "a": 4, "b": 60, "é": 90, None: 40}
WEIGHTS = dict(zip(SOURCE_SIZES, (3, 1, 2, 3, 1, 2), strict=True))


def make_source_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = Counter(SOURCE_SIZES).elements()
    rows = [
        (doc_id, "w x\t\n" * rng.randint(1, 20), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, rows[0], (None, "no id", "b"), (-1, None, "b"), (-2, " \x0b", "b")]


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    budget_per_weight = budget / sum(weights[source] for source in sizes)
    capped_targets = {
        source: 2 * size
        for source, size in sizes.items()
        if budget_per_weight * weights[source] > 2 * size
    }
    if not capped_targets:
        return {source: budget_per_weight * weights[source] for source in sizes}
    uncapped_sizes = {
        source: size for source, size in sizes.items() if source not in capped_targets
    }
    return capped_targets | reference_targets(
        uncapped_sizes, weights, budget - sum(capped_targets.values())
    )


def sum_by_source(rows, column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row.source] += row[column]
    return totals


@pytest.fixture(scope="module")
def mix(spark):
    docs = make_corpus_df(spark, make_source_rows(), SCHEMA)
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, (3, 1, 2)))


def test_sampled_sizes_approximate_capped_targets(mix):
    report = mix.report().collect()
    sizes = sum_by_source(report, "size")
    sampled_sizes = sum_by_source(report, "taken")
    targets = reference_targets(sizes, WEIGHTS, 1.5 * sizes.total())
    assert len(report) == len(make_source_rows())
    assert (
        sizes.total()
        == sum((row[1] or "").count("w") for row in make_source_rows()) + 2
    )
    for row in report:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )
    assert 0 <= 1.5 * sizes.total() - sampled_sizes.total() < 20


def test_every_prefix_preserves_source_proportions(mix):
    targets = {row.source: row.target for row in mix.report().collect()}
    running_totals = Counter()
    for position, document in sorted(mix.positioned().collect()):
        assert position == running_totals.total()
        running_totals[document.source] += document.text.count("w") or 2
        progress = running_totals.total() / sum(targets.values())
        assert all(
            abs(running_totals[source] - progress * target) <= 50
            for source, target in targets.items()
        )


def test_documents_are_repeated_as_planned_without_python_udfs(mix):
    mixed_df = mix.documents()
    expected_copies = Counter(
        row.doc_id for row in mix.report().collect() for _ in range(row.copies)
    )
    assert (
        mixed_df.columns == mix.docs.columns
        and Counter(row.doc_id for row in mixed_df.collect()) == expected_copies
    )
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "InArrow" not in get_physical_plan(mixed_df)


def test_mix_is_independent_of_partitioning(spark, mix):
    docs = make_corpus_df(spark, make_source_rows()[::-1], SCHEMA).repartition(5)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_report = (
            mixing.plan_mix(docs, mixing.cyclic_weights(docs, (3, 1, 2)))
            .report()
            .collect()
        )
    assert Counter(repartitioned_report) == Counter(mix.report().collect())


def test_unweighted_and_empty_sources_are_not_sampled(spark):
    docs = make_corpus_df(
        spark,
        [(1, "a " * 100_000, "long"), (2, "b b", "unweighted"), (3, "", "empty")],
        SCHEMA,
    )
    weights_df = create_small_dataframe(
        spark,
        [("long", 1.0), ("empty", 5.0), ("absent", 2.0)],
        "source string, weight double",
    )
    report = (
        mixing.plan_mix(docs, weights_df, mixing.MixSettings(budget=9.0, max_epochs=3))
        .report()
        .collect()
    )
    assert [(row.doc_id, row.target, row.taken) for row in sorted(report)] == [
        (1, 3e5, 3e5),
        (2, 0, 0),
        (3, 0, 0),
    ]
