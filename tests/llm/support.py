"""Helpers for building small test corpora. All texts, words and labels are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from forecourt.operators.relational import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "node row count score size document spans repeats cut ids position id_rank text_hash source_key range "
    "label bits length blocks kept target weight"
).split() + ["odd.name"]

SYLLABLES = {
    "en": "th an er on re in ed nd ha at ou wh ly ing".split(),
    "de": "sch ung keit ein ge ver ü ä ß tz pf ach".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
    "fi": "kk ää yy ssa lla inen uo jä pp tt".split(),
}
SHORT_WORDS = {
    "en": "the a of and is to".split(),
    "de": "der die und ist ein".split(),
    "ru": ["и"],
    "fi": ["ja"],
}


def generate_words(seed: int, num_words: int, language: str = "en") -> list[str]:
    """Generate synthetic words, about a third of which are short stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(SHORT_WORDS[language])
            if rng.random() < 0.33
            else "".join(rng.choices(SYLLABLES[language], k=3))
        )
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate a single line of synthetic ten-word sentences."""
    words = generate_words(seed, num_words, language)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[f"new{seed}x{edit_index}"], [words[position], f"extra{seed}"], []]
        )
    return " ".join(words)


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a two-partition DataFrame with extra columns that collide with the operators' internal names."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_small_dataframe(spark, rows, schema)
        .coalesce(2)
        .select("*", *extra_columns)
    )


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row[0]: row for row in df.collect()}


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    roots = {node: node for node in node_ids}
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots
