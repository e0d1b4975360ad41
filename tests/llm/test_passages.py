import random
import re
from collections import Counter

from forecourt.llm.passages import (
    PARAGRAPHS,
    PassageSettings,
    remove_repeated_passages,
    repeated_passages,
)
from forecourt.operators import skew
from tests.llm.support import collect_by_id, make_corpus_df, generate_text
from tests.support import settings

SHARED_PASSAGE = generate_text(1, 60, "de")


def test_line_deduplication_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 10)
    rng = random.Random(2)
    lines = [generate_text(seed, 1 + seed % 25) for seed in range(150)] + [
        "Héllo 😀 world.",
        "  héllo,   WORLD",
    ] * 40
    texts = [
        "".join(line + "\n" for line in rng.choices(lines, k=8)) for _ in range(60)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in text.splitlines(keepends=True):
            dedup_key = tuple(re.findall(r"\w+", line.lower()))
            expected[-1] += "" if dedup_key in seen else line
            seen.add(dedup_key)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs = make_corpus_df(spark, reversed(list(enumerate(texts))))
        actual = collect_by_id(
            repeated_passages(docs, PassageSettings(min_words=1, stretch_words=None))
        )
    for doc_id, text in enumerate(texts):
        removed_offsets = {
            offset for span in actual[doc_id].removed_spans for offset in range(*span)
        }
        assert (
            actual[doc_id].text
            == expected[doc_id]
            == "".join(
                c for offset, c in enumerate(text) if offset not in removed_offsets
            )
        )
        assert actual[doc_id].removed_chars == len(removed_offsets)


def test_removes_repeated_passages_at_any_position_and_keeps_short_phrases(spark):
    unique_texts = [generate_text(seed, 30) for seed in range(10, 20)]
    poem = "".join(f"verse {i} ends\n" for i in range(20))
    cases = {
        1: (
            f"Read more.\n{SHARED_PASSAGE}\n{poem}",
            f"Read more.\n{SHARED_PASSAGE}\n{poem}",
        ),
        2: (
            f"{unique_texts[0]}\n{SHARED_PASSAGE}\n{unique_texts[1]}",
            f"{unique_texts[0]}\n{unique_texts[1]}",
        ),
        3: (
            f"{unique_texts[2]} {SHARED_PASSAGE} {unique_texts[3]}",
            f"{unique_texts[2]} {unique_texts[3]}",
        ),
        4: (
            f"{unique_texts[4]} {SHARED_PASSAGE}\n{unique_texts[5]}",
            f"{unique_texts[4]} \n{unique_texts[5]}",
        ),
        5: (f"{unique_texts[6]}\n{poem}", f"{unique_texts[6]}\n"),
        6: (f"{unique_texts[7]}\nRead more.", f"{unique_texts[7]}\nRead more."),
        7: (f"{unique_texts[8]}\n{unique_texts[8]}\n", f"{unique_texts[8]}\n"),
        8: ("Yes! No! " * 30, "Yes! No! " * 30),
    }
    actual = collect_by_id(
        repeated_passages(
            make_corpus_df(
                spark, [(doc_id, text) for doc_id, (text, _) in cases.items()]
            )
        )
    )
    assert {doc_id: row.text for doc_id, row in actual.items()} == {
        doc_id: expected for doc_id, (_, expected) in cases.items()
    }


def test_removes_inline_passages_at_exact_word_boundaries(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 5)
    rng = random.Random(3)
    shared_words = [f"shared{i}" for i in range(2_000)]
    texts = [" ".join(shared_words)] * 2
    expected = [" ".join(shared_words), ""]
    for i in range(60):
        unique_words = [
            f"own{i}x{position}" for position in range(rng.randrange(1, 80))
        ]
        start, position = rng.choice([0, 700, rng.randrange(1_800)]), rng.randrange(
            len(unique_words) + 1
        )
        passage = shared_words[start : start + rng.choice([50, 51, 64, 200])]
        texts.append(
            " ".join(unique_words[:position] + passage + unique_words[position:])
        )
        expected.append(" ".join(unique_words))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_by_id(
            repeated_passages(make_corpus_df(spark, enumerate(texts)))
        )
    assert [actual[i].text.strip() for i in range(len(texts))] == expected


def test_keeps_short_inline_quotations(spark):
    quotation = " ".join(f"quoted{i}" for i in range(24))
    texts = {
        doc_id: f"{generate_text(doc_id, 80)} before{doc_id} {quotation} after{doc_id}"
        for doc_id in range(20)
    }
    assert {
        doc_id: row.text
        for doc_id, row in collect_by_id(
            repeated_passages(make_corpus_df(spark, texts.items()))
        ).items()
    } == texts


def test_paragraph_matching_ignores_line_wrapping(spark):
    docs = make_corpus_df(
        spark, [(1, "one two\nthree\n\nfour"), (2, "five\n\nOne\ntwo three\n\nthree")]
    )
    actual = collect_by_id(
        repeated_passages(
            docs, PassageSettings(PARAGRAPHS, min_words=1, stretch_words=None)
        )
    )
    assert actual[2].text == "five\n\nthree"


def test_corpus_without_words_is_unchanged(spark):
    texts = {1: None, 2: "", 3: "?!\n", 4: "?!\n"}
    assert {
        doc_id: row.text
        for doc_id, row in collect_by_id(
            repeated_passages(make_corpus_df(spark, texts.items()))
        ).items()
    } == texts


def test_handles_edge_case_rows(spark):
    long_text = generate_text(3, 100_000)
    tied_passage = generate_text(4, 40)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n?!\n"),
        (None, f"late\n{SHARED_PASSAGE}"),
        (4, SHARED_PASSAGE),
        (4, SHARED_PASSAGE),
        (5, SHARED_PASSAGE),
    ]
    rows += [
        (6, f"{long_text}\n{SHARED_PASSAGE}"),
        (7, f"left\n{tied_passage}"),
        (7, f"right\n{tied_passage}"),
    ]
    docs = make_corpus_df(spark, rows)
    deduplicated_df = remove_repeated_passages(docs)
    actual = Counter(row[:2] for row in deduplicated_df.collect())
    assert deduplicated_df.columns == docs.columns
    assert [
        text.count(tied_passage) for doc_id, text in actual.elements() if doc_id == 7
    ] in ([0, 1], [1, 0])
    assert Counter(row for row in actual.elements() if row[0] != 7) == Counter(
        [
            (1, None),
            (2, ""),
            (3, "\n?!\n"),
            (None, "late\n"),
            (4, SHARED_PASSAGE),
            (6, f"{long_text}\n"),
        ]
    )
