import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forecourt.llm import queries
from forecourt.sources import scratch
from tests.llm.support import make_corpus_df, apply_random_edits, generate_text
from tests.llm.test_bpe import TIKTOKEN
from tests.llm.test_toxicity import generate_toxic_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SHARED_PASSAGE = generate_text(1, 60, "de")


def test_pipeline_applies_all_stages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    texts = {
        doc_id: (
            generate_toxic_text(doc_id)
            if doc_id % 4 == 0
            else generate_text(doc_id, 120)
        )
        for doc_id in range(400)
    }
    texts |= {
        401: texts[1],
        402: apply_random_edits(texts[2], 1, 2),
        3: f"{texts[3]}\n{SHARED_PASSAGE}",
        5: f"{SHARED_PASSAGE}\n{texts[5]}",
    }
    documents = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "source": ["only"] * len(texts),
    }
    pq.write_table(pa.table(documents), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": range(400), "toxic": [1, 0, 0, 0] * 100}),
        tmp_path / "labels.parquet",
    )
    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [
        folder.name.split("-")[1] for folder in (tmp_path / "shared").iterdir()
    ] == ["tokens"]

    copy_counts = Counter(row.doc_id for row in actual)
    non_toxic_ids = {
        row.doc_id
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
        if not row.predicted
    }
    assert len(non_toxic_ids ^ {doc_id for doc_id in texts if doc_id % 4}) <= 2
    assert set(copy_counts) == non_toxic_ids - {401, 402} and set(
        copy_counts.values()
    ) == {1, 2}
    texts[5] = generate_text(5, 120)
    for row in actual:
        assert row.ids == TIKTOKEN.encode_ordinary(
            texts[row.doc_id]
        ) and row.n_tokens == len(row.ids)
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )


@pytest.mark.parametrize(
    ("name", "counts"),
    [
        ("toxicity", {7}),
        ("near_duplicates", {5}),
        ("repeated_passages", {6}),
        ("source_mix", None),
        ("tokens", {7}),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path, name, counts):
    rows = [
        (None,) * 5,
        (1, "", "en", "a", 0),
        *[(2, SHARED_PASSAGE, None, "a", len(SHARED_PASSAGE))] * 2,
        (None, "no id", "", "", 5),
    ]
    rows += [
        (3, f"{generate_text(3, 50_000)}\n{SHARED_PASSAGE}", "en", None, None),
        (3, "same id", "en", "b", 7),
    ]
    docs = make_corpus_df(spark, rows, SCHEMA)
    stage = dict(corpus_pipeline.STAGES)[name]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    make_corpus_df(
        spark, [(2, 0), (None, None)], "doc_id long, toxic int"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    result_df = stage(spark, docs, str(tmp_path))
    actual = result_df.collect()
    assert len(actual) in (counts or range(4, 11))
    if name != "tokens":
        assert result_df.dtypes == docs.dtypes and all(
            row.n_chars in (None, len(row.text or "")) for row in actual
        )
    assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
