"""Test the queries with default settings against sample and empty tables."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.llm import queries
from tests.llm.support import collect_by_id
from tests.llm.test_bpe import TIKTOKEN
from tests.llm.test_embeddings import units

ALL_QUERIES = [
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.quality_scores,
    queries.token_round_trip,
    queries.source_mix,
    queries.repeated_passages,
    queries.document_languages,
    queries.license_scan,
    queries.embedding_duplicates,
]


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_input_returns_no_rows(spark, data_dir, tmp_path, query):
    for filename in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{filename}").empty_table(), tmp_path / filename
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_toxicity_auc_and_accuracy_on_held_out_documents(spark, data_dir):
    predictions = collect_by_id(queries.toxicity_scores(spark, data_dir))
    labels = read_column_by_id(data_dir, "labels", "toxic")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    scores, is_toxic = np.array(
        [
            (predictions[doc_id].score, labels[doc_id])
            for doc_id in labels
            if predictions[doc_id].held_out
        ]
    ).T
    assert (scores[is_toxic == 1, None] > scores[is_toxic == 0]).mean() > 0.88 and (
        (scores >= 0.7) == is_toxic
    ).mean() > 0.9


def test_quality_predictions_agree_with_unseen_labels(spark, data_dir):
    predictions = collect_by_id(queries.quality_scores(spark, data_dir))
    labels = read_column_by_id(data_dir, "labels", "quality")
    is_kept, is_good = np.array(
        [(predictions[doc_id].keep, labels[doc_id]) for doc_id in labels]
    ).T
    assert is_kept[is_good == 1].mean() > 0.97 and is_kept[is_good == 0].mean() < 0.2


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).collect()
    languages = read_column_by_id(data_dir, "documents", "lang")
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
    assert (
        len(predictions) == len(languages)
        and np.mean([row.rejected for row in predictions]) < 0.05
    )


def test_embedding_recall_near_threshold_against_brute_force(spark, data_dir, tmp_path):
    sample = units(
        np.array(list(read_column_by_id(data_dir, "embeddings", "embedding").values()))
    )
    noisy = sample + 0.32 * units(np.random.default_rng(0).normal(size=sample.shape))
    matrix = units(np.concatenate([sample, noisy]))
    pq.write_table(
        pa.table({"vec_id": range(len(matrix)), "embedding": list(matrix)}),
        tmp_path / "embeddings.parquet",
    )
    link_counts = np.array(
        [
            row.n_links
            for row in sorted(
                queries.embedding_duplicates(spark, str(tmp_path)).collect()
            )
        ]
    )
    expected = (matrix @ matrix.T >= 0.95).sum(axis=1) - 1
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.97 * expected.sum() > 0


def test_token_digests_match_tiktoken(spark, data_dir):
    actual = collect_by_id(queries.token_round_trip(spark, data_dir))
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        token_ids = np.array(TIKTOKEN.encode_ordinary(text), "<u4")
        assert actual[doc_id][1:] == (
            len(token_ids),
            *(hashlib.sha256(data).hexdigest() for data in (token_ids, text.encode())),
        )
