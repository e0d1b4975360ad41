from collections import Counter

import hypothesis
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import bpe, queries
from forecourt.llm.arrays import iter_segments
from forecourt.llm.pretokens import SPLIT_PATTERN, pretokenize
from forecourt.llm.ranks import encode_word, read_ranks
from forecourt.operators import skew
from tests.llm.support import make_corpus_df, generate_text
from tests.support import settings

RANKS = queries.vocabulary()
TIKTOKEN = tiktoken.Encoding(
    "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
EDGE_CASE_CHARS = "''''stmdrevlS   \n\t\r\x1c\x85  　​́é字1٣½!.😀\x00"


@hypothesis.settings(max_examples=1_500, deadline=None)
@given(
    st.lists(st.text(EDGE_CASE_CHARS, max_size=14) | st.text(max_size=6), max_size=4)
)
def test_pretokenization_and_merges_match_tiktoken(texts):
    pretokens = pretokenize(pa.array(texts, pa.string()))
    for text, indices in zip(
        texts, iter_segments(pretokens.index, pretokens.bounds), strict=True
    ):
        pieces = pretokens.vocabulary.take(indices).to_pylist()
        assert pieces == [
            piece.encode() for piece in regex.findall(SPLIT_PATTERN, text)
        ]
        assert [
            token for piece in pieces for token in encode_word(piece, RANKS)
        ] == TIKTOKEN.encode_ordinary(text)


@pytest.mark.parametrize("common_bytes", [0, 20_000, bpe.COMMON_BYTES])
def test_encoded_documents_match_tiktoken_and_round_trip(
    spark, monkeypatch, common_bytes
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 500)
    rows = [
        (1, None),
        (2, ""),
        (3, EDGE_CASE_CHARS),
        (None, "we'll  see"),
        (None, "<|endoftext|>"),
        (4, "one"),
        (4, "another"),
    ]
    rows += [
        (5, generate_text(5, 30_000)),
        (6, "ab" * 10_000 + " " * 5_000),
        *[(7, generate_text(7, 50, "ru"))] * 3,
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        encoded_df = bpe.encode_documents(
            make_corpus_df(spark, rows), RANKS, common_bytes
        )
        actual = encoded_df.withColumn(
            "decoded", bpe.decoded_bytes("ids", RANKS)
        ).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded.decode()) for row in actual
    ) == Counter(
        (doc_id, tuple(TIKTOKEN.encode_ordinary(text or "")), text or "")
        for doc_id, text in rows
    )


def test_lexicon_has_one_row_per_word(spark):
    lexicon_df = bpe.build_lexicon(
        make_corpus_df(spark, [(1, "to be or"), (2, "to be")]), RANKS
    )
    assert sorted((row.word, row["count"]) for row in lexicon_df.collect()) == [
        (b" be", 2),
        (b" or", 1),
        (b"to", 2),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_broadcast_word_selection_ignores_duplicate_texts(
    spark, monkeypatch, partitions
):
    broadcast_rows = []
    original_broadcast = bpe._broadcast_words
    monkeypatch.setattr(
        bpe,
        "_broadcast_words",
        lambda words_df: broadcast_rows.extend(words_df.collect())
        or original_broadcast(words_df),
    )
    rows = [
        (1, "to be or not"),
        (1, "to be or not"),
        (2, "to be or not"),
        (3, "to be sure"),
        (4, None),
    ]
    actual = bpe.encode_documents(
        make_corpus_df(spark, rows).repartition(partitions), RANKS
    ).collect()
    assert sorted(row.word for row in broadcast_rows) == [b" be", b"to"]
    assert sorted(actual) == [
        (doc_id, TIKTOKEN.encode_ordinary(text or "")) for doc_id, text in rows
    ]


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[RANKS[b"a"]], [], None, [None], [-1], [RANKS[b"a"], 10**6]]
    decoded_df = make_corpus_df(
        spark, [(ids,) for ids in token_id_lists], "tokens array<int>"
    ).select(bpe.decoded_bytes("tokens", RANKS))
    assert [row[0] for row in decoded_df.collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_read_ranks_rejects_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        read_ranks(tmp_path / "ranks")
