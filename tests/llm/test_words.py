import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, octet_length

from forecourt.llm import arrays, batches
from forecourt.llm.candidates import label_components
from forecourt.llm.corpus import text_hash, collect_training_sample
from forecourt.llm.words import tokenize_words
from tests.llm.support import find_connected_components, make_corpus_df, generate_text


@given(st.lists(st.text(), max_size=5))
def test_tokenizes_into_lowercase_alphanumeric_words(texts):
    actual = tokenize_words(pa.array(["skipped", *texts])[1:])
    for text, word_ids in zip(
        texts, arrays.iter_segments(actual.index, actual.bounds), strict=True
    ):
        expected = pc.utf8_lower(
            pa.array(regex.findall(r"[\p{L}\p{M}\p{N}]+", text), pa.string())
        )
        assert actual.vocabulary.take(word_ids) == expected


@given(st.lists(st.integers(0, 3), max_size=30))
def test_repeated_hashes_are_offset_by_occurrence_index(values):
    actual = arrays.disambiguate_repeated_hashes(np.array(values, np.uint64) * 100)
    assert actual.tolist() == [
        100 * value + values[:i].count(value) for i, value in enumerate(values)
    ]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_local_connected_components_match_reference(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert label_components(20, src, dst).tolist() == list(
        find_connected_components(range(20), edges).values()
    )


def test_chunks_contain_each_text_exactly_once():
    texts = pa.array(["", "x" * 50, "", "ab", "cdefghijk", "l", ""])
    chunks = [texts[chunk_slice] for chunk_slice in batches.chunk_slices(texts, 10)]
    assert len(chunks) > 1 and pa.concat_arrays(chunks) == texts
    assert batches.chunk_slices(texts[:0]) == []


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    docs = make_corpus_df(
        spark,
        [(doc_id, generate_text(doc_id % 700, 10)) for doc_id in range(900)]
        + [(900, generate_text(900, 5_000))],
    )
    label = (col("doc_id") % 10 == 0).cast("int").alias("label")
    labelled_df = docs.select(text_hash(), octet_length("text").alias("bytes"), label)
    sample = collect_training_sample(docs, labelled_df, max_rows=40, max_bytes=10_000)
    assert (
        19 <= pc.sum(sample["label"]).as_py() <= 20
        and len(sample["text"].unique()) == len(sample) <= 40
    )
    assert pc.sum(pc.binary_length(sample["text"])).as_py() <= 10_000
    assert (
        collect_training_sample(
            docs.repartition(3),
            labelled_df.repartition(5),
            max_rows=40,
            max_bytes=10_000,
        )
        == sample
    )
