from collections import Counter

import numpy as np
import pytest

from forecourt.llm import embeddings
from forecourt.llm.lattice import NEIGHBOURS, LatticeHash, nearest_points
from tests.llm.support import find_connected_components, make_corpus_df

SCHEMA = "vec_id long, embedding array<double>"


def units(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2_000, 8))
    nearest = nearest_points(points)
    assert (
        len(NEIGHBOURS) == 240
        and (nearest.sum(axis=1) % 2 == 0).all()
        and (np.ptp(nearest % 1, axis=1) == 0).all()
    )
    assert ((points - nearest) @ NEIGHBOURS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("vectors", [1_000, 10**7])
def test_tuned_lsh_meets_target_recall_at_threshold(vectors):
    left, noise = map(units, np.random.default_rng(1).normal(size=(2, 1_000, 64)))
    right = 0.95 * left + (1 - 0.95**2) ** 0.5 * units(
        noise - (noise * left).sum(axis=1, keepdims=True) * left
    )
    left_cells, right_cells = map(LatticeHash.tuned(vectors, 0.95).cells, (left, right))
    assert (
        (left_cells[..., :1] == right_cells) | (right_cells[..., :1] == left_cells)
    ).any(axis=(1, 2)).mean() >= 0.975


def test_duplicates_match_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(100, 32))
    cluster = base[0] + rng.normal(0, 0.1, (120, 32))
    chain = base[1] + np.cumsum(rng.normal(0, 0.15, (15, 32)), axis=0)
    matrix = np.concatenate(
        [
            base,
            cluster,
            chain,
            3 * base[:30] + rng.normal(0, 0.9, (30, 32)),
            cluster[:5],
        ]
    )
    adjacency = units(matrix) @ units(matrix).T >= 0.95
    roots = find_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    vectors_df = make_corpus_df(spark, enumerate(matrix.tolist()), SCHEMA)
    actual = embeddings.find_embedding_duplicates(
        vectors_df, method=LatticeHash(tables=30)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_hash_table_slice_matches_full_computation():
    vectors = units(np.random.default_rng(3).normal(size=(50, 16)))
    lsh = LatticeHash()
    assert np.array_equal(lsh.cells(vectors, slice(4, 8)), lsh.cells(vectors)[:, 4:8])


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    pair = np.array([[1.0, 0.0], [0.95, 0.31]], np.float32).astype(float)
    cosine = units(pair)[0] @ units(pair)[1]
    vectors_df = make_corpus_df(
        spark, enumerate(pair.tolist()), "vec_id long, embedding array<float>"
    )
    for margin, expected_links in ((-1e-12, 1), (1e-12, 0)):
        assert {
            row.n_links
            for row in embeddings.find_embedding_duplicates(
                vectors_df, cosine + margin
            ).collect()
        } == {expected_links}


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e-200, 2e-200]),
        (21, [1e200, 2e200]),
        (22, [-1.0, -2.0]),
    ]
    rows += [(23, [1.0, 2.0, 0.0]), (None, [5.0]), *enumerate(invalid_vectors)]
    assert Counter(
        map(
            tuple,
            embeddings.find_embedding_duplicates(
                make_corpus_df(spark, rows, SCHEMA)
            ).collect(),
        )
    ) == Counter(
        [
            (20, 3, 20, True),
            (20, 3, 20, True),
            (None, 3, 20, False),
            (21, 3, 20, False),
            (None, 0, None, True),
        ]
        + [
            (vec_id, 0, vec_id, True)
            for vec_id in (22, 23, *range(len(invalid_vectors)))
        ]
    )
