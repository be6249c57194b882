"""Tests for Hilbert keys and approximate nearest-neighbour search, checked against brute-force inner products."""

import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import rows
from wattshed.llm import neighbours, queries
from wattshed.llm.hilbert import hilbert_keys
from wattshed.llm.neighbours import CurveSearch, nearest_neighbours


def recall(actual: list[tuple], matrix: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k after asserting that each query has `k` rows in rank order with correct scores."""
    scores = matrix @ matrix.T - np.diag(np.full(len(matrix), np.inf))
    assert [row[:2] for row in actual] == list(product(query_ids, range(1, k + 1)))
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [scores[row[0], row[2]] for row in actual], rel=1e-12, abs=1e-12
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-scores[query_id], kind="stable")[:k]
    }
    return len(ground_truth & {(row[0], row[2]) for row in actual}) / len(ground_truth)


@pytest.mark.parametrize("axes, side", [(2, 256), (3, 16), (6, 4)])
def test_consecutive_cells_on_hilbert_curve_are_adjacent(axes, side):
    cells = np.array(list(product(range(side), repeat=axes)))
    path = cells[np.lexsort(hilbert_keys(cells).T[::-1])]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_with_varying_norms_need_only_narrow_windows(vectors, caplog):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(100, 32))
    centres *= rng.uniform(0.9, 1.1, (100, 1)) / np.linalg.norm(
        centres, axis=1, keepdims=True
    )
    matrix = centres[rng.integers(0, 100, 4000)] + rng.normal(0, 0.02, (4000, 32))
    vectors_df = vectors(matrix.tolist())
    with caplog.at_level("INFO", neighbours.__name__):
        neighbours_df = nearest_neighbours(
            vectors_df,
            vectors_df.filter("vec_id % 10 = 0"),
            CurveSearch(k=10, sample_queries=100),
        )
    assert recall(rows(neighbours_df), matrix, range(0, 4000, 10), 10) >= 0.92
    assert caplog.records[-1].args[0] < len(matrix) / 25


def test_widening_search_is_independent_of_block_size_and_partitioning(
    vectors, monkeypatch
):
    matrix = np.random.default_rng(1).normal(size=(900, 48))
    vectors_df = vectors(matrix.tolist())
    search = CurveSearch(k=5, sample_queries=60)
    baseline = rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 6 = 0"), search)
    )
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 24)
    assert (
        rows(
            nearest_neighbours(
                vectors_df.repartition(3), vectors_df.filter("vec_id % 6 = 0"), search
            )
        )
        == baseline
    )
    assert recall(baseline, matrix, range(0, 900, 6), 5) >= 0.9


def test_breaks_ties_between_many_duplicates_by_smallest_id(vectors):
    matrix = np.random.default_rng(2).normal(size=(600, 16))
    matrix[::3] = 3 * matrix[0]
    vectors_df = vectors(matrix.tolist())
    actual = rows(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id IN (3, 300)"), CurveSearch(k=3)
        )
    )
    assert [row[2] for row in actual] == [0, 6, 9, 0, 3, 6]


@pytest.mark.parametrize("noise", [0, 1e-4])
def test_large_duplicate_cluster_does_not_reduce_recall_of_other_queries(
    vectors, noise
):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(6000, 64))
    is_duplicate = np.arange(6000) >= 1200
    matrix[is_duplicate] = matrix[-1] + noise * matrix[is_duplicate]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = vectors(matrix.tolist())
    actual = rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0")).filter(
            "query_id < 1200"
        )
    )
    assert recall(actual, matrix, range(0, 1200, 20), 20) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    vectors, cluttered
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        (None, [9.0, 9.0]),
    ]
    valid_vectors = [
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
        (8, [-3.0]),
        (9, [0.5, 0.25, 4.0]),
    ]
    vectors_df = cluttered(vectors(invalid_vectors + valid_vectors, "float"))
    neighbours_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id < 9"))
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert rows(neighbours_df) == [
        (7, 1, 9, 1.0),
        (7, 2, 8, -3.0),
        (8, 1, 9, -1.5),
        (8, 2, 7, -3.0),
    ]


@pytest.mark.parametrize("lists", [[], [None], [[1.0]]])
def test_returns_no_rows_without_candidates(vectors, lists):
    assert rows(nearest_neighbours(vectors(lists), vectors(lists))) == []


def test_recall_on_sample_data(spark, data_dir):
    matrix = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall(
            rows(queries.embedding_neighbours(spark, data_dir)),
            matrix,
            range(0, len(matrix), 20),
            20,
        )
        >= 0.9
    )
