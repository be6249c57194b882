"""Tests for the E8 lattice decoder and embedding grouping, checked against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import run_duckdb_query, reference_components
from tests.support import assert_same_rows, rows
from wattshed.llm import direction_codes, lattice, queries, similar_vectors, statements
from wattshed.llm.arrays import normalize_rows
from wattshed.llm.lattice import ROOTS, LatticeHash, nearest_e8, probes_hit_home_cell
from wattshed.llm.similar_vectors import similar_vector_groups


def vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_decoder_returns_nearest_e8_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_e8(points)
    assert (
        len(ROOTS) == 240
        and (decoded.sum(axis=1) % 2 == 0).all()
        and (np.ptp(decoded % 1, axis=1) == 0).all()
    )
    assert ((points - decoded) @ ROOTS.T <= 1).all()


@pytest.mark.parametrize("size", [1_000, 50_000, 5_000_000])
def test_lattice_hash_meets_recall_at_threshold_with_few_collisions(size):
    rng = np.random.default_rng(1)
    lattice_hash = LatticeHash.design(size, 0.9, 0.01)
    unit_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    base_cells = lattice_hash.cells(unit_vectors)
    neighbour_cells = lattice_hash.cells(vectors_at_cosine(unit_vectors, 0.9, rng))
    assert (
        probes_hit_home_cell(base_cells, neighbour_cells)
        | probes_hit_home_cell(neighbour_cells, base_cells)
    ).any(axis=1).mean() >= 0.98
    assert (
        size * np.mean(base_cells[1:, :, 0] == base_cells[:-1, :, 0])
        < 2 * lattice.STRANGERS_PER_CELL
    )


def passes_prefilter(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    codes, error_bounds = zip(*map(direction_codes.encode, (left, right)))
    left_decoded, right_decoded = (
        direction_codes.decode(pa.chunked_array([encoded])) for encoded in codes
    )
    return (left_decoded * right_decoded).sum(
        axis=1
    ) >= direction_codes.cosine_lower_bounds(
        sum(error_bounds), threshold, left_decoded.shape[1]
    )


@pytest.mark.parametrize("dimensions", [2, 3, 64, 769])
@pytest.mark.parametrize("threshold", [-0.99, 0.5, 0.9, 1.0])
def test_prefilter_has_no_false_negatives_at_threshold(dimensions, threshold):
    rng = np.random.default_rng(dimensions)
    unit_vectors = normalize_rows(
        np.vstack([rng.standard_cauchy((2000, dimensions)), np.eye(dimensions)])
    )
    assert passes_prefilter(
        unit_vectors, vectors_at_cosine(unit_vectors, threshold, rng), threshold
    ).all()


def test_codes_use_four_bits_per_dimension_and_prune_distant_pairs_despite_outliers():
    rng = np.random.default_rng(3)
    unit_vectors = normalize_rows(rng.standard_cauchy((2000, 64)))
    assert {
        len(code) for code in direction_codes.encode(unit_vectors)[0].to_pylist()
    } == {32}
    assert (
        passes_prefilter(
            unit_vectors, vectors_at_cosine(unit_vectors, 0.7, rng), 0.9
        ).mean()
        < 0.01
    )


def test_groups_dense_cluster_duplicates_and_pairs_near_threshold(vectors, monkeypatch):
    monkeypatch.setattr(similar_vectors, "TABLES_AT_ONCE", 4)
    monkeypatch.setattr(similar_vectors, "TILE_ROWS", 64)
    monkeypatch.setattr(lattice, "STRANGERS_PER_CELL", 20)
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(120, 32)))
    dense_cluster = vectors_at_cosine(base_vectors[[0] * 200], 0.95, rng)
    borderline_vectors = [
        vectors_at_cosine(base_vectors[start : start + 40], cosine, rng)
        for start, cosine in ((1, 0.9001), (50, 0.8999))
    ]
    matrix = rng.permutation(
        np.vstack(
            [
                base_vectors,
                3 * dense_cluster,
                *borderline_vectors,
                dense_cluster[[0, 1] * 30],
            ]
        )
    )
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    roots = reference_components(range(len(matrix)), np.argwhere(adjacency).tolist())
    actual = rows(similar_vector_groups(vectors(matrix.tolist())))
    assert actual == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_handles_edge_case_vectors(vectors, cluttered):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    valid_vectors = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        (11, [1.0, 1.0, 0.0]),
    ]
    valid_vectors += [(None, [1.0, 1.0]), (12, [-1.0])]
    actual = rows(
        similar_vector_groups(cluttered(vectors(invalid_vectors + valid_vectors)))
    )
    assert actual[:9] == [(n, 0, n, True) for n in range(9)]
    assert actual[9:] == [
        (9, 2, 9, True),
        (10, 2, 9, False),
        (11, 2, 9, False),
        (12, 0, 12, True),
    ]


@pytest.mark.parametrize("lists, expected", [([], []), ([None], [(0, 0, 0, True)])])
def test_handles_tables_without_valid_vectors(vectors, lists, expected):
    assert rows(similar_vector_groups(vectors(lists))) == expected


def test_sample_data_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(
        data_dir, "embeddings", statements.NEAR_DUPLICATE_EMBEDDINGS
    )
    assert_same_rows(queries.near_duplicate_embeddings(spark, data_dir), expected)
