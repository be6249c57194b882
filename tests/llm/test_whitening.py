"""Tests for the SVD solver against exact arithmetic and LAPACK, and for whitening against a dense SVD."""

from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import physical_plan, rows
from wattshed.llm import queries, whitening
from wattshed.llm.bidiagonal import (
    Bidiagonal,
    bidiagonalise,
    right_singular_vectors,
    singular_values,
)
from wattshed.llm.whitening import fit_whitening, identity_error, whiten

SPECTRA = {
    "spread": np.linspace(1, 0.01, 40),
    "graded": np.logspace(0, -12, 40),
    "equal": np.ones(40),
    "pairs": np.repeat(np.linspace(1, 0.1, 20), 2),
    "nearly equal": 1 - np.logspace(-16, -6, 40),
    "singular": np.repeat([1.0, 0.5, 0.0], [3, 7, 30]),
}


def random_orthogonal_matrix(size: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def count_singular_values_below(matrix: Bidiagonal, bound: float) -> int:
    """Count singular values below `bound` exactly, from the pivot signs of the shifted Gram matrix (Sturm count)."""
    shift = Fraction(bound) ** 2
    count, carry = 0, -shift
    for a, b in zip(matrix.diagonal.tolist(), [*matrix.upper.tolist(), 0]):
        pivot = Fraction(a) ** 2 + carry
        count = count + (pivot < 0)
        carry = carry * Fraction(b) ** 2 / pivot - shift
    return count


def assert_singular_vectors(
    matrix: np.ndarray, values: np.ndarray, vectors: np.ndarray
) -> None:
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    np.testing.assert_allclose(
        matrix.T @ (matrix @ vectors), vectors * values**2, atol=1e-11
    )


def test_tiny_singular_values_have_high_relative_accuracy():
    rng = np.random.default_rng(0)
    matrix = Bidiagonal(10 ** rng.uniform(-9, 0, 12), 10 ** rng.uniform(-9, 0, 11))
    values = singular_values(matrix)
    assert values[-1] < 1e-12 * values[0]
    for num_smaller, value in enumerate(values[::-1]):
        assert [
            count_singular_values_below(matrix, value * (1 + error))
            for error in (-1e-14, 1e-14)
        ] == [num_smaller, num_smaller + 1]


@pytest.mark.parametrize("name", SPECTRA)
def test_svd_is_accurate_for_edge_case_spectra(name):
    dense = (
        random_orthogonal_matrix(40, 1)
        * SPECTRA[name]
        @ random_orthogonal_matrix(40, 2)
    )
    bidiagonal, basis = bidiagonalise(dense)
    values = singular_values(bidiagonal)
    np.testing.assert_allclose(values, SPECTRA[name], atol=2e-14)
    positive_values = values[values > 1e-13]
    assert_singular_vectors(
        dense,
        positive_values,
        basis @ right_singular_vectors(bidiagonal, positive_values),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1e-14, 1e-8, 0.5, -1, 1])] * 2),
        min_size=1,
        max_size=12,
    )
)
def test_svd_handles_bidiagonals_with_zeros_and_repeated_blocks(entries):
    diagonal, upper = np.array(entries, float).T
    dense = np.diag(diagonal) + np.diag(upper[:-1], 1)
    bidiagonal = Bidiagonal(diagonal, upper[:-1])
    values = singular_values(bidiagonal)
    np.testing.assert_allclose(
        values, np.linalg.svd(dense, compute_uv=False), atol=1e-14
    )
    positive_values = values[values > 1e-13]
    assert_singular_vectors(
        dense, positive_values, right_singular_vectors(bidiagonal, positive_values)
    )


def test_recovers_low_variance_components_with_large_offset_and_deep_merge_tree(
    vectors, monkeypatch
):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 50)
    points = (
        np.random.default_rng(3).normal(size=(900, 8))
        * np.logspace(2, -7, 8)
        @ random_orthogonal_matrix(8, 4)
        + 1000
    )
    vectors_df = vectors(points.tolist()).repartition(7)
    model = fit_whitening(vectors_df)
    _, values, principal_axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    np.testing.assert_allclose(model.deviations, values / 30, rtol=1e-6)
    np.testing.assert_allclose(
        np.abs(principal_axes @ model.directions), np.eye(8), atol=1e-6
    )
    assert (
        model.rows == 900
        and model.explained.sum() == pytest.approx(1)
        and identity_error(vectors_df, model) < 1e-5
    )


def test_invalid_vectors_are_excluded_from_fit_and_whitened_to_null(vectors, cluttered):
    valid_vectors = [
        [1.0, 0.0],
        [-1.0],
        [0.0, 2.0],
        [0.0, -2.0],
        [],
        [0.0, 0.0],
        (None, [1.0, 0.0]),
        (1, [-1.0]),
    ]
    vectors_df = cluttered(
        vectors(
            [*valid_vectors, None, [1.0, None], [float("nan"), 0.0], [float("inf")]]
        )
    )
    model = fit_whitening(vectors_df)
    assert model.rows == 8 and model.deviations.tolist() == pytest.approx([1, 0.5**0.5])
    whitened_df = whiten(vectors_df.withColumn("whitened", vectors_df.vec_id), model)
    assert whitened_df.columns == [
        *vectors_df.columns,
        "whitened",
    ] and "Exchange" not in physical_plan(whitened_df)
    whitened_by_id = dict(whitened_df.select("vec_id", "whitened").collect())
    assert whitened_by_id[0] == pytest.approx([0, 2**0.5]) and whitened_by_id[
        3
    ] == pytest.approx([-2, 0])
    assert [whitened_by_id[vec_id] for vec_id in range(8, 12)] == [None] * 4
    assert rows(whiten(vectors([[1.0, 2.0, 3.0]]), model), "whitened") == [(None,)]


@pytest.mark.parametrize(
    "lists, components",
    [
        ([], 0),
        ([None, []], 0),
        ([[0.1, 1e6]] * 9, 0),
        ([[1e6 + n, 1e6 - 2 * n, 1e6] for n in (0, 1, 3)], 1),
        ([*np.eye(3).tolist(), *(-np.eye(3)).tolist()], 3),
    ],
)
def test_drops_zero_variance_components_and_keeps_tied_components_orthogonal(
    vectors, lists, components
):
    model = fit_whitening(vectors(lists))
    assert (
        len(model.deviations) == components
        and identity_error(vectors(lists), model) < 1e-9
    )


def test_sample_data_whitening_matches_dense_svd(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    expected = (
        np.linalg.svd(points - points.mean(axis=0), full_matrices=False)[0][:, :16]
        * len(points) ** 0.5
    )
    actual = np.array(
        [whitened for _, whitened in rows(queries.whitened_embeddings(spark, data_dir))]
    )
    np.testing.assert_allclose(
        actual * np.sign(actual[0] * expected[0]), expected, atol=1e-9
    )
