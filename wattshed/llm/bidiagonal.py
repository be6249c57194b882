"""Singular values and right singular vectors of the small triangular factor from a blockwise QR decomposition.

Householder reflections reduce the matrix to bidiagonal form. The differential quotient-difference algorithm with
shifts (dqds) then computes every singular value to high relative accuracy (Fernando and Parlett, 1994), and one
twisted factorization per value gives its vector (Dhillon and Parlett, 2004). The Gram matrix is never formed.
"""

import math
from typing import NamedTuple

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)


class Bidiagonal(NamedTuple):
    """An upper bidiagonal matrix."""

    diagonal: np.ndarray
    upper: np.ndarray


def bidiagonalise(matrix: np.ndarray) -> tuple[Bidiagonal, np.ndarray]:
    """Factor a square matrix as `U @ B @ V.T`, with `B` bidiagonal and `U`, `V` orthogonal; return `B` and `V`."""
    work = matrix.astype(np.float64)
    basis = np.eye(len(matrix))
    for k in range(len(work) - 1):
        left = _householder_vector(work[k:, k])
        work[k:, k:] -= np.outer(left, left @ work[k:, k:])
        right = _householder_vector(work[k, k + 1 :])
        for block in (work[k:, k + 1 :], basis[:, k + 1 :]):
            block -= np.outer(block @ right, right)
    return Bidiagonal(work.diagonal().copy(), work.diagonal(1).copy()), basis


def singular_values(matrix: Bidiagonal) -> np.ndarray:
    """Compute all singular values in descending order using dqds. Entries should be scaled to at most about 1."""
    eigenvalues = []
    pending = [((matrix.diagonal**2).tolist(), (matrix.upper**2).tolist(), 0.0)]
    while pending:
        q, e, total_shift = pending.pop()
        if not e:
            eigenvalues += [total_shift + value for value in q]
            continue
        q, e, total_shift, split = _sweep_until_split(q, e, total_shift)
        pending += [
            (q[: split + 1], e[:split], total_shift),
            (q[split + 1 :], e[split + 1 :], total_shift),
        ]
    return np.sqrt(sorted(eigenvalues, reverse=True))


def right_singular_vectors(matrix: Bidiagonal, values: np.ndarray) -> np.ndarray:
    """Return the right singular vectors for the given positive singular values as orthonormal columns.

    Values that are equal up to rounding error yield the same vector. Subsequent vectors in such a cluster are
    found by inverse iteration on a twisted factorization, reorthogonalizing against the previous vectors.
    """
    vectors = np.zeros((len(matrix.diagonal), len(values)))
    rng = np.random.default_rng(0)

    def orthogonalize(vector: np.ndarray) -> np.ndarray:
        vector = vector / np.linalg.norm(vector)
        for _ in range(2):
            vector -= vectors @ (vector @ vectors)
        return vector

    for i, value in enumerate(values):
        vector = orthogonalize(_TwistedFactorization(matrix, value**2).null_vector())
        if np.linalg.norm(vector) < 0.5:
            perturbed = _TwistedFactorization(
                matrix, value**2 * (1 + 16 * len(vector) * EPSILON)
            )
            vector = rng.normal(size=len(vector))
            for _ in range(4):
                vector = orthogonalize(perturbed.solve(vector))
        vectors[:, i] = vector / np.linalg.norm(vector)
    return vectors


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return `w` such that `I - outer(w, w)` reflects `vector` onto the first coordinate axis."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    normal = vector / np.abs(vector).max()
    normal[0] += math.copysign(np.linalg.norm(normal), normal[0])
    return normal * (math.sqrt(2) / np.linalg.norm(normal))


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float], list[float]] | None:
    """Apply one dqds transform to the squared entries.

    Returns the new entries and the pivots, or None if `shift` exceeds the smallest eigenvalue.
    """
    new_q, new_e, pivots = [], [], [q[0] - shift]
    for e_i, q_next in zip(e, q[1:]):
        if pivots[-1] < 0:
            return None
        total = pivots[-1] + e_i
        new_q.append(total)
        new_e.append(q_next * (e_i / total) if e_i else 0.0)
        pivots.append((q_next * (pivots[-1] / total) if e_i else q_next) - shift)
    return None if pivots[-1] < 0 else ([*new_q, pivots[-1]], new_e, pivots)


def _sweep_until_split(
    q: list[float], e: list[float], total_shift: float
) -> tuple[list[float], list[float], float, int]:
    """Run dqds until an off-diagonal entry is negligible; return the entries, total shift and split index.

    The pivots of an unshifted sweep give lower and upper bounds on the smallest eigenvalue. The shift is the lower
    bound, which converges quadratically, or half the upper bound when clustered eigenvalues make the lower one loose.
    """
    upper_bound = math.inf
    while True:
        if e[-1] <= EPSILON**2 * (total_shift + q[-1]):
            return q, e, total_shift, len(e) - 1
        if min(e) <= EPSILON**2 * total_shift:
            return q, e, total_shift, e.index(min(e))
        q, e, pivots = _dqds_sweep(q, e, 0.0)
        upper_bound = min(upper_bound, *pivots)
        lower_bound = (
            (1 - 1e-9) / sum(1 / pivot for pivot in pivots) if upper_bound else 0.0
        )
        shift = (
            lower_bound
            if upper_bound / 2 < lower_bound < upper_bound
            else upper_bound / 2
        )
        if result := _dqds_sweep(q, e, shift):
            q, e, total_shift, upper_bound = (
                *result[:2],
                total_shift + shift,
                upper_bound - shift,
            )
        else:
            upper_bound = shift


class _TwistedFactorization:
    """Twisted factorization of `B.T @ B - shift * I`.

    Elimination runs from the top and the bottom towards the twist index, the row with the smallest absolute pivot.
    """

    def __init__(self, matrix: Bidiagonal, shift: float):
        q = (matrix.diagonal**2).tolist()
        e = (matrix.upper**2).tolist()
        tiny = EPSILON**2 * shift
        stationary = [-shift]
        progressive = [q[-1] - shift]
        top_pivots = []
        bottom_pivots = []
        for q_i, e_i in zip(q, e):
            top_pivots.append(q_i + stationary[-1] or tiny)
            stationary.append(stationary[-1] / top_pivots[-1] * e_i - shift)
        for q_i, e_i in zip(q[-2::-1], e[::-1]):
            bottom_pivots.append(e_i + progressive[-1] or tiny)
            progressive.append(progressive[-1] / bottom_pivots[-1] * q_i - shift)
        twist_pivots = np.add(stationary, progressive[::-1]) + shift
        self._twist = twist = int(np.abs(twist_pivots).argmin())
        self._pivots = np.array(
            [
                *top_pivots[:twist],
                twist_pivots[twist] or tiny,
                *bottom_pivots[::-1][twist:],
            ]
        )
        off_diagonal = matrix.diagonal[:-1] * matrix.upper
        # Elimination steps as (row, next row towards the twist, multiplier): next row -= multiplier * row.
        self._inwards = [
            (i, i + 1, off_diagonal[i] / self._pivots[i]) for i in range(twist)
        ]
        self._inwards += [
            (i, i - 1, off_diagonal[i - 1] / self._pivots[i])
            for i in range(len(q) - 1, twist, -1)
        ]

    def null_vector(self) -> np.ndarray:
        """Return an approximate null vector of the shifted matrix, assuming `shift` is an eigenvalue."""
        return self._outwards(np.eye(1, len(self._pivots), self._twist)[0])

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        vector = rhs.copy()
        for outer, inner, multiplier in self._inwards:
            vector[inner] -= multiplier * vector[outer]
        return self._outwards(vector / self._pivots)

    def _outwards(self, vector: np.ndarray) -> np.ndarray:
        for outer, inner, multiplier in reversed(self._inwards):
            vector[outer] -= multiplier * vector[inner]
        return vector
