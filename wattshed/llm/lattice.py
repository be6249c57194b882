"""Locality-sensitive hashing of unit vectors into cells of the E8 lattice (Jégou et al., 2008)."""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

# The 240 shortest vectors of E8: the offsets to exactly those cells that share a face with a given cell.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Target maximum of unrelated vectors per cell. Up to this size, comparing them is cheaper than adding hash tables.
STRANGERS_PER_CELL = 2048

_NUM_TRIALS = 4000


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point along the last axis. E8 is the union of D8 and D8 shifted by 0.5 on every axis."""
    integer_point = _nearest_d8(points)
    half_integer_point = _nearest_d8(points - 0.5) + 0.5
    is_integer_closer = np.square(points - integer_point).sum(axis=-1) <= np.square(
        points - half_integer_point
    ).sum(axis=-1)
    return np.where(is_integer_closer[..., None], integer_point, half_integer_point)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round to the nearest D8 point. If the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_largest_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return rounded + is_largest_error * np.copysign(
        rounded.sum(axis=-1, keepdims=True) % 2, errors
    )


def probes_hit_home_cell(
    query_keys: np.ndarray, candidate_keys: np.ndarray
) -> np.ndarray:
    """Return whether the query's probed cells in a table, along the last axis, include the candidate's home cell."""
    return (query_keys == candidate_keys[..., :1]).any(axis=-1)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH over the E8 lattice.

    Each table applies `blocks` random projections to eight dimensions, then shifts them and quantizes them to cells
    of size `width`. Together, the lattice points identify the vector's home cell. The nearest neighbouring cells are
    probed as well.
    """

    blocks: int
    tables: int
    width: float
    probes: int = 2
    seed: int = 0

    @staticmethod
    def design(vectors: int, threshold: float, miss_rate: float) -> "LatticeHash":
        """Choose enough blocks to keep cells small, then enough tables to meet `miss_rate` for pairs at `threshold`."""
        base_hash = LatticeHash(
            1, 1, width=9 * math.sqrt(2 - 2 * min(max(threshold, 0.8), 0.995))
        )
        false_positive_rate = max(base_hash.meeting_chances(0)[0], 1 / _NUM_TRIALS)
        blocks = max(
            1,
            math.ceil(
                math.log(STRANGERS_PER_CELL / max(vectors, 1))
                / math.log(false_positive_rate)
            ),
        )
        recall_per_table = np.clip(
            replace(base_hash, blocks=blocks).meeting_chances(threshold)[1],
            1 / _NUM_TRIALS,
            0.99,
        )
        return replace(
            base_hash,
            blocks=blocks,
            tables=math.ceil(math.log(miss_rate) / math.log(1 - recall_per_table)),
        )

    def cells(
        self, unit_vectors: np.ndarray, tables: range | None = None
    ) -> np.ndarray:
        """Return cell keys indexed by (vector, table, probe) for `tables` (default: all). Probe 0 is the home cell."""
        keys = []
        for table in tables or range(self.tables):
            rng = np.random.default_rng([self.seed, table])
            projection = (
                rng.normal(size=(unit_vectors.shape[1], 8 * self.blocks)) / self.width
            )
            points = unit_vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)
            keys.append(self._keys(points.reshape(-1, self.blocks, 8), rng))
        return np.stack(keys, axis=1)

    def meeting_chances(self, cosine: float) -> tuple[float, float]:
        """Estimate by simulation the per-table collision probabilities of two vectors with this cosine similarity.

        Returns the probability that they share a home cell, and the probability that either probes the other's.
        """
        rng = np.random.default_rng(self.seed)
        points, noise = rng.normal(size=(2, _NUM_TRIALS, self.blocks, 8)) / self.width
        shift = rng.uniform(0, 2, points.shape)
        paired_points = cosine * points + math.sqrt(1 - cosine**2) * noise
        keys_a, keys_b = np.split(
            self._keys(np.vstack([points + shift, paired_points + shift]), rng), 2
        )
        return np.mean(keys_a[:, 0] == keys_b[:, 0]), np.mean(
            probes_hit_home_cell(keys_a, keys_b) | probes_hit_home_cell(keys_b, keys_a)
        )

    def _keys(self, points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return the home and probe keys of each point.

        Keys are linear in the doubled coordinates, so a neighbour's key is the home key plus the key of a root.
        """
        coefficients = rng.integers(-(1 << 63), 1 << 63, (self.blocks, 8))
        centres = nearest_e8(points)
        home_keys = ((2 * centres).astype(np.int64) * coefficients).sum(
            axis=(1, 2)
        ) + rng.integers(1 << 63)
        probe_scores = ((points - centres).reshape(-1, 8) @ ROOTS.T).reshape(
            len(points), self.blocks * len(ROOTS)
        )
        probe_indices = np.argpartition(-probe_scores, self.probes, axis=1)[
            :, : self.probes
        ]
        key_offsets = (coefficients @ (2 * ROOTS).astype(np.int64).T).ravel()
        return np.column_stack(
            [home_keys, home_keys[:, None] + key_offsets[probe_indices]]
        )
