"""PCA whitening of embeddings: centres them, projects them onto their principal directions and scales to unit variance.

Forming a covariance matrix squares the condition number and loses the low-variance directions. Instead, each task
reduces its centred rows block by block to the R factor of a QR factorisation, and the factors are merged by tree
reduction. The data sent to the driver and the `bidiagonal` solver scales with the dimension, not the row count.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, when

from wattshed.llm import bidiagonal
from wattshed.llm.arrays import to_list_array, to_matrix
from wattshed.llm.staging import stage_with_metrics

# Number of rows centred and factorised at a time.
BLOCK_ROWS = 4096

# Maximum number of R factors merged by one task or the driver. Lowered if they would exceed the byte limit.
FAN_IN = 64
_MERGED_BYTES = 64 << 20

_FACTORS_SCHEMA = "place long, rows long, mean binary, triangle binary"
_VECTOR = "CAST(embedding AS array<double>)"
_IS_FINITE = f"forall({_VECTOR}, x -> abs(x) < double('Infinity'))"


class ScatterStats(NamedTuple):
    """Summary statistics of a set of rows. `triangle.T @ triangle` is their centred scatter matrix."""

    rows: int = 0
    mean: np.ndarray = np.zeros(0)
    triangle: np.ndarray = np.zeros((0, 0))


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: the row count, `mean`, principal `directions` (as columns) and their standard `deviations`.

    `explained` is each direction's explained variance ratio, relative to the total variance.
    """

    rows: int
    mean: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening:
    """Fit the top `components` principal directions of `embedding` (all by default), using the population variance.

    Vectors that are null or contain a null or non-finite entry are skipped, shorter ones are zero-padded, duplicate
    rows each count, and other columns are ignored. Zero-variance directions cannot be whitened and are dropped, so
    an empty table or a single repeated vector yields no directions. Directions of equal variance are returned as
    an arbitrary orthonormal basis of their subspace. Each direction's largest-magnitude entry is positive.
    """
    row_count, mean, r_factor = compute_scatter_stats(vectors)
    dim = len(mean)
    scale = np.abs(r_factor).max(initial=0)
    if not scale:
        return Whitening(row_count, mean, np.zeros((dim, 0)), np.zeros(0), np.zeros(0))
    reduced, basis = bidiagonal.bidiagonalise(
        np.pad(r_factor / scale, [(0, dim - len(r_factor)), (0, 0)])
    )
    singular_values = bidiagonal.singular_values(reduced)
    deviations = singular_values * (scale / np.sqrt(row_count))
    # Rounding error in the mean alone can produce an apparent deviation of this size.
    noise_floor = dim * bidiagonal.EPSILON * max(deviations[0], np.abs(mean).max())
    top_k = slice(np.count_nonzero(deviations[:components] > noise_floor))
    directions = basis @ bidiagonal.right_singular_vectors(
        reduced, singular_values[top_k]
    )
    directions *= np.where(directions.max(axis=0) < -directions.min(axis=0), -1, 1)
    return Whitening(
        row_count,
        mean,
        directions,
        deviations[top_k],
        singular_values[top_k] ** 2 / (singular_values @ singular_values),
    )


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """Add or replace `whitened`: the centred `embedding` projected onto each direction and divided by its deviation.

    The result is null for vectors that fitting would skip or that exceed the fitted dimension. All rows and other
    columns are preserved, and no shuffle is needed.
    """
    broadcast_params = vectors.sparkSession.sparkContext.broadcast(
        (whitening.mean, whitening.directions / whitening.deviations)
    )

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        mean, projection = broadcast_params.value
        return to_list_array((to_matrix(embeddings, len(mean)) - mean) @ projection)

    is_valid = expr(f"{_IS_FINITE} AND size(embedding) <= {len(whitening.mean)}")
    return vectors.withColumn(
        "whitened",
        when(is_valid, project(when(is_valid, expr(_VECTOR)).otherwise(array()))),
    )


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

    On the training rows this validates the fit; on other rows it measures drift.
    """
    row_count, _, r_factor = compute_scatter_stats(
        whiten(vectors, whitening).selectExpr("whitened AS embedding")
    )
    return float(
        np.abs(
            r_factor.T @ r_factor / max(row_count, 1) - np.eye(r_factor.shape[1])
        ).max(initial=0)
    )


def compute_scatter_stats(vectors: DataFrame) -> ScatterStats:
    """Compute the count, mean and R factor of all valid `embedding` values in one pass."""
    valid_df = vectors.filter(_IS_FINITE).selectExpr(f"{_VECTOR} AS embedding")
    partial_stats, metrics = stage_with_metrics(
        valid_df.mapInArrow(_reduce_partition, _FACTORS_SCHEMA),
        gather=False,
        last="max(place)",
        width="max(length(mean)) / 8",
    )
    max_index = metrics["last"] or 0
    factor_bytes = 8 * int(metrics["width"] or 1) ** 2
    fan_in = max(2, min(FAN_IN, _MERGED_BYTES // factor_bytes))

    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _stats_to_row(group["place"][0].as_py() // fan_in, _merge_stats_rows(group))
        )

    while max_index >= fan_in:
        partial_stats = partial_stats.groupBy(expr(f"place div {fan_in}")).applyInArrow(
            merge_group, _FACTORS_SCHEMA
        )
        max_index //= fan_in
    return _merge_stats_rows(partial_stats.toArrow())


def _merge_stats(one: ScatterStats, other: ScatterStats) -> ScatterStats:
    """Merge two summaries by QR of their stacked factors, plus a row that corrects for the difference in means."""
    row_count = one.rows + other.rows
    dim = max(len(one.mean), len(other.mean))
    mean_a, mean_b = (
        np.pad(stats.mean, (0, dim - len(stats.mean))) for stats in (one, other)
    )
    factors = [
        np.pad(stats.triangle, [(0, 0), (0, dim - len(stats.mean))])
        for stats in (one, other)
    ]
    stacked = np.vstack(
        [*factors, np.sqrt(one.rows * other.rows / row_count) * (mean_b - mean_a)]
    )
    return ScatterStats(
        row_count,
        mean_a + (mean_b - mean_a) * (other.rows / row_count),
        np.linalg.qr(stacked, mode="r"),
    )


def _compute_block_stats(embeddings: pa.Array) -> ScatterStats:
    """Centre a block on its own mean. Subtracting the first row beforehand keeps a large common offset out of the sum."""
    block = to_matrix(embeddings, pc.max(pc.list_value_length(embeddings)).as_py())
    shifted = block - block[0]
    shifted_mean = shifted.mean(axis=0)
    return ScatterStats(len(block), block[0] + shifted_mean, shifted - shifted_mean)


def _reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch[0][start : start + BLOCK_ROWS]
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    )
    stats = reduce(_merge_stats, map(_compute_block_stats, blocks), ScatterStats())
    if stats.rows:
        yield pa.record_batch(_stats_to_row(TaskContext.get().partitionId(), stats))


def _stats_to_row(place: int, spread: ScatterStats) -> dict[str, list]:
    mean_bytes = spread.mean.tobytes()
    factor_bytes = spread.triangle.tobytes()
    return {
        "place": [place],
        "rows": [spread.rows],
        "mean": [mean_bytes],
        "triangle": [factor_bytes],
    }


def _merge_stats_rows(partial_stats: pa.Table) -> ScatterStats:
    merged = ScatterStats()
    for row in partial_stats.sort_by("place").to_pylist():
        mean = np.frombuffer(row["mean"])
        flat_factor = np.frombuffer(row["triangle"])
        r_factor = flat_factor.reshape(len(flat_factor) // max(len(mean), 1), len(mean))
        merged = _merge_stats(merged, ScatterStats(row["rows"], mean, r_factor))
    return merged
