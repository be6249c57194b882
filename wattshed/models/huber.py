"""A linear baseline model trained with the same Huber loss as the networks.

MLlib's Huber regression also fits a scale parameter and so minimises a different loss. This module uses iteratively
reweighted least squares: each pass sums a small weighted Gram matrix across partitions. Rows are re-read
on every pass and never cached, so memory use does not grow with the row count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattshed.models.blocks import sum_batches
from wattshed.models.network import HUBER_DELTA, huber_loss
from wattshed.models.scoring import to_matrix
from wattshed.operators.scaling import TRAIN

INTERCEPT = "intercept"

MAX_PASSES = 2000
# The fit has converged when a pass lowers the loss by less than this fraction.
TOLERANCE = 1e-7

# Singular values of the Gram matrix below this fraction of the largest are treated as zero (collinear inputs).
_COLLINEARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearFit:
    """Coefficients by input name, with the number of training rows and their mean loss."""

    coefficients: dict[str, float]
    rows: int
    loss: float


def _weighted_gram(
    coefficients: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    row_count = 0
    loss = 0.0
    gram = np.zeros((len(coefficients), len(coefficients) + 1))
    for batch in batches:
        examples = to_matrix(batch.columns)
        residuals = examples[:, :-1] @ coefficients - examples[:, -1]
        weights = HUBER_DELTA / np.maximum(np.abs(residuals), HUBER_DELTA)
        gram += (examples[:, :-1].T * weights) @ examples
        row_count = row_count + len(examples)
        loss = loss + huber_loss(residuals).sum()
    return np.concatenate([[row_count, loss], gram.ravel()])


def fit_huber(
    examples: DataFrame, input_cols: Sequence[str], max_passes: int = MAX_PASSES
) -> LinearFit:
    """Minimise the mean Huber loss of `target` over the `train` split. Collinear inputs are supported.

    Every pass reads `examples`, so it should be a stored table or cheap to derive from one.
    Raises `ArithmeticError` if the fit has not converged after `max_passes`.
    """
    terms = [*input_cols, INTERCEPT]
    train_df = examples.filter(f"split = '{TRAIN}'").selectExpr(
        *input_cols, f"1D AS {INTERCEPT}", "target"
    )
    if train_df.isEmpty():
        raise ValueError("there are no rows to fit a model on")
    coefficients = np.zeros(len(terms))
    previous_loss = float("inf")
    num_partitions = train_df.rdd.getNumPartitions()
    for _ in range(max_passes):
        sums = sum_batches(
            train_df, num_partitions, partial(_weighted_gram, coefficients)
        )
        fit = LinearFit(
            dict(zip(terms, coefficients.tolist())),
            int(sums[0]),
            float(sums[1] / sums[0]),
        )
        if previous_loss - fit.loss <= TOLERANCE * fit.loss:
            return fit
        gram = sums[2:].reshape(len(terms), -1)
        previous_loss = fit.loss
        # Normalise so that inputs on very different scales, such as the zone share, are not mistaken for collinear.
        scales = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
        scaled_gram = gram[:, :-1] / np.outer(scales, scales)
        coefficients = (
            np.linalg.lstsq(
                scaled_gram, gram[:, -1] / scales, rcond=_COLLINEARITY_TOLERANCE
            )[0]
            / scales
        )
    raise ArithmeticError(f"the Huber fit has not converged after {max_passes} passes")
