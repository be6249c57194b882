"""Scalar quantization of unit vectors to four bits per dimension, with an angular error bound for each code.

Angles satisfy the triangle inequality, so the codes can prune dissimilar pairs with no false negatives.
"""

import math

import numpy as np
import pyarrow as pa

from wattshed.llm.arrays import normalize_rows
from wattshed.llm.blobs import from_blobs, to_blobs

# Step size of the 16-level uniform quantizer with minimum error on a standard normal value (Max, 1960).
_QUANTIZATION_STEP = 0.3352


def encode(directions: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Quantize unit vectors, returning each code and an upper bound on its angular error."""
    rotated = _apply_random_rotation(directions)
    levels = np.clip(np.floor(rotated / _QUANTIZATION_STEP) + 8, 0, 15).astype(np.uint8)
    cosines = (normalize_rows(rotated) * normalize_rows(levels - 7.5)).sum(axis=1)
    packed = levels[:, ::2] << 4 | levels[:, 1::2]
    codes = to_blobs(packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1])
    return codes, (np.arccos(cosines.clip(-1, 1)) + 1e-5).astype(np.float32)


def decode(codes: pa.ChunkedArray) -> np.ndarray:
    """Decode to unit vectors whose pairwise angles match the originals' to within the sum of their error bounds."""
    packed = from_blobs(codes, np.uint8)[0].reshape(len(codes), -1)
    return normalize_rows(np.hstack([packed >> 4, packed & 15]) - np.float32(7.5))


def cosine_lower_bounds(
    error_bounds: np.ndarray, threshold: float, dimensions: int
) -> np.ndarray:
    """Return a lower bound on the float32 cosine similarity of two decoded vectors whose originals meet `threshold`.

    `error_bounds` must be at least the sum of the two vectors' angular error bounds.
    """
    max_angles = np.minimum(
        math.acos(min(max(threshold, -1), 1)) + error_bounds, math.pi
    )
    return (np.cos(max_angles) - (dimensions + 16) * np.finfo(np.float32).eps).astype(
        np.float32
    )


def _apply_random_rotation(directions: np.ndarray) -> np.ndarray:
    """Apply random sign flips and a Hartley transform, preserving angles and giving entries roughly unit variance."""
    padded = np.pad(directions, [(0, 0), (0, directions.shape[1] % 2)])
    spectrum = np.fft.fft(
        padded * np.random.default_rng(0).choice([-1, 1], padded.shape[1])
    )
    return spectrum.real - spectrum.imag
