"""Computes Hilbert curve indices for points in any number of dimensions (Skilling, 2004)."""

import numpy as np

BITS = 8


def hilbert_keys(coordinates: np.ndarray) -> np.ndarray:
    """Map rows of grid coordinates (0 to 255) to byte keys of the same width that sort in Hilbert curve order."""
    axes = np.array(coordinates.T, np.uint8, order="C")
    bit_masks = [np.uint8(1 << bit) for bit in range(BITS - 1, 0, -1)]
    # From the most significant bit down, undo the reflection or rotation of the sub-cube containing the point.
    for bit_mask in bit_masks:
        for axis in axes:
            is_bit_set = axis & bit_mask != 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (bit_mask - 1))
            axes[0] ^= np.where(is_bit_set, bit_mask - 1, swap_mask)
            axis ^= swap_mask
    # Interleaving the bits of all axes now gives the Gray code of the Hilbert index.
    gray_code = np.unpackbits(axes.T[:, None, :], axis=1).reshape(
        len(coordinates), BITS * len(axes)
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=1), axis=1)
