"""Binary encodings for non-negative integer arrays, far cheaper in Spark than one row or array element per value."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from wattshed.llm.arrays import lengths_to_offsets


def compress(values: np.ndarray) -> bytes:
    """Compress one large array with Zstandard. Splitting it into byte planes first greatly improves the ratio."""
    planes = (
        values.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)
        .T[: (int(values.max()).bit_length() + 8) // 8]
    )
    return bytes([len(planes)]) + zstandard.compress(planes.tobytes(), 1)


def decompress(blob: bytes) -> np.ndarray:
    """Decode a blob produced by `compress`."""
    planes = np.frombuffer(zstandard.decompress(blob[1:]), np.uint8).reshape(
        blob[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<u8").ravel()


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary column with one row per segment of `offsets`, keeping the dtype's byte width."""
    buffers = [
        None,
        pa.py_buffer((values.itemsize * offsets).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column produced by `to_blobs` into values and offsets."""
    combined = pa.concat_arrays(column.chunks)
    offsets = lengths_to_offsets(pc.binary_length(column))
    values = np.frombuffer(combined.buffers()[2], np.uint8, offsets[-1]).view(dtype)
    return values, offsets // values.itemsize


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like `to_blobs`, but varint-encoded for mostly small values: 7 data bits and a continuation bit per byte."""
    multibyte = np.flatnonzero(values > 0x7F)
    high_bits = values[multibyte, None] >> np.arange(56, 0, -7)
    rows, cols = high_bits.nonzero()
    data = np.insert(
        values.astype(np.uint8) & 0x7F,
        multibyte[rows],
        high_bits[rows, cols].astype(np.uint8) | 0x80,
    )
    return to_blobs(data, offsets + np.searchsorted(multibyte[rows], offsets))


def from_varints(column: pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by `to_varints` into a flat array."""
    data = from_blobs(column, np.uint8)[0]
    values = data[data <= 0x7F].astype(np.int64)
    continuation_indices = np.flatnonzero(data > 0x7F)
    value_indices = continuation_indices - np.arange(len(continuation_indices))
    digit_positions = np.searchsorted(
        value_indices, value_indices, "right"
    ) - np.arange(len(value_indices))
    np.add.at(
        values,
        value_indices,
        (data[continuation_indices] & 0x7F).astype(np.int64) << 7 * digit_positions,
    )
    return values
