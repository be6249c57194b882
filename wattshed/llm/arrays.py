"""Vectorized conversion and hashing helpers that tasks apply to one Arrow batch at a time."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text processing needs about 10x the input size in memory, so batches are sliced to roughly this many bytes.
SLICE_BYTES = 1 << 20

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Words of up to this many bytes use vectorized hashing, eight bytes per pass.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Flattened words of a batch of texts. The words of text `i` are `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `max_bytes` bytes without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about `max_bytes` bytes in its `text` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], max_bytes)
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    parts = pc.ascii_split_whitespace(texts)
    values = parts.flatten()
    is_word = pc.binary_length(values).to_numpy() > 0
    return Words(
        values.filter(is_word), lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Each distinct string is hashed only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


class WordSpans:
    """The same words as `split_words`, stored as `starts` and `lengths` in a byte buffer to avoid per-word copies."""

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
        text_offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        self.data = np.frombuffer(padded.buffers()[2], np.uint8, text_offsets[-1])
        boundaries = np.flatnonzero(
            np.diff((self.data == 0x20) | (self.data - 0x09 < 5), prepend=True)
        )
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Decode the words at `indices` to strings."""
        data = memoryview(self.data)
        spans = zip(self.starts[indices].tolist(), self.lengths[indices].tolist())
        return [str(data[start : start + length], "utf-8") for start, length in spans]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = self.lengths.astype(np.uint64)
        pending = slice(None)
        for pos in range(0, _SHORT_WORD_BYTES, 8):
            block = uint64_view[self.starts[pending] + pos] & _LOW_BYTE_MASKS.take(
                self.lengths[pending] - pos, mode="clip"
            )
            hashes[pending] = combine_hashes(hashes[pending], block)
            pending = np.flatnonzero(self.lengths > pos + 8)
        hashes[pending] = hash_strings(pa.array(self.spelled(pending), pa.string()))
        return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word, and each text's offsets into those hashes."""
    words = WordSpans(pc.ascii_lower(texts))
    return words.hashes(), words.offsets


def argsort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of 64-bit hashes, and the sorted hashes.

    Sorting values is several times faster than `argsort`, so each hash's index is packed into its low bits.
    A second sort is needed only if two hashes differ in those bits alone.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        return order[correction], sorted_hashes[correction]
    return order, sorted_hashes


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all `columns`, which must be non-empty."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.concatenate([[True], changes, [True]]))


def scatter_run_values(
    values: np.ndarray, offsets: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign each run's value to its elements, at their original positions before sorting by `order`."""
    scattered = np.empty(len(order), values.dtype)
    scattered[order] = np.repeat(values, np.diff(offsets))
    return scattered


def combine_hashes(prefix_hash: np.ndarray, item_hash: np.ndarray) -> np.ndarray:
    """Hash a sequence by combining the hashes of its prefix and last item with the SplitMix64 finalizer."""
    mixed = prefix_hash * _GOLDEN_RATIO_64 + item_hash
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * width, matrix.ravel())


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow list column to a matrix, zero-padding lists shorter than `width`."""
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without intermediate overflow or underflow. Rows must be non-zero."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must be flat and contain no nulls."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]
