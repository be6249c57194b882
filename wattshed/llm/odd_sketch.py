"""Shingle sets, MinHash LSH band keys and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from wattshed.llm.arrays import combine_hashes, hash_words

# Sized so that the shingles-by-samples matrix fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class Sketcher:
    """Computes near-duplicate sketches for a given similarity threshold and false negative rate.

    A pair exactly at the threshold can be missed by sharing no LSH band or by failing the sketch test, each with a
    probability below `miss_rate`. Both probabilities drop sharply for more similar pairs.
    """

    threshold_percent: int = 80
    shingle_words: int = 5
    samples: int = 256
    sketch_words: int = 8
    miss_rate: float = 1e-5
    seed: int = 0

    @cached_property
    def band_rows(self) -> int:
        """Samples per band: the most that `miss_rate` allows, since longer bands yield fewer false positives."""
        similarity = self.threshold_percent / 100
        band_sizes = range(1, self.samples + 1)
        return max(
            (
                n
                for n in band_sizes
                if (1 - similarity**n) ** (self.samples // n) <= self.miss_rate
            ),
            default=1,
        )

    @cached_property
    def band_count(self) -> int:
        return self.samples // self.band_rows

    @cached_property
    def estimates(self) -> np.ndarray:
        """Similarity estimates indexed by the popcount of the XOR of two sketches; 0 once the XOR is saturated."""
        num_bits = 64 * self.sketch_words
        unflipped_fraction = np.maximum(
            1 - 2 * np.arange(num_bits + 1) / num_bits, 1e-300
        )
        return np.maximum(
            0, 1 + num_bits / (4 * self.samples) * np.log(unflipped_fraction)
        )

    @cached_property
    def min_estimate(self) -> float:
        """The lowest similarity estimate consistent with a pair at the threshold, given `miss_rate`.

        Matching samples cancel out in the XOR, and each differing sample flips two random bits.
        """
        num_bits = 64 * self.sketch_words
        similarity = self.threshold_percent / 100
        set_bit_fraction = np.arange(num_bits + 1) / num_bits

        def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * (1 - set_bit_fraction), 1) + np.roll(
                pmf * set_bit_fraction, -1
            )

        pmf = (set_bit_fraction == 0).astype(float)
        for _ in range(self.samples):
            pmf = similarity * pmf + (1 - similarity) * flip_random_bit(
                flip_random_bit(pmf)
            )
        return self.estimates[np.searchsorted(np.cumsum(pmf), 1 - self.miss_rate)]

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than `shingle_words` yields a single shingle.
        """
        hashes, offsets = hash_words(texts)
        lengths = np.diff(offsets)
        words_left = np.repeat(offsets[1:], lengths) - np.arange(len(hashes))
        shingles = hashes.copy()
        for shift in range(1, self.shingle_words):
            np.copyto(
                shingles[:-shift],
                combine_hashes(shingles[:-shift], hashes[shift:]),
                where=words_left[:-shift] > shift,
            )
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(offsets, counts)
        )
        return [
            np.append(arr[:1], arr[1:][arr[1:] != arr[:-1]]) for arr in sorted_shingles
        ]

    def minhashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set: its minimum under each permutation, salted with that one's index."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                0, 1 << 32, self.samples, np.uint32
            )
            | 1
        )
        signatures = np.full((len(shingle_sets), self.samples), 0xFFFFFFFF, np.uint32)
        for row, shingles in zip(signatures, shingle_sets):
            elements = shingles.astype(np.uint32) | 1
            for start in range(0, len(elements), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (
                        elements[start : start + _SHINGLE_BATCH_SIZE, None]
                        * multipliers
                    ).min(axis=0),
                    out=row,
                )
        return combine_hashes(np.arange(self.samples, dtype=np.uint64), signatures)

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one key per LSH band. Keys differ across bands because each sample is salted with its index."""
        num_bands = self.band_count
        rows_per_band = self.band_rows
        return (
            minhashes[:, : num_bands * rows_per_band]
            .reshape(-1, num_bands, rows_per_band)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, minhashes: np.ndarray) -> np.ndarray:
        """Return bitmaps, packed into 64-bit words, where a bit is set if an odd number of samples hash to it."""
        shape = len(minhashes), 64 * self.sketch_words
        bit_indices = (minhashes % shape[1]).astype(np.int64) + np.arange(shape[0])[
            :, None
        ] * shape[1]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=math.prod(shape)).reshape(shape)
            & 1
        )
        return np.packbits(parity, axis=1).view(np.int64)

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the row-wise Jaccard similarity between two arrays of odd sketches."""
        return self.estimates[
            np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1, dtype=np.int64)
        ]
