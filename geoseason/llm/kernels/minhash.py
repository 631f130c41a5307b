"""Shingle sets, b-bit MinHash sketches (Li and König, 2010) and exact set intersections."""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from geoseason.llm.kernels.batches import sizes_to_offsets, sizes_to_run_ids
from geoseason.llm.kernels.text import splitmix64_mix, split_words


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the set sizes.

    A text with fewer than `width` words has one shingle, and a text with no words has none.
    """
    words, word_counts = split_words(texts)
    vocabulary = words.dictionary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[np.arange(len(words)) + width * sizes_to_run_ids(word_counts)] = word_hashes[
        words.indices.to_numpy()
    ]

    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    offsets = sizes_to_offsets(sizes)
    text_ids = sizes_to_run_ids(sizes)
    starts = (
        np.arange(offsets[-1])
        + (sizes_to_offsets(word_counts + width) - offsets)[text_ids]
    )
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        hashes = splitmix64_mix(hashes + padded[starts + position])
    for start, end in itertools.pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    return hashes[is_first], np.bincount(text_ids[is_first], minlength=len(texts))


def set_digests(hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest of each set."""
    bounds = itertools.pairwise(sizes_to_offsets(sizes).tolist())
    return [xxhash.xxh3_128_digest(hashes[start:end]) for start, end in bounds]


@dataclass(frozen=True)
class MinHash:
    """Builds signatures of `permutations` min-hash values, keeping `bits` bits of each.

    The LSH band width and the minimum similarity estimate are chosen so that each of these two
    filters has a false negative rate of at most `miss_rate` at a similarity of exactly `threshold`.
    """

    threshold: float
    permutations: int = 128
    bits: int = 2
    miss_rate: float = 1e-6
    seed: int = 42

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "Signatures are whole 64-bit words of 1, 2, 4 or 8 bits per minimum."
            )
        if not 0 < self.threshold <= 1 or not self.band_width():
            raise ValueError(
                "The threshold is out of range, or too low for so few permutations."
            )

    def band_width(self) -> int:
        """Return the largest number of min-hashes per band that meets `miss_rate`, or 0 if none."""
        widths = range(1, self.permutations + 1)
        miss_rates = {
            n: (1 - self.threshold**n) ** (self.permutations // n) for n in widths
        }
        return max((n for n in widths if miss_rates[n] <= self.miss_rate), default=0)

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity at which a candidate pair is worth verifying."""
        n = self.permutations
        collision_prob = 2.0**-self.bits
        mismatch_prob = (1 - self.threshold) * (1 - collision_prob)
        cdf = 0.0
        for mismatches in range(n + 1):
            cdf += (
                math.comb(n, mismatches)
                * mismatch_prob**mismatches
                * (1 - mismatch_prob) ** (n - mismatches)
            )
            if cdf >= 1 - self.miss_rate:
                break
        return self._corrected(mismatches)

    def sketch(
        self, hashes: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit-packed signatures and the LSH band keys, each with one row per set."""
        min_hashes = self._minima(hashes, sizes)
        low_bits = min_hashes.reshape(len(sizes), -1, 64 // self.bits) % np.uint64(
            1 << self.bits
        )
        signatures = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=2
        )
        width = self.band_width()
        bands = min_hashes[:, : self.permutations // width * width].reshape(
            len(sizes), -1, width
        )
        return signatures, bands.sum(axis=2).view(np.int64)

    def estimate(
        self, left_signatures: np.ndarray, right_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate the row-wise Jaccard similarity, corrected for random b-bit collisions."""
        diff_bits = mismatch_bits = left_signatures ^ right_signatures
        for shift in range(1, self.bits):
            mismatch_bits = mismatch_bits | (diff_bits >> np.uint64(shift))
        low_bit_mask = np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))
        return self._corrected(
            np.bitwise_count(mismatch_bits & low_bit_mask).sum(axis=1)
        )

    def _corrected(self, mismatches: np.ndarray | int) -> np.ndarray | float:
        return 1 - mismatches / (self.permutations * (1 - 2.0**-self.bits))

    def _minima(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each permutation, rehashed to make its bits uniform."""
        rng = np.random.default_rng(self.seed)
        hash_params = rng.integers(0, 2**32, (self.permutations, 2), np.uint32)
        elements = hashes.astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        starts = sizes_to_offsets(sizes)[non_empty]
        permuted = np.empty_like(elements)
        min_hashes = np.zeros((len(sizes), self.permutations), np.uint64)
        for column, (mask, multiplier) in enumerate(hash_params):
            np.multiply(
                np.bitwise_xor(elements, mask, out=permuted),
                multiplier | 1,
                out=permuted,
            )
            min_hashes[non_empty, column] = np.minimum.reduceat(permuted, starts)
        return splitmix64_mix(
            min_hashes
            + (np.arange(self.permutations, dtype=np.uint64) << np.uint64(32))
        )


class SetIntersections:
    """Exact intersection sizes for a few sets, stored as bitmaps over their shared elements."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray):
        _, element_ids, frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = frequencies > 1
        columns = (np.cumsum(is_shared) - 1)[element_ids]
        rows = sizes_to_run_ids(sizes)
        columns = columns[is_shared[element_ids]]
        rows = rows[is_shared[element_ids]]
        self._bits = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
        bit_masks = np.uint64(1) << (columns % 64).astype(np.uint64)
        np.add.at(
            self._bits.reshape(-1),
            rows * self._bits.shape[1] + columns // 64,
            bit_masks,
        )

    def between(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Return the intersection size for each pair of set indices."""
        return np.bitwise_count(
            self._bits[left_indices] & self._bits[right_indices]
        ).sum(axis=1, dtype=np.int64)
