"""Hyperdimensional encoding of letter sequences (Joshi, Halseth and Kanerva, 2016).

Each letter has a random bipolar vector, stored as bits. An n-gram vector binds its letters'
vectors, each rotated by its position, and a text vector bundles (sums) its n-gram vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geoseason.llm.kernels.batches import sizes_to_offsets, sizes_to_run_ids
from geoseason.llm.kernels.text import classify_characters, splitmix64_mix

LETTER_BITS = 21
SPACE_CODE_POINT = ord(" ")
# Number of n-gram vectors to unpack at a time.
BLOCK_SIZE = 256


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as vectors of size `dimensions`, using letter n-grams of length `order`."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.dimensions < 256 or self.dimensions % 64 or not 1 <= self.order <= 3:
            raise ValueError(
                "Use a multiple of 64 dimensions, at least 256, and 1 to 3 letters."
            )

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams as integers, and a count matrix with one row per text.

        Letters are lower-cased, each text is padded with a space at both ends, and each run of
        non-letters is collapsed to a single space. A text without letters has no n-grams.
        """
        padded = pc.binary_join_element_wise(" ", texts, " ", "")
        letters, sizes = classify_characters(padded, _normalise_letter)
        starts = sizes_to_offsets(sizes)[:-1]
        is_letter = letters != SPACE_CODE_POINT
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[starts] = np.logical_or.reduceat(is_letter, starts)
        letters = letters[keep_mask]
        text_ids = sizes_to_run_ids(np.add.reduceat(keep_mask, starts, dtype=np.int64))

        num_windows = max(len(letters) - self.order + 1, 0)
        codes = np.zeros(num_windows, np.int64)
        for position in range(self.order):
            codes = codes << LETTER_BITS | letters[position : position + num_windows]
        within_text = text_ids[:num_windows] == text_ids[self.order - 1 :]
        encoded = pa.array(codes[within_text]).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy()
        flat_indices = (
            text_ids[:num_windows][within_text] * len(vocabulary)
            + encoded.indices.to_numpy()
        )
        counts = np.bincount(flat_indices, minlength=len(texts) * len(vocabulary))
        return vocabulary, counts.reshape(len(texts), len(vocabulary))

    def bundle(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the n-gram vectors for each row of `counts`.

        Weights scale with the square root of the count so that frequent n-grams do not dominate.
        They are rounded to integers, which makes the sums exact in any summation order.
        """
        weights = np.rint(4 * np.sqrt(counts, dtype=np.float32))
        ngram_vectors = self._bind(ngrams)
        negative_sums = np.zeros((len(counts), self.dimensions))
        for start in range(0, len(ngrams), BLOCK_SIZE):
            bits = np.unpackbits(
                ngram_vectors[start : start + BLOCK_SIZE].view(np.uint8), axis=1
            )
            negative_sums += weights[:, start : start + BLOCK_SIZE] @ bits.astype(
                np.float32
            )
        return weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_sums

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        num_words = self.dimensions // 64
        salts = np.random.default_rng(self.seed).integers(
            0, 2**64, num_words, np.uint64
        )
        ngram_vectors = np.zeros((len(ngrams), num_words), np.uint64)
        for position in range(self.order):
            code_points = ngrams >> LETTER_BITS * position & (1 << LETTER_BITS) - 1
            letters, inverse = np.unique(code_points, return_inverse=True)
            ngram_vectors ^= np.roll(
                splitmix64_mix(splitmix64_mix(letters)[:, None] ^ salts),
                position,
                axis=1,
            )[inverse]
        return ngram_vectors


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the rows so that dot products are cosine similarities. Zero rows stay zero."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _normalise_letter(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else SPACE_CODE_POINT
