"""Convert texts to flat integer arrays. Inputs must be Arrow string arrays without nulls."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geoseason.llm.kernels.batches import sizes_to_offsets


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash values with the SplitMix64 finaliser, a bijection on 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def classify_characters(
    texts: pa.Array, classify: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of every character as a flat array, and each text's character count."""
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.int32
    )
    frequencies = np.bincount(code_points)
    class_lookup = np.zeros(len(frequencies), np.int32)
    class_lookup[frequencies > 0] = [
        classify(chr(code_point)) for code_point in np.flatnonzero(frequencies)
    ]
    return class_lookup[code_points], pc.utf8_length(texts).to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the ASCII-lower-cased words as a flat array, and each text's word count."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(token_lists.values).to_numpy() > 0
    word_counts = np.diff(sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    return token_lists.values.filter(is_word).dictionary_encode(), word_counts
