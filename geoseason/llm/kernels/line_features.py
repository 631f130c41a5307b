"""Line-level features that distinguish prose from junk text in any alphabetic language."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geoseason.llm.kernels.batches import sizes_to_offsets, sizes_to_run_ids
from geoseason.llm.kernels.text import classify_characters, splitmix64_mix, split_words

LETTER, CAPITAL, DIGIT, SPACE, FULL_STOP, PAUSE, EXCLAMATION, SYMBOL = KINDS = range(8)
# Punctuation used in prose; any other punctuation is classified as SYMBOL.
PUNCTUATION_CLASSES = (
    dict.fromkeys(".?。", FULL_STOP)
    | dict.fromkeys(",;:'\"()-’，、", PAUSE)
    | {"!": EXCLAMATION}
)
SHORT_WORD_LENGTH = 3
LONG_WORD_LENGTH = 20


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per line, the line lengths, and the lines per text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.values
    line_counts = np.diff(line_lists.offsets.to_numpy())
    char_classes, line_lengths = classify_characters(lines, _classify_character)
    text_ids = sizes_to_run_ids(line_counts)
    text_lengths = np.bincount(text_ids, line_lengths)[text_ids]
    is_duplicate_line = _is_duplicate(
        text_ids * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    # Append a SPACE sentinel to serve as the first and last character class of empty lines.
    padded_classes = np.append(char_classes, SPACE)
    offsets = sizes_to_offsets(line_lengths)
    first_class, last_class = (
        padded_classes[np.where(line_lengths > 0, positions, -1)]
        for positions in (offsets[:-1], offsets[1:] - 1)
    )

    class_counts = np.bincount(
        sizes_to_run_ids(line_lengths) * len(KINDS) + char_classes,
        minlength=len(lines) * len(KINDS),
    )
    ratios = class_counts.reshape(len(lines), -1) / np.maximum(line_lengths, 1)[:, None]
    ratios = np.column_stack([ratios, *_word_ratios(lines, text_ids)])
    columns = [
        ratios,
        np.sqrt(ratios),
        np.log1p(line_lengths) / 5,
        np.log1p(text_lengths) / 5,
        10 / np.sqrt(text_lengths + 25),
        line_lengths == 0,
        is_duplicate_line & (line_lengths > 0),
        first_class == CAPITAL,
        last_class == FULL_STOP,
    ]
    return np.column_stack(columns), line_lengths, line_counts


def _word_ratios(lines: pa.Array, text_ids: np.ndarray) -> list[np.ndarray]:
    """Return the fractions of short, long and repeated words in each line.

    Repetition is measured three ways: consecutive duplicate words, duplicate trigrams within the
    text, and duplicate words within the line.
    """
    words, word_counts = split_words(lines)
    word_ids = words.indices.to_numpy().astype(np.int64)
    line_ids = sizes_to_run_ids(word_counts)
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    text_word_keys = splitmix64_mix(
        text_ids[line_ids] * len(words.dictionary) + word_ids
    )
    equals_previous, is_duplicate_trigram = np.zeros((2, len(word_ids)), bool)
    equals_previous[1:] = text_word_keys[1:] == text_word_keys[:-1]
    is_duplicate_trigram[2:] = _is_duplicate(
        splitmix64_mix(splitmix64_mix(text_word_keys[:-2]) + text_word_keys[1:-1])
        + text_word_keys[2:]
    )
    is_duplicate_word = _is_duplicate(line_ids * len(words.dictionary) + word_ids)
    masks = (
        word_lengths <= SHORT_WORD_LENGTH,
        word_lengths >= LONG_WORD_LENGTH,
        equals_previous,
        is_duplicate_trigram,
        is_duplicate_word,
    )
    return [
        np.bincount(line_ids[mask], minlength=len(lines)) / np.maximum(word_counts, 1)
        for mask in masks
    ]


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Flag keys that occurred earlier. Relies on Arrow assigning codes in first-seen order."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return codes <= np.maximum.accumulate(np.append(-1, codes))[:-1]


def _classify_character(character: str) -> int:
    if character.isalpha():
        return CAPITAL if character.isupper() else LETTER
    if character.isdigit():
        return DIGIT
    return SPACE if character.isspace() else PUNCTUATION_CLASSES.get(character, SYMBOL)
