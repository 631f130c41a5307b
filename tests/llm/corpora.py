"""Synthetic test corpora and reference implementations of tokenisation and shingling."""

import random
import re
import string

DOCS_DDL = "doc_id bigint, text string"
SYLLABLES = ["ta", "ne", "ri", "so", "mu", "ka", "lo", "pe", "di", "van", "tor", "es"]

# Nulls, empty strings, unusual whitespace, non-ASCII letters, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "Ünïcödé İstanbul ẞ K 漢字 🙂 joined still\x00nul"),
    (9005, "one"),
    (9006, "Twice over\r\n"),
    (9006, "Twice over\r\n"),
    (9006, "the same id with another text"),
    (None, "a text without an id"),
    (None, None),
]


def generate_prose(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        length = min(n_words, rng.randint(4, 14))
        words = (
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + "." + rng.choice("  \n"))
        n_words -= length
    return "".join(sentences).strip()


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / max(len(left | right), 1)


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace `n_replacements` randomly chosen words with unique tokens."""
    tokens = text.split()
    for position in random.Random(seed).sample(range(len(tokens)), n_replacements):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)
