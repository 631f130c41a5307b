import re

import numpy as np
import pytest

from geoseason.llm.fingerprints import Fingerprinter
from tests.llm.corpora import (
    DOCS_DDL,
    EDGE_CASE_ROWS,
    replace_random_words,
    jaccard,
    generate_prose,
    shingles,
)


def compute_similarities(table, pairs, fingerprinter=Fingerprinter()):
    texts_df = table(pairs, "a string, b string")
    fingerprints_df = texts_df.select(
        *map(fingerprinter.fingerprint, texts_df.columns)
    ).toDF("a", "b")
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprinter.likeness("a", "b"), "a", "b"
        ).collect()
    ]


@pytest.mark.parametrize("bits", [2, 8])
@pytest.mark.parametrize("n_words", [20, 150, 1500])
def test_similarity_estimates_jaccard_for_sparse_and_dense_bins(table, n_words, bits):
    texts = [generate_prose(n, n_words) for n in range(80)]
    pairs = [
        (text, replace_random_words(text, n_words // 15, n))
        for n, text in enumerate(texts)
    ]
    expected = [jaccard(shingles(left, 5), shingles(right, 5)) for left, right in pairs]
    errors = np.subtract(
        compute_similarities(table, pairs, Fingerprinter(bits=bits)), expected
    )
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.08


def test_similarity_ignores_ascii_case_and_whitespace_but_not_word_order(table):
    pairs = [
        ("A b  C", "a\tb\nc "),
        (None, " "),
        ("a b c", "c b a"),
        ("", "a"),
        ("É", "é"),
    ]
    assert compute_similarities(table, pairs) == pytest.approx(
        [1, 1, 0, 0, 0], abs=0.03
    )


def test_very_long_text_is_not_truncated(table):
    prefix = generate_prose(1, 100_000)
    (similarity,) = compute_similarities(
        table, [(prefix, f"{prefix} {generate_prose(2, 100_000)}")]
    )
    assert similarity == pytest.approx(0.5, abs=0.15)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_every_row_gets_fixed_length_fingerprint(table, rows):
    docs_df = table([(*row, 1) for row in rows], f"{DOCS_DDL}, x int")
    fingerprints = docs_df.select(
        Fingerprinter(bins=64, bits=4).fingerprint("text")
    ).collect()
    assert [bool(re.fullmatch("[0-9a-f]{64}", value)) for (value,) in fingerprints] == [
        True
    ] * len(rows)


def test_similarity_is_null_for_null_fingerprint(table):
    fingerprints_df = table([(None, "0" * 256)], "a string, b string")
    assert fingerprints_df.select(Fingerprinter().likeness("a", "b")).first()[0] is None


def test_rejects_invalid_size_parameters():
    for kwargs in ({"bins": 100}, {"bits": 3}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            Fingerprinter(**kwargs)
