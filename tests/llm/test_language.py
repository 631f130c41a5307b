import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from geoseason.llm.kernels.hypervectors import Encoder, normalise_rows
from geoseason.llm.language import LanguageIdentifier
from geoseason.sources.tables import create_small_table
from tests.llm.corpora import DOCS_DDL, EDGE_CASE_ROWS, SYLLABLES, generate_prose

# Synthetic languages; two of them share an alphabet and differ only in letter order.
LANGUAGES = {
    "forward": SYLLABLES,
    "backward": [syllable[::-1] for syllable in SYLLABLES],
    "greek": ["λο", "γος", "πα", "τη", "ρι"],
}
LABELLED_DDL = "text string, lang string"


def make_examples(seeds, n_words):
    return [
        (generate_prose(seed, n_words, syllables), lang)
        for seed in seeds
        for lang, syllables in LANGUAGES.items()
    ]


def collect_predictions(identifier, docs_df):
    return [tuple(row[0]) for row in docs_df.select(identifier.predict()).collect()]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = make_examples(range(40), 100) + [
        (None, "silent"),
        ("123", "numeric"),
        ("unlabelled", None),
    ]
    return LanguageIdentifier.fit(create_small_table(spark, rows, LABELLED_DDL))


def test_predicts_language_of_held_out_texts(table, identifier):
    rows = make_examples(range(100, 200), 15)
    predictions = collect_predictions(
        identifier, table([(text, "wrong") for text, _ in rows], LABELLED_DDL)
    )
    assert identifier.languages == sorted(LANGUAGES)
    assert [lang for lang, _ in predictions] == [lang for _, lang in rows]
    assert all(0 < score <= 1 for _, score in predictions)


def test_hypervector_cosine_approximates_trigram_profile_cosine():
    def count_trigrams(text):
        letters = re.sub("[^a-z]+", " ", f" {text.lower()} ")
        return Counter(letters[i : i + 3] for i in range(len(letters) - 2))

    texts = [
        generate_prose(1, 300),
        generate_prose(2, 30),
        generate_prose(3, 99, LANGUAGES["backward"]),
    ]
    encoder = Encoder(dimensions=8192)
    vectors = normalise_rows(encoder.bundle(*encoder.ngrams(pa.array(texts))))
    base_counts = count_trigrams(texts[0])
    for vector, other_counts in zip(vectors, map(count_trigrams, texts)):
        dot_product = sum(
            math.sqrt(count * other_counts[gram]) for gram, count in base_counts.items()
        )
        expected = dot_product / math.sqrt(base_counts.total() * other_counts.total())
        assert vectors[0] @ vector == pytest.approx(expected, abs=0.04)


def test_only_texts_without_letters_are_undetermined(table, identifier):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 🙂"), (2, "a")]
    predictions = collect_predictions(identifier, table(rows, DOCS_DDL))
    for (_, text), (lang, score) in zip(rows, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in LANGUAGES and 0 <= score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_very_long_text_is_not_truncated(table, identifier):
    text = generate_prose(1, 20_000) + generate_prose(2, 200_000, LANGUAGES["greek"])
    assert (
        collect_predictions(identifier, table([(1, text)], DOCS_DDL))[0][0] == "greek"
    )


def test_prototypes_are_independent_of_partitioning(table, identifier, as_if_huge):
    refitted = LanguageIdentifier.fit(
        table(make_examples(range(40), 100), LABELLED_DDL).repartition(5)
    )
    assert (refitted.prototypes == identifier.prototypes).all()


def test_ties_are_broken_alphabetically(table):
    docs_df = table([("same words", "b"), ("same words", "a")], LABELLED_DDL)
    assert (
        collect_predictions(LanguageIdentifier.fit(docs_df), docs_df)
        == [("a", 1.0)] * 2
    )


def test_empty_training_set_predicts_undetermined(table):
    untrained = LanguageIdentifier.fit(table([], LABELLED_DDL))
    assert collect_predictions(untrained, table([(1, "words")], DOCS_DDL)) == [
        ("und", 0)
    ]
    assert collect_predictions(untrained, table([], DOCS_DDL)) == []
