import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoseason.llm.context_tree import context_tree_scores
from geoseason.llm.kernels.batches import tally
from geoseason.llm.unigram import unigram_scores
from tests.llm.corpora import (
    DOCS_DDL,
    EDGE_CASE_ROWS,
    lowercase_ascii,
    generate_prose,
    words,
)

ROWS = [(n, generate_prose(n, 25)) for n in range(24)] + EDGE_CASE_ROWS
TRAINING_TEXTS = [text for doc_id, text in ROWS if doc_id is not None and doc_id % 4]


class ReferenceContextTree:
    """Sequential context-tree weighting (CTW) that updates one context path per bit."""

    def __init__(self, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_ratio = defaultdict(float)

    def log10_probability(self, text, learn=False):
        data = b"\xff" * self.depth + lowercase_ascii(text).encode() + b"\xff"
        total = 0.0
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for bit_index, bit in enumerate(map(int, bits)):
                path = [
                    (bits[:bit_index], data[pos - d : pos])
                    for d in range(self.depth, -1, -1)
                ]
                total += math.log10(self._predict(path, bit, learn))
        return total

    def _predict(self, path, bit, learn):
        weighted_prob = None
        for node in path:
            kt_prob = (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            child_prob = weighted_prob or kt_prob
            weight = (1 + math.tanh(self.log_ratio[node] / 2)) / 2
            weighted_prob = weight * kt_prob + (1 - weight) * child_prob
            if learn:
                self.counts[node][bit] += 1
                self.log_ratio[node] += math.log(kt_prob / child_prob)
        return weighted_prob


def pair_scores_with_text(scores, docs):
    text_by_hash = dict(
        docs.select(F.xxhash64(F.coalesce("text", F.lit(""))), "text").collect()
    )
    return [(text_by_hash[row.doc.text_hash], row) for row in scores.collect()]


@pytest.mark.parametrize("depth", [2, 4])
def test_context_tree_scores_match_sequential_reference(table, any_size, depth):
    tree = ReferenceContextTree(depth)
    for text in TRAINING_TEXTS:
        tree.log10_probability(text, learn=True)
    docs = table(
        [(*row, 1, 2) for row in ROWS], f"{DOCS_DDL}, doc int, learned int"
    ).repartition(3)
    scored = pair_scores_with_text(
        context_tree_scores(docs, F.col("doc_id") % 4 > 0, depth), docs
    )
    assert len(scored) == len(set(ROWS))
    for text, row in scored:
        expected = tree.log10_probability(text)
        assert row.log10_probability == pytest.approx(expected, rel=1e-6)
        n_bytes = len(lowercase_ascii(text).encode()) + 1
        assert row.bits_per_byte == pytest.approx(-expected * math.log2(10) / n_bytes)


def test_unigram_scores_match_reference_counts(table, any_size):
    counts = Counter(token for text in TRAINING_TEXTS for token in [*words(text), None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    docs = table(
        [(*row, 1, 2) for row in ROWS], f"{DOCS_DDL}, row int, word int"
    ).repartition(3)
    scored = pair_scores_with_text(unigram_scores(docs, F.col("doc_id") % 4 > 0), docs)
    assert len(scored) == len(set(ROWS))
    for text, row in scored:
        token_counts = [counts[token] for token in [*words(text), None]]
        assert row[1:4] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        expected = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        assert row.log10_probability == pytest.approx(expected)


def test_very_long_shared_token_is_counted_once_per_document(table, as_if_huge):
    docs = table([(n, f"{'x' * 70_000} word{n}") for n in range(10)], DOCS_DDL)
    scores = unigram_scores(docs, F.lit(True)).collect()
    smoothed_total = 30 + 0.1 * 13
    expected = 2 * math.log10(10.1 / smoothed_total) + math.log10(1.1 / smoothed_total)
    assert [(row.n_tokens, row.n_known, row.train_tokens) for row in scores] == [
        (3, 3, 30)
    ] * 10
    assert [row.log10_probability for row in scores] == pytest.approx([expected] * 10)


def test_model_trained_on_one_long_text_prefers_prose_to_reversed_text(table):
    docs = table(
        [
            (0, generate_prose(0, 150_000)),
            (1, generate_prose(1, 50)),
            (2, generate_prose(1, 50)[::-1]),
        ],
        DOCS_DDL,
    )
    scores = context_tree_scores(docs, F.col("doc_id") == 0)
    bits_per_byte = dict(scores.select("doc.doc_id", "bits_per_byte").collect())
    assert bits_per_byte[1] < 2.5 < 5 < bits_per_byte[2]
    assert unigram_scores(docs, F.col("doc_id") == 0).first().train_tokens == 150_001


def test_handles_empty_training_set_and_empty_input(table):
    docs = table([(1, "some words")], DOCS_DDL)
    always_false = F.lit(False)
    assert context_tree_scores(
        docs, always_false
    ).first().bits_per_byte == pytest.approx(8)
    assert unigram_scores(docs, always_false).first()[1:] == (3, 0, 0, 0)
    for score_fn in (context_tree_scores, unigram_scores):
        assert score_fn(table([], DOCS_DDL), ~always_false).count() == 0


def test_partial_counts_sum_to_total_when_key_limit_is_exceeded():
    chunks = np.random.default_rng(0).integers(0, 500, (20, 100))
    total = Counter()
    for keys, counts in (partial_counts := list(tally(chunks, most_keys=200))):
        total.update(dict(zip(keys, counts)))
    assert len(partial_counts) > 1 and total == Counter(chunks.flat)
