import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from geoseason.llm import group_linking
from geoseason.llm.kernels.minhash import MinHash, shingle_sets
from geoseason.llm.kernels.spanning import label_tile_components
from geoseason.llm.near_dedup import NearDuplicateDetector
from tests.llm.corpora import (
    DOCS_DDL,
    EDGE_CASE_ROWS,
    replace_random_words,
    jaccard,
    generate_prose,
    shingles,
)

DUPLICATE_FINDER = NearDuplicateDetector(
    shingle_words=3, minhash=MinHash(threshold=0.85)
)


def brute_force_near_dedup(rows):
    doc_shingles = [(doc_id, shingles(text, 3)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, set_a), (id_b, set_b) in itertools.combinations(doc_shingles, 2):
        if (
            None not in (id_a, id_b)
            and set_a
            and 100 * len(set_a & set_b) >= 85 * len(set_a | set_b)
        ):
            low, high = sorted([components[id_a], components[id_b]])
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return Counter(
        (node, len(shingle_set), components[node], components[node] == node)
        for node, shingle_set in doc_shingles
    )


def test_matches_brute_force_on_clusters_chains_and_borderline_duplicates(
    table, any_size
):
    base_text = generate_prose(1, 120)
    chain_words = generate_prose(2, 400).split()
    texts = [replace_random_words(base_text, n % 7, seed=n) for n in range(70)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [f"{generate_prose(3, 60)} {generate_prose(n, 12)}" for n in range(10, 30)]
    texts += [generate_prose(n, 40) for n in range(40, 60)] + [
        "ONE",
        "one  ",
        "twice\tover",
        "over twice",
    ]
    rows = [(n * 37 % 1009, text) for n, text in enumerate(texts)] + EDGE_CASE_ROWS
    assert Counter(
        DUPLICATE_FINDER.classes(table(rows, DOCS_DDL).repartition(4)).collect()
    ) == brute_force_near_dedup(rows)


@pytest.mark.parametrize("own_words", [14, 30])
def test_shared_passage_does_not_trigger_all_pairs_comparison(
    table, as_if_huge, monkeypatch, own_words
):
    original_remaining_tiles = group_linking._remaining_tiles
    node_counts = []

    def spy_remaining_tiles(members, group):
        node_counts.append(members.select("node").distinct().count())
        return original_remaining_tiles(members, group)

    monkeypatch.setattr(group_linking, "_remaining_tiles", spy_remaining_tiles)
    texts = [
        f"{generate_prose(0, 60)} {generate_prose(n, own_words)}" for n in range(1, 300)
    ]
    rows = list(enumerate(texts + [f"{text} end" for text in texts[:8]]))
    assert Counter(
        DUPLICATE_FINDER.classes(table(rows, DOCS_DDL)).collect()
    ) == brute_force_near_dedup(rows)
    assert node_counts and max(node_counts) <= 16


def test_threshold_is_inclusive_and_exact(table):
    tokens = [f"w{n}" for n in range(22)]
    other_tokens = [f"v{n}" for n in range(22)]
    rows = [
        (1, tokens),
        (2, tokens[:19]),
        (3, other_tokens[:21]),
        (4, other_tokens[:18]),
    ]
    classes = DUPLICATE_FINDER.classes(
        table([(n, " ".join(text)) for n, text in rows], DOCS_DDL)
    )
    assert {row.doc_id: row.component_id for row in classes.collect()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_very_long_texts_are_compared_without_truncation(table):
    base_text = generate_prose(1, 60_000)
    rows = [
        (1, base_text),
        (2, replace_random_words(base_text, 500, 1)),
        (3, f"{base_text} {generate_prose(2, 60_000)}"),
    ]
    assert Counter(
        DUPLICATE_FINDER.classes(table(rows, DOCS_DDL)).collect()
    ) == brute_force_near_dedup(rows)


def test_drop_keeps_one_row_per_class_and_preserves_columns(table):
    text = generate_prose(1, 200)
    rows = [
        (5, text),
        *[(3, replace_random_words(text, 1, 1))] * 2,
        (7, ""),
        (8, ""),
        (None, text),
    ]
    docs = table([(*row, 1, 2) for row in rows], f"{DOCS_DDL}, row int, kept int")
    deduplicated = NearDuplicateDetector().drop(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(deduplicated.collect()) == Counter((*row, 1, 2) for row in rows[2:])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_tables_and_blank_texts(table, rows):
    assert Counter(
        DUPLICATE_FINDER.classes(table(rows, DOCS_DDL)).collect()
    ) == brute_force_near_dedup(rows)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimates_are_unbiased_despite_hash_collisions(bits):
    minhash = MinHash(0.8, bits=bits)
    for n_changes in (0, 10, 100):
        texts = [generate_prose(n, 100) for n in range(200)]
        texts += [
            replace_random_words(text, n_changes, n) for n, text in enumerate(texts)
        ]
        signatures, _ = minhash.sketch(*shingle_sets(pa.array(texts), 3))
        exact = [
            jaccard(shingles(a, 3), shingles(b, 3))
            for a, b in zip(texts[:200], texts[200:])
        ]
        estimates = minhash.estimate(signatures[:200], signatures[200:])
        assert estimates.mean() == pytest.approx(np.mean(exact), abs=0.02)


def test_tile_of_duplicates_needs_one_comparison_per_row():
    compared = []

    def always_match(left, right):
        compared.extend(left)
        return np.ones(len(left), bool)

    assert not label_tile_components(
        np.arange(1000), np.array([0, 1000]), always_match
    ).any()
    assert len(compared) == 999
