import math

import numpy as np
import pytest

from geoseason.llm.kernels.mtree import MTree
from geoseason.llm.search import quantise, top_inner_products

VECTORS_DDL = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_matches_brute_force_with_ties_duplicates_and_edge_cases(table, any_size):
    rng = np.random.default_rng(0)
    rows = list(enumerate(rng.integers(-3, 4, (300, 6)).tolist() + [[3] * 6] * 150))
    rows += [(500, []), (501, [0] * 6), (502, [9]), (503, [1] * 8), (503, [1] * 8)]
    queries = rows[::9] + rows[-5:-1]
    invalid_rows = [(None, [9] * 6), (600, None), (601, [9, None])]
    vectors = table(
        [(*row, 1, 2) for row in rows + invalid_rows],
        f"{VECTORS_DDL}, shard int, score int",
    )
    actual = top_inner_products(
        table(queries * 2 + invalid_rows, VECTORS_DDL), vectors, k=5, page_size=4
    )
    assert sorted(actual.collect()) == sorted(set(brute_force_top_k(queries, rows, 5)))


@pytest.mark.parametrize("rows", [[], [(1, [2])], [(1, [2]), (2, [-3]), (3, [-3])]])
def test_handles_fewer_than_k_candidates(table, rows):
    actual = top_inner_products(table(rows, VECTORS_DDL), table(rows, VECTORS_DDL), k=5)
    assert sorted(actual.collect()) == sorted(brute_force_top_k(rows, rows, 5))


@pytest.mark.parametrize("scale", [1, 500_000])
def test_mtree_prunes_most_clustered_data_and_stays_exact(scale):
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (40, 8)) * scale
    vectors = centres[rng.integers(0, 40, 5000)] + rng.integers(-20, 20, (5000, 8))
    tree = MTree(np.arange(5000), vectors, page_size=16)
    rows = list(enumerate(vectors.tolist()))
    actual = tree.search(np.arange(30), vectors[:30], k=3, group_size=4)
    expected = [
        (query, n, score)
        for query, _, n, score in brute_force_top_k(rows[:30], rows, 3)
    ]
    assert list(zip(*actual)) == expected
    assert tree.computed < 0.3 * 30 * 5000


def test_quantise_floors_values_and_returns_null_for_invalid_vectors(table):
    invalid_vectors = [None, [0.5, None], [math.nan], [math.inf], [-math.inf], [1e30]]
    embeddings = table(
        zip([[0.5, -0.001, 0.0039], [], *invalid_vectors]), "embedding array<float>"
    )
    quantised = [row[0] for row in embeddings.select(quantise("embedding")).collect()]
    assert quantised == [[128, -1, 0], []] + [None] * len(invalid_vectors)
