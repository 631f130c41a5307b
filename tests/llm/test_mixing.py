from collections import Counter

import pytest

from geoseason.llm.mixing import assign_cyclic_weights, plan_mixture
from tests.llm.corpora import EDGE_CASE_ROWS, words

DOCS_DDL = "doc_id bigint, text string, source string"
WEIGHTS_DDL = "source string, weight double"


def corpus(**doc_counts_by_source):
    """Build the given number of ten-word document rows for each source."""
    sources = [
        name for name, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]


def collect_targets(mixture):
    return {row.source: row.target for row in mixture.report().collect()}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(table, any_size):
    # Of the 3,000-word budget, a is allocated 1,875 but capped at 400; b is then allocated 1,733
    # but capped at 1,400.
    docs = table(corpus(a=20, b=70, c=110), DOCS_DDL)
    mixture = plan_mixture(
        docs, table([("a", 5), ("b", 2), ("c", 1)], WEIGHTS_DDL), volume=1.5
    )
    assert collect_targets(mixture) == pytest.approx({"a": 400, "b": 1400, "c": 1200})
    assert Counter(row.source for row in mixture.documents().collect()) == dict(
        a=40, b=140, c=120
    )


def test_each_source_is_within_half_a_document_of_its_target(table, any_size):
    rows = [
        (n, "w " * (1 + n * n % 41), "hot" if n % 3 else f"s{n % 20}")
        for n in range(900)
    ]
    docs = table(rows, DOCS_DDL)
    report = (
        plan_mixture(docs, assign_cyclic_weights(docs, (5, 2, 1)), volume=0.7)
        .report()
        .toPandas()
    )
    assert (
        report.taken == report["size"] * report.copies
    ).all() and report.copies.max() == 2
    budget = 0.7 * report["size"].sum()
    assert report.groupby("source").target.first().sum() == pytest.approx(budget)
    for _, group in report.groupby("source"):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2
        assert group.copies.max() - group.copies.min() <= 1


def test_sample_depends_on_seed_but_not_on_partitioning(table):
    docs = table(corpus(a=200), DOCS_DDL)
    weights = table([("a", 1)], WEIGHTS_DDL)

    def sample_docs(df, seed):
        return set(plan_mixture(df, weights, 0.5, seed=seed).documents().collect())

    assert (
        sample_docs(docs, 1)
        == sample_docs(docs.repartition(7), 1)
        != sample_docs(docs, 2)
    )


def test_targets_are_capped_and_unweighted_sources_get_zero(table):
    weights = table([("a", 1), ("b", None), ("unknown", 3)], WEIGHTS_DDL)
    mixture = plan_mixture(
        table(corpus(a=3, b=3, c=3), DOCS_DDL), weights, volume=9, max_epochs=3
    )
    assert collect_targets(mixture) == {"a": 90, "b": 0, "c": 0}


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark, table, any_size):
    names = ["", "B", "a", "src10", "src2", "é", "￿", "🙂", None]
    docs = table([(1, "", name) for name in reversed(names * 2)], DOCS_DDL)
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(names, [5, 2, 1] * 3)
    )


def test_handles_edge_case_rows_and_column_name_collisions(table):
    rows = [(*row, None, "mine", 7) for row in EDGE_CASE_ROWS]
    rows += [(1, "long " * 300_000, "big", "mine", 7), (2, "", "wordless", "mine", 7)]
    docs = table(rows, f"{DOCS_DDL}, row string, copies int")
    mixture = plan_mixture(docs, assign_cyclic_weights(docs, [1]), volume=2)
    expected = Counter(
        (row[0], len(words(row[1])), 2 * len(words(row[1]))) for row in rows
    )
    assert (
        Counter(mixture.report().select("doc_id", "size", "taken").collect())
        == expected
    )
    assert Counter(mixture.documents().collect()) == Counter(rows[:-1] * 2)


def test_empty_corpus_returns_empty_mixture(table):
    docs = table([], DOCS_DDL)
    mixture = plan_mixture(docs, assign_cyclic_weights(docs, [1]))
    assert mixture.report().count() == mixture.documents().count() == 0
