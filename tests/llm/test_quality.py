import itertools

import numpy as np
import pytest

from geoseason.llm.kernels.crf import ChainCrf
from geoseason.llm.quality import QualityClassifier
from geoseason.sources.tables import create_small_table
from tests.llm.corpora import DOCS_DDL, EDGE_CASE_ROWS, generate_prose

LABELS_DDL = "doc_id bigint, quality int"


def generate_low_quality_text(seed):
    """Generate synthetic prose and corrupt it in one of three ways, chosen by the seed."""
    text = generate_prose(seed, 40 + seed % 90)
    first_word = text.split()[0]
    variants = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{first_word} " * 70,
    ]
    return variants[seed % 3]


def make_examples(ids):
    return [
        (n, generate_prose(n, 40 + n % 90) if n % 4 else generate_low_quality_text(n))
        for n in ids
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (777, 0),
    ]
    docs = create_small_table(
        spark, make_examples(range(300)) + EDGE_CASE_ROWS, DOCS_DDL
    )
    return QualityClassifier.fit(docs, create_small_table(spark, labels, LABELS_DDL))


def score_all_labellings(crf, features):
    """Return every labelling of one chain and its unnormalised CRF score, by brute force."""
    padded = np.pad(features, [(1, 1), (0, 0)])
    windows = (padded[i : i + len(features)] @ crf.weights[:, i] for i in range(3))
    emissions = crf.bias + sum(windows)
    labellings = np.array(list(itertools.product([0, 1], repeat=len(features))))
    agreements = (np.diff(labellings) == 0).sum(axis=1)
    return labellings, labellings @ emissions + crf.coupling * agreements


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    sizes = np.array([5, 1, 8, 2])
    crf = ChainCrf(rng.normal(size=(4, 3)), 0.3, 1.2)
    features = rng.normal(size=(16, 4))
    expected = []
    for chain in np.split(features, sizes.cumsum()[:-1]):
        labellings, scores = score_all_labellings(crf, chain)
        expected.extend(np.exp(scores) @ labellings / np.exp(scores).sum())
    assert crf.marginals(features, sizes) == pytest.approx(expected)


def test_fit_maximises_penalised_likelihood():
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.integers(0, 2, 40), 3).astype(float)
    features = rng.normal(size=(120, 2)) + labels[:, None]

    def objective(params):
        crf = ChainCrf(params[2:].reshape(2, 3), *params[:2])
        total = -params @ params / 2
        for chain, true_labels in zip(np.split(features, 20), np.split(labels, 20)):
            labellings, scores = score_all_labellings(crf, chain)
            total += scores[(labellings == true_labels).all(axis=1)][
                0
            ] - np.logaddexp.reduce(scores)
        return total

    crf = ChainCrf.fit(features, labels, np.full(20, 6), ridge=1.0)
    fitted_params = np.r_[crf.bias, crf.coupling, crf.weights.flat]
    steps = np.r_[np.eye(8), -np.eye(8)] / 20
    assert all(
        objective(fitted_params + step) < objective(fitted_params) for step in steps
    )


def test_classifies_held_out_documents(table, classifier):
    docs = table(
        [(*row, 0.0) for row in make_examples(range(1000, 1200))],
        f"{DOCS_DDL}, score double",
    )
    filtered = classifier.keep_good(docs)
    assert filtered.columns == docs.columns
    assert {row.doc_id for row in filtered.collect()} == {
        n for n in range(1000, 1200) if n % 4
    }


def test_document_score_is_length_weighted_mean_of_line_scores(table, classifier):
    good = generate_prose(5000, 300).split("\n")
    bad = generate_prose(5001, 100).replace(" ", " | ").split("\n")
    docs = table([(1, "\n".join(good + bad))], DOCS_DDL)
    line_scores, score = docs.select(
        classifier.line_scores(), classifier.score()
    ).first()
    assert min(line_scores[: len(good) - 1]) > 0.5 > max(line_scores[len(good) + 1 :])
    assert score == pytest.approx(
        np.average(line_scores, weights=[len(line) + 1 for line in good + bad])
    )


def test_scores_edge_case_and_very_long_texts(table, classifier):
    rows = [
        *EDGE_CASE_ROWS,
        (
            1,
            generate_prose(1, 30_000)
            + "\n"
            + generate_prose(2, 120_000).replace(" ", " | "),
        ),
    ]
    scores = [
        row[0] for row in table(rows, DOCS_DDL).select(classifier.score()).collect()
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-1] < 0.3


def test_training_sample_is_bounded_and_independent_of_partitioning(table):
    docs = table(make_examples(range(80)), DOCS_DDL)
    labels = table([(n, n % 2) for n in range(80)], LABELS_DDL)
    input_dfs = docs, docs.repartition(5)
    crf, repartitioned_crf = (
        QualityClassifier.fit(df, labels, 40, 60).field for df in input_dfs
    )
    assert (crf.weights == repartitioned_crf.weights).all()
    assert QualityClassifier.fit(docs, labels, max_lines=0).field is None


def test_untrained_classifier_keeps_all_documents(table):
    untrained = QualityClassifier.fit(table([], DOCS_DDL), table([], LABELS_DDL))
    assert untrained.keep_good(table(EDGE_CASE_ROWS, DOCS_DDL)).count() == len(
        EDGE_CASE_ROWS
    )
    assert untrained.keep_good(table([], DOCS_DDL)).count() == 0
