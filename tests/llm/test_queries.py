import hashlib
import os
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoseason.llm import queries, queries_sql
from geoseason.llm.bpe import DEFAULT_VOCABULARY
from geoseason.llm.queries import read_corpus_table
from tests.comparison import assert_same_rows

SQL_BY_QUERY = {
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.boilerplate_report: queries_sql.BOILERPLATE_REPORT,
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_dir, query):
    df = query(spark, medium_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[query])
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())


def held_out_accuracy(predictions, labels, is_correct_expr):
    held_out = predictions.where("held_out").join(labels, "doc_id")
    return held_out.agg(F.avg(F.expr(is_correct_expr).cast("int"))).first()[0]


def test_predicts_quality_for_held_out_documents(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir)
    labels = read_corpus_table(spark, medium_dir, "labels")
    assert held_out_accuracy(scores, labels, "predicted = quality") > 0.95
    for row in scores.collect():
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)


def test_predicts_language_for_held_out_documents(spark, medium_dir):
    predictions = queries.predicted_languages(spark, medium_dir)
    docs = read_corpus_table(spark, medium_dir)
    assert held_out_accuracy(predictions, docs, "lang_pred = lang") > 0.97


def test_every_document_gets_both_language_model_scores(spark, small_dir):
    scores = queries.language_model_scores(spark, small_dir).toPandas()
    train_scores = scores[~scores.held_out]
    assert len(scores) == read_corpus_table(spark, small_dir).count()
    assert (scores.train_tokens == train_scores.n_tokens.sum()).all()
    assert (train_scores.n_known == train_scores.n_tokens).all()
    assert (scores[["score", "base_score"]] < 0).all(axis=None)


def test_mixture_is_one_and_a_half_times_corpus_size(spark, medium_dir):
    report = queries.mix_sources(spark, medium_dir).toPandas()
    assert report.taken.sum() == pytest.approx(1.5 * report["size"].sum(), rel=0.01)
    assert (report.taken <= 2 * report["size"]).all()


def test_token_digests_match_reference_tokenizer(spark, small_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    expected = []
    for row in read_corpus_table(spark, small_dir).collect():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        expected.append(
            (
                row.doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(row.text),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, small_dir).collect(), expected)
