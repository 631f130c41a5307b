from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from geoseason.llm.bpe import BytePairCodec
from geoseason.sources.scratch import materialise
from tests.llm.corpora import EDGE_CASE_ROWS, replace_random_words, generate_prose
from tests.test_recovery import simulate_executor_loss

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def folder(table, tmp_path):
    def write_tables(rows, labels):
        doc_rows = [
            (n, text, "xx", n and f"s{n % 4}", text and len(text) or 0)
            for n, text in rows
        ]
        table(doc_rows, DOCUMENTS_DDL).write.parquet(f"{tmp_path}/documents.parquet")
        table(labels, "doc_id bigint, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_tables


@pytest.fixture(params=["undisturbed", "losing executors"])
def any_cluster(request, spark, monkeypatch):
    """Run once normally and once losing all shuffle output and cached blocks after each write."""
    original_write = DataFrameWriter.parquet

    def write_then_lose_executors(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        simulate_executor_loss(spark)

    if request.param != "undisturbed":
        monkeypatch.setattr(DataFrameWriter, "parquet", write_then_lose_executors)


def test_each_stage_produces_expected_output(spark, folder, any_cluster):
    clean = {n: generate_prose(n, 150).replace("\n", " ") for n in range(1, 61)}
    # Synthetic low-quality documents and near-duplicates.
    low_quality = {
        n: generate_prose(n, 80).upper().replace(" ", "$$ ") for n in range(101, 121)
    }
    near_duplicates = {
        200 + n: replace_random_words(clean[n], 1, n) for n in range(1, 11)
    }
    rows = [
        (n, f"{text}\nAll rights reserved.")
        for n, text in (clean | low_quality | near_duplicates).items()
    ]
    data_dir = folder(rows, [(n, int(n in clean)) for n in [*clean, *low_quality][::2]])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.schema.simpleString()
            == docs.schema.fromDDL(DOCUMENTS_DDL).simpleString()
        )
        docs = materialise(stage(spark, docs, data_dir))
        results[name] = docs.collect()

    assert {row.doc_id for row in results["quality"]} == {*clean, *near_duplicates}
    assert {
        row.doc_id: row.text for row in results["line_dedup"]
    } == clean | near_duplicates
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert sorted(row.doc_id for row in results["near_dedup"]) == list(clean)
    mixed_counts = Counter(row[:2] for row in results["mixing"])
    assert (
        mixed_counts.total() == pytest.approx(1.5 * len(clean), abs=2)
        and max(mixed_counts.values()) == 2
    )
    assert (
        Counter(BytePairCodec().decode(docs).select("doc_id", "text").collect())
        == mixed_counts
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, folder, rows):
    tokens = corpus_pipeline.run(spark, folder(rows, [])).collect()
    assert bool(tokens) == bool(rows) and all(
        row.n_tokens == len(row.ids) for row in tokens
    )
