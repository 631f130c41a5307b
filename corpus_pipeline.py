"""From raw documents to token ids for training a language model.

Each stage works on all that the stage before it kept. Its result is written as Parquet to the
shared checkpoint folder and read back, so a lost executor never costs more than one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoseason.llm.bpe import BytePairCodec
from geoseason.llm.line_dedup import drop_common_lines
from geoseason.llm.near_dedup import NearDuplicateDetector
from geoseason.llm.quality import QualityClassifier
from geoseason.llm.queries import (
    read_corpus_table,
    plan_training_mixture,
    use_small_batches,
)
from geoseason.sources.scratch import materialise


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the `labels` table."""
    use_small_batches(spark)
    return QualityClassifier.fit(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`."""
    return drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one per group."""
    use_small_batches(spark)
    return NearDuplicateDetector().drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target share of words."""
    return plan_training_mixture(docs).documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document in the mixture, returning `doc_id`, token `ids` and `n_tokens`."""
    use_small_batches(spark)
    return (
        BytePairCodec().encode(docs).withColumn("n_tokens", F.size("ids").cast("long"))
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, in a session configured by `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of the documents and labels tables"
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
