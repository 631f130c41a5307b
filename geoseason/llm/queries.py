"""Queries that run each corpus operator on a full table, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoseason.llm.bpe import BytePairCodec
from geoseason.llm.context_tree import context_tree_scores
from geoseason.llm.kernels.minhash import MinHash
from geoseason.llm.language import LanguageIdentifier
from geoseason.llm.line_dedup import drop_common_lines
from geoseason.llm.mixing import Mixture, assign_cyclic_weights, plan_mixture
from geoseason.llm.near_dedup import NearDuplicateDetector
from geoseason.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from geoseason.llm.search import quantise, top_inner_products
from geoseason.llm.text import document_key, text_or_empty
from geoseason.llm.unigram import unigram_scores

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB for the rest of the session, unless a limit is already set.

    With Spark's default of 64 MB, every task buffers several times that much off-heap. Jobs call
    this function; the operators leave the session config unchanged.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "2m")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the held-out fold. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def plan_training_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture 1.5 times the corpus size, with cyclic weights 5, 2, 1 and at most 2 epochs."""
    return plan_mixture(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mixture."""
    return plan_training_mixture(read_corpus_table(spark, data_dir)).report()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = held_out(folds=3, fold=1)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    classifier = QualityClassifier.fit(docs, labels)
    scores = docs.select("doc_id", is_held_out, classifier.score().alias("score"))
    return scores.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for each `vec_id` divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def boilerplate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by 10 or more documents, and hash each document's remaining text."""
    cleaned = drop_common_lines(read_corpus_table(spark, data_dir), with_counts=True)
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    detector = NearDuplicateDetector(shingle_words=3, minhash=MinHash(threshold=0.85))
    return detector.classes(read_corpus_table(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on three quarters of the documents."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = held_out(folds=4, fold=2)
    prediction = (
        LanguageIdentifier.fit(docs.filter(~is_held_out)).predict().alias("guess")
    )
    predictions = docs.select("doc_id", is_held_out, prediction)
    return predictions.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-tree and unigram models trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = held_out(folds=10, fold=0)
    base_scores = unigram_scores(docs, ~is_held_out).withColumnRenamed(
        "log10_probability", "base_score"
    )
    tree_scores = context_tree_scores(docs, ~is_held_out).withColumnRenamed(
        "log10_probability", "score"
    )
    rows = docs.select(document_key().alias("doc"), "doc_id", is_held_out)
    return rows.join(base_scores.join(tree_scores, "doc"), "doc").drop("doc")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash both the token ids and the decoded text."""
    use_small_batches(spark)
    codec = BytePairCodec()
    ids_csv = F.btrim(F.to_json("ids"), F.lit("[]"))
    encoded = codec.encode(read_corpus_table(spark, data_dir)).withColumns(
        {"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(ids_csv, 256)}
    )
    digest = F.sha2("text", 256).alias("decoded_sha256")
    return codec.decode(encoded).select("doc_id", "n_tokens", "ids_sha256", digest)
