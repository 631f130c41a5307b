"""Remove boilerplate: lines such as menus and licence notices that recur across documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoseason.llm.text import WHITESPACE, document_key, ascii_lower, text_or_empty
from geoseason.operators.joins import materialised_lookup_join, lookup_join
from geoseason.sources.scratch import materialise, materialise_measured


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    with_counts: bool = False,
) -> DataFrame:
    """Remove the lines that occur in at least `min_documents` documents from every `text`.

    Texts are split on line feeds, and lines are compared after trimming whitespace and lowercasing
    A-Z. Trimmed lines shorter than `min_length` code points are never dropped. Lines are counted by
    a 128-bit hash, so counting shuffles no text. The remaining lines keep their order and content.

    All rows and columns are preserved. `with_counts` adds `n_lines` and `n_dropped`, replacing any
    existing columns with those names. A null or empty text counts as one empty line and is left
    unchanged; a text whose lines are all dropped becomes empty. Rows with the same `doc_id`
    (including null) and the same text count as one document. Empty input gives empty output.
    """
    doc_lines = docs.select(
        document_key().alias("doc"), _split_lines(F.col("text")).alias("lines")
    )
    exploded = doc_lines.select("doc", F.posexplode("lines").alias("position", "line"))
    line_hashes = materialise(
        exploded.withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .select(
            "doc", "position", F.unhex(F.md5(ascii_lower(F.col("line")))).alias("hash")
        )
    )
    doc_frequencies = line_hashes.groupBy("hash").agg(
        F.count_distinct("doc").alias("documents")
    )
    common_hashes = doc_frequencies.filter(F.col("documents") >= min_documents).select(
        "hash"
    )
    common_lines = materialised_lookup_join(line_hashes, common_hashes, ["hash"])
    dropped_positions, metrics = materialise_measured(
        common_lines.groupBy("doc").agg(F.collect_set("position").alias("dropped")),
        positions=F.sum(F.size("dropped")),
    )

    rows = docs.select(F.struct("*").alias("row"), document_key().alias("doc"))
    joined = lookup_join(
        rows, dropped_positions, ["doc"], "left", metrics["positions"] or 0
    )
    joined = joined.withColumn("lines", _split_lines(F.col("row.text")))
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda pos: F.get("lines", pos)), "\n"
    )
    row = F.col("row").withField(
        "text", F.when(F.isnull("dropped"), F.col("row.text")).otherwise(cleaned_text)
    )
    if with_counts:
        n_dropped = F.coalesce(F.array_size("dropped"), F.lit(0))
        row = row.withField("n_lines", F.size("lines").cast("long"))
        row = row.withField("n_dropped", n_dropped.cast("long"))
    return joined.select(row.alias("row")).select("row.*")


def _split_lines(text: Column) -> Column:
    return F.split(text_or_empty(text), "\n")
