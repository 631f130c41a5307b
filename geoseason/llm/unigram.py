"""A smoothed unigram model, used as the baseline for language model scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoseason.llm.frequent import is_head_word, join_tail
from geoseason.llm.text import WORD_PATTERN, document_key, ascii_lower, text_or_empty
from geoseason.sources.scratch import (
    materialise,
    materialise_measured,
    shuffles_released,
)

# Matches a word, or the empty string that serves as the end-of-text token.
TOKEN_PATTERN = rf"{WORD_PATTERN}|\z"


def unigram_scores(
    docs: DataFrame, learn_from: Column, smoothing: float = 0.1
) -> DataFrame:
    """Train a unigram model on the rows where `learn_from` is true, and score all rows with it.

    Tokens are a text's words with A-Z lowercased, followed by an end-of-text token; a null or empty
    text has only that token. Returns one row per distinct `doc` (see `document_key`) with
    `n_tokens`, `n_known` (its tokens seen in training), `train_tokens` (the training set's total)
    and `log10_probability`. Duplicate rows are all counted in training. Scores are 0 if there is
    no training data. Empty input gives empty output.
    """
    tokens = docs.select(
        document_key().alias("doc"),
        learn_from.alias("learned"),
        F.regexp_extract_all(
            ascii_lower(text_or_empty()), F.lit(TOKEN_PATTERN), 0
        ).alias("words"),
    ).select("doc.*", "learned", F.explode_outer("words").alias("word"))

    with shuffles_released(docs.sparkSession):
        counts = F.count("*").alias("occurrences"), F.count_if("learned").alias("seen")
        vocabulary, totals = materialise_measured(
            tokens.groupBy("word").agg(*counts),
            tokens=F.coalesce(F.sum("seen"), F.lit(0)),
            types=F.count_if(F.col("seen") > 0),
        )
        smoothed_total = totals["tokens"] + smoothing * (totals["types"] + 1)
        is_known = (F.col("seen") > 0).cast("long").alias("known")
        log_prob = F.log10((F.col("seen") + smoothing) / smoothed_total).alias("log")
        in_head = is_head_word(vocabulary)
        head_vocab = vocabulary.filter(in_head).select("word", is_known, log_prob)
        tail_vocab = vocabulary.filter(~in_head).select(
            "word", "occurrences", is_known, log_prob
        )

        # Broadcast-join frequent words and sum them map-side; only rare words keep their own rows.
        rare_word = F.when(F.isnull("log"), F.col("word")).alias("word")
        partial_sums = materialise(
            tokens.join(F.broadcast(head_vocab), "word", "left")
            .groupBy("doc_id", "text_hash", rare_word)
            .agg(
                F.count("*").alias("n"),
                F.count_if(F.col("word") == "").alias("ends"),
                F.sum("known").alias("known"),
                F.sum("log").alias("log"),
            )
        )

    tail_sums = join_tail(partial_sums.drop("known", "log"), tail_vocab).drop(
        "occurrences"
    )
    tail_sums = tail_sums.withColumns(
        {name: F.col(name) * F.col("n") for name in ("known", "log")}
    )
    all_sums = partial_sums.filter("word IS NULL").unionByName(tail_sums)
    # Each input row has one end-of-text token, so their count is the number of rows per document.
    n_copies = F.sum("ends")
    return all_sums.groupBy(F.struct("doc_id", "text_hash").alias("doc")).agg(
        (F.sum("n") / n_copies).cast("long").alias("n_tokens"),
        (F.sum("known") / n_copies).cast("long").alias("n_known"),
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        (F.sum("log") / n_copies).alias("log10_probability"),
    )
