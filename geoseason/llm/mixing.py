"""Resample the sources of a corpus to target weights, with a cap on the epochs per source.

Sizes are word counts. Planning a mixture scans the text once and produces one small row per
source. Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoseason.llm.text import text_or_empty, words
from geoseason.operators.joins import lookup_join
from geoseason.operators.numbering import numbered
from geoseason.sources.scratch import (
    materialise,
    materialise_with_count,
    materialise_measured,
)


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that sets the number of copies of each document. Built by `plan_mixture`."""

    docs: DataFrame
    sizes: DataFrame
    plan: DataFrame
    n_sources: int
    seed: int

    def report(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, `taken`, `source`, `copies`."""
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return self._with_copies(self.sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "key.source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the resampled corpus, with all columns and each row repeated as planned."""
        rows = self.docs.select(
            F.struct("*").alias("row"), _source_key(), _sampling_hash(self.seed)
        )
        repeated_row = F.explode(F.array_repeat("row", F.col("copies"))).alias("row")
        return self._with_copies(rows).select(repeated_row).select("row.*")

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        bucket = F.pmod("draw", "lots")
        cutoff = F.col("last_lot")
        sampled = (bucket < cutoff) | (
            (bucket == cutoff) & (F.col("draw") <= F.col("last_draw"))
        )
        joined = lookup_join(rows, self.plan, ["key"], table_rows=self.n_sources)
        return joined.withColumn(
            "copies", F.col("epochs") + F.when(sampled, 1).otherwise(0)
        )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 42,
) -> Mixture:
    """Allocate `volume` times the corpus word count across sources by (`source`, `weight`).

    Each source's target is capped at `max_epochs` times its size. The excess is redistributed to
    the other sources by weight, and is unused once all are capped. Every document is included once
    per full epoch of its source. For the fractional epoch, documents are sampled in a seeded order
    until the target is met, to within half the size of the last document.

    A null text has size 0, and a null source is treated like any other. A source with no words or
    no positive weight is allocated nothing, and duplicate weights are summed. Rows with the same
    `doc_id` and `text` are all counted and sampled together. Empty input gives an empty mixture.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError(
            "The volume must not be negative, and at least one epoch must be allowed."
        )
    word_count = F.size(words(text_or_empty())).cast("long").alias("size")
    sizes = materialise(
        docs.select("doc_id", _source_key(), word_count, _sampling_hash(seed))
    )
    source_totals = sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("lots")
    )
    weight = F.greatest(F.sum(F.col("weight").cast("double")), F.lit(0.0)).alias(
        "weight"
    )
    weighted = source_totals.join(
        weights.groupBy(_source_key()).agg(weight), "key", "left"
    )
    sources, metrics = materialise_measured(
        weighted.fillna({"weight": 0.0}),
        sources=F.count("*"),
        words=F.sum("source_size"),
    )

    cap = F.col("source_size").cast("double") * max_epochs
    words_per_weight = _solve_water_filling(
        sources, cap, volume * (metrics["words"] or 0)
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    targets = sources.withColumn(
        "target", F.least(cap, F.col("weight") * words_per_weight)
    )
    targets = targets.withColumn("epochs", epochs)
    plan = targets.join(
        _fractional_epoch_cutoffs(sizes, targets, metrics["sources"]), "key", "left"
    )
    return Mixture(docs, sizes, materialise(plan), metrics["sources"], seed)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = numbered(
        docs.select("source").distinct(), "turn", F.asc_nulls_last("source")
    )
    weights = F.lit([float(weight) for weight in cycle])
    return sources.select("source", weights[F.col("turn") % len(cycle)].alias("weight"))


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")


def _solve_water_filling(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the words per unit of weight that use up the budget, with each source held to `cap`."""
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (new_level := (budget - capped_words) / uncapped_weight) <= level
        ):
            return level
        level = new_level


def _fractional_epoch_cutoffs(
    sizes: DataFrame, targets: DataFrame, n_sources: int
) -> DataFrame:
    """Find each source's fractional-epoch cutoff: a bucket (`last_lot`) and a hash (`last_draw`).

    The n documents of a source are hashed into sqrt(n) buckets. A running sum over the buckets and
    another within the cutoff bucket avoid a window over the whole source, which would put all its
    rows in one task.
    """

    def preceding_words(order_by: str) -> Column:
        return F.sum("size").over(Window.partitionBy("key").orderBy(order_by)) - F.col(
            "size"
        )

    quota = F.col("quota")
    size = F.sum("size").alias("size")
    bucket = F.pmod("draw", "lots")
    remaining_words = F.col("target") - F.col("epochs") * F.col("source_size")
    quotas = targets.select("key", "lots", remaining_words.alias("quota")).filter(
        quota > 0
    )
    cutoff_buckets, n_cutoffs = materialise_with_count(
        lookup_join(sizes, quotas, ["key"], table_rows=n_sources)
        .groupBy("key", "lots", "quota", bucket.alias("last_lot"))
        .agg(size)
        .withColumn("quota", quota - preceding_words("last_lot"))
        .filter((quota > 0) & (quota <= F.col("size")))
        .drop("size")
    )
    return (
        lookup_join(sizes, cutoff_buckets, ["key"], table_rows=n_cutoffs)
        .filter(bucket == F.col("last_lot"))
        .groupBy("key", "last_lot", "quota", "draw")
        .agg(size)
        .withColumn("drawn", preceding_words("draw") + F.col("size") / 2 < quota)
        .groupBy("key", "last_lot")
        .agg(F.max(F.when(F.col("drawn"), F.col("draw"))).alias("last_draw"))
    )
