"""Score texts by their code length under a byte-level context-tree weighting (CTW) model.

The model covers every byte n-gram in the corpus and is never held on a single machine. Tasks
process complete subtrees, whose size is bounded by the alphabet, and share only the small top
levels of the tree.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoseason.llm.frequent import MAX_HEAD_GRAMS, is_frequent
from geoseason.llm.kernels import ctw
from geoseason.llm.kernels.batches import (
    sizes_to_offsets,
    pieces,
    run_starts,
    tally,
    rebatch_by_group,
)
from geoseason.llm.kernels.ctw import code_lengths, extract_grams, subtree_roots
from geoseason.llm.text import document_key, text_or_empty
from geoseason.sources.scratch import materialise, shuffles_released

# Code lengths are stored as integer multiples of this, so sums do not depend on row order.
CODE_LENGTH_RESOLUTION = 2.0**-24


def context_tree_scores(
    docs: DataFrame, learn_from: Column, depth: int = 4
) -> DataFrame:
    """Train on rows matching `learn_from` and score all rows, using `depth` bytes of context.

    Returns `log10_probability` and `bits_per_byte` for each distinct `doc` (see `document_key`).
    A text is modelled as its UTF-8 bytes with A-Z lower-cased, plus an end marker that counts as
    one byte; a null or empty text is just the marker. Duplicate rows each count in training. With
    no training rows, every byte costs eight bits. Empty input returns no rows.
    """
    if not ctw.ROOT_DEPTH <= depth <= ctw.ROOT_DEPTH + 2:
        raise ValueError(
            "The depth must be from 2 to 4 bytes, which bounds the size of a subtree."
        )
    is_training = F.coalesce(learn_from, F.lit(False)).alias("learned")
    texts = docs.select(
        document_key().alias("doc"), text_or_empty().alias("text"), is_training
    )
    with shuffles_released(docs.sparkSession):
        model = materialise(
            _compute_gram_code_lengths(materialise(_count_grams(texts, depth)), depth)
        )
        in_head = is_frequent(model, MAX_HEAD_GRAMS)
        head_scores = materialise(
            _score_frequent_grams(texts, model.where(in_head), depth)
        )

    deduped = head_scores.dropDuplicates(["doc"])
    rare = deduped.withColumn("gram", F.explode("rare")).select("doc", "gram")
    rare = rare.join(model.where(~in_head), "gram")
    scores = deduped.select("doc", "length", "bytes").union(
        rare.select("doc", "length", F.lit(0))
    )
    bits = F.sum("length") * CODE_LENGTH_RESOLUTION
    return scores.groupBy("doc").agg(
        (-bits * math.log10(2)).alias("log10_probability"),
        (bits / F.sum("bytes")).alias("bits_per_byte"),
    )


def _count_grams(texts: DataFrame, depth: int) -> DataFrame:
    """Count each `gram` across all texts (`occurrences`) and training texts (`learned`)."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_flagged_grams() -> Iterator[np.ndarray]:
            for batch in batches:
                for chunk in pieces(batch["text"]):
                    grams, sizes = extract_grams(batch["text"][chunk], depth)
                    yield grams << 1 | np.repeat(
                        np.asarray(batch["learned"][chunk]), sizes
                    )

        for keys, counts in tally(iter_flagged_grams()):
            columns = [keys >> 1, counts, counts * (keys & 1)]
            yield pa.record_batch(columns, ["gram", "all", "learned"])

    partial = texts.select("text", "learned").mapInArrow(
        pre_aggregate, "gram long, all long, learned long"
    )
    totals = F.sum("all").alias("occurrences"), F.sum("learned").alias("learned")
    return partial.groupBy("gram").agg(*totals)


def _compute_gram_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return each `gram` with its `occurrences` and code `length`."""

    def compute_roots(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for level in subtree_roots(
            batch["gram"].to_numpy(), batch["learned"].to_numpy(), depth
        ):
            columns = [level.nodes >> 8, level.zeros, level.ones, level.log_probability]
            yield pa.record_batch(columns, ["parent", "zeros", "ones", "log"])

    schema = "parent long, zeros double, ones double, log double"
    roots = _map_subtrees(counts, depth, compute_roots, schema)
    parent_sums = roots.groupBy("parent").sum("zeros", "ones", "log").toArrow()
    tree_top, _ = ctw.Level.of(*(column.to_numpy() for column in parent_sums.columns))

    def compute_lengths(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bits = code_lengths(
            batch["gram"].to_numpy(), batch["learned"].to_numpy(), depth, tree_top
        )
        lengths = pa.array(np.ceil(bits / CODE_LENGTH_RESOLUTION).astype(np.int64))
        yield batch.select(["gram", "occurrences"]).append_column("length", lengths)

    return _map_subtrees(
        counts, depth, compute_lengths, "gram long, occurrences long, length long"
    )


def _map_subtrees(
    counts: DataFrame,
    depth: int,
    func: Callable[[pa.RecordBatch], Iterator],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete subtrees, each with at most 256^(depth - 1) n-grams."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(
            batches, lambda batch: run_starts(batch["root"].to_numpy())
        ):
            yield from func(batch)

    keyed = counts.withColumn(
        "root", F.shiftright("gram", 8 * (depth - ctw.ROOT_DEPTH + 1))
    )
    return (
        keyed.repartition("root")
        .sortWithinPartitions("root")
        .mapInArrow(map_batches, schema)
    )


def _score_frequent_grams(texts: DataFrame, head: DataFrame, depth: int) -> DataFrame:
    """Return each row's `bytes`, total code `length` of n-grams in `head`, and `rare` n-grams."""
    lookup = head.select("gram", "length").toArrow()
    head_bc = texts.sparkSession.sparkContext.broadcast(
        [col.to_numpy() for col in lookup.columns]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(head_bc.value[0])
        lengths = np.append(head_bc.value[1], 0)
        for batch in batches:
            for chunk in pieces(batch["text"]):
                grams, sizes = extract_grams(batch["text"][chunk], depth)
                indices = index.get_indexer(grams)
                offsets = sizes_to_offsets(sizes)
                rare = np.flatnonzero(indices < 0)
                yield pa.record_batch(
                    {
                        "doc": batch["doc"][chunk],
                        "bytes": sizes,
                        "length": np.add.reduceat(lengths[indices], offsets[:-1]),
                        "rare": pa.ListArray.from_arrays(
                            rare.searchsorted(offsets), grams[rare]
                        ),
                    }
                )

    key_type = texts.schema["doc"].dataType.simpleString()
    schema = f"doc {key_type}, bytes long, length long, rare array<long>"
    return texts.select("doc", "text").mapInArrow(score_batches, schema)
