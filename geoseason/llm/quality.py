"""Score document quality with a conditional random field (CRF) over lines.

The CRF labels each line good or bad from its own features and those of its neighbours. A
document's score is the expected fraction of its characters that are in good lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoseason.llm.kernels.batches import sizes_to_offsets, sizes_to_run_ids, pieces
from geoseason.llm.kernels.crf import ChainCrf
from geoseason.llm.kernels.line_features import extract_line_features
from geoseason.llm.text import sanitise_utf8
from geoseason.operators.joins import lookup_join
from geoseason.sources.scratch import materialise

# Minimum score for a line or document to be classified as good.
QUALITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts of any length in a single scan, without truncation or a shuffle.

    Scores depend only on the text, and a null or empty text counts as one empty line. If there was
    no training data, the CRF in `field` is None and every score is `QUALITY_THRESHOLD`.
    """

    field: ChainCrf | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 10_000,
        max_lines: int = 100_000,
        ridge: float = 0.1,
        seed: int = 42,
    ) -> "QualityClassifier":
        """Train on a seeded sample of documents and their `labels` (`doc_id`, `quality` 0 or 1).

        The sample is limited to `max_documents` whole documents and `max_lines` lines, and its
        features are collected to the driver. Lines inherit their document's label. Documents are
        concatenated in pairs so that the CRF also sees transitions between good and bad text. Null
        labels and ids are ignored. Duplicate labels are resolved by majority vote, with ties
        counting as good.
        """
        rows = _sample_training_lines(
            docs, labels, max_documents, max_lines, seed
        ).toArrow()
        if not len(rows):
            return cls(None)
        rows = rows.sort_by([("turn", "ascending"), ("line", "ascending")])
        features = (
            rows["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
        )
        _, chain_sizes = np.unique(rows["turn"].to_numpy() // 2, return_counts=True)
        return cls(
            ChainCrf.fit(
                features, rows["good"].to_numpy().astype(float), chain_sizes, ridge
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the mean line marginal (0 to 1), weighted by line length including the newline."""
        crf = self.field

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            scores = []
            for marginals, lengths, line_counts in _iter_line_marginals(crf, texts):
                weights = lengths + 1.0
                text_indices = sizes_to_run_ids(line_counts)
                weighted_sums = np.bincount(text_indices, marginals * weights)
                scores.append(weighted_sums / np.bincount(text_indices, weights))
            return pa.array(np.concatenate(scores))

        return score_texts(sanitise_utf8(text))

    def line_scores(self, text: Column | str = "text") -> Column:
        """Return an array with the probability that each line is good, in line order."""
        crf = self.field

        @F.arrow_udf("array<double>")
        def score_lines(texts: pa.Array) -> pa.Array:
            chunks = _iter_line_marginals(crf, texts)
            return pa.concat_arrays(
                pa.ListArray.from_arrays(sizes_to_offsets(n), p) for p, _, n in chunks
            )

        return score_lines(sanitise_utf8(text))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to rows whose `text` scores at least `QUALITY_THRESHOLD`, keeping all columns."""
        return docs.filter(self.score() >= QUALITY_THRESHOLD)


def _iter_line_marginals(
    crf: ChainCrf | None, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per chunk: each line's probability of being good, its length, and lines per text."""
    for chunk in pieces(texts):
        features, lengths, line_counts = extract_line_features(texts[chunk])
        marginals = (
            crf.marginals(features, line_counts)
            if crf
            else np.full(len(lengths), QUALITY_THRESHOLD)
        )
        yield marginals, lengths, line_counts


def _sample_training_lines(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int, seed: int
) -> DataFrame:
    """Return sampled lines with their document rank (`turn`), `line` order, `good` and `features`."""
    sampling_hash = F.xxhash64(F.lit(seed), "doc_id")
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    majority_labels = labels_by_doc.agg((F.avg("quality") >= 0.5).alias("good"))
    matched_labels = majority_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(sampling_hash).limit(max_documents)
    texts = docs.select("doc_id", sanitise_utf8().alias("text"))
    sample = lookup_join(texts, sampled_labels, ["doc_id"], table_rows=max_documents)
    sample = materialise(sample.distinct())

    # Apply the line limit to ids and counts only, so no text enters the single-partition window.
    sample_window = Window.orderBy(sampling_hash, "doc_id")
    n_lines = F.sum(F.regexp_count("text", F.lit("\n")) + 1).alias("lines")
    doc_sizes = (
        sample.groupBy("doc_id").agg(n_lines).filter(F.col("lines") <= max_lines)
    )
    ranked_ids = doc_sizes.select(
        "doc_id",
        F.row_number().over(sample_window).alias("turn"),
        F.sum("lines").over(sample_window).alias("spent"),
    ).filter(F.col("spent") <= max_lines)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["text"]):
                features, _, line_counts = extract_line_features(batch["text"][chunk])
                rows = (
                    batch[chunk]
                    .select(["turn", "good"])
                    .take(sizes_to_run_ids(line_counts))
                )
                rows = rows.append_column("line", pa.array(np.arange(len(rows))))
                yield rows.append_column("features", pa.array(list(features)))

    schema = "turn int, good boolean, line bigint, features array<double>"
    return lookup_join(
        sample, ranked_ids, ["doc_id"], table_rows=max_documents
    ).mapInArrow(extract_features, schema)
