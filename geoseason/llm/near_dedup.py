"""Find and drop near-duplicate documents with b-bit MinHash.

1. Sketch every text in one scan, and pick one representative per distinct shingle set.
2. Treat representatives that share an LSH band as candidates. Cluster those whose packed
   signatures give an estimated similarity near or above the threshold.
3. Shuffle only the texts of clustered documents, and verify links by exact Jaccard similarity.

Buckets and clusters may be of any size; see `group_linking`.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.llm.group_linking import link_within_groups
from geoseason.llm.kernels.batches import sizes_to_run_ids, pieces
from geoseason.llm.kernels.minhash import (
    MinHash,
    SetIntersections,
    set_digests,
    shingle_sets,
)
from geoseason.llm.kernels.spanning import label_tile_components
from geoseason.llm.text import text_or_empty
from geoseason.operators.components import connected_components
from geoseason.operators.joins import materialised_lookup_join, lookup_join
from geoseason.sources.scratch import materialise

SKETCH_DDL = (
    "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"
)
# Approximate bytes of text per block during link verification.
BLOCK_BYTES = 2_000_000


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose shingle sets have a Jaccard similarity of `minhash.threshold` or more.

    Shingles are `shingle_words` consecutive words from the full text, with A-Z lowercased. A
    shorter text forms a single shingle. There are no false positives, and `MinHash` bounds the
    probability of a false negative.

    Documents with no words, a null text or a null `doc_id` are never linked. Rows that share a
    `doc_id` form one document with the links of all their texts. Empty input gives empty output.
    """

    shingle_words: int = 5
    minhash: MinHash = MinHash(threshold=0.8)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles`, `component_id` (minimum id) and `kept` flag."""
        sketches = self._sketches(docs)
        labels = self._components(docs, sketches).toDF("doc_id", "component")
        labelled = lookup_join(
            sketches.select("doc_id", "n_shingles"), labels, ["doc_id"], "left"
        )
        component = F.coalesce("component", "doc_id")
        is_kept = component.eqNullSafe(F.col("doc_id")).alias("kept")
        return labelled.select(
            "doc_id", "n_shingles", component.alias("component_id"), is_kept
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one full row per component, choosing the smallest id and then text."""
        id_counts = (
            self.classes(docs)
            .filter("doc_id IS NOT NULL")
            .groupBy("doc_id", "kept")
            .count()
        )
        duplicate_ids = materialise(
            id_counts.filter("NOT kept OR count > 1").drop("count")
        )
        rows = docs.select("doc_id", F.struct("*").alias("row"))
        deduped = lookup_join(rows, duplicate_ids, ["doc_id"], "left_anti")
        repeated_ids = duplicate_ids.filter("kept")
        if n_repeated := repeated_ids.count():
            repeated_rows = lookup_join(
                rows, repeated_ids, ["doc_id"], table_rows=n_repeated
            )
            deduped = deduped.union(
                repeated_rows.groupBy("doc_id").agg(
                    F.min_by("row", F.struct("row.text"))
                )
            )
        return deduped.select("row.*")

    def _sketches(self, docs: DataFrame) -> DataFrame:
        width, minhash = self.shingle_words, self.minhash

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pieces(batch["text"]):
                    hashes, sizes = shingle_sets(batch["text"][chunk], width)
                    signatures, bands = minhash.sketch(hashes, sizes)
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][chunk],
                            "n_shingles": sizes,
                            "digest": set_digests(hashes, sizes),
                            "signature": [row.tobytes() for row in signatures],
                            "bands": list(bands),
                        }
                    )

        return materialise(_select_texts(docs).mapInArrow(compute_sketches, SKETCH_DDL))

    def _components(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        min_max_ids = F.min("doc_id").alias("a"), F.max("doc_id").alias("z")
        id_ranges = linkable.groupBy("digest").agg(*min_max_ids)
        joined = materialised_lookup_join(
            linkable, id_ranges.filter("a < z").drop("z"), ["digest"], "left"
        )
        exact_edges = joined.filter("a < doc_id").select(
            "a", F.col("doc_id").alias("b")
        )

        buckets = joined.filter("a IS NULL OR a = doc_id").select(
            F.explode("bands").alias("bucket"),
            F.col("doc_id").alias("node"),
            F.col("signature").alias("payload"),
            F.lit(0.0).alias("load"),
        )
        texts = _select_texts(docs).toDF("node", "payload")
        jaccard_args = (
            self.shingle_words,
            Fraction(self.minhash.threshold).limit_denominator(),
        )
        overlap_filter = partial(_filter_by_shingle_overlap, *jaccard_args, texts)
        estimate_linker = partial(_link_by_estimate, self.minhash)
        clusters = link_within_groups(
            buckets, "bucket", estimate_linker, overlap_filter
        )

        clustered = lookup_join(texts, clusters.toDF("node", "cluster"), ["node"])
        load = F.octet_length("payload") / BLOCK_BYTES
        candidates = materialise(clustered.withColumn("load", load))
        exact_linker = partial(_link_by_exact_jaccard, *jaccard_args)
        verified = link_within_groups(
            candidates, "cluster", exact_linker, overlap_filter
        )
        return connected_components(
            exact_edges.union(verified.select("component", "node"))
        )


def _link_by_estimate(
    minhash: MinHash, nodes: np.ndarray, bounds: np.ndarray, packed: pa.Array
) -> np.ndarray:
    signatures = np.frombuffer(b"".join(packed.to_pylist()), np.uint64).reshape(
        len(nodes), -1
    )
    min_estimate = minhash.least_estimate()

    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return minhash.estimate(signatures[left], signatures[right]) >= min_estimate

    return label_tile_components(nodes, bounds, is_candidate)


def _link_by_exact_jaccard(
    width: int,
    threshold: Fraction,
    nodes: np.ndarray,
    bounds: np.ndarray,
    texts: pa.Array,
) -> np.ndarray:
    tiles = itertools.starmap(slice, itertools.pairwise(bounds.tolist()))
    return np.concatenate(
        [_verify_tile(width, threshold, nodes[tile], texts[tile]) for tile in tiles]
    )


def _verify_tile(
    width: int, threshold: Fraction, nodes: np.ndarray, texts: pa.Array
) -> np.ndarray:
    hashes, sizes = shingle_sets(texts, width)
    intersections = SetIntersections(hashes, sizes)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shared = intersections.between(left, right)
        union = sizes[left] + sizes[right] - shared
        return (shared > 0) & (
            shared * threshold.denominator >= union * threshold.numerator
        )

    return label_tile_components(nodes, np.array([0, len(nodes)]), is_similar)


def _filter_by_shingle_overlap(
    width: int, threshold: Fraction, texts: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the nodes that share at least `threshold` of their shingles with other components.

    Only these nodes can link across components. This prunes, in linear time, the many documents
    whose only overlap is a common boilerplate passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["payload"]):
                hashes, sizes = shingle_sets(batch["payload"][chunk], width)
                rows = (
                    batch[chunk]
                    .select(["node", "component"])
                    .append_column("size", sizes)
                )
                yield rows.take(sizes_to_run_ids(sizes)).append_column(
                    "shingle", hashes.view(np.int64)
                )

    schema = "node long, component long, size long, shingle long"
    shingles = materialise(
        materialised_lookup_join(texts, members, ["node"]).mapInArrow(
            explode_shingles, schema
        )
    )
    spans_components = (F.min("component") < F.max("component")).alias("spans")
    spanning_shingles = (
        shingles.groupBy("shingle").agg(spans_components).filter("spans")
    )
    shared = materialised_lookup_join(shingles, spanning_shingles, ["shingle"])
    meets_threshold = (
        F.col("count") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return shared.groupBy("node", "size").count().filter(meets_threshold).select("node")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
