"""Exact top-k search by inner product, with an M-tree over each shard of the vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoseason.limits import Limit
from geoseason.llm.kernels.mtree import MTree
from geoseason.sources.scratch import materialise_measured

# Approximate total number of vector components per shard or query block.
MAX_SHARD_COMPONENTS = Limit("spark.geoseason.llm.shardComponents", 1_000_000)


def quantise(embedding: Column | str, scale: int = 256) -> Column:
    """Quantise each component x to the integer floor(scale * x).

    Returns null if the vector is null, contains a null or non-finite component, or has a norm so
    large that its inner products could overflow 64 bits.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    # A null or NaN sum also fails this check, since Spark orders NaN above every number.
    is_valid = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, page_size: int = 64
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Every query block is searched against every
    shard, so memory per task is bounded regardless of input size or how similar the vectors are.

    A query never matches its own id, and returns fewer than `k` rows if there are too few other
    vectors. Ties go to the smaller id. Rows with a null id, vector or component are ignored.
    Shorter vectors are zero-padded. Queries are deduplicated, but vectors are not. If either input
    is empty, so is the result.
    """
    if k < 1 or page_size < 2:
        raise ValueError(
            "k must be positive, and a page must hold at least two entries."
        )
    vector_shards, n_shards = _assign_hash_partitions(
        _filter_valid_vectors(vectors), "shard"
    )
    query_blocks, n_blocks = _assign_hash_partitions(
        _filter_valid_vectors(queries).distinct(), "block"
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_indices = ids = scores = np.zeros(0, np.int64)
        if len(shard) and len(block):
            matrix = _to_padded_matrix(
                pa.concat_arrays(shard["vector"].chunks + block["vector"].chunks)
            )
            tree = MTree(shard["vec_id"].to_numpy(), matrix[: len(shard)], page_size)
            query_indices, ids, scores = tree.search(
                block["vec_id"].to_numpy(), matrix[len(shard) :], k
            )
        query_keys = block.select(["vec_id", "hash"]).take(query_indices).columns
        return pa.table(
            [*query_keys, ids, scores], ["query_id", "hash", "vec_id", "score"]
        )

    def replicate_and_group(rows: DataFrame, replica_col: str, n_replicas: int):
        replicas = rows.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicas.groupBy("shard", "block")

    cogrouped = replicate_and_group(vector_shards, "block", n_blocks).cogroup(
        replicate_and_group(query_blocks, "shard", n_shards)
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id bigint, hash bigint, vec_id bigint, score bigint"
    )
    rank_window = Window.partitionBy("query_id", "hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _assign_hash_partitions(
    rows: DataFrame, partition_col: str
) -> tuple[DataFrame, int]:
    """Add `hash` and partition id columns, and return the rows with the number of partitions."""
    rows, metrics = materialise_measured(rows, components=F.sum(F.size("vector") + 1))
    n_partitions = math.ceil(
        (metrics["components"] or 1) / MAX_SHARD_COMPONENTS.of(rows.sparkSession)
    )
    hashed = rows.withColumn("hash", F.xxhash64("vec_id", "vector"))
    return (
        hashed.withColumn(
            partition_col, F.pmod("hash", F.lit(n_partitions)).cast("int")
        ),
        n_partitions,
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), sizes.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten()
    return matrix
