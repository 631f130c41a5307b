"""Clustering quality metrics. A `members` DataFrame holds photos with a `cluster_id`."""

from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoseason import limits
from geoseason.functions.columns import weighted_mean
from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.functions.distance import metres_between, zero_below_noise_floor
from geoseason.kernels.rivals import max_davies_bouldin_ratios, silhouette_distances
from geoseason.operators.joins import lookup_join
from geoseason.operators.kmeans import KMeans, ClusterStats
from geoseason.operators.nearest import nearest_by_place
from geoseason.operators.rings import (
    ANCHOR_COLUMNS,
    compute_cluster_centroids,
    aggregate_ring_cells,
)
from geoseason.operators.spaces import Centres
from geoseason.sources.scratch import materialise, materialise_with_count
from geoseason.sources.tables import SCHEMAS, create_small_table

# These settings cap a cluster at 3,000 cells and keep the silhouette error under 0.01 in practice.
SILHOUETTE_SECTORS = 28
SILHOUETTE_GRAIN_M = 0.01

COST_DDL = f"{SCHEMAS['centres_2d']}, n bigint, cost double, total bigint"
DAVIES_BOULDIN_RATIO_DDL = "rival_id bigint, overlap double"
DISTANCES_DDL = "own_m double, other_m double"


def centre_costs(
    photos: DataFrame, centres: Centres, dropped: Iterable[int] = ()
) -> DataFrame:
    """Return each centre's coordinates, photo count `n` and `cost`, plus the `total` photo count.

    Cluster ids in `dropped` get a row with null coordinates.
    """
    stats_by_id = {stats.cluster_id: stats for stats in KMeans().tally(photos, centres)}
    photo_count = sum(stats.weight for stats in stats_by_id.values())
    rows = []
    for cluster_id, position in sorted(
        (dict.fromkeys(dropped, (None, None)) | centres).items()
    ):
        stats = stats_by_id.get(cluster_id, ClusterStats(cluster_id))
        rows.append((cluster_id, *position, stats.weight, stats.cost, photo_count))
    return create_small_table(photos.sparkSession, rows, COST_DDL)


def compute_davies_bouldin(members: DataFrame) -> DataFrame:
    """Return each cluster's scatter and most similar cluster, plus the Davies-Bouldin index."""
    scatter = zero_below_noise_floor(
        F.avg(metres_between(ANCHOR_COLUMNS, COORDINATE_COLUMNS))
    )
    clusters = (
        lookup_join(members, compute_cluster_centroids(members), ["cluster_id"])
        .groupBy("cluster_id", *ANCHOR_COLUMNS)
        .agg(F.count("*").alias("n"), scatter.alias("scatter_m"))
    )

    def build_ratio_column(candidates: pa.Table) -> Column:
        ids = np.asarray(candidates["cluster_id"], np.int64)
        scatters = np.asarray(candidates["scatter_m"])
        centroids = np.column_stack(candidates.select(ANCHOR_COLUMNS).columns)

        @F.arrow_udf(DAVIES_BOULDIN_RATIO_DDL)
        def max_ratio_udf(query_scatters: pa.Array, *coordinates: pa.Array) -> pa.Array:
            queries = np.column_stack(coordinates), np.asarray(query_scatters)
            indices, ratios = max_davies_bouldin_ratios(*queries, centroids, scatters)
            return pa.StructArray.from_arrays(
                [ids[indices], ratios], ["rival_id", "overlap"]
            )

        return max_ratio_udf("scatter_m", *ANCHOR_COLUMNS)

    overlap = F.col("overlap")
    sort_key = F.when(overlap >= 0, F.struct(-overlap, "rival_id", overlap))
    cluster_scores = (
        _score_against_all_clusters(
            clusters, build_ratio_column, DAVIES_BOULDIN_RATIO_DDL
        )
        .groupBy("cluster_id", "n", "scatter_m")
        .agg(F.min(sort_key).alias("worst"))
        .select("cluster_id", "n", "scatter_m", "worst.rival_id", "worst.overlap")
    )
    return cluster_scores.withColumn(
        "davies_bouldin", cluster_scores.select(F.avg("overlap")).scalar()
    )


def silhouette(members: DataFrame) -> DataFrame:
    """Estimate each cluster's mean silhouette from all its photos, without pairwise comparisons.

    Each cluster is aggregated into a polar grid around its centroid, and distances are computed
    between grid cells instead of between photos.
    """

    def build_distances_column(cells: pa.Table) -> Column:
        positions = np.column_stack(cells.select(COORDINATE_COLUMNS).columns)
        reference_cells = (
            positions,
            np.asarray(cells["cluster_id"]),
            np.asarray(cells["n"]),
        )

        @F.arrow_udf(DISTANCES_DDL)
        def distances_udf(cluster_ids: pa.Array, *coordinates: pa.Array) -> pa.Array:
            means = silhouette_distances(
                np.column_stack(coordinates), np.asarray(cluster_ids), *reference_cells
            )
            return pa.StructArray.from_arrays(means, ["own_m", "other_m"])

        return distances_udf("cluster_id", *COORDINATE_COLUMNS)

    cells = aggregate_ring_cells(
        members,
        compute_cluster_centroids(members),
        SILHOUETTE_SECTORS,
        SILHOUETTE_GRAIN_M,
    )
    intra_dist = F.min("own_m")
    inter_dist = F.min("other_m")
    max_dist = F.greatest(intra_dist, inter_dist)
    score = F.when(
        (max_dist > 0) & (max_dist < float("inf")), (inter_dist - intra_dist) / max_dist
    ).otherwise(0.0)
    return (
        _score_against_all_clusters(
            cells.drop(*ANCHOR_COLUMNS, "total_distance_m"),
            build_distances_column,
            DISTANCES_DDL,
        )
        .groupBy("cluster_id", "ring", "sector", "n")
        .agg(score.alias("score"))
        .groupBy("cluster_id")
        .agg(F.sum("n").alias("n"), weighted_mean("score").alias("silhouette"))
    )


def _score_against_all_clusters(
    df: DataFrame, score_fn: Callable[[pa.Table], Column], ddl: str
) -> DataFrame:
    """Score every row against each sorted `cluster_id` hash bucket and append the score fields."""
    df, row_count = materialise_with_count(df)
    repartitioned = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *df.columns
    )
    scored_dfs = [df.limit(0).withColumn("score", F.lit(None).cast(f"struct<{ddl}>"))]
    num_buckets = row_count // limits.RIVALS_AT_ONCE + 1
    for bucket in range(num_buckets):
        candidates = df.filter(
            F.pmod(F.xxhash64("cluster_id"), F.lit(num_buckets)) == bucket
        ).toArrow()
        if len(candidates):
            sorted_candidates = candidates.sort_by(
                [(name, "ascending") for name in df.columns]
            )
            scored_dfs.append(
                materialise(
                    repartitioned.withColumn("score", score_fn(sorted_candidates))
                )
            )
    return reduce(DataFrame.union, scored_dfs).select(*df.columns, "score.*")


def find_misassigned_points(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Return points whose stored `cluster_id` is not the nearest centre, with both distances."""
    stored = points.select(
        "point_id", F.col("cluster_id").alias("stored_id"), *COORDINATE_COLUMNS
    )
    misassigned = nearest_by_place(stored, centres).filter(
        F.col("stored_id") != F.col("cluster_id")
    )
    stored_coordinate_cols = ("stored_latitude", "stored_longitude")
    stored_centres = centres.select("cluster_id", *COORDINATE_COLUMNS).toDF(
        "stored_id", *stored_coordinate_cols
    )
    return lookup_join(misassigned, stored_centres, ["stored_id"], "left").select(
        "point_id",
        F.col("stored_id").alias("cluster_id"),
        F.col("cluster_id").alias("nearest_id"),
        metres_between(COORDINATE_COLUMNS, stored_coordinate_cols).alias(
            "stored_distance_m"
        ),
        F.col("distance_m").alias("nearest_distance_m"),
    )
