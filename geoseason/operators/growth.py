"""Select the number of hotspots automatically by adding centres incrementally.

Each round splits the highest-cost multimodal clusters, refits and scores the result, always on all
locations. The search stops when no cluster is multimodal, or when a well-separated clustering is
not improved by doubling the number of centres. There is no fixed upper bound on k.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.functions.chance import DEFAULT_SEED
from geoseason.functions.columns import weighted_mean
from geoseason.functions.coordinates import (
    CENTRE_COORDINATE_COLUMNS,
    COORDINATE_COLUMNS,
)
from geoseason.functions.distance import METRES_PER_DEGREE, ground_offsets
from geoseason.kernels.kdtree import KdTree
from geoseason.operators.joins import lookup_join
from geoseason.operators.kmeans import KMeans, ClusterStats
from geoseason.operators.nearest import assign
from geoseason.operators.places import mean_place
from geoseason.operators.seeding import outlying_member
from geoseason.operators.spaces import FLAT_MAP, Centres
from geoseason.sources.tables import create_small_table

COARSE_KMEANS = KMeans(weight="n", max_steps=3)
# Minimum `score_clustering` value for a well-separated fit; uniform data scores about 0.5.
GOOD_SCORE_THRESHOLD = 0.7
# Minimum score improvement required to prefer a fit with more centres.
MIN_SCORE_GAIN = 0.01
# Early stopping: accept a well-separated fit after trying this many times as many centres.
PATIENCE = 2
# A cluster is multimodal if its mean neighbour count exceeds this multiple of a unimodal one's.
CLUMPING_THRESHOLD = 2.0
# Each round splits the multimodal clusters with at least this fraction of their highest cost.
SPLIT_COST_RATIO = 0.25


def grow_centres(places: DataFrame, seed: int = DEFAULT_SEED) -> Centres:
    """Choose k and return initial centres for distinct locations weighted by photo count `n`."""
    best_centres = centres = mean_place(places)
    best_score = 0.0
    baseline_cost = sum(stats.cost for stats in COARSE_KMEANS.tally(places, centres))
    while centres and (
        best_score < GOOD_SCORE_THRESHOLD or len(centres) < PATIENCE * len(best_centres)
    ):
        outlier = outlying_member(seed + len(centres)).alias("outlier")
        cluster_stats = COARSE_KMEANS.tally(places, centres, extra=[outlier])
        if multimodal := _find_multimodal_clusters(places, centres, cluster_stats):
            min_split_cost = SPLIT_COST_RATIO * max(stats.cost for stats in multimodal)
            new_centres = (
                tuple(stats.details["outlier"])
                for stats in multimodal
                if stats.cost >= min_split_cost
            )
            initial_centres = dict(enumerate([*centres.values(), *new_centres]))
        else:
            initial_centres = _deduplicate_centres(centres, _rms_radii(cluster_stats))
        centres = COARSE_KMEANS.fit(places, initial_centres).centres
        score = score_clustering(places, centres, baseline_cost)
        if score >= best_score + (MIN_SCORE_GAIN if multimodal else 0):
            best_centres, best_score = centres, score
        if not multimodal:
            break
    return dict(enumerate(best_centres.values()))


def score_clustering(
    places: DataFrame, centres: Centres, baseline_cost: float
) -> float:
    """Return the simplified silhouette multiplied by the fraction of variance explained.

    The simplified silhouette is the mean of 1 - nearest / second-nearest distance. On its own it
    would give a high score to merely separating one remote group from the rest. `baseline_cost`
    is the cost of a single centre.
    """
    if len(centres) < 2:
        return 0.0
    tree = KdTree(*zip(*centres.values(), strict=True))

    @F.arrow_udf("gap double, margin double")
    def score_points_udf(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        query_indices, _, sq_distances = tree.several_nearest(2, latitude, longitude)
        nearest_idx = np.searchsorted(query_indices, np.arange(len(latitude)))
        margins = 1 - np.sqrt(
            sq_distances[nearest_idx]
            / np.maximum(sq_distances[nearest_idx + 1], math.ulp(0))
        )
        return pa.StructArray.from_arrays(
            [sq_distances[nearest_idx], margins], ["gap", "margin"]
        )

    scored = places.select(
        "n", score_points_udf(*COORDINATE_COLUMNS).alias("fit")
    ).select("n", "fit.*")
    silhouette, cost = scored.agg(
        weighted_mean("margin"), F.sum(F.col("n") * F.col("gap"))
    ).first()
    return silhouette * (1 - cost * METRES_PER_DEGREE**2 / baseline_cost)


def _rms_radii(cluster_stats: list[ClusterStats]) -> dict[int, float]:
    """Return each cluster's root mean square distance from its centre, in degrees of arc."""
    return {
        s.cluster_id: math.sqrt(s.cost / s.weight) / METRES_PER_DEGREE
        for s in cluster_stats
    }


def _find_multimodal_clusters(
    places: DataFrame, centres: Centres, cluster_stats: list[ClusterStats]
) -> list[ClusterStats]:
    """Return the multimodal clusters whose radius exceeds the convergence threshold.

    Each cluster is binned into a grid sized so that, in a Gaussian or uniform cluster with the
    same photo count and radius, a photo would share its cell with one other photo on average.
    """
    radii = _rms_radii(cluster_stats)
    min_radius = FLAT_MAP.threshold / METRES_PER_DEGREE
    candidates = {
        stats.cluster_id: stats
        for stats in cluster_stats
        if radii[stats.cluster_id] > min_radius
    }
    cell_sizes = [
        (key, radii[key] * math.sqrt(math.tau / stats.weight))
        for key, stats in candidates.items()
    ]
    cell_sizes_df = create_small_table(
        places.sparkSession, cell_sizes, "cluster_id bigint, side double"
    )
    members = assign(places, centres, FLAT_MAP)
    members = lookup_join(
        members, cell_sizes_df, ["cluster_id"], table_rows=len(cell_sizes)
    )
    cell_keys = (
        F.floor(offset / F.col("side"))
        for offset in ground_offsets(CENTRE_COORDINATE_COLUMNS, COORDINATE_COLUMNS)
    )
    cell_counts = members.groupBy("cluster_id", *cell_keys).agg(
        F.sum("n").cast("double").alias("n")
    )
    mean_neighbours = (
        cell_counts.groupBy("cluster_id").agg(weighted_mean(F.col("n") - 1)).collect()
    )
    return [
        candidates[key]
        for key, neighbours in sorted(mean_neighbours)
        if neighbours > CLUMPING_THRESHOLD
    ]


def _deduplicate_centres(centres: Centres, radii: Mapping[int, float]) -> Centres:
    """Drop each centre that is within twice the smaller radius of an earlier retained centre."""
    ids = sorted(radii)
    coordinates = np.transpose([centres[key] for key in ids])
    dropped = set()
    for query, neighbour, sq_distance in zip(
        *KdTree(*coordinates).several_nearest(4, *coordinates), strict=True
    ):
        overlaps = math.sqrt(sq_distance) < 2 * min(
            radii[ids[query]], radii[ids[neighbour]]
        )
        if overlaps and neighbour < query and neighbour not in dropped:
            dropped.add(query)
    return {key: centres[key] for index, key in enumerate(ids) if index not in dropped}
