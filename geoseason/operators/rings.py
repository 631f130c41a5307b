"""Aggregate each cluster into a log-polar grid of rings and sectors around an anchor point.

Cell size is proportional to distance from the anchor. Approximating members by their cell's
centroid therefore adds only a small relative error to a sum of distances, at any cluster scale,
and the number of cells per cluster is bounded regardless of its photo count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.functions.distance import ground_offsets, metres_between
from geoseason.operators.joins import lookup_join
from geoseason.sources.scratch import materialise

ANCHOR_COLUMNS = ("anchor_latitude", "anchor_longitude")


def compute_cluster_centroids(members: DataFrame) -> DataFrame:
    """Return each cluster's centroid as its anchor. Members need `cluster_id` and coordinates."""
    means = (
        F.avg(axis).alias(name)
        for axis, name in zip(COORDINATE_COLUMNS, ANCHOR_COLUMNS, strict=True)
    )
    return materialise(members.groupBy("cluster_id").agg(*means))


def aggregate_ring_cells(
    members: DataFrame, anchors: DataFrame, num_sectors: int, min_radius_m: float
) -> DataFrame:
    """Return one row per cell with `cluster_id`, the anchor, `n`, centroid and `total_distance_m`.

    `total_distance_m` is the exact sum of the members' distances to the anchor. Members within
    `min_radius_m` fall in the innermost ring. Clusters without an anchor are dropped.
    """
    sectors_per_radian = num_sectors / math.tau
    with_anchors = lookup_join(
        members.select("cluster_id", *COORDINATE_COLUMNS), anchors, ["cluster_id"]
    )
    ring = F.floor(
        F.log(F.greatest("metres", F.lit(min_radius_m))) * sectors_per_radian
    )
    sector = F.floor(
        F.atan2(*ground_offsets(ANCHOR_COLUMNS, COORDINATE_COLUMNS))
        * sectors_per_radian
    )
    return (
        with_anchors.withColumn(
            "metres", metres_between(ANCHOR_COLUMNS, COORDINATE_COLUMNS)
        )
        .groupBy(
            "cluster_id", *ANCHOR_COLUMNS, ring.alias("ring"), sector.alias("sector")
        )
        .agg(
            F.count("*").alias("n"),
            *(F.avg(axis).alias(axis) for axis in COORDINATE_COLUMNS),
            F.sum("metres").alias("total_distance_m"),
        )
    )
