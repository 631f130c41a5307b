"""Per-cluster geometric medians: the position that minimises the total distance to the photos."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.kernels.median import geometric_median
from geoseason.operators.rings import (
    ANCHOR_COLUMNS,
    compute_cluster_centroids,
    aggregate_ring_cells,
)
from geoseason.sources.scratch import cached, materialise_measured

# These values give under 65,000 cells per cluster and underestimate total distance by under 0.03%.
SECTORS = 128
GRAIN_M = 0.001
TOLERANCE = 0.0005

PROPOSAL_DDL = (
    "cluster_id bigint, n bigint, latitude double, longitude double, total_distance_m double, "
    "anchor_latitude double, anchor_longitude double, reachable_m double"
)


def cluster_medians(members: DataFrame) -> DataFrame:
    """Return each cluster's `n`, median and exact `total_distance_m`, within 0.1% of the minimum.

    Each iteration aggregates a cluster into ring cells around the current estimate, then finds the
    geometric median of those cells in a single task. The estimate has converged once its exact
    total distance is close to the minimum for the cells; otherwise their median becomes the next
    estimate. Unconverged estimates are never returned: an iteration that neither converges a
    cluster nor reduces the total distance of the remaining ones raises `RuntimeError`.
    """

    def refine_estimate(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("ring", "ascending"), ("sector", "ascending")])
        weights = np.asarray(cells["n"])
        median, min_total_m = geometric_median(
            np.column_stack(cells.select(COORDINATE_COLUMNS).columns), weights
        )
        row = {
            "cluster_id": cells["cluster_id"][0].as_py(),
            "n": weights.sum(),
            **{
                axis: cells[name][0].as_py()
                for axis, name in zip(COORDINATE_COLUMNS, ANCHOR_COLUMNS, strict=True)
            },
            "total_distance_m": np.sum(cells["total_distance_m"]),
            **dict(zip(ANCHOR_COLUMNS, median, strict=True)),
            "reachable_m": min_total_m,
        }
        return pa.Table.from_pylist([row])

    max_total_m = F.col("reachable_m") * (1 + TOLERANCE) + F.col("n") * 2 * GRAIN_M
    unconverged = F.col("total_distance_m") > max_total_m
    results, prev_remaining = [], (math.inf, math.inf)
    with cached(members.select("cluster_id", *COORDINATE_COLUMNS)) as photos:
        anchors = compute_cluster_centroids(photos)
        while True:
            cells = aggregate_ring_cells(photos, anchors, SECTORS, GRAIN_M)
            estimates, metrics = materialise_measured(
                cells.groupBy("cluster_id").applyInArrow(refine_estimate, PROPOSAL_DDL),
                unsettled=F.count_if(unconverged),
                metres=F.sum(F.when(unconverged, F.col("total_distance_m"))),
            )
            results.append(estimates.filter(~unconverged))
            if not metrics["unsettled"]:
                break
            if (
                remaining := (metrics["unsettled"], metrics["metres"])
            ) >= prev_remaining:
                raise RuntimeError(
                    f"The medians of {metrics['unsettled']} clusters do not settle."
                )
            anchors, prev_remaining = (
                estimates.filter(unconverged).select("cluster_id", *ANCHOR_COLUMNS),
                remaining,
            )
    return reduce(DataFrame.union, results).select(
        "cluster_id", "n", *COORDINATE_COLUMNS, "total_distance_m"
    )
