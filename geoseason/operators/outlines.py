"""Convex hulls of hotspots."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.kernels.hull import convex_hull

MAX_BUFFERED_BATCHES = 50
VERTEX_COLUMNS = ["cluster_id", "lon_micro", "lat_micro"]
HULL_DDL = "cluster_id bigint, vertex_no int, lat_micro bigint, lon_micro bigint"


def compute_convex_hulls(members: DataFrame) -> DataFrame:
    """Return each hotspot's hull vertices in microdegrees, counter-clockwise from the westernmost.

    The hull of a union equals the hull of its partial hulls. Each task computes partial hulls and
    only their vertices are shuffled, so large hotspots do not cause skew.
    """

    def compute_partial_hulls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hulls: dict[int, np.ndarray] = {}
        while chunk := list(islice(batches, MAX_BUFFERED_BATCHES)):
            rows = np.column_stack(pa.Table.from_batches(chunk).columns)
            rows = rows[np.argsort(rows[:, 0])]
            cluster_ids, offsets = np.unique(rows[:, 0], return_index=True)
            for cluster_id, points in zip(
                cluster_ids, np.split(rows[:, 1:], offsets[1:]), strict=True
            ):
                previous_hull = hulls.get(cluster_id, points[:0])
                hulls[cluster_id] = convex_hull(np.vstack([previous_hull, points]))
        for cluster_id, hull in hulls.items():
            yield pa.record_batch(
                [np.full(len(hull), cluster_id), *hull.T], VERTEX_COLUMNS
            )

    def merge_partial_hulls(vertices: pa.Table) -> pa.Table:
        hull = convex_hull(np.column_stack(vertices.columns[1:]))
        vertex_numbers = np.arange(len(hull), dtype=np.int32)
        return pa.table(
            [vertices[0][: len(hull)], *hull.T, vertex_numbers],
            [*VERTEX_COLUMNS, "vertex_no"],
        )

    microdegrees = (
        F.floor(F.col(axis) * 1_000_000 + 0.5) for axis in ("longitude", "latitude")
    )
    points = members.select("cluster_id", *microdegrees).toDF(*VERTEX_COLUMNS)
    partial_hulls = points.mapInArrow(compute_partial_hulls, points.schema)
    return partial_hulls.groupBy("cluster_id").applyInArrow(
        merge_partial_hulls, HULL_DDL
    )
