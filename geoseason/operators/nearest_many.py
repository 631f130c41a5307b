"""Assign each point to its exact nearest centre, for hundreds to billions of centres.

Up to the broadcast limit, each task queries a k-d tree of all centres and no points are shuffled.
Above it, the space is partitioned into tiles with roughly equal centre counts, and each point is
replicated to the few tiles that may contain its nearest centre. There is no search radius, so
results are exact for outliers too.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoseason import limits
from geoseason.kernels.kdtree import KdTree
from geoseason.operators.joins import lookup_join
from geoseason.operators.spaces import FLAT_MAP, Space
from geoseason.operators.tiles import Tiles
from geoseason.sources.scratch import materialise


def assign_nearest_at_scale(
    points: DataFrame,
    centres: DataFrame,
    space: Space = FLAT_MAP,
    *,
    count: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add the nearest centre's `cluster_id` and `centre_<axis>` columns; ties go to the lowest id.

    Args:
        points: Rows with a value for each axis of the space.
        centres: Rows with `cluster_id` and the axis columns.
        space: The space that defines the axes and distance metric.
        count: The number of centres, if already known.
        distinct: Whether `points` is guaranteed to have no duplicate rows, which lets the tiled
            search skip a join.
    """
    count = centres.count() if count is None else count
    match_columns = space.match_columns
    centres = centres.select(F.col("cluster_id").cast("long"), *space.axes).toDF(
        *match_columns
    )
    if count == 0:
        no_matches = F.array().cast(f"array<{centres.schema.simpleString()}>")
        return points.limit(0).select("*", F.inline(no_matches))
    if count <= limits.BROADCAST_ROWS.of(points.sparkSession):
        assigned = points.withColumn(
            "match", search_trees(space, [centres.toArrow()], F.lit(0))
        )
    elif distinct:
        assigned = _search_tiles(points, centres, space, count)
    else:
        matches = _search_tiles(
            points.select(*space.axes).distinct(), centres, space, count
        )
        assigned = lookup_join(points, materialise(matches), space.axes)
    return assigned.select(
        *points.columns, *(f"match.{name}" for name in match_columns)
    )


def search_trees(
    space: Space, centre_sets: Sequence[pa.Table], set_index: Column
) -> Column:
    """Return a struct column with each row's nearest centre in the set selected by `set_index`.

    Each set must be non-empty and have the space's `match_columns`. The struct also contains
    `slot`, the centre's rank by id, and `squared_gap`, the squared distance to it.
    """
    field_names = [*space.match_columns, "slot", "squared_gap"]
    trees = []
    tables = []
    for centres in centre_sets:
        indexed = centres.sort_by("cluster_id").append_column(
            "slot", [np.arange(len(centres))]
        )
        first_slots = indexed.group_by(space.centre_axes).aggregate([("slot", "min")])[
            "slot_min"
        ]
        tables.append(
            [np.asarray(column)[np.sort(first_slots)] for column in indexed.columns]
        )
        trees.append(KdTree(*tables[-1][1:-1], metric=space.metric))
    offsets = np.cumsum([0, *(tree.count for tree in trees)])
    columns = [np.concatenate(parts) for parts in zip(*tables, strict=True)]
    position_ddl = ", ".join(f"{axis} double" for axis in space.centre_axes)

    @F.arrow_udf(f"cluster_id bigint, {position_ddl}, slot bigint, squared_gap double")
    def nearest_centre(set_ids: pa.Array, *coords: pa.Array) -> pa.Array:
        centre_idx = np.zeros(len(set_ids), np.int64)
        sq_distances = np.zeros(len(set_ids))
        for set_id in np.unique(set_ids):
            mask = np.asarray(set_ids) == set_id
            query_coords = (np.asarray(axis)[mask] for axis in coords)
            local_idx, sq_distances[mask] = trees[set_id].nearest(*query_coords)
            centre_idx[mask] = offsets[set_id] + local_idx
        return pa.StructArray.from_arrays(
            [*(column[centre_idx] for column in columns), sq_distances], field_names
        )

    return nearest_centre(set_index, *space.axes)


def _search_tiles(
    points: DataFrame, centres: DataFrame, space: Space, count: int
) -> DataFrame:
    point_columns = points.columns
    axes = space.axes
    match_columns = space.match_columns
    metric = space.metric
    unique_centres = centres.groupBy(*space.centre_axes).agg(
        F.min("cluster_id").alias("cluster_id")
    )
    tiles = Tiles(materialise(unique_centres), space.centre_axes, count, metric)

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.select(match_columns).sort_by("cluster_id")
        centre_idx = np.empty(0, np.int64)
        sq_distances = np.empty(0)
        if len(candidates):
            tree = KdTree(*candidates.columns[1:], metric=metric)
            centre_idx, sq_distances = tree.nearest(*queries.select(axes).columns)
        columns = [
            *queries.select(point_columns)[: len(centre_idx)].columns,
            sq_distances,
            *candidates.take(centre_idx).columns,
        ]
        return pa.table(columns, [*point_columns, "gap", *match_columns])

    tiled_points = points.withColumn("tile", F.explode(tiles.to_visit(axes)))
    schema = StructType(
        [*points.schema, *StructType.fromDDL("gap double"), *centres.schema]
    )
    nearest = F.min(F.struct("gap", *match_columns)).alias("match")
    return (
        tiles.meet(tiled_points, search_tile, schema.toNullable())
        .groupBy(point_columns)
        .agg(nearest)
    )
