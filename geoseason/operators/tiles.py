"""Partition locations into tiles of similar row count so neighbour searches can run as joins."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoseason import limits
from geoseason.kernels.geometry import Metric
from geoseason.kernels.kdtree import LEAF_SIZE, KdTree
from geoseason.operators.joins import HotKeySalter
from geoseason.sources.scratch import materialise

# A tile's indexed rows are replicated to every shard of its query rows, so tiles are kept smaller
# than shards by this factor.
TILES_PER_SHARD = 16


class Tiles:
    """Spatial index whose tiles are the leaves of a k-d tree.

    The tree is built on a bounded sample of the distinct `places`, then its bounding boxes are
    expanded to cover all of them. `count` is the approximate number of places, of which there must
    be at least one. `hosts` holds the indexed rows: each place with its `tile`.
    """

    def __init__(
        self, places: DataFrame, axes: Sequence[str], count: int, metric: Metric
    ):
        spark = places.sparkSession
        num_tiles = math.ceil(count * TILES_PER_SHARD / limits.ROWS_PER_SHARD.of(spark))
        sample_size = max(
            1, min(num_tiles * LEAF_SIZE, limits.BROADCAST_ROWS.of(spark))
        )
        sample = (
            places.select(*axes).orderBy(F.xxhash64(*axes)).limit(sample_size).toArrow()
        )
        self._tree = tree = KdTree(*sample.columns, metric=metric)
        coord_names = [f"along_{axis}" for axis in range(tree.dimensions)]

        @F.arrow_udf(
            ", ".join(["tile bigint", *(f"{name} double" for name in coord_names)])
        )
        def assign_tile(*position: pa.Array) -> pa.Array:
            columns = [tree.home_leaf(*position), *metric.coordinates(*position)]
            return pa.StructArray.from_arrays(columns, ["tile", *coord_names])

        tiled = places.withColumn("home", assign_tile(*axes)).select(
            *places.columns, "home.*"
        )
        tiled = materialise(tiled)
        bounding_boxes = tiled.groupBy("tile").agg(
            *map(F.min, coord_names), *map(F.max, coord_names)
        )
        leaves, *bounds = map(np.asarray, bounding_boxes.toArrow().columns)
        tree.widen(leaves, *np.split(np.array(bounds), 2))
        self.hosts = tiled.drop(*coord_names)

    def to_visit(
        self, axes: Sequence[str], squared_radius: Column | None = None
    ) -> Column:
        """Return an array column of the candidate tiles to search for each row.

        These are the tiles that may contain an indexed place within `squared_radius` of the row
        or, if no radius is given, its nearest neighbour.
        """
        tree = self._tree
        has_radius = squared_radius is not None

        @F.arrow_udf("array<bigint>")
        def find_candidate_tiles(
            squared_radii: pa.Array, *position: pa.Array
        ) -> pa.Array:
            bounds = np.asarray(squared_radii) if has_radius else None
            rows, tiles = tree.leaves_to_visit(*position, within=bounds)
            return pa.ListArray.from_arrays(
                np.searchsorted(rows, range(len(squared_radii) + 1)), tiles
            )

        return find_candidate_tiles(squared_radius if has_radius else F.lit(0.0), *axes)

    def meet(
        self,
        queries: DataFrame,
        search: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup query rows with the indexed rows of their `tile` and apply `search` per shard."""
        queries = materialise(queries)
        salter = HotKeySalter(queries, ["tile"])
        keys = ("tile", "shard")
        cogrouped = (
            salter.deal(queries)
            .groupBy(*keys)
            .cogroup(salter.copy(self.hosts).groupBy(*keys))
        )
        return cogrouped.applyInArrow(search, schema)
