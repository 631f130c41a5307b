"""Exact k-nearest-neighbour search between places, with no distance limit."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.functions.distance import METRES_PER_DEGREE
from geoseason.kernels.geometry import MapMetric
from geoseason.kernels.kdtree import KdTree
from geoseason.operators.tiles import Tiles
from geoseason.sources.scratch import materialise_with_count
from geoseason.sources.tables import create_small_table

NEIGHBOUR_COORDINATE_COLUMNS = ("neighbour_latitude", "neighbour_longitude")
NEIGHBOUR_COLUMNS = (*NEIGHBOUR_COORDINATE_COLUMNS, "distance_m", "neighbour_n")
NEIGHBOUR_DDL = "neighbour_latitude double, neighbour_longitude double, distance_m double, neighbour_n bigint"
# Distances that differ by less than 1 mm may tie, so allow a 2 mm margin, expressed in degrees.
TIE_MARGIN = 0.002 / METRES_PER_DEGREE


def find_nearest_neighbours(places: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` nearest neighbours of each place, with their `rank`.

    Places must be distinct and have a photo count `n`. Distances are compared in whole
    millimetres, with ties broken by lower latitude, then longitude.

    Only places near a tile boundary query other tiles, and only those within their distance bound.
    The nearest candidates are sent back to the home tile, which ranks the neighbours of all its
    places. The output, `k` times the size of the input, is thus neither materialised nor shuffled.
    """
    places, place_count = materialise_with_count(places)
    place_ddl = "latitude double, longitude double"
    ranked_ddl = f"{place_ddl}, rank int, {NEIGHBOUR_DDL}"
    if not place_count:
        return create_small_table(places.sparkSession, [], ranked_ddl)

    def find_boundary_places(tile: pa.Table) -> pa.Table:
        """Return places that may have neighbours in other tiles, with a squared-distance `bound`."""
        coords = tile.select(COORDINATE_COLUMNS).columns
        tree = KdTree(*coords)
        boundary = tile.filter(tree.near_edge(k + 1, *coords, margin=TIE_MARGIN))
        kth_distance = np.full(len(boundary), np.inf)
        if len(tile) > k:
            query_idx, _, sq_distances = tree.several_nearest(
                k + 1, *boundary.select(COORDINATE_COLUMNS).columns
            )
            kth_distance = np.sqrt(
                sq_distances[np.searchsorted(query_idx, np.arange(len(boundary))) + k]
            )
        return boundary.append_column("bound", [(kth_distance + TIE_MARGIN) ** 2])

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return the top `k` + 1 matches per query, ranked from 0. A self-match ranks first."""
        query_idx = neighbour_idx = np.empty(0, np.int64)
        sq_distances = np.empty(0)
        if len(queries) and len(candidates):
            query_idx, neighbour_idx, sq_distances = KdTree(
                *candidates.select(COORDINATE_COLUMNS).columns
            ).several_nearest(
                k + 1,
                *queries.select(COORDINATE_COLUMNS).columns,
                margin=TIE_MARGIN,
                at_most=queries["bound"],
            )
        query_arrays = [
            np.asarray(queries[name])[query_idx]
            for name in (*COORDINATE_COLUMNS, "home")
        ]
        latitude, longitude, photo_counts = (
            np.asarray(candidates[name])[neighbour_idx]
            for name in (*COORDINATE_COLUMNS, "n")
        )
        distance_m = np.sqrt(sq_distances) * METRES_PER_DEGREE
        is_self_match = (latitude == query_arrays[0]) & (longitude == query_arrays[1])
        sort_key = np.where(is_self_match, -1, np.floor(distance_m * 1000 + 0.5))
        sorted_idx = np.lexsort((longitude, latitude, sort_key, query_idx))
        rank = (
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        ).astype(np.int32)
        pair_arrays = [
            *query_arrays,
            sort_key,
            latitude,
            longitude,
            distance_m,
            photo_counts,
        ]
        top_pairs = pa.table(
            pair_arrays, [*COORDINATE_COLUMNS, "home", "order", *NEIGHBOUR_COLUMNS]
        ).take(sorted_idx[rank <= k])
        return top_pairs.append_column("rank", [rank[rank <= k]])

    def rank_neighbours(tile: pa.Table) -> pa.Table:
        """Rank the neighbours of a tile's `own` places among local and cross-tile candidates."""
        queries = tile.filter(tile["own"])
        candidates = tile.group_by(
            [*COORDINATE_COLUMNS, "n"], use_threads=False
        ).aggregate([])
        pairs = search_tile(
            queries.append_column("bound", [np.full(len(queries), np.inf)]), candidates
        )
        return pairs.select([*COORDINATE_COLUMNS, "rank", *NEIGHBOUR_COLUMNS]).filter(
            np.asarray(pairs["rank"]) > 0
        )

    tiles = Tiles(places, COORDINATE_COLUMNS, place_count, MapMetric())
    tiled_places = tiles.hosts.select(
        *COORDINATE_COLUMNS, "n", F.col("tile").alias("home")
    )
    boundary_ddl = f"{place_ddl}, home long, bound double"
    boundary_places = (
        tiled_places.drop("n")
        .groupBy("home")
        .applyInArrow(find_boundary_places, boundary_ddl)
    )
    tile_queries = boundary_places.withColumn(
        "tile", F.explode(tiles.to_visit(COORDINATE_COLUMNS, F.col("bound")))
    )
    match_ddl = f"{place_ddl}, home long, order double, {NEIGHBOUR_DDL}, rank int"
    cross_tile_matches = tiles.meet(
        tile_queries.filter("tile <> home"), search_tile, match_ddl
    )

    # An isolated place may query many tiles, so keep only its top `k` cross-tile candidates.
    rank = F.row_number().over(
        Window.partitionBy(*COORDINATE_COLUMNS).orderBy(
            "order", *NEIGHBOUR_COORDINATE_COLUMNS
        )
    )
    nearest = cross_tile_matches.withColumn("rank", rank).filter(F.col("rank") <= k)
    cross_tile_candidates = nearest.select(
        *NEIGHBOUR_COORDINATE_COLUMNS, "neighbour_n", "home", F.lit(False)
    )
    all_candidates = tiled_places.withColumn("own", F.lit(True)).union(
        cross_tile_candidates
    )
    return all_candidates.groupBy("home").applyInArrow(rank_neighbours, ranked_ddl)
