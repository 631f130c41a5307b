"""Single-linkage clustering of points without enumerating every linked pair.

Points are bucketed into grid cells small enough that any two points in a cell are linked, however
dense it is. This leaves finding the neighbouring cells that have at least one link. Their bounding
boxes decide most cases. Otherwise, if either box has few points, the points are compared directly.
If both are dense, they are bisected on every axis and the check is repeated on the sub-boxes.

A bounding box covers a `part` of a cell, initially the whole cell, and has a `_low` and a `_high`
bound on each axis. In a pair of boxes, the columns are prefixed with `a_` and `b_`.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoseason.functions.columns import floor_div
from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.functions.distance import METRES_PER_DEGREE, metres_between
from geoseason.functions.grid import SAFETY_FACTOR, Grid
from geoseason.operators.components import connected_components
from geoseason.operators.joins import lookup_join
from geoseason.sources.scratch import (
    materialise,
    materialise_with_count,
    materialise_measured,
)

AXES = (*COORDINATE_COLUMNS, "time")
CELLS = ["a_cell", "b_cell"]
EDGES = tuple(f"{axis}_{edge}" for axis in AXES for edge in ("low", "high"))
# Compare points directly only if one box has at most this many, which keeps the work linear.
FEW_POINTS = 256
# Side length of the blocks used to find neighbouring boxes, in multiples of the link threshold.
BLOCK_REACHES = 4


class Extent(NamedTuple):
    """The lower and upper bounds of a bounding box on one axis."""

    low: Column
    high: Column

    def gap_to(self, other: "Extent") -> Column:
        """Return the minimum distance between a value in this extent and one in the other."""
        return F.greatest(self.low - other.high, other.low - self.high, F.lit(0))

    def span_to(self, other: "Extent") -> Column:
        """Return the maximum distance between a value in this extent and one in the other."""
        return F.greatest(self.high - other.low, other.high - self.low)

    def end_to_end(self, other: "Extent") -> Column:
        """Return the minimum distance between an endpoint of this extent and one of the other."""
        return F.least(
            *(F.abs(bound - other_bound) for bound in self for other_bound in other)
        )

    def midway_to(self, other: "Extent") -> "Extent":
        """Return the range of midpoints between a value in this extent and one in the other."""
        return Extent((self.low + other.low) / 2, (self.high + other.high) / 2)


BoundingBox = dict[str, Extent]


@dataclass(frozen=True)
class LinkThreshold:
    """Two points are linked if they are at most `metres` and at most `ticks` of `time` apart."""

    metres: float
    ticks: int = 0

    def cell(self) -> Column:
        """Return the key of a point's grid cell. Keys are ordered by time, then latitude."""
        grid = Grid(self.metres / math.sqrt(2) / SAFETY_FACTOR)
        return floor_div(F.col("time"), self.ticks + 1) * grid.key_span + grid.cell(
            COORDINATE_COLUMNS
        )

    def may_link(self, a: BoundingBox, b: BoundingBox) -> Column:
        """Return whether the boxes are close enough that a link is possible."""
        gaps = {axis: a[axis].gap_to(b[axis]) for axis in AXES}
        south, north = a["latitude"].midway_to(b["latitude"])
        return self._covers(gaps, F.greatest(-south, north), SAFETY_FACTOR)

    def must_link(self, a: BoundingBox, b: BoundingBox) -> Column:
        """Return whether the boxes are guaranteed to have at least one linked pair of points.

        Every face of a bounding box contains a point, so it is enough that two faces are entirely
        within the threshold of each other.
        """
        spans = {axis: a[axis].span_to(b[axis]) for axis in AXES}
        face_gaps = (spans | {axis: a[axis].end_to_end(b[axis])} for axis in AXES)
        south, north = a["latitude"].midway_to(b["latitude"])
        min_abs_latitude = F.greatest(south, -north, F.lit(0.0))
        return reduce(
            operator.or_,
            (
                self._covers(gaps, min_abs_latitude, 1 / SAFETY_FACTOR)
                for gaps in face_gaps
            ),
        )

    def _covers(
        self, gaps: dict[str, Column], latitude: Column, safety_factor: float
    ) -> Column:
        east_gap = gaps["longitude"] * F.cos(F.radians(latitude))
        max_degrees = self.metres / METRES_PER_DEGREE * safety_factor
        within_distance = (
            F.pow(gaps["latitude"], 2) + F.pow(east_gap, 2) <= max_degrees**2
        )
        return (gaps["time"] <= self.ticks) & within_distance


def connect_cells(points: DataFrame, threshold: LinkThreshold) -> DataFrame:
    """Label each linked `cell` with its connected `component`, identified by its minimum cell key.

    `points` must be a materialised table of distinct `latitude`, `longitude` and integer `time`,
    with `LinkThreshold.cell` as `cell`. Cells missing from the result are singleton components.
    """
    edges = _find_linked_cells(points, threshold).toDF("a", "b")
    return connected_components(edges).withColumnRenamed("node", "cell")


def _find_linked_cells(points: DataFrame, threshold: LinkThreshold) -> DataFrame:
    a = _bounding_box_columns("a_")
    b = _bounding_box_columns("b_")
    verdict = (
        F.when(threshold.must_link(a, b), "linked")
        .when(F.least("a_size", "b_size") <= FEW_POINTS, "compare")
        .otherwise("halve")
    )
    is_linked, needs_compare, needs_split = (
        F.col("verdict") == case for case in ("linked", "compare", "halve")
    )

    points = points.select("cell", F.col("cell").alias("part"), *AXES)
    pairs = _pair_neighbouring_cells(
        materialise(_compute_bounding_boxes(points)), threshold
    )
    links = pairs.select(CELLS).limit(0)
    while True:
        classified = pairs.filter(threshold.may_link(a, b)).withColumn(
            "verdict", verdict
        )
        pairs, counts = materialise_measured(
            classified, compare=F.count_if(needs_compare), halve=F.count_if(needs_split)
        )
        links = links.union(pairs.filter(is_linked).select(CELLS))
        if counts["compare"]:
            links = links.union(
                _compare_box_points(
                    pairs.filter(needs_compare), counts["compare"], points, threshold
                )
            )
        if not counts["halve"]:
            return links
        links = materialise(links.distinct())
        unresolved, count = materialise_with_count(
            pairs.filter(needs_split).join(links, CELLS, "left_anti")
        )
        if not count:
            return links
        points, pairs = _split_boxes(unresolved, points)


def _bounding_box_columns(prefix: str) -> BoundingBox:
    return {
        axis: Extent(F.col(f"{prefix}{axis}_low"), F.col(f"{prefix}{axis}_high"))
        for axis in AXES
    }


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(prefix + name for name in df.columns))


def _compute_bounding_boxes(points: DataFrame, *keys: str) -> DataFrame:
    bounds = [agg_fn(axis) for axis in AXES for agg_fn in (F.min, F.max)]
    boxes = points.groupBy("cell", "part", *keys).agg(F.count("*"), *bounds)
    return boxes.toDF("cell", "part", *keys, "size", *EDGES)


def _pair_neighbouring_cells(boxes: DataFrame, threshold: LinkThreshold) -> DataFrame:
    """Return candidate pairs of cells that share a block. Cells per block are bounded."""
    grid = Grid(BLOCK_REACHES * threshold.metres)
    block_ticks = BLOCK_REACHES * (threshold.ticks + 1)
    corners = ("latitude_low", "longitude_low"), ("latitude_high", "longitude_high")

    def assign_blocks(margin: LinkThreshold) -> DataFrame:
        periods = F.sequence(
            floor_div(F.col("time_low") - margin.ticks, block_ticks),
            floor_div(F.col("time_high") + margin.ticks, block_ticks),
        )
        box_blocks = grid.cover(boxes, *corners, margin.metres, "block")
        return box_blocks.withColumn("period", F.explode(periods))

    join_condition = F.expr(
        "a_block = b_block AND a_period = b_period AND a_cell < b_cell"
    )
    a = _prefix_columns(assign_blocks(threshold), "a_")
    b = _prefix_columns(assign_blocks(LinkThreshold(0.0)), "b_")
    return a.join(b, join_condition).drop("a_block", "b_block", "a_period", "b_period")


def _compare_box_points(
    pairs: DataFrame, count: int, points: DataFrame, threshold: LinkThreshold
) -> DataFrame:
    """Return the linked cell pairs by joining the smaller box's points to the larger box's."""

    def select_side(is_a: Column, name: str) -> Column:
        return F.when(is_a, F.col(f"a_{name}")).otherwise(F.col(f"b_{name}"))

    a_is_smaller = F.col("a_size") <= F.col("b_size")
    larger_box_cols = [
        select_side(~a_is_smaller, name).alias(f"host_{name}")
        for name in ("part", *EDGES)
    ]
    box_pairs = pairs.select(
        *CELLS, select_side(a_is_smaller, "part").alias("part"), *larger_box_cols
    ).distinct()
    point_box = {axis: Extent(F.col(axis), F.col(axis)) for axis in AXES}
    candidates, candidate_count = materialise_with_count(
        lookup_join(points, box_pairs, ["part"], table_rows=count)
        .filter(threshold.may_link(point_box, _bounding_box_columns("host_")))
        .select(*CELLS, "host_part", *AXES)
        .toDF(*CELLS, "part", *(f"visitor_{axis}" for axis in AXES))
    )
    return (
        lookup_join(points, candidates, ["part"], table_rows=candidate_count)
        .filter(F.abs(F.col("time") - F.col("visitor_time")) <= threshold.ticks)
        .filter(
            metres_between(
                COORDINATE_COLUMNS, ("visitor_latitude", "visitor_longitude")
            )
            <= threshold.metres
        )
        .select(CELLS)
        .distinct()
    )


def _split_boxes(pairs: DataFrame, points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bisect the paired boxes on every axis; return their points and the pairs of sub-boxes."""
    a, b = (
        pairs.select([prefix + name for name in ("part", *EDGES)])
        for prefix in ("a_", "b_")
    )
    boxes, count = materialise_with_count(a.union(b).toDF("part", *EDGES).distinct())
    in_upper_half = (
        F.col(axis) - extent.low > extent.high - F.col(axis)
        for axis, extent in _bounding_box_columns("").items()
    )
    sub_box_id = F.xxhash64("part", *in_upper_half)
    points_with_bounds = lookup_join(points, boxes, ["part"], table_rows=count)
    points = materialise(
        points_with_bounds.select(
            "cell", sub_box_id.alias("part"), F.col("part").alias("whole"), *AXES
        )
    )
    sub_boxes = _compute_bounding_boxes(points, "whole")
    box_pairs = pairs.select("a_part", "b_part").distinct().toDF("a_whole", "b_whole")
    for prefix in ("a_", "b_"):
        box_pairs = box_pairs.join(
            _prefix_columns(sub_boxes, prefix), f"{prefix}whole"
        ).drop(f"{prefix}whole")
    return points.drop("whole"), box_pairs
