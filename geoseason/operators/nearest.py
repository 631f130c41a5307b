"""Give each point its nearest centre without a shuffle.

A few centres are compared one by one in generated code, and more are searched in a tree.
"""

import math
from collections.abc import Mapping, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoseason import limits
from geoseason.functions.columns import format_double_literals
from geoseason.functions.coordinates import (
    CENTRE_COORDINATE_COLUMNS,
    COORDINATE_COLUMNS,
)
from geoseason.functions.distance import metres_between, seasonal_distance
from geoseason.operators.nearest_many import assign_nearest_at_scale, search_trees
from geoseason.operators.packing import PackedStructLayout
from geoseason.operators.scaling import SCALED_COLUMNS
from geoseason.operators.spaces import FLAT_MAP, SEASONAL, Centres, Space
from geoseason.sources.tables import (
    TooManyRowsError,
    collect_at_most,
    create_small_table,
)

CENTRE_SCALED = SEASONAL.centre_axes
# The JVM interprets a method of over 8000 bytes, 100 times slower. This many slots stay under it.
SLOTS_PER_METHOD = 20
# With spare slots, a fit that drops a centre mostly goes on with the code it has warmed up.
SLOTS_PER_GROUP = 4


def collect_centres(
    table: DataFrame, space: Space, at_most: int | None = None
) -> Centres:
    """Fetch centres as positions by `cluster_id`, if they are few enough to broadcast.

    More stay a table, for `nearest_in_table` and `kmeans_many.fit_table`.
    """
    centres = table.select("cluster_id", *space.axes)
    rows = collect_at_most(centres, at_most or _max_collected_rows(table), "centres")
    return {cluster_id: tuple(position) for cluster_id, *position in sorted(rows)}


def collect_centre_sets(table: DataFrame, key: str, space: Space) -> dict[int, Centres]:
    """Fetch several small sets of centres, told apart by column `key`."""
    centres = table.select(key, "cluster_id", *space.axes)
    rows = collect_at_most(centres, _max_collected_rows(table), "centres in all")
    sets: dict[int, Centres] = {}
    for set_id, cluster_id, *position in sorted(rows):
        sets.setdefault(set_id, {})[cluster_id] = tuple(position)
    return sets


def _max_collected_rows(table: DataFrame) -> int:
    return max(
        limits.BROADCAST_ROWS.of(table.sparkSession), limits.BROADCAST_ROWS.default
    )


def with_point_terms(points: DataFrame, space: Space) -> DataFrame:
    """Add the columns that the space compares points by, unless they are there.

    They hold NaN in place of null, which rids the generated code of its null checks.
    """
    ready = {field.name for field in points.schema if not field.nullable}
    terms = [*zip(space.axes, space.axes, strict=True), *space.point_terms]
    missing = {
        name: F.expr(f"coalesce({sql}, double('NaN'))")
        for name, sql in terms
        if name not in ready
    }
    return points.withColumns(missing) if missing else points


class CentreSets:
    """Small, non-empty sets of centres, laid out for comparing points with them.

    Each set's centres take the slots 0 upward in order of id, and the first of equally near slots
    wins, so ties go to the lowest id.
    """

    def __init__(self, space: Space, sets: Sequence[Centres]):
        self.space = space
        self.ids = [sorted(centres) for centres in sets]
        self._terms = [
            [space.centre_terms(position) for _, position in sorted(centres.items())]
            for centres in sets
        ]
        slots = math.ceil(max(map(len, sets)) / SLOTS_PER_GROUP) * SLOTS_PER_GROUP
        self._packing = PackedStructLayout("centres", slots, len(self._terms[0][0]))

    def match_all(self, points: DataFrame) -> DataFrame:
        """Match every point in every set: adds `centres_no` (the set), `slot` and `squared_gap`."""
        return self._match(
            self._packing.attach(with_point_terms(points, self.space), *self._terms)
        )

    def match_own(self, points: DataFrame, group: str, keys: Sequence) -> DataFrame:
        """Like `match_all`, but a point meets only the set whose key is in its column `group`."""
        key_type = points.schema[group].dataType.simpleString()
        table = create_small_table(
            points.sparkSession,
            [
                (key, no, self._packing.values(self._terms[no]))
                for no, key in enumerate(keys)
            ],
            f"{group} {key_type}, centres_no int, {self._packing.ddl}",
        )
        return self._match(
            with_point_terms(points, self.space).join(F.broadcast(table), group)
        )

    def matched_terms(self) -> list[str]:
        """SQL for the terms of the centre that a point was matched with."""
        by_term = zip(*self._packing.records(), strict=True)
        return [_case_when_sql("slot", dict(enumerate(term))) for term in by_term]

    def _match(self, points: DataFrame) -> DataFrame:
        for columns in _build_nearest_projections(self.space, self._packing):
            points = points.select("*", *columns)
        return points


class CentreTrees:
    """`CentreSets` for sets of any size."""

    def __init__(self, space: Space, sets: Sequence[Centres]):
        self.space = space
        self.ids = [sorted(centres) for centres in sets]
        columns = (
            [list(centres), *zip(*centres.values(), strict=True)] for centres in sets
        )
        types = [pa.int64(), *[pa.float64()] * len(space.axes)]
        schema = pa.schema(zip(space.match_columns, types, strict=True))
        self._tables = [pa.table(values, schema=schema) for values in columns]

    def match_all(self, points: DataFrame) -> DataFrame:
        """As in `CentreSets`; the centre itself is added as the struct `match`."""
        each_set = F.explode(F.sequence(F.lit(0), F.lit(len(self.ids) - 1)))
        return self._match(points.withColumn("centres_no", each_set))

    def match_own(self, points: DataFrame, group: str, keys: Sequence) -> DataFrame:
        """As in `CentreSets`."""
        ddl = f"centres_no int, {group} {points.schema[group].dataType.simpleString()}"
        numbers = create_small_table(points.sparkSession, enumerate(keys), ddl)
        return self._match(points.join(F.broadcast(numbers), group))

    def matched_terms(self) -> list[str]:
        """SQL for the position of a point's centre, which is all that averaging needs of it."""
        return [f"match.{axis}" for axis in self.space.centre_axes]

    def _match(self, points: DataFrame) -> DataFrame:
        match = search_trees(self.space, self._tables, F.col("centres_no"))
        matched = with_point_terms(points, self.space).withColumn("match", match)
        return matched.select("*", "match.slot", "match.squared_gap")


def build_centre_index(
    space: Space, sets: Sequence[Centres]
) -> CentreSets | CentreTrees:
    """Prepare non-empty sets of centres for matching, in the way that suits their size."""
    few = max(map(len, sets)) <= limits.INLINE_CENTRES
    return CentreSets(space, sets) if few else CentreTrees(space, sets)


@cache
def _build_nearest_projections(
    space: Space, packing: PackedStructLayout
) -> list[list[Column]]:
    """Projections, each building on the last, that end with `squared_gap` and `slot`."""
    offsets = [space.offsets(*centre) for centre in packing.records()]
    form = (
        _single_method_projections
        if packing.slots <= SLOTS_PER_METHOD
        else _split_method_projections
    )
    return [[F.expr(sql) for sql in projection] for projection in form(offsets)]


def _case_when_sql(value: str, outcomes: Mapping) -> str:
    """SQL for the outcome of the first key that equals the value."""
    branches = " ".join(
        f"WHEN {key} THEN {outcome}" for key, outcome in outcomes.items()
    )
    return f"CASE {value} {branches} ELSE 0 END"


def _single_method_projections(offsets: list[Sequence[str]]) -> list[list[str]]:
    """The fastest form: plain arithmetic on local variables."""
    named_offsets, gaps, slots = [], [], {}
    for slot, parts in enumerate(offsets):
        names = [f"offset_{slot}_{axis}" for axis in range(len(parts))]
        named_offsets += [
            f"{sql} AS {name}" for sql, name in zip(parts, names, strict=True)
        ]
        gaps.append(
            " + ".join(f"{name} * {name}" for name in names) + f" AS gap_{slot}"
        )
        slots[f"gap_{slot}"] = slot
    least = f"least({', '.join(slots)}) AS squared_gap"
    return [
        named_offsets,
        gaps,
        [least],
        [f"{_case_when_sql('squared_gap', slots)} AS slot"],
    ]


def _split_method_projections(offsets: list[Sequence[str]]) -> list[list[str]]:
    """The form for any size. A gap that is mentioned twice is computed once, in its own method."""
    gaps = ", ".join(
        " + ".join(f"pow({sql}, 2D)" for sql in parts) for parts in offsets
    )
    return [
        [f"array({gaps}) AS gaps", f"least({gaps}) AS squared_gap"],
        ["int(array_position(gaps, squared_gap)) - 1 AS slot"],
    ]


def assign(points: DataFrame, centres: Centres, space: Space) -> DataFrame:
    """Add the nearest centre's `cluster_id` and its position, as `centre_<axis>` columns.

    Points need a value on every axis. Without centres there are no rows.
    """
    if not centres:
        return assign(points.filter(F.lit(False)), {0: (0.0,) * len(space.axes)}, space)
    if len(centres) > limits.INLINE_CENTRES:
        own = points.drop(*space.match_columns)
        matched = CentreTrees(space, [centres]).match_all(own)
        return matched.select(
            *own.columns, *(f"match.{name}" for name in space.match_columns)
        )
    ids = sorted(centres)
    by_axis = zip(*(centres[cluster_id] for cluster_id in ids), strict=True)
    lookups = {"cluster_id": ", ".join(f"{cluster_id}L" for cluster_id in ids)}
    for axis, values in zip(space.axes, by_axis, strict=True):
        lookups[f"centre_{axis}"] = format_double_literals(values)
    # As a generated column, the slot is not worked out again inside each later filter on it.
    slot = F.explode(F.array("slot"))
    matched = CentreSets(space, [centres]).match_all(points).withColumn("slot", slot)
    return matched.select(
        *(name for name in points.columns if name not in lookups),
        *(
            F.expr(f"array({values})[slot]").alias(name)
            for name, values in lookups.items()
        ),
    )


def nearest_in_table(points: DataFrame, centres: DataFrame, space: Space) -> DataFrame:
    """`assign` to a table of centres of any size."""
    try:
        return assign(
            points, collect_centres(centres, space, limits.INLINE_CENTRES), space
        )
    except TooManyRowsError:
        return assign_nearest_at_scale(points, centres, space)


def nearest_by_place(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the nearest centre and `distance_m` to it, for a table of centres of any size."""
    members = nearest_in_table(points, centres, FLAT_MAP)
    return members.withColumn(
        "distance_m", metres_between(COORDINATE_COLUMNS, CENTRE_COORDINATE_COLUMNS)
    )


def nearest_by_season(points: DataFrame, centres: Centres) -> DataFrame:
    """Add the nearest centre by scaled place and time of year, and the `distance` to it."""
    members = assign(points, centres, SEASONAL)
    return members.withColumn(
        "distance", seasonal_distance(SCALED_COLUMNS, CENTRE_SCALED)
    )
