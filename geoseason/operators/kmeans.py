"""Lloyd's k-means for centres that are few enough to broadcast; see `kmeans_many` for larger k.

Each iteration scans the points once. Tasks pre-aggregate their points by centre, so the shuffle
has one row per centre and task regardless of cluster size, and only the totals are collected to
update the centres. Every iteration builds a new plan from the same points, so the lineage does
not grow.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoseason import limits
from geoseason.operators.nearest import build_centre_index, with_point_terms
from geoseason.operators.spaces import FLAT_MAP, Centres, Space
from geoseason.sources.scratch import cached
from geoseason.sources.tables import create_small_table

DEFAULT_K = 16
MAX_STEPS = 20


@dataclass(frozen=True)
class FitState:
    """The state of a k-means fit.

    `FitState(centres)` is an initial state; the other fields describe the latest iteration.
    """

    centres: Centres
    sizes: dict[int, int] = field(default_factory=dict)
    shifts: dict[int, float] = field(default_factory=dict)
    iterations: int = 0
    converged: bool = False


InitialCentres = Mapping[Hashable, Centres]
FitStates = dict[Hashable, FitState]


@dataclass(frozen=True)
class ClusterStats:
    """Aggregates over a cluster's members, computed in one scan.

    Attributes:
        cluster_id: The id of the cluster.
        weight: The number of photos.
        cost: The weighted sum of squared distances to the centre.
        sums: The weighted sums of the values that the space averages.
        details: Any additional grouping keys and aggregates requested, by name.
    """

    cluster_id: int
    weight: int = 0
    cost: float = 0.0
    sums: Sequence[float] = ()
    details: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class KMeans:
    """K-means parameters and fitting methods.

    Points must have a column for each axis of the space. Empty clusters are dropped permanently,
    and the others keep their ids. A fit stops after the first iteration in which no centre moves
    further than `threshold`, or after `max_steps` iterations.

    Attributes:
        space: The space that defines the axes and distance metric.
        weight: The column with the number of photos per point; each point counts once if unset.
        threshold: The largest centre shift that counts as converged; the space's default if unset.
        max_steps: The maximum number of iterations.
        pair_by_position: Match the legacy convergence check, which pairs old and new centres in
            sorted order instead of by id.
    """

    space: Space = FLAT_MAP
    weight: str | None = None
    threshold: float | None = None
    max_steps: int = MAX_STEPS
    pair_by_position: bool = False

    def __post_init__(self) -> None:
        if self.max_steps < 1:
            raise ValueError("A fit takes at least one step.")

    @property
    def settled_within(self) -> float:
        """The effective convergence threshold."""
        return self.space.threshold if self.threshold is None else self.threshold

    def prepared(
        self, points: DataFrame, *extra_cols: str
    ) -> AbstractContextManager[DataFrame]:
        """Cache the point columns needed for fitting, plus `extra_cols`."""
        weight_cols = [self.weight] if self.weight else []
        return cached(
            with_point_terms(
                points.select(*self.space.axes, *weight_cols, *extra_cols), self.space
            )
        )

    def fit(self, points: DataFrame, initial_centres: Centres) -> FitState:
        """Fit the points from one set of initial centres."""
        return self._fit_together(points, {None: initial_centres})[None]

    def fit_groups(
        self, points: DataFrame, group_col: str, initial_sets: InitialCentres
    ) -> FitStates:
        """Fit each group from the initial centres under its key, sharing scans across groups."""
        return self._fit_together(points, initial_sets, group_col)

    def fit_starts(self, points: DataFrame, initial_sets: InitialCentres) -> FitStates:
        """Fit all the points once for each set of initial centres.

        Sets with the same k share their scans. Different values of k run concurrently, so that a
        small set does not pay for the distance computations of a large one.
        """
        sets_by_k = defaultdict(dict)
        for key, centres in initial_sets.items():
            sets_by_k[len(centres)][key] = centres

        @inheritable_thread_target(points.sparkSession)
        def fit_batch(batch: InitialCentres) -> FitStates:
            return self._fit_together(points, batch)

        with ThreadPoolExecutor() as pool:
            results = pool.map(fit_batch, sets_by_k.values())
            return {key: state for states in results for key, state in states.items()}

    def steps(self, points: DataFrame, state: FitState) -> Iterator[FitState]:
        """Resume a fit, yielding its state after each iteration."""
        while not self.finished(state):
            state = self.advance(state, self.tally(points, state.centres))
            yield state

    def finished(self, state: FitState) -> bool:
        """Return whether the fit has converged, reached `max_steps` or has no centres left."""
        return (
            state.converged or state.iterations >= self.max_steps or not state.centres
        )

    def tally(
        self,
        points: DataFrame,
        centres: Centres,
        by: Sequence[str] = (),
        extra: Sequence[Column] = (),
    ) -> list[ClusterStats]:
        """Aggregate the members of each cluster in one scan.

        `by` adds SQL grouping expressions, and `extra` adds aggregates. Both may reference a
        member's `squared_gap`, and their values are returned in `details`.
        """
        return self.tally_sets(points, {None: centres}, by=by, extra=extra)[None]

    def tally_sets(
        self,
        points: DataFrame,
        centre_sets: Mapping[Hashable, Centres],
        group_col: str | None = None,
        by: Sequence[str] = (),
        extra: Sequence[Column] = (),
    ) -> dict[Hashable, list[ClusterStats]]:
        """Run `tally` for several centre sets in shared scans, over all points or per group."""
        stats_by_key = {key: [] for key in centre_sets}
        non_empty_keys = [key for key, centres in centre_sets.items() if centres]
        weight_sql = self.weight or "1L"
        for start in range(0, len(non_empty_keys), limits.JOINT_FITS):
            keys = non_empty_keys[start : start + limits.JOINT_FITS]
            index = build_centre_index(self.space, [centre_sets[key] for key in keys])
            members = (
                index.match_own(points, group_col, keys)
                if group_col
                else index.match_all(points)
            )
            value_exprs = self.space.averaged(*index.matched_terms())
            aggregates = [
                f"sum({weight_sql}) AS weight",
                f"sum({weight_sql} * squared_gap) * {self.space.unit**2}D AS cost",
                f"array({', '.join(f'sum({weight_sql} * ({sql}))' for sql in value_exprs)}) AS sums",
            ]
            grouped = members.groupBy("centres_no", "slot", *map(F.expr, by))
            stats_df = grouped.agg(*map(F.expr, aggregates), *extra)
            detail_cols = set(stats_df.columns) - {
                "centres_no",
                "slot",
                "weight",
                "cost",
                "sums",
            }
            for row in stats_df.collect():
                cluster_id = index.ids[row.centres_no][row.slot]
                details = {name: row[name] for name in detail_cols}
                stats = ClusterStats(
                    cluster_id, row.weight, row.cost, row.sums, details
                )
                stats_by_key[keys[row.centres_no]].append(stats)
        return stats_by_key

    def costs(self, points: DataFrame, states: FitStates) -> dict[Hashable, float]:
        """Return each fit's sum of squared distances from points to their nearest final centre."""
        stats_by_key = self.tally_sets(
            points, {key: state.centres for key, state in states.items()}
        )
        return {key: sum(stats.cost for stats in stats_by_key[key]) for key in states}

    def advance(
        self, state: FitState, cluster_stats: Iterable[ClusterStats]
    ) -> FitState:
        """Run the update step: move each centre to the mean of its members."""
        sums_by_cluster = defaultdict(list)
        for stats in cluster_stats:
            sums_by_cluster[stats.cluster_id].append((stats.weight, *stats.sums))
        centres, sizes, shifts = {}, {}, {}
        for cluster_id, partial_sums in sorted(sums_by_cluster.items()):
            size, *sums = map(sum, zip(*partial_sums, strict=True))
            old_centre = state.centres[cluster_id]
            centres[cluster_id] = self.space.moved(
                old_centre, tuple(value / size for value in sums)
            )
            sizes[cluster_id] = size
            shifts[cluster_id] = self.space.shift(old_centre, centres[cluster_id])
        distances = shifts.values()
        if self.pair_by_position:
            distances = map(
                self.space.shift,
                sorted(state.centres.values()),
                sorted(centres.values()),
            )
        converged = all(distance <= self.settled_within for distance in distances)
        return FitState(centres, sizes, shifts, state.iterations + 1, converged)

    def table(self, spark: SparkSession, state: FitState) -> DataFrame:
        """Return one row per centre.

        The columns are `cluster_id`, the axes, `n`, `shift`, `iterations` and `converged`.
        """
        return self.tables(spark, {0: state}, "fit int").drop("fit")

    def tables(self, spark: SparkSession, states: FitStates, key_ddl: str) -> DataFrame:
        """Return the `table` rows of several fits, with a leading key column like 'month int'."""
        rows = [
            (
                key,
                cid,
                *state.centres[cid],
                size,
                state.shifts[cid],
                state.iterations,
                state.converged,
            )
            for key, state in states.items()
            for cid, size in state.sizes.items()
        ]
        axes_ddl = ", ".join(f"{axis} double" for axis in self.space.axes)
        state_ddl = "n bigint, shift double, iterations int, converged boolean"
        return create_small_table(
            spark, rows, f"{key_ddl}, cluster_id bigint, {axes_ddl}, {state_ddl}"
        )

    def _fit_together(
        self,
        points: DataFrame,
        initial_sets: InitialCentres,
        group_col: str | None = None,
    ) -> FitStates:
        """Run all fits to completion, sharing each iteration's scan among the unfinished ones."""
        states = {key: FitState(centres) for key, centres in initial_sets.items()}
        while active_sets := {
            key: state.centres
            for key, state in states.items()
            if not self.finished(state)
        }:
            for key, cluster_stats in self.tally_sets(
                points, active_sets, group_col
            ).items():
                states[key] = self.advance(states[key], cluster_stats)
        return states
