"""Measure centre shifts between k-means iterations and between two tables of centres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.functions.distance import metres_between, zero_below_noise_floor
from geoseason.operators.kmeans import FitState, KMeans
from geoseason.operators.nearest import assign
from geoseason.operators.spaces import FLAT_MAP, Centres
from geoseason.sources.tables import create_small_table

TRACE_DDL = (
    "iteration int, centres bigint, cost double, reassigned bigint, max_shift_m double, "
    "converged boolean"
)


def trace_convergence(
    kmeans: KMeans, points: DataFrame, initial_centres: Centres
) -> DataFrame:
    """Fit by location and return each iteration's centre count, cost, reassignments and max shift.

    Each point's previous cluster is recomputed in the same scan, so assignments are never stored.
    """
    history = []
    state = FitState(initial_centres)
    previous_centres = initial_centres
    while not kmeans.finished(state):
        previous_assignments = assign(
            points, previous_centres, kmeans.space
        ).withColumnRenamed("cluster_id", "was")
        cluster_stats = kmeans.tally(previous_assignments, state.centres, by=["was"])
        if not cluster_stats:
            break
        previous_centres = state.centres
        state = kmeans.advance(state, cluster_stats)
        reassigned = [
            stats for stats in cluster_stats if stats.details["was"] != stats.cluster_id
        ]
        history.append(
            (
                state.iterations,
                len(state.centres),
                sum(stats.cost for stats in cluster_stats),
                (
                    sum(stats.weight for stats in reassigned)
                    if state.iterations > 1
                    else None
                ),
                max(state.shifts.values()),
                state.converged,
            )
        )
    history_df = create_small_table(points.sparkSession, history, TRACE_DDL)
    return history_df.withColumn(
        "max_shift_m", zero_below_noise_floor(F.col("max_shift_m"))
    )


def verdict(shifts: DataFrame, shift_col: str, threshold: float) -> DataFrame:
    """Summarise an iteration: centre count, centres still moving, max shift and convergence."""
    summary = shifts.agg(
        F.count("*").alias("centres"),
        F.count_if(F.col(shift_col) > threshold).alias("moving"),
        F.max(shift_col).alias(f"max_{shift_col}"),
    )
    return summary.filter(F.col("centres") > 0).withColumn(
        "converged", F.col("moving") == 0
    )


def compare_centres(
    old: DataFrame, new: DataFrame, threshold: float = FLAT_MAP.threshold
) -> DataFrame:
    """Join two tables of `cluster_id`, coordinates and `n`, and report each centre's shift."""

    def prefix_columns(centres: DataFrame, prefix: str) -> DataFrame:
        columns = (
            F.col(name).alias(f"{prefix}_{name}") for name in (*COORDINATE_COLUMNS, "n")
        )
        return centres.select("cluster_id", *columns)

    shift = metres_between(
        ("old_latitude", "old_longitude"), ("new_latitude", "new_longitude")
    )
    status = (
        F.when(F.isnull("new_latitude"), "old_only")
        .when(F.isnull("old_latitude"), "new_only")
        .when(shift <= threshold, "settled")
        .otherwise("moved")
    )
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), "cluster_id", "full")
        .fillna(0, ["old_n", "new_n"])
        .withColumns({"shift_m": zero_below_noise_floor(shift), "status": status})
    )
