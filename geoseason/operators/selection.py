"""Model selection: choose k and the initial centres, and compare the resulting clusterings."""

from collections.abc import Mapping
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoseason.functions.chance import DEFAULT_SEED
from geoseason.operators.kmeans import MAX_STEPS, KMeans
from geoseason.operators.nearest import assign
from geoseason.operators.spaces import FLAT_MAP, Centres
from geoseason.operators.summary import summarise
from geoseason.sources.tables import create_small_table

# Costs within this relative tolerance differ only by floating-point summation order.
COST_TOLERANCE = 1e-9
CURVE_DDL = "set_id bigint, k bigint, centres bigint, iterations int, converged boolean, cost double"


def compute_cost_curve(
    kmeans: KMeans, points: DataFrame, initial_sets: Mapping[int, Centres]
) -> DataFrame:
    """Fit each set of initial centres and report its centre count, iterations and final cost."""
    fits = kmeans.fit_starts(points, initial_sets)
    costs = kmeans.costs(points, fits)
    rows = [
        (
            set_id,
            len(initial_sets[set_id]),
            len(fit.centres),
            fit.iterations,
            fit.converged,
            costs[set_id],
        )
        for set_id, fit in sorted(fits.items())
        if fit.centres
    ]
    return create_small_table(points.sparkSession, rows, CURVE_DDL)


def select_best_fit(
    kmeans: KMeans, points: DataFrame, initial_sets: Mapping[int, Centres]
) -> DataFrame:
    """Fit each set of initial centres and return the lowest-cost fit with `set_id` and `cost`."""
    fits = kmeans.fit_starts(points, initial_sets)
    costs = kmeans.costs(points, fits)
    cost_threshold = min(costs.values(), default=0.0) * (1 + COST_TOLERANCE)
    best_ids = sorted(
        set_id for set_id, cost in costs.items() if cost <= cost_threshold
    )[:1]
    best_fit = kmeans.tables(
        points.sparkSession,
        {set_id: fits[set_id] for set_id in best_ids},
        "set_id bigint",
    )
    return best_fit.withColumn(
        "cost", F.lit(float(costs[best_ids[0]]) if best_ids else 0.0)
    )


def compare_clusterings(
    photos: DataFrame, centre_sets: Mapping[int, Centres]
) -> DataFrame:
    """Compute purity and adjusted Rand index between the clusterings of each pair of centre sets.

    Both metrics are derived from the contingency table, which avoids a self-join of the photos.
    """
    label_columns = {
        set_id: f"label_{index}" for index, set_id in enumerate(sorted(centre_sets))
    }
    for set_id, label_column in label_columns.items():
        photos = assign(photos, centre_sets[set_id], FLAT_MAP).withColumnRenamed(
            "cluster_id", label_column
        )
    pairs = (
        F.struct(
            F.lit(a),
            F.lit(b),
            F.col(label_columns[a]).alias("a"),
            F.col(label_columns[b]).alias("b"),
        )
        for a, b in combinations(label_columns, 2)
    )
    comparisons = F.array(*pairs).cast(
        "array<struct<set_a bigint, set_b bigint, group_a bigint, group_b bigint>>"
    )
    contingency = (
        photos.groupBy(*label_columns.values())
        .agg(F.count("*").alias("n"))
        .select(F.inline(comparisons), "n")
        .repartition("set_a", "set_b")
        .groupBy("set_a", "set_b", "group_a", "group_b")
        .agg(F.sum("n").alias("n"))
    )
    window_a, window_b = (
        Window.partitionBy("set_a", "set_b", group) for group in ("group_a", "group_b")
    )
    contingency = contingency.withColumns(
        {
            "size_a": F.sum("n").over(window_a),
            "size_b": F.sum("n").over(window_b),
            "largest": F.row_number().over(window_a.orderBy(F.desc("n"))) == 1,
        }
    )
    return contingency.groupBy("set_a", "set_b").agg(
        F.count("*").alias("cells"),
        (F.sum(F.when(F.col("largest"), F.col("n"))) / F.sum("n")).alias("purity"),
        _adjusted_rand_index().alias("adjusted_rand"),
    )


def _adjusted_rand_index() -> Column:
    """Build the adjusted Rand index as an aggregate over contingency table rows.

    Pair counts use doubles because they can overflow a bigint.
    """
    n = F.col("n").cast("double")
    pairs_both, pairs_a, pairs_b = (
        F.sum(n * (F.col(size) - 1)) for size in ("n", "size_a", "size_b")
    )
    expected = pairs_a * F.try_divide(pairs_b, F.sum(n) * (F.sum(n) - 1))
    return F.coalesce(
        F.try_divide(pairs_both - expected, (pairs_a + pairs_b) / 2 - expected),
        F.lit(1.0),
    )


def fit_on_sample(
    photos: DataFrame, initial_centres: Centres, seed: int = DEFAULT_SEED
) -> Centres:
    """Fit k-means by location on a weighted, stratified sample of 1000 photos, using a few scans.

    A uniform sample would miss the outliers, which are rare but account for much of the cost.
    """
    sample = summarise(photos, seed=seed).sample
    if not (len(sample) and initial_centres):
        return {}
    ids, positions = zip(*sorted(initial_centres.items()), strict=True)
    retained_indices, centres = sample.settle(
        np.array(positions), FLAT_MAP.threshold, MAX_STEPS
    )
    retained_ids = (ids[index] for index in retained_indices)
    return dict(zip(retained_ids, map(tuple, centres.tolist()), strict=True))
