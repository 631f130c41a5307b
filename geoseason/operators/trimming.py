"""Trimmed k-means, which excludes the photos farthest from their centres in each iteration.

The cutoff is an exact quantile of all distances, computed without a sort. One scan aggregates the
points per centre and distance band, and further scans subdivide the band containing the cutoff
until it holds a single distinct distance. The same aggregates are then used to update the centres.
"""

import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.operators.kmeans import FitState, KMeans, ClusterStats
from geoseason.operators.packing import PackedStructLayout
from geoseason.operators.spaces import Centres

NUM_BANDS = 2048
# Each iteration first searches for its squared cutoff within this factor of the previous one.
CUTOFF_DRIFT_FACTOR = 1.25

WINDOW_PACKING = PackedStructLayout("window", slots=1, width=2)
BAND_SQL = """
    CASE WHEN squared_gap < {0} THEN -1
         WHEN squared_gap > {1} THEN {bands} + 1
         WHEN squared_gap = {1} THEN {bands}
         ELSE floor((squared_gap - {0}) / ({1} - {0}) * {bands}) END AS band
""".format(*WINDOW_PACKING.records()[0], bands=NUM_BANDS)
BAND_BOUNDS_EXPRS = ["min(squared_gap) AS nearest", "max(squared_gap) AS farthest"]


def fit_trimmed(
    kmeans: KMeans,
    points: DataFrame,
    initial_centres: Centres,
    keep_fraction: float = 0.99,
) -> tuple[FitState, int]:
    """Fit k-means on the `keep_fraction` of photos closest to their centres.

    The cutoff is the smallest distance that covers that fraction, and ties at the cutoff are kept.
    Returns the fit and the number of photos trimmed in the last iteration.
    """
    if not 0 < keep_fraction <= 1:
        raise ValueError("The share to keep must be above 0 and at most 1.")
    fit, cutoff, trimmed_count = FitState(initial_centres), 0.0, 0
    band_bounds = [F.expr(sql) for sql in BAND_BOUNDS_EXPRS]
    while not kmeans.finished(fit):
        search_range = (cutoff / CUTOFF_DRIFT_FACTOR, cutoff * CUTOFF_DRIFT_FACTOR)
        while True:
            stats = kmeans.tally(
                WINDOW_PACKING.attach(points, [search_range]),
                fit.centres,
                [BAND_SQL],
                band_bounds,
            )
            search_range = _find_cutoff_band(stats, Fraction(str(keep_fraction)))
            if search_range[0] == search_range[1]:
                break
        cutoff = search_range[0]
        inlier_stats = [stat for stat in stats if stat.details["farthest"] <= cutoff]
        fit = kmeans.advance(fit, inlier_stats)
        trimmed_count = _count_photos(stats) - _count_photos(inlier_stats)
    return fit, trimmed_count


def _count_photos(stats: list[ClusterStats]) -> int:
    return sum(stat.weight for stat in stats)


def _find_cutoff_band(
    stats: list[ClusterStats], keep_fraction: Fraction
) -> tuple[float, float]:
    """Return the min and max squared distance in the band holding the `keep_fraction` quantile."""
    stats_by_band = defaultdict(list)
    for stat in stats:
        stats_by_band[stat.details["band"]].append(stat)
    remaining = math.ceil(keep_fraction * _count_photos(stats))
    for _, band_stats in sorted(stats_by_band.items()):
        remaining -= _count_photos(band_stats)
        if remaining <= 0:
            squared_distances = [
                stat.details[bound]
                for stat in band_stats
                for bound in ("nearest", "farthest")
            ]
            return min(squared_distances), max(squared_distances)
    return 0.0, 0.0
