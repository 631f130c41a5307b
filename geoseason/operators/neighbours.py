"""Fixed-radius neighbour search around a large number of centres.

Places are keyed by grid cell, and each centre is replicated to every cell its radius overlaps.
The search is then an equi-join whose cost scales with the number of nearby pairs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.functions.columns import weighted_mean
from geoseason.functions.coordinates import (
    CENTRE_COORDINATE_COLUMNS,
    COORDINATE_COLUMNS,
)
from geoseason.functions.distance import metres_between
from geoseason.functions.grid import Grid
from geoseason.operators.joins import lookup_join, repeated_lookup
from geoseason.operators.kmeans import MAX_STEPS
from geoseason.operators.spaces import FLAT_MAP
from geoseason.sources.scratch import materialise_measured

# A search circle normally overlaps nine cells one radius wide; this is the maximum near a pole.
MOST_CELLS_IN_REACH = 48


class RadiusSearch:
    """Spatial join that uses the grid cell (`block`) as the join key, then filters by distance.

    Cells are `cell_radii` radii wide. Wider cells replicate each centre less but compare it with
    more places, which is faster when there are about as many centres as places.
    """

    def __init__(self, radius_m: float, cell_radii: int = 1):
        self.radius_m = radius_m
        self._grid = Grid(radius_m * cell_radii)

    def keyed_places(self, places: DataFrame) -> DataFrame:
        """Add each place's grid cell as the `block` join key."""
        return places.withColumn("block", self._grid.cell(COORDINATE_COLUMNS))

    def keyed_centres(self, centres: DataFrame) -> DataFrame:
        """Explode each centre into one row per grid cell that its radius overlaps."""
        return self._grid.cover(
            centres,
            CENTRE_COORDINATE_COLUMNS,
            CENTRE_COORDINATE_COLUMNS,
            self.radius_m,
            "block",
        )

    def in_reach(self, joined: DataFrame) -> DataFrame:
        """Add `distance_m` to the joined rows and keep those within the radius."""
        with_distance = joined.withColumn(
            "distance_m", metres_between(CENTRE_COORDINATE_COLUMNS, COORDINATE_COLUMNS)
        )
        return with_distance.filter(F.col("distance_m") <= self.radius_m).drop("block")

    def join(self, places: DataFrame, centres: DataFrame) -> DataFrame:
        """Join each place to all centres (`centre_latitude`, `centre_longitude`) in the radius."""
        join_inputs = self.keyed_places(places), self.keyed_centres(centres)
        return self.in_reach(lookup_join(*join_inputs, ["block"]))


def count_nearby(
    places: DataFrame, centres: DataFrame, radii_m: Sequence[int] = (250, 1000)
) -> DataFrame:
    """Count the photos within each radius of each centre, as `n_<radius>m`.

    `mean_distance_m` is the mean distance of the photos within the largest radius.
    """
    centres = centres.select("cluster_id", *COORDINATE_COLUMNS).toDF(
        "cluster_id", *CENTRE_COORDINATE_COLUMNS
    )
    counts = {
        f"n_{radius}m": F.sum(F.when(F.col("distance_m") <= radius, F.col("n")))
        for radius in radii_m
    }
    return (
        RadiusSearch(max(radii_m))
        .join(places, centres)
        .unionByName(centres, allowMissingColumns=True)
        .groupBy("cluster_id")
        .agg(
            *(
                F.coalesce(count, F.lit(0)).alias(name)
                for name, count in counts.items()
            ),
            weighted_mean("distance_m").alias("mean_distance_m"),
        )
    )


def mean_shift(
    places: DataFrame,
    centres: DataFrame,
    radius_m: float = 1000.0,
    threshold: float = FLAT_MAP.threshold,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Run mean shift, moving each centre to the mean of nearby photos until it converges.

    Returns one row per centre with `cluster_id`, its final position, the photo count `n` from its
    last iteration, and `iterations`. Converged centres are excluded from later iterations.
    """
    search = RadiusSearch(radius_m)
    update_aggs = [
        *(
            F.coalesce(weighted_mean(axis), F.col(centre_axis)).alias(axis)
            for axis, centre_axis in zip(
                COORDINATE_COLUMNS, CENTRE_COORDINATE_COLUMNS, strict=True
            )
        ),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
    ]
    is_moving = (
        metres_between(CENTRE_COORDINATE_COLUMNS, COORDINATE_COLUMNS) > threshold
    )
    max_keys = centres.count() * MOST_CELLS_IN_REACH
    results = []
    with repeated_lookup(search.keyed_places(places), ["block"], max_keys) as lookup:
        for iteration in range(1, max_steps + 1):
            active_centres = centres.select("cluster_id", *COORDINATE_COLUMNS).toDF(
                "cluster_id", *CENTRE_COORDINATE_COLUMNS
            )
            neighbours = search.in_reach(lookup(search.keyed_centres(active_centres)))
            grouped = neighbours.unionByName(
                active_centres, allowMissingColumns=True
            ).groupBy(active_centres.columns)
            updated, metrics = materialise_measured(
                grouped.agg(*update_aggs), moving=F.count_if(is_moving)
            )
            updated = updated.withColumn("iterations", F.lit(iteration))
            if not metrics["moving"] or iteration == max_steps:
                results.append(updated)
                break
            results.append(updated.filter(~is_moving))
            centres = updated.filter(is_moving)
    return reduce(DataFrame.union, results).drop(*CENTRE_COORDINATE_COLUMNS)
