"""Density-based clustering of photos, with no fixed cluster shape or count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.functions.columns import weighted_mean
from geoseason.functions.coordinates import (
    CENTRE_COORDINATE_COLUMNS,
    COORDINATE_COLUMNS,
)
from geoseason.functions.seasons import wall_clock_micros
from geoseason.operators.joins import materialised_lookup_join
from geoseason.operators.linking import LinkThreshold, connect_cells
from geoseason.operators.neighbours import RadiusSearch
from geoseason.operators.places import count_places
from geoseason.sources.scratch import materialise


def density_hotspots(
    photos: DataFrame, radius_m: float = 200.0, min_photos: int = 20
) -> DataFrame:
    """Run exact DBSCAN and return each distinct location's photo count `n`, `role` and hotspot.

    A 'core' point has at least `min_photos` within the radius, and core points within the radius
    of each other share a hotspot. A 'border' point takes the hotspot of its nearest core point;
    the rest are 'noise'. A hotspot is identified by its southernmost core point, given as
    `hotspot_latitude` and `hotspot_longitude`.
    """
    threshold = LinkThreshold(radius_m)
    search = RadiusSearch(radius_m, cell_radii=3)
    places = (
        count_places(photos)
        .withColumn("time", F.lit(0))
        .withColumn("cell", threshold.cell())
    )
    places = _mark_core(materialise(places), search, min_photos)
    core_points = places.filter("core")
    non_core_points = _attach_to_core(
        places.filter(~F.col("core")), core_points, search
    )
    classified = core_points.select(
        *COORDINATE_COLUMNS, "n", "cell", F.lit("core").alias("role")
    ).union(non_core_points)
    return materialised_lookup_join(
        classified, _label_core_cells(core_points, threshold), ["cell"], "left"
    ).drop("cell")


def _mark_core(places: DataFrame, search: RadiusSearch, min_photos: int) -> DataFrame:
    """Add the `core` flag. All points in dense cells are core; only the rest need a search."""
    dense_cells = (
        places.groupBy("cell")
        .agg((F.sum("n") >= min_photos).alias("core"))
        .filter("core")
    )
    flagged = materialise(
        materialised_lookup_join(places, dense_cells, ["cell"], "left")
    )
    unresolved = flagged.filter(F.isnull("core")).select(
        *COORDINATE_COLUMNS, "n", "time", "cell"
    )
    query_points = unresolved.toDF(*CENTRE_COORDINATE_COLUMNS, "own", "time", "cell")
    resolved = (
        search.join(places.select(*COORDINATE_COLUMNS, "n"), query_points)
        .groupBy(query_points.columns)
        .agg(F.sum("n") >= min_photos)
        .toDF(*unresolved.columns, "core")
    )
    return flagged.filter("core").unionByName(materialise(resolved))


def _attach_to_core(
    places: DataFrame, core_points: DataFrame, search: RadiusSearch
) -> DataFrame:
    """Return each point with `n`, the `cell` of its nearest core point in range, and its `role`."""
    query_points = places.select(*COORDINATE_COLUMNS, "n").toDF(
        *CENTRE_COORDINATE_COLUMNS, "own"
    )
    candidate = F.struct("distance_m", *COORDINATE_COLUMNS, "cell").alias("candidate")
    nearest = (
        search.join(core_points.select(*COORDINATE_COLUMNS, "cell"), query_points)
        .select(*query_points.columns, candidate)
        .unionByName(query_points, allowMissingColumns=True)
        .groupBy(query_points.columns)
        .agg(F.min("candidate")["cell"].alias("cell"))
    )
    role = F.when(F.isnull("cell"), "noise").otherwise("border")
    return materialise(nearest).withColumn("role", role)


def _label_core_cells(core_points: DataFrame, threshold: LinkThreshold) -> DataFrame:
    """Label each cell that contains core points with the coordinates identifying its hotspot."""
    cells = core_points.groupBy("cell").agg(
        F.min(F.struct(*COORDINATE_COLUMNS)).alias("first")
    )
    cells = materialise(_with_component(cells, core_points, threshold))
    hotspot_labels = cells.groupBy("component").agg(
        *(F.min("first")[axis].alias(f"hotspot_{axis}") for axis in COORDINATE_COLUMNS)
    )
    return materialised_lookup_join(
        cells.drop("first"), hotspot_labels, ["component"]
    ).drop("component")


def photo_events(
    photos: DataFrame,
    radius_m: float = 500.0,
    seconds: int = 3600,
    min_photos: int = 10,
) -> DataFrame:
    """Detect events: groups of at least `min_photos` photos transitively linked in space and time.

    Return one row per event with its first photo, last capture time, photo count and centroid.
    """
    threshold = LinkThreshold(radius_m, seconds * 1_000_000)
    points = count_places(photos, "taken_at").withColumn(
        "time", wall_clock_micros("taken_at")
    )
    points = materialise(points.withColumn("cell", threshold.cell()))
    agg_exprs = [
        F.min("first").alias("first"),
        F.max("last_taken_at").alias("last_taken_at"),
        F.sum("n").alias("n"),
        *(weighted_mean(axis).alias(axis) for axis in COORDINATE_COLUMNS),
    ]
    boundary_cols = {
        "first": F.struct("taken_at", *COORDINATE_COLUMNS),
        "last_taken_at": F.col("taken_at"),
    }
    cells = points.withColumns(boundary_cols).groupBy("cell").agg(*agg_exprs)
    events = (
        _with_component(cells, points, threshold).groupBy("component").agg(*agg_exprs)
    )
    return events.filter(F.col("n") >= min_photos).select(
        *(
            F.col("first")[name].alias(f"first_{name}")
            for name in ("taken_at", *COORDINATE_COLUMNS)
        ),
        "last_taken_at",
        "n",
        *COORDINATE_COLUMNS,
    )


def _with_component(
    cells: DataFrame, points: DataFrame, threshold: LinkThreshold
) -> DataFrame:
    joined = cells.join(connect_cells(points, threshold), "cell", "left")
    return joined.withColumn("component", F.coalesce("component", "cell"))
