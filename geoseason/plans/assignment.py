"""Jobs for distances to centres, nearest-centre assignment and centroids of labelled groups."""

from pyspark.sql import DataFrame, SparkSession

from geoseason.functions import distance
from geoseason.functions.coordinates import (
    CENTRE_COORDINATE_COLUMNS,
    COORDINATE_COLUMNS,
)
from geoseason.operators import cleaning, evaluation, places
from geoseason.operators.joins import materialised_lookup_join, lookup_join
from geoseason.operators.nearest import (
    CENTRE_SCALED,
    nearest_by_place,
    nearest_by_season,
)
from geoseason.operators.scaling import SCALED_COLUMNS, scale_features
from geoseason.plans.inputs import Inputs
from geoseason.sources.tables import PHOTO_COLUMNS


def geo_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metres from each labelled point to its assigned centre, or null if there is none."""
    inputs = Inputs(spark, data_dir)
    centres = inputs.table("centres_2d").toDF("cluster_id", *CENTRE_COORDINATE_COLUMNS)
    joined = lookup_join(inputs.filed_points(), centres, ["cluster_id"], "left")
    distance_m = distance.metres_between(COORDINATE_COLUMNS, CENTRE_COORDINATE_COLUMNS)
    return joined.select("point_id", "cluster_id", distance_m.alias("distance_m"))


def seasonal_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dated, labelled point's scaled distance to its group's seasonal centroid."""
    points = scale_features(
        cleaning.filter_geotagged_with_time(Inputs(spark, data_dir).filed_points())
    )
    means = places.seasonal_group_means(points)
    # The circular mean is undefined if a group's seasons cancel out; its points get a null distance.
    centres = means.select("cluster_id", "lat_s", "lon_s", "circular_season")
    joined = materialised_lookup_join(
        points, centres.toDF("cluster_id", *CENTRE_SCALED), ["cluster_id"]
    )
    scaled_distance = distance.seasonal_distance(SCALED_COLUMNS, CENTRE_SCALED)
    return joined.select("point_id", "cluster_id", scaled_distance.alias("distance"))


def nearest_centroid_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each photo to its nearest supplied centre, with the distance in metres."""
    inputs = Inputs(spark, data_dir)
    return inputs.in_hotspots(inputs.photos()).select(
        "photo_id", *COORDINATE_COLUMNS, "cluster_id", "distance_m"
    )


def nearest_centroid_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dated photo to its nearest supplied centre by location and time of year."""
    inputs = Inputs(spark, data_dir)
    assignments = nearest_by_season(
        scale_features(inputs.dated_photos()), inputs.centres_3d()
    )
    return assignments.select(*PHOTO_COLUMNS, "cluster_id", "distance")


def nearest_fine_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each photo to its exact nearest street-level centre, out of potentially millions."""
    inputs = Inputs(spark, data_dir)
    assignments = nearest_by_place(inputs.photos(), inputs.table("fine_centres"))
    return assignments.select(
        "photo_id", *COORDINATE_COLUMNS, "cluster_id", "distance_m"
    )


def group_means_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and mean position of each group of labelled points."""
    return places.group_means(Inputs(spark, data_dir).filed_points())


def group_means_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled group's scaled centroid, with arithmetic and circular season means."""
    points = cleaning.filter_geotagged_with_time(Inputs(spark, data_dir).filed_points())
    return places.seasonal_group_means(scale_features(points))


def audit_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled points that are not assigned to their nearest supplied centre."""
    inputs = Inputs(spark, data_dir)
    return evaluation.find_misassigned_points(
        inputs.filed_points(), inputs.table("centres_2d")
    )
