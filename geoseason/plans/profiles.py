"""Jobs that profile the hotspots formed by assigning photos to the supplied centres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.operators import calendars, cleaning, medians, profiles
from geoseason.operators.nearest import assign, nearest_by_place
from geoseason.operators.outlines import compute_convex_hulls
from geoseason.operators.scaling import scale_features
from geoseason.operators.spaces import SEASONAL
from geoseason.plans.inputs import Inputs


def cluster_members_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotspot's photo and location counts, distance statistics and bounding box."""
    inputs = Inputs(spark, data_dir)
    return profiles.summarise_hotspots(inputs.in_hotspots(inputs.places()))


def cluster_members_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seasonal hotspot's size, season range and cost per axis."""
    inputs = Inputs(spark, data_dir)
    members_df = assign(
        scale_features(inputs.dated_photos()), inputs.centres_3d(), SEASONAL
    )
    return profiles.summarise_seasonal_hotspots(members_df)


def compare_2d_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate spatial and seasonal hotspots; undated photos get a null seasonal hotspot."""
    inputs = Inputs(spark, data_dir)
    dated_df = assign(
        scale_features(inputs.dated_photos()), inputs.centres_3d(), SEASONAL
    )
    undated_df = (
        inputs.photos()
        .filter(~cleaning.has_time())
        .select(*COORDINATE_COLUMNS, F.lit(None))
    )
    photos_df = dated_df.select(
        *COORDINATE_COLUMNS, F.col("cluster_id").alias("3d")
    ).union(undated_df)
    labelled_df = inputs.in_hotspots(photos_df).withColumnRenamed("cluster_id", "2d")
    crosstab_df = profiles.cross_tabulate(labelled_df, "2d", "3d")
    return crosstab_df.withColumnsRenamed({"2d": "cluster_2d", "3d": "cluster_3d"})


def hotspot_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotspot's monthly photo share and its lift relative to the whole archive."""
    inputs = Inputs(spark, data_dir)
    return calendars.month_profile(inputs.in_hotspots(inputs.dated_photos()))


def hotspot_peak_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 30-day window of the year for each street-level centre."""
    inputs = Inputs(spark, data_dir)
    return calendars.peak_window(
        nearest_by_place(inputs.dated_photos(), inputs.table("fine_centres"))
    )


def hotspot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each hotspot's size and mean position."""
    inputs = Inputs(spark, data_dir)
    return calendars.yearly_drift(inputs.in_hotspots(inputs.dated_photos()))


def representative_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one photo from each of the ten distinct locations nearest to each centre."""
    inputs = Inputs(spark, data_dir)
    agg_exprs = F.count("*").alias("n"), F.min("photo_id").alias("photo_id")
    closest_df = profiles.closest_places(
        inputs.in_hotspots(inputs.photos().groupBy(*COORDINATE_COLUMNS).agg(*agg_exprs))
    )
    return closest_df.select(
        "cluster_id", "rank", *COORDINATE_COLUMNS, "distance_m", "n", "photo_id"
    )


def outlier_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find photos unusually far from their hotspot's centre, such as those with wrong geotags."""
    inputs = Inputs(spark, data_dir)
    outliers_df = profiles.outliers(inputs.in_hotspots(inputs.photos()))
    return outliers_df.select(
        "photo_id", *COORDINATE_COLUMNS, "cluster_id", "distance_m", "limit_m"
    )


def hotspot_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotspot's convex hull as a polygon for drawing on a map."""
    inputs = Inputs(spark, data_dir)
    return compute_convex_hulls(inputs.in_hotspots(inputs.photos()))


def cluster_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotspot's geometric median, which minimises total distance to its photos."""
    inputs = Inputs(spark, data_dir)
    return medians.cluster_medians(inputs.in_hotspots(inputs.photos()))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hotspot's distinct location and ID counts, per year and overall."""
    inputs = Inputs(spark, data_dir)
    return profiles.estimate_distinct_counts(inputs.in_hotspots(inputs.photos()))


def approx_cluster_radii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the radii that contain 50%, 90% and 99% of each hotspot's photos."""
    inputs = Inputs(spark, data_dir)
    return profiles.radii(inputs.in_hotspots(inputs.photos()))
