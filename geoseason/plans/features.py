"""Feature jobs: coordinate bounds, and 0-100 min-max scaling and unscaling of photos and centroids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoseason.functions import seasons
from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.operators import calendars, scaling
from geoseason.operators.scaling import Bounds
from geoseason.plans.inputs import Inputs
from geoseason.sources.results import write_centres
from geoseason.sources.scratch import scratch_path
from geoseason.sources.tables import PHOTO_COLUMNS


def coordinate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum latitude and longitude in the archive."""
    return scaling.coordinate_bounds(Inputs(spark, data_dir).photos())


def extreme_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the northernmost, southernmost, easternmost and westernmost photos."""
    return scaling.find_extreme_photos(Inputs(spark, data_dir).photos())


def approx_robust_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact bounds with the 1st and 99th percentiles to show how outliers affect scaling."""
    return scaling.estimate_robust_bounds(Inputs(spark, data_dir).dated_photos())


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each photo's coordinates to 0-100 using the archive's bounds."""
    photos = Inputs(spark, data_dir).photos().select("photo_id", *COORDINATE_COLUMNS)
    return Bounds.of(photos).scale(photos)


def minmax_unscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each photo's scaled coordinates and their inverse transform back to degrees."""
    photos = Inputs(spark, data_dir).photos()
    bounds = Bounds.of(photos)
    return bounds.unscale(bounds.scale(photos).select("photo_id", "lat_s", "lon_s"))


def time_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated photo's milliseconds since the start of the year and its season value."""
    photos = Inputs(spark, data_dir).dated_photos()
    return scaling.with_time_of_year(photos.select("photo_id", "taken_at"))


def season_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each dated photo's season value as a date without a year."""
    photos = time_of_year(spark, data_dir).drop("year_ms")
    return photos.withColumn("season_label", seasons.season_label("season"))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each dated photo's coordinates and time of year to a common 0-100 range."""
    return scaling.scale_features(
        Inputs(spark, data_dir).dated_photos().select(*PHOTO_COLUMNS)
    )


def write_centroids_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscale the supplied seasonal centroids using the archive's bounds and write them to a file."""
    inputs = Inputs(spark, data_dir)
    bounds = Bounds.of(inputs.dated_photos())
    decoded = bounds.decode(inputs.table("centres_3d").filter(F.lit(bounds.n > 0)))
    write_centres(decoded, scratch_path(spark, "centres"))
    return decoded.select("cluster_id", *COORDINATE_COLUMNS, "season_label")


def season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photos per day of the year, aggregated across all years."""
    return calendars.season_calendar(Inputs(spark, data_dir).dated_photos())
