"""Photo density jobs: top locations, grid counts, density peaks, hotspots and events."""

from pyspark.sql import DataFrame, SparkSession

from geoseason.operators import density, neighbours, places
from geoseason.operators.nearest_places import find_nearest_neighbours
from geoseason.operators.significance import compute_gi_star_scores
from geoseason.plans.inputs import Inputs


def top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 exact coordinates by photo count (landmarks, albums, default map pins)."""
    return places.top_places(Inputs(spark, data_dir).photos())


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of the archive at four zoom levels."""
    return places.density_grid(Inputs(spark, data_dir).photos())


def photos_near_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the photos within 250 and 1000 metres of each street-level centre."""
    inputs = Inputs(spark, data_dir)
    return neighbours.count_nearby(inputs.places(), inputs.table("fine_centres"))


def density_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move each street-level centre to its local photo density peak using mean shift."""
    inputs = Inputs(spark, data_dir)
    return neighbours.mean_shift(inputs.places(), inputs.table("fine_centres"))


def density_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each location to a hotspot of arbitrary shape, or label it as noise (DBSCAN)."""
    return density.density_hotspots(Inputs(spark, data_dir).photos())


def photo_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect one-off events: groups of photos close in both location and timestamp."""
    return density.photo_events(Inputs(spark, data_dir).dated_photos())


def significant_cells_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each grid cell and month for a statistically significant concentration of locations."""
    return compute_gi_star_scores(Inputs(spark, data_dir).dated_photos())


def neighbouring_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each photographed location, with no distance limit."""
    return find_nearest_neighbours(Inputs(spark, data_dir).places())
