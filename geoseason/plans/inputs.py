"""Input tables and filtered views shared by most jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoseason.operators import cleaning
from geoseason.operators.nearest import collect_centres, nearest_by_place
from geoseason.operators.places import count_places
from geoseason.operators.spaces import FLAT_MAP, SEASONAL, Centres
from geoseason.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in a data directory."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table without filtering or cleaning it."""
        return read_table(self.spark, self.data_dir, name)

    def lines(self) -> DataFrame:
        """Read the raw export lines."""
        return self.table("photo_lines")

    def photos(self) -> DataFrame:
        """Return the archive's photos with valid coordinates, including duplicates."""
        return cleaning.filter_geotagged(self.table("photos"))

    def dated_photos(self) -> DataFrame:
        """Return the subset of `photos` with a capture time."""
        return cleaning.filter_geotagged_with_time(self.table("photos"))

    def places(self) -> DataFrame:
        """Return the distinct locations in `photos`, each with its photo count `n`."""
        return count_places(self.photos())

    def filed_points(self) -> DataFrame:
        """Return the hand-labelled points with valid coordinates and a non-null label."""
        return cleaning.filter_geotagged(self.table("labelled_points")).filter(
            F.isnotnull("cluster_id")
        )

    def centres_2d(self) -> Centres:
        """Collect the supplied 2D centroids (latitude and longitude)."""
        return collect_centres(self.table("centres_2d"), FLAT_MAP)

    def centres_3d(self) -> Centres:
        """Collect the supplied 3D centroids (scaled coordinates and season)."""
        return collect_centres(self.table("centres_3d"), SEASONAL)

    def in_hotspots(self, points: DataFrame) -> DataFrame:
        """Assign each point to the nearest supplied 2D centroid."""
        return nearest_by_place(points, self.table("centres_2d"))
