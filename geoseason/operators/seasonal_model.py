"""Seasonal hotspot model that can be persisted, refitted and used to score new photos."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from geoseason.operators.kmeans import FitState, KMeans
from geoseason.operators.nearest import collect_centres, nearest_by_season
from geoseason.operators.scaling import Bounds
from geoseason.operators.spaces import SEASONAL, Centres
from geoseason.sources.files import SharedPath
from geoseason.sources.journal import Journal

SEASONAL_KMEANS = KMeans(SEASONAL)


@dataclass(frozen=True)
class SeasonalModel:
    """Fitted centres in scaled feature space, and the bounds used for scaling."""

    bounds: Bounds
    fit: FitState

    @classmethod
    def train(
        cls,
        photos: DataFrame,
        initial_centres: Centres,
        kmeans: KMeans = SEASONAL_KMEANS,
    ) -> "SeasonalModel":
        """Scale dated photos by their own bounds and fit k-means from scaled initial centres."""
        bounds = Bounds.of(photos)
        with kmeans.prepared(bounds.encode(photos)) as points:
            return cls(bounds, kmeans.fit(points, initial_centres))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SeasonalModel | None":
        """Load the latest fully saved model from `model_dir`, or return None if there is none."""
        record = Journal(SharedPath(spark, model_dir)).latest()
        if record is None:
            return None
        fit = record["fit"]
        cluster_fields = {
            name: {
                int(cluster_id): convert(value)
                for cluster_id, value in fit[name].items()
            }
            for name, convert in (("centres", tuple), ("sizes", int), ("shifts", float))
        }
        return cls(Bounds(**record["bounds"]), FitState(**fit | cluster_fields))

    def refit(
        self, photos: DataFrame, kmeans: KMeans = SEASONAL_KMEANS
    ) -> "SeasonalModel":
        """Fit a new model on dated photos, warm-starting from this model's centres.

        The centres are converted back to degrees, then rescaled to the new photos' bounds.
        """
        bounds = Bounds.of(photos)
        initial_centres = collect_centres(
            bounds.scale(self.centres(photos.sparkSession)), SEASONAL
        )
        with kmeans.prepared(bounds.encode(photos)) as points:
            return SeasonalModel(bounds, kmeans.fit(points, initial_centres))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save this model as the latest version in `model_dir`."""
        Journal(SharedPath(spark, model_dir)).write(asdict(self))

    def centres(self, spark: SparkSession) -> DataFrame:
        """Return the fitted centres, adding their coordinates in degrees and a `season_label`."""
        return self.bounds.decode(SEASONAL_KMEANS.table(spark, self.fit))

    def score(self, photos: DataFrame) -> DataFrame:
        """Add `cluster_id`, `distance` and `outside_bounds` to dated photos."""
        assignments = nearest_by_season(self.bounds.encode(photos), self.fit.centres)
        return assignments.withColumn("outside_bounds", ~self.bounds.contains())
