"""Machine learning jobs: Gaussian mixture hotspots, and label and season prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoseason.functions.seasons import season_label
from geoseason.operators import cleaning, prediction
from geoseason.operators.mixtures import HotspotMixtureEstimator
from geoseason.plans.inputs import Inputs


def gaussian_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 16-component Gaussian mixture over locations, so hotspots can vary in size and shape."""
    return HotspotMixtureEstimator().by_place(Inputs(spark, data_dir).photos())


def seasonal_mixture_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 16 mixture components over location and time of year, each with its own spread and season."""
    mixture = HotspotMixtureEstimator().by_place_and_season(
        Inputs(spark, data_dir).dated_photos()
    )
    return mixture.withColumn("season_label", season_label("season"))


def predict_point_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a label for every point from the training split, with 20% held out for testing."""
    points = prediction.split_train_test(
        cleaning.filter_geotagged(Inputs(spark, data_dir).table("labelled_points"))
    )
    prototypes = prediction.fit_label_prototypes(
        points.filter(F.col("role") == "train")
    )
    predictions = prediction.predict_labels(points, prototypes)
    return predictions.select("point_id", "cluster_id", "role", "predicted_id")


def predict_place_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the time of year at each location, for imputing the season of undated photos."""
    return prediction.predict_seasons(Inputs(spark, data_dir).photos())
