"""Jobs that sample and summarise the photo archive and select initial centres from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.operators import seeding
from geoseason.operators.evaluation import centre_costs
from geoseason.operators.kmeans import DEFAULT_K
from geoseason.operators.places import count_places
from geoseason.operators.sampling import sample_rows
from geoseason.operators.scaling import SCALED_COLUMNS, Bounds, select_seasonal_features
from geoseason.operators.selection import fit_on_sample
from geoseason.operators.summary import summarise
from geoseason.plans.inputs import Inputs
from geoseason.sources.scratch import cached
from geoseason.sources.tables import PHOTO_COLUMNS

DRAWS_PER_HOTSPOT = 100


def sample_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 16 photos."""
    return sample_rows(
        Inputs(spark, data_dir).photos().select(*PHOTO_COLUMNS), DEFAULT_K
    )


def sample_per_hotspot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of up to 100 photos per hotspot, with sampling weights."""
    inputs = Inputs(spark, data_dir)
    members_df = inputs.in_hotspots(inputs.photos()).select(
        "cluster_id", "photo_id", *COORDINATE_COLUMNS
    )
    sample_df = sample_rows(members_df, DRAWS_PER_HOTSPOT, per=["cluster_id"])
    weight = F.col("n") / F.least("n", F.lit(DRAWS_PER_HOTSPOT))
    return sample_df.withColumnRenamed("total", "n").withColumn("weight", weight)


def seed_centroids_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick 16 random distinct locations as initial centres; `places` is the location count."""
    with cached(Inputs(spark, data_dir).places()) as places_df:
        seeds_df = seeding.random_starts(places_df)
        place_count = places_df.count()
    return seeds_df.withColumn("places", F.lit(place_count).cast("long"))


def seed_centroids_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick 16 random initial centres, pairing each distinct location with another photo's season."""
    photos_df = Inputs(spark, data_dir).dated_photos()
    bounds = Bounds.of(count_places(photos_df))
    seeds_df = bounds.scale(
        seeding.seasonal_starts(select_seasonal_features(photos_df))
    )
    return seeds_df.select(
        "cluster_id", *SCALED_COLUMNS, F.lit(bounds.n).cast("long").alias("places")
    )


def spread_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 16 well-separated initial centres with the photo count and cost of each."""
    photos_df = Inputs(spark, data_dir).photos()
    return centre_costs(photos_df, seeding.spread_starts(photos_df))


def kmeans_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on a sample, then compute exact photo counts and costs on the whole archive."""
    inputs = Inputs(spark, data_dir)
    initial_centres = inputs.centres_2d()
    centres = fit_on_sample(inputs.photos(), initial_centres)
    return centre_costs(
        inputs.photos(), centres, dropped=initial_centres.keys() - centres.keys()
    )


def summarise_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a coreset of at most 1000 weighted points that approximates the cost of any centres."""
    return summarise(Inputs(spark, data_dir).photos()).table(spark)
