"""k-means jobs initialised from supplied centroids: single iterations, full fits and variants."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.operators import cleaning, convergence
from geoseason.operators.kmeans import FitState, KMeans
from geoseason.operators.kmeans_many import fit_many
from geoseason.operators.nearest import collect_centre_sets
from geoseason.operators.places import count_places
from geoseason.operators.scaling import SCALED_COLUMNS, scale_features
from geoseason.operators.seasonal_model import SeasonalModel
from geoseason.operators.spaces import FLAT_MAP, GLOBE, SEASONAL, Centres
from geoseason.operators.trimming import fit_trimmed
from geoseason.plans.inputs import Inputs
from geoseason.sources.results import write_centres
from geoseason.sources.scratch import scratch_path
from geoseason.sources.tables import create_small_table

# Weighted k-means over distinct locations, using each location's photo count as its weight.
BY_PLACE = KMeans(weight="n")
OUTCOME = ("iterations", "converged")
SUB_HOTSPOTS = 4


def refine_centroids_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration from the supplied centroids and return each centroid with its shift."""
    inputs = Inputs(spark, data_dir)
    kmeans = KMeans(max_steps=1)
    centroids = kmeans.table(spark, kmeans.fit(inputs.photos(), inputs.centres_2d()))
    return centroids.withColumnRenamed("shift", "shift_m").drop("iterations")


def refine_centroids_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration from the supplied seasonal centroids and return each with its shift."""
    inputs = Inputs(spark, data_dir)
    kmeans = KMeans(SEASONAL, max_steps=1)
    state = kmeans.fit(scale_features(inputs.dated_photos()), inputs.centres_3d())
    return kmeans.table(spark, state).drop("iterations")


def converged_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the supplied centroids have converged on the archive."""
    return convergence.verdict(
        refine_centroids_2d(spark, data_dir), "shift_m", FLAT_MAP.threshold
    )


def converged_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the supplied seasonal centroids have converged on the archive."""
    return convergence.verdict(
        refine_centroids_3d(spark, data_dir), "shift", SEASONAL.threshold
    )


def kmeans_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's photos by location."""
    inputs = Inputs(spark, data_dir)
    return _fit_places(inputs.photos(), inputs.centres_2d())


def kmeans_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive by location and time of year, returning centroids scaled to 0-100."""
    inputs = Inputs(spark, data_dir)
    model = SeasonalModel.train(inputs.dated_photos(), inputs.centres_3d())
    return model.centres(spark).select("cluster_id", *SCALED_COLUMNS, "n", *OUTCOME)


def kmeans_globe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive on a sphere, so clusters can span the antimeridian and the poles."""
    inputs = Inputs(spark, data_dir)
    return _fit_places(
        inputs.photos(), inputs.centres_2d(), replace(BY_PLACE, space=GLOBE)
    )


def write_centroids_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `kmeans_2d` centroids to a CSV file and read it back."""
    path = scratch_path(spark, "centres")
    write_centres(kmeans_2d(spark, data_dir), path)
    return spark.read.csv(path, "latitude double, longitude double")


def kmeans_trace_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost, reassignments and centroid shift for each iteration of `kmeans_2d`."""
    inputs = Inputs(spark, data_dir)
    with BY_PLACE.prepared(inputs.places()) as locations:
        return convergence.trace_convergence(BY_PLACE, locations, inputs.centres_2d())


def kmeans_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster distinct locations unweighted, so albums and default geotags do not bias centroids."""
    inputs, kmeans = Inputs(spark, data_dir), KMeans()
    state, cluster_stats = FitState(inputs.centres_2d()), []
    with kmeans.prepared(inputs.places(), "n") as locations:
        while not kmeans.finished(state):
            cluster_stats = kmeans.tally(
                locations, state.centres, extra=[F.sum("n").alias("photos")]
            )
            state = kmeans.advance(state, cluster_stats)
    photo_counts = [
        (stats.cluster_id, stats.details["photos"]) for stats in cluster_stats
    ]
    return (
        kmeans.table(spark, state)
        .withColumnRenamed("n", "places")
        .join(
            create_small_table(spark, photo_counts, "cluster_id bigint, n bigint"),
            "cluster_id",
        )
        .select("cluster_id", *COORDINATE_COLUMNS, "places", "n", *OUTCOME)
    )


def kmeans_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run trimmed k-means, excluding the farthest 1% of photos in each iteration."""
    inputs = Inputs(spark, data_dir)
    with BY_PLACE.prepared(inputs.places()) as locations:
        state, trimmed_count = fit_trimmed(BY_PLACE, locations, inputs.centres_2d())
    trimmed_col = F.lit(trimmed_count).cast("long").alias("trimmed")
    return BY_PLACE.table(spark, state).select(
        "cluster_id", *COORDINATE_COLUMNS, "n", trimmed_col, *OUTCOME
    )


def kmeans_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit street-level hotspots from up to millions of initial centroids."""
    inputs = Inputs(spark, data_dir)
    return fit_many(inputs.photos(), inputs.table("fine_centres"))


def kmeans_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate k-means model for each calendar month."""
    inputs = Inputs(spark, data_dir)
    photos = inputs.dated_photos().withColumn("month", F.month("taken_at"))
    with BY_PLACE.prepared(count_places(photos, "month"), "month") as locations:
        states = BY_PLACE.fit_groups(
            locations, "month", dict.fromkeys(range(1, 13), inputs.centres_2d())
        )
    return BY_PLACE.tables(spark, states, "month int").drop("shift")


def sub_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each hotspot into up to four sub-clusters, seeded at its most photographed locations."""
    inputs = Inputs(spark, data_dir)
    assignments = inputs.in_hotspots(inputs.places()).withColumnRenamed(
        "cluster_id", "parent_id"
    )
    rank_window = Window.partitionBy("parent_id").orderBy(
        F.desc("n"), *COORDINATE_COLUMNS
    )
    with BY_PLACE.prepared(assignments, "parent_id") as locations:
        # Filter directly on the rank so Spark keeps only each task's top rows before the shuffle.
        ranked = locations.withColumn("rank", F.row_number().over(rank_window))
        rank = F.col("rank")
        top_locations = ranked.filter(rank <= SUB_HOTSPOTS).withColumn(
            "cluster_id", rank - 1
        )
        initial_centroids = collect_centre_sets(top_locations, "parent_id", FLAT_MAP)
        states = BY_PLACE.fit_groups(locations, "parent_id", initial_centroids)
    sub_id = F.col("cluster_id").cast("int").alias("sub_id")
    centroids = BY_PLACE.tables(spark, states, "parent_id bigint")
    return centroids.select("parent_id", sub_id, *COORDINATE_COLUMNS, "n", "iterations")


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare centroids fitted to the archive and to new export lines from the same initialisation."""
    inputs = Inputs(spark, data_dir)
    archived_photos = inputs.photos().select(
        *COORDINATE_COLUMNS, F.lit(False).alias("is_new")
    )
    new_photos = cleaning.parse_photos_2d(inputs.lines()).select(
        *COORDINATE_COLUMNS, F.lit(True)
    )
    initial_centroids = dict.fromkeys((False, True), inputs.centres_2d())
    with BY_PLACE.prepared(
        count_places(archived_photos.union(new_photos), "is_new"), "is_new"
    ) as locations:
        states = BY_PLACE.fit_groups(locations, "is_new", initial_centroids)
    old_centroids, new_centroids = (
        BY_PLACE.table(spark, states[is_new]) for is_new in (False, True)
    )
    return convergence.compare_centres(old_centroids, new_centroids)


def _fit_places(
    photos: DataFrame, start: Centres, kmeans: KMeans = BY_PLACE
) -> DataFrame:
    with kmeans.prepared(count_places(photos)) as locations:
        return kmeans.table(photos.sparkSession, kmeans.fit(locations, start)).drop(
            "shift"
        )
