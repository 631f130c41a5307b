"""Summary statistics for hotspots, computed from member rows assigned by `operators.nearest`.

Members are partially aggregated before any shuffle, so a dominant hotspot does not cause skew.
Unpartitioned windows run over only one row per hotspot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoseason.functions.columns import weighted_mean
from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.functions.seasons import season_offset
from geoseason.operators.joins import materialised_lookup_join
from geoseason.operators.scaling import QUANTILE_ACCURACY

# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def summarise_hotspots(places: DataFrame) -> DataFrame:
    """Return each hotspot's photo and place counts, share, distance statistics and bounding box.

    The input has one row per member place, with its photo count `n`.
    """
    return places.groupBy("cluster_id").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("places"),
        (F.sum("n") / F.sum(F.sum("n")).over(Window.partitionBy())).alias("share"),
        weighted_mean("distance_m").alias("mean_distance_m"),
        F.max("distance_m").alias("max_distance_m"),
        F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"),
        F.max("longitude").alias("lon_max"),
    )


def summarise_seasonal_hotspots(members: DataFrame) -> DataFrame:
    """Return each seasonal hotspot's photo count, season range and squared error per axis."""
    offset = season_offset("season", "centre_season")
    return members.groupBy("cluster_id").agg(
        F.count("*").alias("n"),
        F.min(offset).alias("min_offset"),
        F.max(offset).alias("max_offset"),
        F.sum(F.pow(F.col("lat_s") - F.col("centre_lat_s"), 2)).alias("lat_cost"),
        F.sum(F.pow(F.col("lon_s") - F.col("centre_lon_s"), 2)).alias("lon_cost"),
        F.sum(F.pow(offset, 2)).alias("season_cost"),
    )


def cross_tabulate(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Count rows per label pair, with `share_of_<label>` for each. Null counts as a label."""
    counts = df.groupBy(first_col, second_col).agg(F.count("*").alias("n"))
    return counts.withColumns(
        {
            f"share_of_{label}": F.col("n") / F.sum("n").over(Window.partitionBy(label))
            for label in (first_col, second_col)
        }
    )


def closest_places(places: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` member places nearest to each hotspot's centre, with their `rank`.

    Spark applies the rank limit within each task before the shuffle.
    """
    window = Window.partitionBy("cluster_id").orderBy("distance_m", *COORDINATE_COLUMNS)
    return places.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= limit
    )


def outliers(members: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return members whose distance from the centre exceeds their hotspot's `limit_m`.

    The limit is the mean distance plus `num_stddevs` standard deviations.
    """
    threshold = F.avg("distance_m") + num_stddevs * F.stddev_pop("distance_m")
    # When all distances are equal, floating-point error can put their mean slightly below them.
    thresholds = members.groupBy("cluster_id").agg(
        F.greatest(threshold, F.min("distance_m")).alias("limit_m")
    )
    with_threshold = materialised_lookup_join(members, thresholds, ["cluster_id"])
    return with_threshold.filter(F.col("distance_m") > F.col("limit_m"))


def radii(members: DataFrame, percentiles: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Estimate the radius that contains each given percentage of a hotspot's members."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = members.groupBy("cluster_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("distance_m", probabilities, QUANTILE_ACCURACY).alias(
            "radii"
        ),
    )
    exploded_radii = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "radii"))
    return quantiles.select("*", exploded_radii.alias("percentile", "radius_m")).select(
        "cluster_id", "percentile", "n", "radius_m"
    )


def estimate_distinct_counts(members: DataFrame) -> DataFrame:
    """Estimate each hotspot's distinct places and ids, per capture year and overall ('all').

    One HyperLogLog sketch is built per year, and 'all' is the union of the yearly sketches.
    """
    yearly_sketches = members.groupBy(
        "cluster_id", F.year("taken_at").cast("string").alias("year")
    ).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(F.xxhash64(*COORDINATE_COLUMNS), SKETCH_BITS).alias("places"),
        F.hll_sketch_agg(F.xxhash64("photo_id"), SKETCH_BITS).alias("distinct_ids"),
    )
    estimates = (
        _merged_estimate(name).alias(name) for name in ("places", "distinct_ids")
    )
    return (
        yearly_sketches.withColumn(
            "period", F.explode(F.array_compact(F.array("year", F.lit("all"))))
        )
        .groupBy("cluster_id", "period")
        .agg(F.sum("n").alias("n"), *estimates)
    )


def _merged_estimate(sketch_col: str) -> Column:
    """Estimate the distinct count from a column of sketches, independently of row order.

    A sketch built in a single pass uses an estimator that depends on insertion order. Merging it
    with itself forces an estimate based only on its registers.
    """
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))
