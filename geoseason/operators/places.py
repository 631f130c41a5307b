"""Aggregate counts and means by exact place, grid cell or label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoseason.functions.columns import floor_div, weighted_mean
from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.functions.seasons import season_angle, season_from_vector
from geoseason.operators.joins import lookup_join
from geoseason.operators.scaling import SCALED_COLUMNS
from geoseason.operators.spaces import Centres

# The circular mean of seasons is treated as undefined below this mean resultant length.
MIN_RESULTANT_LENGTH = 1e-9


def count_places(photos: DataFrame, *keys: str) -> DataFrame:
    """Count photos as `n`, grouped by exact coordinates and any additional keys.

    Partial aggregation runs before the shuffle, so a hot key such as a default map pin produces
    only one row per task.
    """
    return photos.groupBy(*COORDINATE_COLUMNS, *keys).agg(F.count("*").alias("n"))


def mean_place(places: DataFrame) -> Centres:
    """Return one centre at the `n`-weighted mean position, or no centres if there are no photos."""
    mean = places.agg(*map(weighted_mean, COORDINATE_COLUMNS)).first()
    return {} if mean[0] is None else {0: tuple(mean)}


def top_places(photos: DataFrame, limit: int = 100) -> DataFrame:
    """Rank the top places by photo count, with distinct id and day counts and share of photos."""
    order_by = (F.desc("n"), *COORDINATE_COLUMNS)
    top_counts = count_places(photos).orderBy(*order_by).limit(limit)
    ranked = top_counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order_by))
    )
    # Distinct counts are expensive, so compute them only for the top places.
    return (
        lookup_join(photos, ranked, COORDINATE_COLUMNS, table_rows=limit)
        .groupBy("rank", *COORDINATE_COLUMNS, "n")
        .agg(
            F.count_distinct("photo_id").alias("distinct_ids"),
            F.count_distinct(F.col("taken_at").cast("date")).alias("n_days"),
        )
        .withColumn("share", F.col("n") / photos.select(F.count("*")).scalar())
    )


def density_grid(
    photos: DataFrame, levels: Sequence[int] = (1, 8, 64, 512)
) -> DataFrame:
    """Compute the photo count and mean position per grid cell at each level (cells per degree).

    Photos are aggregated once at the finest level and then rolled up, so every level must divide
    the finest one.
    """
    finest_level = max(levels)
    if any(finest_level % level for level in levels):
        raise ValueError("Every level must divide the finest one.")
    cells = photos.groupBy(
        F.floor(F.col("latitude") * finest_level).alias("lat_cell"),
        F.floor(F.col("longitude") * finest_level).alias("lon_cell"),
    ).agg(
        F.count("*").alias("n"),
        *(F.avg(axis).alias(axis) for axis in COORDINATE_COLUMNS),
    )
    parent_cells = [
        F.struct(
            F.lit(level).alias("cells_per_degree"),
            floor_div(F.col("lat_cell"), finest_level // level).alias("lat_cell"),
            floor_div(F.col("lon_cell"), finest_level // level).alias("lon_cell"),
        )
        for level in levels
    ]
    return (
        cells.select(F.inline(F.array(*parent_cells)), "n", *COORDINATE_COLUMNS)
        .groupBy("cells_per_degree", "lat_cell", "lon_cell")
        .agg(
            F.sum("n").alias("n"),
            *(weighted_mean(axis).alias(axis) for axis in COORDINATE_COLUMNS),
        )
    )


def group_means(points: DataFrame, key: str = "cluster_id") -> DataFrame:
    """Return each group's row count and arithmetic mean latitude and longitude."""
    return points.groupBy(key).agg(
        F.count("*").alias("n"),
        *(F.avg(axis).alias(axis) for axis in COORDINATE_COLUMNS),
    )


def seasonal_group_means(points: DataFrame, key: str = "cluster_id") -> DataFrame:
    """Return each group's row count, scaled feature means and circular mean season.

    `concentration` is the mean resultant length, from 0 (spread evenly over the year) to 1 (all at
    the same time of year).
    """
    means = points.groupBy(key).agg(
        F.count("*").alias("n"),
        *(F.avg(axis).alias(axis) for axis in SCALED_COLUMNS),
        F.avg(F.cos(season_angle("season"))).alias("cosine"),
        F.avg(F.sin(season_angle("season"))).alias("sine"),
    )
    resultant_length = F.least(F.hypot("cosine", "sine"), F.lit(1.0))
    circular_mean = F.when(
        resultant_length >= MIN_RESULTANT_LENGTH, season_from_vector("cosine", "sine")
    )
    return means.select(
        key,
        "n",
        *SCALED_COLUMNS,
        circular_mean.alias("circular_season"),
        resultant_length.alias("concentration"),
    )
