"""Detect statistically significant concentrations of photos by location and month."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.sources.scratch import materialise_measured

MONTHS_PER_YEAR = 12
CELL_COLUMNS = ("lat_cell", "lon_cell")


def compute_gi_star_scores(
    photos: DataFrame, cells_per_degree: int = 64, critical_z: float = 1.96
) -> DataFrame:
    """Compute the Getis-Ord Gi* score for each month of each grid cell containing a dated photo.

    A cell's value, `places`, is its count of distinct locations in that month across all years.
    Its neighbourhood is the cell itself plus the scored cells adjacent in space and month, with
    December adjacent to January. `z` is null if all cells have the same value, and `hot` is true
    if `z` exceeds `critical_z`.
    """
    place_months = photos.select(
        *COORDINATE_COLUMNS, F.month("taken_at").alias("month")
    ).distinct()
    monthly_counts = F.array(
        *(F.count_if(F.col("month") == month + 1) for month in range(MONTHS_PER_YEAR))
    )
    cell_keys = (F.floor(F.col(axis) * cells_per_degree) for axis in COORDINATE_COLUMNS)
    decimal_counts = [
        F.col("by_month")[month].cast("decimal(18, 0)")
        for month in range(MONTHS_PER_YEAR)
    ]
    cells, metrics = materialise_measured(
        place_months.groupBy(*cell_keys)
        .agg(monthly_counts)
        .toDF(*CELL_COLUMNS, "by_month"),
        count=F.count("*") * MONTHS_PER_YEAR,
        places=F.sum(sum(decimal_counts)).cast("string"),
        squares=F.sum(sum(value * value for value in decimal_counts)).cast("string"),
    )
    count, total, sum_squares = (
        int(metrics[name] or 0) for name in ("count", "places", "squares")
    )
    mean = total / max(count, 1)
    stddev = math.sqrt(count * sum_squares - total**2) / max(count, 1)

    size = F.col("near_cells").cast("double")
    z = F.try_divide(
        F.col("near_places") - mean * size,
        stddev * F.sqrt(size * (count - size) / (count - 1)),
    )
    scored = _aggregate_neighbourhoods(cells).withColumn("z", z)
    return scored.withColumn("hot", F.coalesce(F.col("z") > critical_z, F.lit(False)))


def _aggregate_neighbourhoods(cells: DataFrame) -> DataFrame:
    """Sum the counts over each cell's 3x3 spatial neighbourhood and adjacent months.

    Each cell's monthly counts are replicated to all nine positions, so only one shuffle is needed.
    """
    offsets = F.explode(F.lit([-1, 0, 1]))
    north = F.col("north")
    east = F.col("east")
    month = F.col("month")
    neighbourhoods = (
        cells.withColumn("north", offsets)
        .withColumn("east", offsets)
        .withColumns(
            {
                "lat_cell": F.col("lat_cell") + north,
                "lon_cell": F.col("lon_cell") + east,
            }
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.max(F.when((north == 0) & (east == 0), F.col("by_month"))).alias("own"),
            F.array(
                *(F.sum(F.col("by_month")[index]) for index in range(MONTHS_PER_YEAR))
            ).alias("near"),
            (3 * F.count("*")).cast("int").alias("near_cells"),
        )
    )
    near_places = sum(
        F.get("near", F.pmod(month + offset, F.lit(MONTHS_PER_YEAR)))
        for offset in (-1, 0, 1)
    )
    return neighbourhoods.select(
        "*", F.posexplode("own").alias("month", "places")
    ).select(
        *CELL_COLUMNS,
        (month + 1).alias("month"),
        "places",
        "near_cells",
        near_places.alias("near_places")
    )
