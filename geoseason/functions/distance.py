"""Geographic and spatio-temporal (location and season) distance expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoseason.functions.columns import ColumnOrName, as_column
from geoseason.functions.seasons import SEASON_PERIOD

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180
# Distances under a centimetre are rounding error from summing doubles, not real movement.
NOISE_FLOOR_M = 0.01

Point = tuple[ColumnOrName, ...]


def ground_offsets(origin: Point, target: Point) -> tuple[Column, Column]:
    """Return the (north, east) offset between (latitude, longitude) pairs, in degrees of arc."""
    lat_a, lon_a, lat_b, lon_b = map(as_column, (*origin, *target))
    return lat_b - lat_a, (lon_b - lon_a) * F.cos(F.radians((lat_a + lat_b) / 2))


def metres_between(origin: Point, target: Point) -> Column:
    """Return the equirectangular distance in metres between two (latitude, longitude) pairs.

    Longitude does not wrap, so points on opposite sides of the antimeridian are far apart.
    """
    north, east = ground_offsets(origin, target)
    return F.sqrt(F.pow(north, 2) + F.pow(east, 2)) * METRES_PER_DEGREE


def seasonal_distance(origin: Point, target: Point) -> Column:
    """Return the Euclidean distance between (lat_s, lon_s, season) points, wrapping the season."""
    d_lat, d_lon, d_season = (
        as_column(b) - as_column(a) for a, b in zip(origin, target, strict=True)
    )
    season_dist = F.least(F.abs(d_season), SEASON_PERIOD - F.abs(d_season))
    return F.sqrt(F.pow(d_lat, 2) + F.pow(d_lon, 2) + F.pow(season_dist, 2))


def zero_below_noise_floor(metres: Column) -> Column:
    """Replace distances under a centimetre with 0, preserving nulls."""
    return F.when(metres < NOISE_FLOOR_M, 0.0).otherwise(metres)
