"""Coordinate spaces for k-means, each defining a distance metric and a centre update rule."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoseason.functions.columns import as_column
from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.functions.distance import (
    EARTH_RADIUS_M,
    METRES_PER_DEGREE,
    Point,
    metres_between,
    seasonal_distance,
)
from geoseason.functions.seasons import SEASON_PERIOD, HALF_SEASON_PERIOD, wrap_season
from geoseason.kernels import geometry
from geoseason.operators.scaling import SCALED_COLUMNS

Position = tuple[float, ...]
Centres = dict[int, Position]


class Space(ABC):
    """Base class for a k-means coordinate space.

    The point-to-centre distance expression is repeated for every centre, so it is built as a SQL
    string that can be passed to Spark in one call. It contains no trigonometry: those terms are
    precomputed once per point in `point_terms` and once per centre in `centre_terms`.
    """

    axes: tuple[str, ...]
    """Names of the coordinate columns."""
    threshold: float
    """Default convergence threshold: the maximum shift of a converged centre."""
    metric: geometry.Metric
    """Equivalent metric on arrays, for nearest-neighbour search over many centres."""
    unit: float = 1.0
    """Scale factor that converts offsets to distance units."""
    point_terms: tuple[tuple[str, str], ...] = ()
    """(name, SQL) pairs for the derived columns that `offsets` needs besides the axes."""

    @property
    def centre_axes(self) -> tuple[str, ...]:
        """Names of the coordinate columns of a point's assigned centre."""
        return tuple(f"centre_{axis}" for axis in self.axes)

    @property
    def match_columns(self) -> tuple[str, ...]:
        """Names of the columns added to a point when it is assigned to a centre."""
        return "cluster_id", *self.centre_axes

    def centre_terms(self, position: Position) -> Position:
        """Precompute the per-centre values that `offsets` needs."""
        return position

    @abstractmethod
    def offsets(self, *centre: str) -> Sequence[str]:
        """Return SQL whose sum of squares is the squared distance to a centre, given its terms."""

    def averaged(self, *centre: str) -> Sequence[str]:
        """Return SQL for the values to average over a cluster, given its centre's terms."""
        return self.axes

    def moved(self, position: Position, means: Position) -> Position:
        """Return the updated centre position, given the means of the `averaged` values."""
        return means

    @abstractmethod
    def shift(self, old: Position, new: Position) -> float:
        """Return the distance between two positions, in the same unit as `threshold`."""

    def moved_columns(self, means: Sequence[Column]) -> Sequence[Column]:
        """Return the Column equivalent of `moved`, for a DataFrame with `centre_axes` columns."""
        return means

    @abstractmethod
    def distance(self, old: Point, new: Point) -> Column:
        """Return the Column equivalent of `shift`, for a DataFrame of centres."""


class FlatMap(Space):
    """Equirectangular projection in degrees, with distances in metres. Longitude does not wrap."""

    axes = COORDINATE_COLUMNS
    threshold = 20.0
    metric = geometry.MapMetric()
    unit = METRES_PER_DEGREE
    point_terms = (
        ("half_cos", "cos(radians(latitude) / 2)"),
        ("half_sin", "sin(radians(latitude) / 2)"),
    )

    def centre_terms(self, position: Position) -> Position:
        half_lat = math.radians(position[0]) / 2
        return (*position, math.cos(half_lat), math.sin(half_lat))

    def offsets(self, *centre: str) -> Sequence[str]:
        latitude, longitude, half_cos, half_sin = centre
        cos_mean_lat = f"(half_cos * {half_cos} - half_sin * {half_sin})"
        return f"latitude - {latitude}", f"(longitude - {longitude}) * {cos_mean_lat}"

    def shift(self, old: Position, new: Position) -> float:
        return float(geometry.distance_metres(*old, *new))

    def distance(self, old: Point, new: Point) -> Column:
        return metres_between(old, new)


class Seasonal(Space):
    """Scaled location and time of year. Season wraps at year end in both distances and means."""

    axes = SCALED_COLUMNS
    threshold = 1.0
    metric = geometry.SeasonalMetric()

    def offsets(self, *centre: str) -> Sequence[str]:
        lat_s, lon_s, season = centre
        season_diff = f"{HALF_SEASON_PERIOD}D - abs({HALF_SEASON_PERIOD}D - abs(season - {season}))"
        return f"lat_s - {lat_s}", f"lon_s - {lon_s}", season_diff

    def averaged(self, *centre: str) -> Sequence[str]:
        offset = f"pmod(season - {centre[2]} + {HALF_SEASON_PERIOD}D, {SEASON_PERIOD}D) - {HALF_SEASON_PERIOD}D"
        return "lat_s", "lon_s", offset

    def moved(self, position: Position, means: Position) -> Position:
        lat_s, lon_s, offset = means
        # Apply the modulo twice: a tiny negative number modulo 100 rounds to 100 in floating point.
        return lat_s, lon_s, (position[2] + offset) % SEASON_PERIOD % SEASON_PERIOD

    def shift(self, old: Position, new: Position) -> float:
        lat_diff, lon_diff, season_diff = (
            abs(b - a) for a, b in zip(old, new, strict=True)
        )
        return math.hypot(
            lat_diff, lon_diff, min(season_diff, SEASON_PERIOD - season_diff)
        )

    def moved_columns(self, means: Sequence[Column]) -> Sequence[Column]:
        lat_s, lon_s, offset = means
        return lat_s, lon_s, wrap_season(F.col("centre_season") + offset)

    def distance(self, old: Point, new: Point) -> Column:
        return seasonal_distance(old, new)


class Globe(Space):
    """Spherical space with great-circle distances in metres.

    Comparisons use chord length, which gives the same ordering as arc length.
    """

    axes = COORDINATE_COLUMNS
    threshold = 20.0
    metric = geometry.ChordMetric()
    unit = EARTH_RADIUS_M
    point_terms = (
        ("unit_x", "cos(radians(latitude)) * cos(radians(longitude))"),
        ("unit_y", "cos(radians(latitude)) * sin(radians(longitude))"),
        ("unit_z", "sin(radians(latitude))"),
    )
    # A mean of unit vectors with a norm this small is zero within floating-point error.
    BALANCED = 1e-15

    def centre_terms(self, position: Position) -> Position:
        latitude, longitude = map(math.radians, position)
        cos_lat = math.cos(latitude)
        return (
            cos_lat * math.cos(longitude),
            cos_lat * math.sin(longitude),
            math.sin(latitude),
        )

    def offsets(self, *centre: str) -> Sequence[str]:
        x, y, z = centre
        return f"unit_x - {x}", f"unit_y - {y}", f"unit_z - {z}"

    def averaged(self, *centre: str) -> Sequence[str]:
        return "unit_x", "unit_y", "unit_z"

    def moved(self, position: Position, means: Position) -> Position:
        x, y, z = means
        if math.hypot(x, y, z) > self.BALANCED:
            position = math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(
                math.atan2(y, x)
            )
        latitude, longitude = position
        return latitude, 180.0 if longitude == -180 else longitude

    def shift(self, old: Position, new: Position) -> float:
        chord = math.dist(self.centre_terms(old), self.centre_terms(new))
        return 2 * EARTH_RADIUS_M * math.asin(min(chord / 2, 1.0))

    def moved_columns(self, means: Sequence[Column]) -> Sequence[Column]:
        x, y, z = means
        has_direction = F.hypot(F.hypot(x, y), z) > self.BALANCED
        angles = F.atan2(z, F.hypot(x, y)), F.atan2(y, x)
        latitude, longitude = (
            F.when(has_direction, F.degrees(angle)).otherwise(F.col(centre_axis))
            for angle, centre_axis in zip(angles, self.centre_axes, strict=True)
        )
        return latitude, F.when(longitude == -180, 180.0).otherwise(longitude)

    def distance(self, old: Point, new: Point) -> Column:
        lat_a, lon_a, lat_b, lon_b = map(F.radians, (*old, *new))
        lon_term = F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
        half_chord = F.sqrt(F.pow(F.sin((lat_b - lat_a) / 2), 2) + lon_term)
        return 2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0)))


class LatitudeBands(Space):
    """Space for legacy seasonal results: distance uses latitude only, and means do not wrap."""

    axes = (*COORDINATE_COLUMNS, "season")
    threshold = 0.0
    metric = geometry.LatitudeMetric()

    def offsets(self, *centre: str) -> Sequence[str]:
        return [f"latitude - {centre[0]}"]

    def shift(self, old: Position, new: Position) -> float:
        return abs(new[0] - old[0])

    def distance(self, old: Point, new: Point) -> Column:
        return F.abs(as_column(new[0]) - as_column(old[0]))


FLAT_MAP = FlatMap()
SEASONAL = Seasonal()
GLOBE = Globe()
LATITUDE_BANDS = LatitudeBands()
