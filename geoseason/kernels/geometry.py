"""Vectorised distance metrics on coordinate arrays."""

import numpy as np
from numpy.typing import ArrayLike

from geoseason.functions.distance import METRES_PER_DEGREE
from geoseason.functions.seasons import SEASON_PERIOD, HALF_SEASON_PERIOD

# Upper bound on how far a timestamp in the last second of a leap year exceeds season 100.
SEASON_OVERSHOOT = 1e-5


def squared_distance_degrees(
    lat_a: ArrayLike, lon_a: ArrayLike, lat_b: ArrayLike, lon_b: ArrayLike
) -> np.ndarray:
    """Return the square of the equirectangular distance in degrees of arc."""
    east = (lon_b - lon_a) * np.cos((lat_a + lat_b) * (np.pi / 360))
    return (lat_b - lat_a) ** 2 + east**2


def distance_metres(
    lat_a: ArrayLike, lon_a: ArrayLike, lat_b: ArrayLike, lon_b: ArrayLike
) -> np.ndarray:
    """Return the equirectangular distance, matching `functions.distance.metres_between`."""
    return (
        np.sqrt(squared_distance_degrees(lat_a, lon_a, lat_b, lon_b))
        * METRES_PER_DEGREE
    )


def distance_matrix(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return distances in metres from origins (rows) to targets (columns), both of shape (n, 2)."""
    return distance_metres(origins[:, :1], origins[:, 1:], targets[:, 0], targets[:, 1])


class Metric:
    """Euclidean metric with pruning bounds for spatial search. Arrays have one row per axis."""

    def coordinates(self, *axes: ArrayLike) -> np.ndarray:
        """Convert position columns to points in this metric's coordinate space."""
        return np.array([np.asarray(axis, float) for axis in axes])

    def gaps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the squared distances between `a` and `b`."""
        return ((a - b) ** 2).sum(axis=0)

    def box_gaps(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the squared distance from each point to a bounding box."""
        return self.gaps(points, np.clip(points, low, high))

    def reach(self, points: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return the per-axis search radius that covers the given distance around each point."""
        return np.tile(distances, (len(points), 1))

    def averaged(self, positions: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return the values to average in a centre update, given each point's assigned centre."""
        return positions


class MapMetric(Metric):
    """Equirectangular distance in degrees of arc."""

    def gaps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return squared_distance_degrees(*a, *b)

    def box_gaps(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        d_lat, d_lon = np.clip(points, low, high) - points
        max_abs_lat = (
            np.maximum(np.abs(points[0] + low[0]), np.abs(points[0] + high[0])) / 2
        )
        return d_lat**2 + (d_lon * np.cos(np.radians(np.minimum(max_abs_lat, 90)))) ** 2

    def reach(self, points: np.ndarray, distances: np.ndarray) -> np.ndarray:
        max_abs_lat = np.minimum(np.abs(points[0]) + distances / 2, 90)
        return np.array([distances, distances / np.cos(np.radians(max_abs_lat))])


class SeasonalMetric(Metric):
    """Euclidean distance over scaled location and season, with the season wrapping at year end."""

    def gaps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        d_lat, d_lon, d_season = np.abs(a - b)
        return d_lat**2 + d_lon**2 + np.minimum(d_season, SEASON_PERIOD - d_season) ** 2

    def box_gaps(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        d_lat, d_lon, d_season = np.abs(np.clip(points, low, high) - points)
        d_season_wrapped = SEASON_PERIOD - np.maximum(
            points[2] - low[2], high[2] - points[2]
        )
        return d_lat**2 + d_lon**2 + np.clip(d_season_wrapped, 0, d_season) ** 2

    def reach(self, points: np.ndarray, distances: np.ndarray) -> np.ndarray:
        wraps = (
            np.minimum(points[2], SEASON_PERIOD - points[2])
            <= distances + SEASON_OVERSHOOT
        )
        return np.array([distances, distances, np.where(wraps, np.inf, distances)])

    def averaged(self, positions: np.ndarray, centres: np.ndarray) -> np.ndarray:
        offset = (
            positions[2] - centres[2] + HALF_SEASON_PERIOD
        ) % SEASON_PERIOD - HALF_SEASON_PERIOD
        return np.array([*positions[:2], offset])


class ChordMetric(Metric):
    """Chord distance between points on the unit sphere."""

    def coordinates(self, *axes: ArrayLike) -> np.ndarray:
        latitude, longitude = np.radians(super().coordinates(*axes))
        cos_lat = np.cos(latitude)
        return np.array(
            [cos_lat * np.cos(longitude), cos_lat * np.sin(longitude), np.sin(latitude)]
        )

    def averaged(self, positions: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return self.coordinates(*positions)


class LatitudeMetric(Metric):
    """Distance in degrees of latitude, ignoring longitude."""

    def coordinates(self, *axes: ArrayLike) -> np.ndarray:
        return super().coordinates(axes[0])
