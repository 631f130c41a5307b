"""Weighted geometric median of up to a few thousand points."""

import numpy as np

from geoseason.kernels.geometry import distance_matrix, squared_distance_degrees

NUM_STARTS = 3
MAX_ITERATIONS = 100
# Line search multipliers. The raw Weiszfeld step is far too short near a heavily weighted point.
STEP_SIZES = 4.0 ** np.arange(-2, 12)
# Added to squared distances (in degrees) to avoid division by zero; equivalent to about 1 mm.
COINCIDENCE_TOLERANCE = 1e-16


def geometric_median(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the median (latitude, longitude) and its weighted sum of distances in metres.

    Points that span continents can produce several local minima, so the search uses multiple starts.
    """
    ticks = np.linspace(points.min(axis=0), points.max(axis=0), 7)
    grid = np.stack(np.meshgrid(*ticks.T), axis=-1).reshape(-1, 2)
    starts = np.vstack([points[np.argsort(-weights, kind="stable")[:NUM_STARTS]], grid])
    best_starts = starts[
        np.argsort(distance_matrix(starts, points) @ weights)[:NUM_STARTS]
    ]
    return min(
        (_descend(start, points, weights) for start in best_starts),
        key=lambda fit: fit[1],
    )


def _descend(
    position: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run Weiszfeld iterations with a line search until no step size reduces the cost."""
    cost = (distance_matrix(position[None], points) @ weights)[0]
    for _ in range(MAX_ITERATIONS):
        step = _weiszfeld_step(position, points, weights)
        candidates = np.clip(
            position + STEP_SIZES[:, None] * step, (-90, -180), (90, 180)
        )
        costs = distance_matrix(candidates, points) @ weights
        if costs.min() >= cost * (1 - 1e-9):
            break
        position = candidates[costs.argmin()]
        cost = costs.min()
    return position, float(cost)


def _weiszfeld_step(
    position: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the step to the inverse-distance-weighted mean, corrected for meridian convergence."""
    delta_lat, delta_lon = (points - position).T
    mean_latitude = np.radians(position[0] + delta_lat / 2)
    idw = weights / np.sqrt(
        squared_distance_degrees(*position, *points.T) + COINCIDENCE_TOLERANCE
    )
    lat_correction = np.radians(delta_lon) * delta_lon * np.sin(2 * mean_latitude) / 4
    return np.array(
        [
            np.average(delta_lat + lat_correction, weights=idw),
            np.average(delta_lon, weights=idw * np.cos(mean_latitude) ** 2),
        ]
    )
