"""Brute-force reference implementations that share no code with the library."""

import numpy as np
import pandas as pd


def get_coordinates(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[["latitude", "longitude"]].to_numpy(float)


def metres(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return equirectangular distances in metres from origins (rows) to targets (columns)."""
    a = np.radians(origins)[:, None]
    b = np.radians(targets)[None]
    dx = (b[..., 1] - a[..., 1]) * np.cos((a[..., 0] + b[..., 0]) / 2)
    return 6_371_000 * np.hypot(dx, b[..., 0] - a[..., 0])


def cost(
    points: np.ndarray, centres: np.ndarray, weights: np.ndarray | int = 1
) -> float:
    return float((weights * metres(points, centres).min(axis=1) ** 2).sum())


def kmeans(
    points: np.ndarray, initial_centres: dict, legacy: bool = False
) -> tuple[dict, dict, int]:
    """Return the final centres and cluster sizes by id, and the iteration count."""
    centres = dict(sorted(initial_centres.items()))
    for iteration in range(1, 21):
        labels = np.array(list(centres))[
            metres(points, list(centres.values())).argmin(axis=1)
        ]
        new_centres = {
            key: tuple(points[labels == key].mean(axis=0))
            for key in centres
            if key in labels
        }
        pairs = [(centres[key], new_centres[key]) for key in new_centres]
        if legacy:
            pairs = zip(
                sorted(centres.values()), sorted(new_centres.values()), strict=False
            )
        converged = all(metres([old], [new]) <= 20 for old, new in pairs)
        centres = new_centres
        if converged:
            break
    return centres, {key: int((labels == key).sum()) for key in centres}, iteration


def squared_seasonal_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances from scaled points (rows) to centres, wrapping at the year end."""
    deltas = np.abs(np.asarray(points)[:, None] - np.asarray(centres)[None])
    deltas[..., 2] = np.minimum(deltas[..., 2], 100 - deltas[..., 2])
    return (deltas**2).sum(axis=2)


def seasonal_kmeans(
    points: np.ndarray, initial_centres: dict
) -> tuple[dict, np.ndarray, int]:
    """Return the final centres by id, the last iteration's labels, and the iteration count."""
    centres = dict(sorted(initial_centres.items()))
    for iteration in range(1, 21):
        labels = np.array(list(centres))[
            squared_seasonal_distances(points, list(centres.values())).argmin(axis=1)
        ]
        old_centres, centres = centres, {}
        for key in np.unique(labels).tolist():
            members = points[labels == key]
            season = old_centres[key][2]
            offset = np.mean((members[:, 2] - season + 50) % 100 - 50)
            centres[key] = (*members[:, :2].mean(axis=0), (season + offset) % 100)
        if all(
            squared_seasonal_distances([old_centres[key]], [centres[key]]) <= 1
            for key in centres
        ):
            break
    return centres, labels, iteration


def kmeans_cost(points: np.ndarray, initial_centres: dict) -> float:
    return cost(points, list(kmeans(points, initial_centres)[0].values()))


def components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with its connected component's lowest index."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            return labels
        labels = new_labels


def mean_silhouettes(points: np.ndarray, labels: np.ndarray) -> dict:
    """Return the exact mean silhouette score for each label."""
    rows, counts = np.unique(
        np.column_stack([points, labels]), axis=0, return_counts=True
    )
    unique_labels, groups = np.unique(rows[:, 2], return_inverse=True)
    membership = (groups[:, None] == np.arange(len(unique_labels))) * counts[
        :, None
    ].astype(float)
    sizes = membership.sum(axis=0)
    scores = np.zeros(len(rows))
    for index, group in enumerate(groups):
        distance_sums = metres(rows[index : index + 1, :2], rows[:, :2])[0] @ membership
        if sizes[group] > 1 and len(unique_labels) > 1:
            a = distance_sums[group] / (sizes[group] - 1)
            b = np.delete(distance_sums / sizes, group).min()
            scores[index] = (b - a) / max(a, b)
    return dict(
        zip(unique_labels.astype(int), scores @ membership / sizes, strict=True)
    )


def min_total_distance(points: np.ndarray) -> float:
    """Minimise the sum of distances by trying the most frequent points, then refining on a grid."""
    unique_points, counts = np.unique(points, axis=0, return_counts=True)
    low = unique_points.min(axis=0)
    high = unique_points.max(axis=0)
    candidates = unique_points[np.argsort(-counts)[:200]]
    radius = high - low
    grid = np.stack(np.meshgrid(*[np.linspace(-1, 1, 11)] * 2), axis=-1).reshape(-1, 2)
    for _ in range(30):
        distance_sums = metres(candidates, unique_points) @ counts
        candidates = np.clip(
            candidates[distance_sums.argmin()] + grid * radius, low, high
        )
        radius = radius * 0.55
    return float(distance_sums.min())


def assert_is_hull(hull: np.ndarray, points: np.ndarray) -> None:
    """Assert that `hull` is the convex hull of `points`, counter-clockwise from the minimum point."""
    vertices = list(map(tuple, hull))
    assert (
        vertices[0] == min(map(tuple, points)) and max(map(tuple, points)) in vertices
    )
    assert len(set(vertices)) == len(vertices) and set(vertices) <= set(
        map(tuple, points)
    )
    for start, end, next_vertex in zip(
        hull, np.roll(hull, -1, 0), np.roll(hull, -2, 0), strict=True
    ):
        left_normal = np.array([start[1] - end[1], end[0] - start[0]])
        assert ((points - start) @ left_normal >= 0).all()
        assert len(hull) < 3 or (next_vertex - start) @ left_normal > 0
