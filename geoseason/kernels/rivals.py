"""Davies-Bouldin and silhouette kernels that score against a batch of clusters in bounded memory."""

from collections.abc import Iterator

import numpy as np

from geoseason.kernels.geometry import distance_matrix

MAX_DISTANCES_PER_CHUNK = 2_000_000


def max_davies_bouldin_ratios(
    centres: np.ndarray,
    scatters: np.ndarray,
    other_centres: np.ndarray,
    other_scatters: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per cluster, the index of the most similar other cluster and their similarity ratio.

    The ratio is the summed scatter divided by the distance in metres; ties go to the first index.
    Clusters with the same centre are ignored, and the ratio is negative if none remain.
    """
    indices = np.zeros(len(centres), np.int64)
    max_ratios = np.zeros(len(centres))
    for rows, dists in _iter_distance_chunks(centres, other_centres):
        scatter_sums = scatters[rows, None] + other_scatters
        ratios = np.divide(
            scatter_sums, dists, out=np.full_like(dists, -1), where=dists > 0
        )
        indices[rows], max_ratios[rows] = ratios.argmax(axis=1), ratios.max(axis=1)
    return indices, max_ratios


def silhouette_distances(
    points: np.ndarray,
    labels: np.ndarray,
    cells: np.ndarray,
    cell_labels: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean intra-cluster and nearest-cluster distance in metres for a photo at each point.

    The weighted `cells` must cover complete clusters and be sorted by `cell_labels`. A distance is
    infinite if the cells contain no such cluster, or no other photo from it.
    """
    ids, starts = np.unique(cell_labels, return_index=True)
    sizes, (within, between) = np.add.reduceat(weights, starts), np.zeros(
        (2, len(points))
    )
    for rows, dists in _iter_distance_chunks(points, cells):
        is_own = labels[rows, None] == ids
        totals = np.add.reduceat(dists * weights, starts, axis=1)
        n_others = sizes - is_own
        means = np.divide(
            totals, n_others, out=np.full_like(totals, np.inf), where=n_others > 0
        )
        within[rows] = means.min(axis=1, where=is_own, initial=np.inf)
        between[rows] = means.min(axis=1, where=~is_own, initial=np.inf)
    return within, between


def _iter_distance_chunks(
    origins: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    step = MAX_DISTANCES_PER_CHUNK // len(targets) + 1
    for start in range(0, len(origins), step):
        yield slice(start, start + step), distance_matrix(
            origins[start : start + step], targets
        )
