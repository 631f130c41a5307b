"""Find connected components within small tiles of rows, skipping redundant comparisons."""

from collections.abc import Callable

import numpy as np

from geoseason.kernels.graph import label_components
from geoseason.llm.kernels.batches import sizes_to_run_ids


def label_tile_components(
    nodes: np.ndarray,
    offsets: np.ndarray,
    is_linked: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Label each row with the smallest node in its connected component.

    Tiles are the row ranges delimited by `offsets`, and edges only join rows of the same tile.
    `is_linked` tests pairs of row indices for an edge. Rows that are already connected are not
    compared, so a tile of duplicates needs only one pass.
    """
    unique_nodes, labels = np.unique(nodes, return_inverse=True)
    tile_ids = sizes_to_run_ids(np.diff(offsets))
    starts = offsets[:-1]
    rows = np.arange(len(nodes))
    ends = offsets[1:][tile_ids]
    lag = 1
    while len(rows := rows[rows + lag < ends[rows]]):
        candidates = rows[labels[rows] != labels[rows + lag]]
        if len(linked_rows := candidates[is_linked(candidates, candidates + lag)]):
            merged_labels, min_labels = label_components(
                labels[linked_rows], labels[linked_rows + lag]
            )
            label_map = np.arange(len(unique_nodes))
            label_map[merged_labels] = min_labels
            labels = label_map[labels]
            has_multiple_components = np.minimum.reduceat(
                labels, starts
            ) < np.maximum.reduceat(labels, starts)
            rows = rows[has_multiple_components[tile_ids[rows]]]
        lag += 1
    return unique_nodes[labels]
