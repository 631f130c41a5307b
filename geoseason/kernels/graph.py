"""Connected components of an edge list local to a single task."""

import numpy as np


def label_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and, for each, the smallest node in its connected component."""
    nodes, node_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = np.split(node_idx, 2)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return nodes, nodes[parent]
