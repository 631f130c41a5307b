"""Convex hull of integer points, computed with Quickhull in exact integer arithmetic."""

import numpy as np


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Return the hull vertices counter-clockwise, starting from the smallest (x, y).

    Requires at least one point, and coordinates under 2**30 in absolute value. Collinear points
    along an edge are excluded.
    """
    _, unique_idx = np.unique((points[:, 0] << 32) + points[:, 1], return_index=True)
    points = points[unique_idx]
    if len(points) <= 2:
        return points
    first, last = points[0], points[-1]
    vertices = []
    edges = [(last, first, points), (first, last, points)]
    while edges:
        start, end, candidates = edges.pop()
        direction = end - start
        cross_product = (candidates - start) @ np.array([direction[1], -direction[0]])
        outside = candidates[cross_product > 0]
        if len(outside):
            # The points are sorted, so a tie resolves to an endpoint of the collinear points.
            farthest = candidates[cross_product.argmax()]
            edges += [(farthest, end, outside), (start, farthest, outside)]
        else:
            vertices.append(start)
    return np.array(vertices)
