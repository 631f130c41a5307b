"""Property-based tests for the NumPy kernels."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geoseason.kernels import kdtree
from geoseason.kernels.geometry import SeasonalMetric, squared_distance_degrees
from geoseason.kernels.graph import label_components
from geoseason.kernels.hull import convex_hull
from geoseason.kernels.median import geometric_median
from tests import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
# Sample whole degrees so that ties, duplicate points, poles and the antimeridian are likely.
places = st.tuples(st.floats(-90, 90), st.floats(-180, 180)) | st.tuples(
    st.sampled_from([-90, -1, 0, 1, 2, 89, 90]), st.sampled_from([-180, -1, 0, 1, 180])
)
scaled_points = st.tuples(
    *[st.floats(0, 100) | st.sampled_from([0, 1, 50, 99, 100])] * 3
)
lattice_points = st.tuples(st.integers(-4, 4), st.integers(-2, 2))


def arrays_of(row_strategy, dtype=float, max_size=120):
    return st.lists(row_strategy, min_size=1, max_size=max_size).map(
        lambda rows: np.array(rows, dtype)
    )


def find_nearest_indices(points, centres):
    return squared_distance_degrees(points[:, :1], points[:, 1:], *centres.T).argmin(
        axis=1
    )


@deterministic_settings
@given(arrays_of(places), arrays_of(places))
def test_kdtree_finds_nearest_and_breaks_ties_by_lowest_index(centres, points):
    indices, _ = kdtree.KdTree(*centres.T).nearest(*points.T)
    assert (indices == find_nearest_indices(points, centres)).all()


@deterministic_settings
@given(arrays_of(scaled_points), arrays_of(scaled_points))
def test_kdtree_finds_nearest_across_year_boundary(centres, points):
    indices, _ = kdtree.KdTree(*centres.T, metric=SeasonalMetric()).nearest(*points.T)
    assert (
        indices
        == brute_force.squared_seasonal_distances(points, centres).argmin(axis=1)
    ).all()


@deterministic_settings
@given(arrays_of(places), arrays_of(places), st.integers(1, 12))
def test_kdtree_finds_k_nearest_neighbours(centres, points, k):
    query_indices, _, squared_distances = kdtree.KdTree(*centres.T).several_nearest(
        k, *points.T
    )
    for i, row in enumerate(
        squared_distance_degrees(points[:, :1], points[:, 1:], *centres.T)
    ):
        assert list(squared_distances[query_indices == i][:k]) == sorted(row)[:k]


def test_kdtree_is_exact_when_search_is_batched(monkeypatch):
    monkeypatch.setattr(kdtree, "MAX_FRONTIER", 50)
    angles = np.linspace(0, 2 * np.pi, 3000)
    ring = np.column_stack([np.sin(angles), np.cos(angles)]) * 5
    points = np.random.default_rng(0).normal(0, 0.01, (200, 2))
    indices, _ = kdtree.KdTree(*ring.T).nearest(*points.T)
    assert (indices == find_nearest_indices(points, ring)).all()


@deterministic_settings
@given(arrays_of(lattice_points, int), st.sampled_from([1, 45_000_000]))
def test_hull_is_convex_anticlockwise_and_contains_all_points(points, scale):
    brute_force.assert_is_hull(convex_hull(points * scale), points * scale)


@deterministic_settings
@given(arrays_of(st.tuples(st.integers(0, 60), st.integers(0, 60)), int))
def test_component_label_is_minimum_node_id(edges):
    adjacency = np.eye(61, dtype=bool)
    adjacency[edges[:, 0], edges[:, 1]] = adjacency[edges[:, 1], edges[:, 0]] = True
    nodes, labels = label_components(*edges.T)
    assert (labels == brute_force.components(adjacency)[nodes]).all()


@pytest.mark.parametrize("spread", [1e-4, 0.1, 10, 80])
@pytest.mark.parametrize("seed", range(12))
def test_geometric_median_is_no_worse_than_grid_search(seed, spread):
    rng = np.random.default_rng(seed)
    points = rng.normal(rng.uniform(-70, 70, 2), spread, (rng.integers(2, 40), 2))
    points = np.clip(points, (-90, -180), (90, 180))
    weights = rng.integers(1, 4, len(points))
    weights[0] = max(1, weights[1:].sum() * rng.choice([0, 0.7, 0.99, 2]))
    _, total_distance = geometric_median(points, weights)
    assert (
        total_distance
        <= brute_force.min_total_distance(np.repeat(points, weights, 0)) * 1.0001 + 0.01
    )
