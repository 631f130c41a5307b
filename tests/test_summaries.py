"""Check the coreset, seeding, bisecting k-means and k selection against full-dataset costs."""

import numpy as np
import pytest

from geoseason.operators.bisecting import fit_bisecting_kmeans
from geoseason.operators.growth import grow_centres
from geoseason.operators.places import count_places
from geoseason.plans import sampling, tuning
from geoseason.sources.scratch import cached
from tests import brute_force
from tests.brute_force import get_coordinates


@pytest.fixture(scope="session")
def kmeans_cost(data, members) -> float:
    return brute_force.kmeans_cost(get_coordinates(members), data.centres_2d())


def assert_costs_are_exact(centroids, photos):
    distances = brute_force.metres(photos, get_coordinates(centroids))
    labels = distances.argmin(axis=1)
    assert list(centroids.n) == list(np.bincount(labels, minlength=len(centroids)))
    expected_costs = np.bincount(labels, distances.min(axis=1) ** 2, len(centroids))
    assert np.allclose(centroids.cost, expected_costs, rtol=1e-8)
    assert set(centroids.total) == {len(photos)}


def test_coreset_cost_approximates_full_cost_for_any_centroids(data, members):
    photos = get_coordinates(members)
    coreset = sampling.summarise_photos(data.spark, data.data_dir).toPandas()
    points = get_coordinates(coreset)
    assert len(np.unique(points, axis=0)) == len(points) <= 1000
    assert (photos.min(axis=0) <= points).all() and (points <= photos.max(axis=0)).all()
    assert coreset.weight.min() > 0 and coreset.weight.sum() == len(photos)
    initial_centroids = data.centres_2d()
    seed_sets = [
        get_coordinates(rows)
        for _, rows in data.table("start_sets").toPandas().groupby("set_id")
    ]
    fitted_centroids, _, _ = brute_force.kmeans(photos, initial_centroids)
    for centroids in (
        *seed_sets,
        list(initial_centroids.values()),
        list(fitted_centroids.values()),
    ):
        estimate = brute_force.cost(points, centroids, coreset.weight.to_numpy())
        assert estimate == pytest.approx(brute_force.cost(photos, centroids), rel=0.01)


def test_spread_seeds_are_photo_locations_with_low_cost(data, members, kmeans_cost):
    seeds = sampling.spread_seeds(data.spark, data.data_dir).toPandas()
    assert list(seeds.cluster_id) == list(range(16)) and seeds.n.min() >= 1
    assert set(map(tuple, get_coordinates(seeds))) <= set(
        map(tuple, get_coordinates(members))
    )
    assert_costs_are_exact(seeds, get_coordinates(members))
    assert seeds.cost.sum() <= 2 * kmeans_cost


def test_sampled_kmeans_cost_is_close_to_full_fit(data, members, kmeans_cost):
    centroids = sampling.kmeans_sampled(data.spark, data.data_dir).toPandas()
    assert list(centroids.cluster_id) == sorted(data.centres_2d())
    assert_costs_are_exact(centroids.dropna(), get_coordinates(members))
    assert centroids.cost.sum() <= 1.02 * kmeans_cost


def test_bisecting_kmeans_assigns_each_photo_to_nearest_child(
    data, members, kmeans_cost
):
    nodes = tuning.bisecting_hotspots(data.spark, data.data_dir).toPandas()
    assert list(nodes.node_id) == list(range(31)) and nodes.is_leaf.sum() == 16
    centroids = get_coordinates(nodes)
    photos_by_node = {0: get_coordinates(members)}
    for left in range(1, 31, 2):
        photos = photos_by_node[nodes.parent_id[left]]
        labels = brute_force.metres(photos, centroids[left : left + 2]).argmin(axis=1)
        photos_by_node[left], photos_by_node[left + 1] = (
            photos[labels == 0],
            photos[labels == 1],
        )
    for node, photos in photos_by_node.items():
        assert nodes.n[node] == len(photos) > 0
        assert np.isclose(
            nodes.cost[node], brute_force.cost(photos, centroids[[node]]), rtol=1e-9
        )
    assert nodes.cost[nodes.is_leaf].sum() <= 1.5 * kmeans_cost


@pytest.mark.parametrize("places", [1, 3])
def test_bisecting_kmeans_has_one_leaf_per_location_when_fewer_than_k(table, places):
    nodes = fit_bisecting_kmeans(
        table([(1.0 + i, 2.0) for i in range(places)] * 2)
    ).collect()
    assert [(node.n, node.cost) for node in nodes if node.is_leaf] == [(2, 0)] * places


@pytest.mark.parametrize("towns", [3, 11, 49])
def test_recovers_number_of_well_separated_clusters(table, towns):
    rng = np.random.default_rng(towns)
    true_centroids = [(10.0 * (i % 7), 12.0 * (i // 7)) for i in range(towns)]
    clusters = [
        rng.normal(mean, 0.4, (rng.integers(80, 400), 2)) for mean in true_centroids
    ]
    with cached(count_places(table(np.vstack(clusters).tolist()))) as places:
        centroids = list(grow_centres(places).values())
    assert len(centroids) == towns
    labels = [
        set(brute_force.metres(cluster, centroids).argmin(axis=1))
        for cluster in clusters
    ]
    assert sorted(map(tuple, labels)) == [(label,) for label in range(towns)]


@pytest.mark.parametrize("shape", ["normal", "uniform"])
def test_unclustered_photos_yield_single_hotspot(table, shape):
    photos = getattr(np.random.default_rng(0), shape)(size=(3000, 2))
    assert len(grow_centres(count_places(table(photos.tolist())))) == 1


def test_selected_fit_silhouette_matches_brute_force(data, members):
    fit = tuning.choose_k_automatically(data.spark, data.data_dir).toPandas()
    photos = get_coordinates(members)
    assert set(fit.k) == {len(fit)} and fit.n.sum() == len(photos)
    labels = brute_force.metres(photos, get_coordinates(fit)).argmin(axis=1)
    scores = brute_force.mean_silhouettes(photos, labels)
    expected = np.mean([scores[label] for label in labels])
    assert fit.silhouette[0] == pytest.approx(expected, abs=0.02)
