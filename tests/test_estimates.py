"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from geoseason import limits
from geoseason.operators import medians
from geoseason.operators.evaluation import compute_davies_bouldin, silhouette
from geoseason.operators.medians import cluster_medians
from geoseason.operators.profiles import estimate_distinct_counts, outliers
from geoseason.plans import features, profiles, tuning
from tests import brute_force
from tests.brute_force import get_coordinates

MEMBERS_DDL = "cluster_id bigint, latitude double, longitude double"


def assert_is_quantile(estimate, values, quantile, rank_error):
    assert estimate in set(values)
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_robust_bounds_are_within_rank_error(data, members):
    dated_members = members.dropna(subset="taken_at")
    rows = features.approx_robust_bounds(data.spark, data.data_dir).collect()
    assert sorted(row.axis for row in rows) == ["latitude", "longitude"]
    for row in rows:
        values = dated_members[row.axis]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_is_quantile(row.low, values, 0.01, 0.001)
        assert_is_quantile(row.high, values, 0.99, 0.001)


def test_cluster_radii_are_within_rank_error(data, members):
    rows = profiles.approx_cluster_radii(data.spark, data.data_dir).collect()
    assert len(rows) == 3 * members.cluster_id.nunique()
    for row in rows:
        distances = members.distance_m[members.cluster_id == row.cluster_id]
        assert row.n == len(distances)
        assert_is_quantile(row.radius_m, distances, row.percentile / 100, 0.002)


def test_distinct_counts_are_within_tolerance(data, members):
    groups = {(key, "all"): rows for key, rows in members.groupby("cluster_id")}
    for (key, year), rows in members.groupby(["cluster_id", members.taken_at.dt.year]):
        groups[key, str(int(year))] = rows
    estimates = profiles.approx_distinct_places(data.spark, data.data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for row in estimates:
        photos = groups[row[:2]]
        exact = (
            len(np.unique(get_coordinates(photos), axis=0)),
            photos.photo_id.nunique(),
        )
        assert row.n == len(photos)
        assert (row.places, row.distinct_ids) == pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_counts_ignore_duplicates_and_row_order(data):
    members = data.in_hotspots(data.photos())
    duplicated_df = members.union(members).repartition(5)
    expected, actual = (
        estimate_distinct_counts(df).drop("n").collect()
        for df in (members, duplicated_df)
    )
    assert sorted(expected) == sorted(actual)


def test_silhouettes_are_within_tolerance(data, members):
    exact = brute_force.mean_silhouettes(get_coordinates(members), members.cluster_id)
    rows = tuning.approx_silhouette(data.spark, data.data_dir).collect()
    assert {row.cluster_id: row.n for row in rows} == dict(
        members.cluster_id.value_counts()
    )
    assert {row.cluster_id: row.silhouette for row in rows} == pytest.approx(
        exact, abs=0.015
    )


@pytest.mark.parametrize(
    ("photos", "expected"),
    [
        ([(0, 1.0, 1.0), (0, 2.0, 2.0)], {0: 0}),
        ([(0, 1.0, 1.0), (0, 1.0, 1.0), (1, 5.0, 5.0)], {0: 1, 1: 0}),
    ],
)
def test_silhouette_is_zero_for_singleton_or_only_cluster(table, photos, expected):
    assert dict(silhouette(table(photos, MEMBERS_DDL)).drop("n").collect()) == expected


def test_batched_cluster_scores_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(limits, "RIVALS_AT_ONCE", 250)
    rng = np.random.default_rng(0)
    clusters = rng.uniform(1, 60, (300, 1, 2)) + rng.normal(0, 0.3, (300, 3, 2))
    points = clusters.reshape(-1, 2)
    labels = np.repeat(range(300), 3)
    members = table(
        [(int(label), *point) for label, point in zip(labels, points.tolist())],
        MEMBERS_DDL,
    )
    scores = dict(silhouette(members).drop("n").collect())
    assert scores == pytest.approx(
        brute_force.mean_silhouettes(points, labels), abs=0.06
    )

    centroids = clusters.mean(axis=1)
    scatter = np.array(
        [
            brute_force.metres(cluster, [cluster.mean(axis=0)]).mean()
            for cluster in clusters
        ]
    )
    separation = brute_force.metres(centroids, centroids) + np.diag([np.inf] * 300)
    ratios = (scatter[:, None] + scatter) / separation
    rows = sorted(compute_davies_bouldin(members).collect())
    assert [row.rival_id for row in rows] == list(ratios.argmax(axis=1))
    assert rows[0].davies_bouldin == pytest.approx(ratios.max(axis=1).mean())


def test_medians_raise_on_non_convergence(table, monkeypatch):
    monkeypatch.setattr(medians, "TOLERANCE", -0.5)
    with pytest.raises(RuntimeError, match="do not settle"):
        cluster_medians(
            table([(1, 1.0, 1.0), (1, 2.0, 1.0), (1, 1.0, 3.0)], MEMBERS_DDL)
        )


def test_medians_minimise_total_distance(data, members):
    rows = profiles.cluster_medians(data.spark, data.data_dir).collect()
    assert {row.cluster_id: row.n for row in rows} == dict(
        members.cluster_id.value_counts()
    )
    for row in rows:
        photos = get_coordinates(members[members.cluster_id == row.cluster_id])
        total_distance = brute_force.metres(
            [(row.latitude, row.longitude)], photos
        ).sum()
        assert row.total_distance_m == pytest.approx(total_distance, rel=1e-9, abs=1e-4)
        assert (
            total_distance
            <= brute_force.min_total_distance(photos) * 1.001 + 0.01 * row.n
        )


def test_median_is_place_with_majority_of_members(table):
    photos = [(0, 60.0, 25.0)] * 1000 + [(0, 60.001, 25.0)] * 900 + [(0, -60.0, 25.0)]
    median = cluster_medians(table(photos, MEMBERS_DDL)).first()
    assert (median.latitude, median.longitude) == pytest.approx((60, 25), abs=1e-3)
    min_total_distance = brute_force.metres(
        [(60, 25)], [photo[1:] for photo in photos]
    ).sum()
    assert median.total_distance_m <= min_total_distance * 1.001


def test_equidistant_members_have_no_outliers(table):
    assert outliers(
        table([(0, 0.1)] * 10, "cluster_id bigint, distance_m double")
    ).isEmpty()


def test_outlines_are_convex_hulls_of_members(data, members):
    vertices = profiles.hotspot_outlines(data.spark, data.data_dir).toPandas()
    assert set(vertices.cluster_id) == set(members.cluster_id)
    for cluster_id, outline in vertices.sort_values("vertex_no").groupby("cluster_id"):
        photos = get_coordinates(members[members.cluster_id == cluster_id])
        points = np.floor(photos[:, ::-1] * 1_000_000 + 0.5).astype(int)
        assert list(outline.vertex_no) == list(range(len(outline)))
        brute_force.assert_is_hull(
            outline[["lon_micro", "lat_micro"]].to_numpy(), points
        )
