"""Tests for k-means fitting, using cases small enough to verify by hand."""

from pathlib import Path

import numpy as np
import pytest

from geoseason import limits
from geoseason.operators.kmeans import FitState, KMeans
from geoseason.operators.nearest import assign
from geoseason.operators.selection import compare_clusterings
from geoseason.operators.spaces import FLAT_MAP, GLOBE, LATITUDE_BANDS, SEASONAL
from geoseason.operators.trimming import fit_trimmed
from tests import brute_force

SCALED_DDL = "lat_s double, lon_s double, season double"


def test_assign_breaks_ties_by_lowest_id(table):
    centres = {9: (60.0, 24.0), 4: (60.0, 26.0), 7: (60.0, 26.0)}
    assert assign(table([(60.0, 25.0)]), centres, FLAT_MAP).first().cluster_id == 4


def test_assign_returns_no_rows_without_centres(table):
    assert assign(table([(60.0, 25.0)]), {}, FLAT_MAP).isEmpty()


def test_assign_uses_longitude_except_in_latitude_bands(table):
    centres = {0: (50.0, 10.0, 50.0), 1: (50.0, 90.0, 50.0)}
    point = table([(50.0, 90.0, 50.0)], SCALED_DDL)
    assert assign(point, centres, SEASONAL).first().cluster_id == 1
    assert (
        assign(point.toDF(*LATITUDE_BANDS.axes), centres, LATITUDE_BANDS)
        .first()
        .cluster_id
        == 0
    )


def test_seasonal_centres_update_between_iterations(table):
    points = table(
        [(lat_s, 5.0, 5.0) for lat_s in (0.0, 10.0, 90.0, 100.0)], SCALED_DDL
    )
    fit = KMeans(SEASONAL).fit(points, {0: (0.0, 5.0, 5.0), 1: (10.0, 5.0, 5.0)})
    assert fit.centres == {0: (5, 5, 5), 1: (95, 5, 5)}
    assert (fit.iterations, fit.converged) == (3, True)


def test_season_mean_wraps_across_year_boundary(table):
    points = table([(5.0, 5.0, 98.0), (5.0, 5.0, 4.0)], SCALED_DDL)
    initial_centres = {0: (5.0, 5.0, 99.0)}
    fit = KMeans(SEASONAL, max_steps=1).fit(points, initial_centres)
    assert fit == FitState({0: (5, 5, 1)}, sizes={0: 2}, shifts={0: 2}, iterations=1)
    legacy_fit = KMeans(LATITUDE_BANDS).fit(
        points.toDF(*LATITUDE_BANDS.axes), initial_centres
    )
    assert legacy_fit.centres == {0: (5, 5, 51)}


def test_drops_empty_cluster_and_preserves_remaining_id(table):
    fit = KMeans().fit(
        table([(60.0, 25.0), (61.0, 25.0)]), {3: (10.0, 10.0), 8: (60.0, 25.0)}
    )
    assert (fit.centres, fit.sizes, fit.iterations) == ({8: (60.5, 25)}, {8: 2}, 2)


def test_pair_by_position_treats_dropped_centre_as_shift(table):
    points = table([(60.0, 25.0)])
    initial_centres = {0: (10.0, 10.0), 1: (60.0, 25.0)}
    assert KMeans().fit(points, initial_centres).iterations == 1
    assert KMeans(pair_by_position=True).fit(points, initial_centres).iterations == 2


def test_only_globe_space_averages_across_antimeridian(table):
    points = table([(10.0, 179.9), (10.0, -179.9)])
    initial_centres = {0: (10.0, 179.0)}
    assert KMeans(FLAT_MAP).fit(points, initial_centres).centres[0] == (10, 0)
    assert KMeans(GLOBE).fit(points, initial_centres).centres[0] == pytest.approx(
        (10, 180), abs=1e-4
    )


def test_globe_centre_is_unchanged_for_antipodal_members(table):
    fit = KMeans(GLOBE).fit(table([(10.0, 20.0), (-10.0, -160.0)]), {0: (1.0, 2.0)})
    assert fit.centres == {0: (1, 2)}


@pytest.mark.parametrize("k", [1, 40, limits.INLINE_CENTRES, 300])
def test_fit_matches_brute_force_across_k_on_repartitioned_input(table, k):
    points = np.random.default_rng(k).normal((60, 25), 1, (400, 2))
    initial_centres = dict(enumerate(map(tuple, points[:k].tolist())))
    centres, sizes, iterations = brute_force.kmeans(points, initial_centres)
    fit = KMeans().fit(table(points.tolist()).repartition(5), initial_centres)
    assert (fit.sizes, fit.iterations) == (sizes, iterations)
    assert np.allclose(list(fit.centres.values()), list(centres.values()), rtol=1e-12)


def test_fit_groups_handles_more_groups_than_joint_fit_limit(table, monkeypatch):
    monkeypatch.setattr(limits, "JOINT_FITS", 2)
    rows = [(1.0 + n, 2.0, n) for n in range(5)]
    points = table(rows, "latitude double, longitude double, g int")
    fits = KMeans().fit_groups(points, "g", dict.fromkeys(range(5), {0: (9.0, 9.0)}))
    assert [fit.centres[0] for fit in fits.values()] == [(1 + n, 2) for n in range(5)]


@pytest.mark.parametrize(("strays", "trimmed"), [(1, 1), (2, 2), (3, 0)])
def test_trimming_keeps_photos_at_cutoff(table, strays, trimmed):
    points = table([(60.0, 25.0)] * (200 - strays) + [(10.0, 25.0)] * strays)
    fit, trimmed_count = fit_trimmed(KMeans(), points, {0: (59.0, 25.0)})
    assert (trimmed_count, fit.sizes) == (trimmed, {0: 200 - trimmed})


@pytest.mark.parametrize(
    "places", [[(1.0, 1.0)], [(1.0, 1.0)] * 3, [(1.0, 1.0), (9.0, 9.0)] * 2]
)
def test_identical_clusterings_score_one_regardless_of_cluster_ids(table, places):
    clusterings = {1: {0: (1.0, 1.0), 1: (9.0, 9.0)}, 2: {5: (9.0, 9.0), 6: (1.0, 1.0)}}
    row = compare_clusterings(table(places), clusterings).first()
    assert (row.purity, row.adjusted_rand) == (1, 1)
