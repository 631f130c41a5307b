"""Tests that every job with an exact result matches its brute-force reference SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from geoseason.plans.catalogue import JOBS, Job
from tests.comparison import assert_matches_sql


def get_reference_sql(job: Job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), job.__name__.upper(), None
    )


JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
# Random, approximate or not expressible in SQL. Tested elsewhere with brute force and error bounds.
JOBS_WITHOUT_SQL = {
    "approx_cluster_radii",
    "approx_distinct_places",
    "approx_robust_bounds",
    "approx_silhouette",
    "bisecting_hotspots",
    "choose_k_automatically",
    "cluster_medians",
    "gaussian_hotspots",
    "hotspot_outlines",
    "kmeans_sampled",
    "predict_place_season",
    "predict_point_labels",
    "sample_per_hotspot",
    "sample_photos",
    "seasonal_mixture_3d",
    "seed_centroids_2d",
    "seed_centroids_3d",
    "spread_seeds",
    "summarise_photos",
}
ADAPTIVE_STRATEGY_JOBS = [
    "nearest_fine_centre",
    "hotspot_peak_window",
    "photos_near_centres",
    "density_peaks",
    "density_hotspots",
    "photo_events",
    "neighbouring_places",
    "top_places",
    "repeated_photo_ids",
]


def test_only_listed_jobs_lack_reference_sql():
    assert set(JOBS) - set(JOBS_WITH_SQL) == JOBS_WITHOUT_SQL


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, spark, name, folder):
    job = JOBS[name]
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("name", ADAPTIVE_STRATEGY_JOBS)
def test_job_matches_reference_sql_above_broadcast_limit(spark, name, odd_dir):
    assert_matches_sql(
        JOBS[name](spark, odd_dir), get_reference_sql(JOBS[name]), odd_dir
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(spark, name, empty_dir):
    result = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result, get_reference_sql(JOBS[name]), empty_dir)
    else:
        assert all(row.n == 0 for row in result.collect())
