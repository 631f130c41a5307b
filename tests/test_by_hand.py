"""Test jobs on small synthetic tables against hand-computed results."""

import math
from datetime import datetime, timedelta

import pytest

from geoseason.operators.convergence import compare_centres
from geoseason.plans import assignment, density, features, fitting, profiles, tuning
from geoseason.sources.tables import SCHEMAS
from tests import odd_tables
from tests.comparison import assert_same_rows

NEW_YEAR = datetime(2020, 1, 1)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def season_to_timestamp(season: float) -> datetime:
    return NEW_YEAR + timedelta(milliseconds=season * 316_223_990)


def make_photos(
    *latitudes: float, longitude: float = 5.0, taken_at: datetime = NEW_YEAR
) -> list:
    return [
        (f"p{latitude}", latitude, longitude, taken_at, NEW_YEAR)
        for latitude in latitudes
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables, leaving all other tables empty."""

    def run_job(job, **tables):
        return job(
            spark, odd_tables.write(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)
        ).collect()

    return run_job


def test_group_means_include_arithmetic_and_circular_season_means(run):
    points = [
        (1, 7, 10.0, 20.0, season_to_timestamp(98)),
        (2, 7, 30.0, 40.0, season_to_timestamp(4)),
    ]
    means = run(assignment.group_means_3d, labelled_points=points)
    assert_same_rows(means, [(7, 2, 50.0, 50.0, 51.0, 1.0, math.cos(math.tau * 0.03))])


def test_geo_distance_is_null_when_label_has_no_centre(run):
    points = [(1, 7, 11.0, 5.0, None), (2, 99, 11.0, 5.0, None)]
    distances = run(
        assignment.geo_distance, labelled_points=points, centres_2d=[(7, 10.0, 5.0)]
    )
    assert_same_rows(distances, [(1, 7, METRES_PER_DEGREE), (2, 99, None)])


def test_seasonal_distance_is_null_when_circular_mean_is_undefined(run):
    seasons = [(7, 10), (7, 60), (8, 98), (8, 4)]
    points = [
        (n, group, 1.0, 1.0, season_to_timestamp(season))
        for n, (group, season) in enumerate(seasons)
    ]
    distances = run(assignment.seasonal_distance, labelled_points=points)
    assert_same_rows(distances, [(0, 7, None), (1, 7, None), (2, 8, 3.0), (3, 8, 3.0)])


def test_compare_centres_reports_settled_moved_and_unmatched_centres(table):
    ddl = f"{SCHEMAS['centres_2d']}, n bigint"
    old = table([(1, 10.0, 5.0, 3), (2, 20.0, 5.0, 4), (3, 30.0, 5.0, 5)], ddl)
    new = table([(1, 10.0001, 5.0, 6), (2, 21.0, 5.0, 7), (4, 40.0, 5.0, 8)], ddl)
    shifts = compare_centres(old, new).select(
        "cluster_id", "old_n", "new_n", "shift_m", "status"
    )
    expected = [
        (1, 3, 6, METRES_PER_DEGREE / 10_000, "settled"),
        (2, 4, 7, METRES_PER_DEGREE, "moved"),
        (3, 5, 0, None, "old_only"),
        (4, 0, 8, None, "new_only"),
    ]
    assert_same_rows(shifts.collect(), expected)


def test_centroid_shift_fits_archived_and_incoming_photos_separately(run):
    shifts = run(
        fitting.centroid_shift,
        photos=make_photos(9.0, 11.0),
        photo_lines=[(1, 1, NEW_YEAR, "header"), (1, 2, NEW_YEAR, "a,12,5")],
        centres_2d=[(1, 1.0, 5.0)],
    )
    assert_same_rows(
        shifts, [(1, 10.0, 5.0, 2, 12.0, 5.0, 1, 2 * METRES_PER_DEGREE, "moved")]
    )


def test_extreme_photos_breaks_ties_by_photo_id(run):
    photos = make_photos(2.0, 1.0) + make_photos(2.0, longitude=9.0)
    extremes = run(features.extreme_photos, photos=photos)
    expected = [
        ("north", 2.0, 2, "p2.0", 2.0, 5.0),
        ("south", 1.0, 1, "p1.0", 1.0, 5.0),
        ("east", 9.0, 1, "p2.0", 2.0, 9.0),
        ("west", 5.0, 2, "p1.0", 1.0, 5.0),
    ]
    assert_same_rows(extremes, expected)


def test_peak_window_can_span_year_boundary(run):
    days = [NEW_YEAR + timedelta(days=day) for day in (360, 365, 10, 100, 101)]
    photos = [photo for day in days for photo in make_photos(1.0, taken_at=day)]
    assert run(
        profiles.hotspot_peak_window, photos=photos, fine_centres=[(3, 1.0, 5.0)]
    ) == [(3, 5, 347, 3)]


def test_season_calendar_aggregates_across_years_and_wraps_weekly_window(run):
    times = [datetime(2019, 1, 1), datetime(2020, 1, 1), datetime(2020, 12, 31)]
    photos = [photo for time in times for photo in make_photos(1.0, taken_at=time)]
    days = sorted(run(features.season_calendar, photos=photos))
    assert days[0] == (0, "1 January", 2, 2, 3) and days[365] == (
        365,
        "1 January",
        1,
        1,
        3,
    )
    assert days[3] == (3, "4 January", 0, 0, 2) and days[59] == (59, "1 March", 0, 0, 0)


def test_cluster_separation_computes_davies_bouldin_index(run):
    centres = [(1, 10.0, 5.0), (2, 20.0, 5.0), (3, 60.0, 5.0)]
    photos = make_photos(9.0, 11.0, 18.0, 22.0, 60.0)
    davies_bouldin = (0.3 + 0.3 + 0.05) / 3
    expected = [
        (1, 2, METRES_PER_DEGREE, 2, 0.3),
        (2, 2, 2 * METRES_PER_DEGREE, 1, 0.3),
        (3, 1, 0.0, 2, 0.05),
    ]
    scores = run(tuning.cluster_separation, photos=photos, centres_2d=centres)
    assert_same_rows(scores, [(*row, davies_bouldin) for row in expected])


def test_sub_hotspots_are_seeded_from_four_most_frequent_locations(run):
    photos = make_photos(10.0, 20.0, 30.0, 40.0) * 2 + make_photos(43.0)
    subclusters = run(fitting.sub_hotspots, photos=photos, centres_2d=[(9, 1.0, 5.0)])
    expected = [(10.0, 2), (20.0, 2), (30.0, 2), (41.0, 3)]
    assert_same_rows(
        subclusters,
        [(9, sub_id, lat, 5.0, n, 2) for sub_id, (lat, n) in enumerate(expected)],
    )


def test_kmeans_trace_records_cost_reassignments_and_centre_shift(run):
    # The centre latitudes move from (1, 2) to (1, 7), then converge at (1.5, 12).
    centres = [(0, 1.0, 5.0), (1, 2.0, 5.0)]
    trace = run(
        fitting.kmeans_trace_2d, photos=make_photos(1.0, 2.0, 12.0), centres_2d=centres
    )
    expected = [
        (1, 2, 100 * METRES_PER_DEGREE**2, None, 5 * METRES_PER_DEGREE, False),
        (2, 2, 26 * METRES_PER_DEGREE**2, 1, 5 * METRES_PER_DEGREE, False),
        (3, 2, 0.5 * METRES_PER_DEGREE**2, 0, 0.0, True),
    ]
    assert_same_rows(trace, expected)


def test_decoded_centres_are_written_to_csv(run, tmp_path, monkeypatch):
    monkeypatch.setattr(features, "scratch_path", lambda *_: tmp_path / "centres.csv")
    photos = make_photos(10.0) + make_photos(30.0, longitude=15.0)
    centres = [(2, 100.0, 0.0, 50.0), (1, 25.0, 50.0, 0.0)]
    run(features.write_centroids_3d, photos=photos, centres_3d=centres)
    csv_text = (tmp_path / "centres.csv").read_text()
    assert csv_text == "15.0,10.0,1 January 00:00:00\n30.0,5.0,2 July 23:59:59\n"


def test_significant_cells_treat_december_and_january_as_adjacent(run):
    # The only location falls in one of the 12 months, so each window containing it has z = sqrt(3).
    cells = run(density.significant_cells_3d, photos=make_photos(1.0, 1.0))
    assert sorted(row.month for row in cells if row.near_places) == [1, 2, 12]
    assert len(cells) == 12 and max(row.z for row in cells) == pytest.approx(
        math.sqrt(3)
    )


def test_equidistant_neighbours_are_ranked_by_ascending_latitude(run):
    neighbours = run(
        density.neighbouring_places, photos=make_photos(3.0, 3.0, 2.0, 1.0)
    )
    middle_neighbours = [row[2:] for row in neighbours if row.latitude == 2]
    assert_same_rows(
        middle_neighbours,
        [(1, 1.0, 5.0, METRES_PER_DEGREE, 1), (2, 3.0, 5.0, METRES_PER_DEGREE, 2)],
    )
