"""Tests for streaming jobs under restarts, batch replay and late data. All input is synthetic."""

import random
from datetime import date, datetime, timedelta

import pytest

from geoseason.sources import stored_table
from geoseason.sources.stored_table import VersionedTable
from geoseason.sources.tables import SCHEMAS
from geoseason.streaming import bursts
from geoseason.streaming.base import read_stream
from geoseason.streaming.bursts import PlaceBursts
from geoseason.streaming.daily_kmeans import DailyKMeans
from geoseason.streaming.ingest import CleanAndAssign, DeduplicatePhotos
from geoseason.streaming.totals import CurrentCentres, DailyCounts
from tests.comparison import assert_same_rows

CENTRES = {1: (10.0, 10.0), 2: (50.0, 10.0)}
NOON = datetime(2021, 3, 10, 12)


def after_noon(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Return a function that runs a job batch by batch, restarting it each time, for its result.

    The last batch is then replayed, as happens when a job crashes just before committing it, and
    the result must not change.
    """

    def run(job_class, source, batches, *job_args):
        def restart_job():
            job = job_class(spark, tmp_path / "job", *job_args)
            job.catch_up(read_stream(spark, tmp_path / "landing", source))
            return job.result().collect()

        for batch_id, rows in enumerate(batches):
            table(rows, SCHEMAS[source]).write.parquet(
                str(tmp_path / "landing" / str(batch_id))
            )
            result = restart_job()
        for commit_file in (tmp_path / "job/progress/commits").glob(
            f"*{len(batches) - 1}*"
        ):
            commit_file.unlink()
        assert_same_rows(restart_job(), result)
        return result

    return run


def test_only_first_line_of_file_is_header_regardless_of_batch(deliver):
    batches = [
        [(7, 3, NOON, "b,49,10,None"), (7, 4, NOON, "c,0,10")],
        [(7, 1, NOON, "first,11,10"), (7, 2, NOON, "a,11,10,2021:03:10 12:00:00")],
    ]
    expected = [(7, 2, "a", 11.0, 10.0, NOON, 1), (7, 3, "b", 49.0, 10.0, None, 2)]
    assert_same_rows(deliver(CleanAndAssign, "photo_lines", batches, CENTRES), expected)


def test_deduplication_keeps_only_first_occurrence_regardless_of_lateness(deliver):
    photo = ("a", 1.0, 2.0, NOON)
    moved = ("a", 1.0, 3.0, NOON)
    undated = ("b", 1.0, 2.0, None)
    batches = [
        [(*photo, NOON), (*photo, NOON), (*undated, NOON), ("c", 0.0, 2.0, NOON, NOON)],
        [(*photo, after_noon(days=900)), (*undated, after_noon(days=900))],
        [(*photo, NOON), (*moved, after_noon(days=-900))],
    ]
    assert_same_rows(
        deliver(DeduplicatePhotos, "photos", batches), [photo, moved, undated]
    )


def test_daily_counts_include_late_photos(deliver):
    batches = [
        [
            ("a", 11.0, 10.0, NOON, after_noon(hours=168)),
            ("b", 49.0, 10.0, after_noon(days=400), NOON),
        ],
        [
            ("a", 11.0, 10.0, NOON, after_noon(hours=168, seconds=1)),
            ("c", 11.0, 10.0, None, NOON),
        ],
    ]
    expected = [(1, NOON.date(), 2, 1), (2, after_noon(days=400).date(), 1, 0)]
    assert_same_rows(deliver(DailyCounts, "photos", batches, CENTRES), expected)


@pytest.mark.usefixtures("either_strategy")
def test_current_centres_retract_superseded_versions(deliver):
    filler_rows = [(str(i), 12.0, 10.0, NOON, NOON) for i in range(20)]
    batches = [
        [
            ("moves", 49.1, 10.7, NOON, NOON),
            ("stays", 12.0, 10.0, None, after_noon(days=5)),
            *filler_rows,
        ],
        [
            ("moves", 12.0, 10.0, None, after_noon(days=1)),
            ("stays", 51.0, 10.0, NOON, NOON),
            ("stays", 0.0, 0.0, NOON, after_noon(days=9)),
            *filler_rows,
        ],
    ]
    assert deliver(CurrentCentres, "photos", batches, CENTRES) == [(1, 22, 12.0, 10.0)]


@pytest.mark.usefixtures("either_strategy")
def test_current_centres_avoid_redundant_scans(spark, table, scans, tmp_path):
    job = CurrentCentres(spark, tmp_path, CENTRES)
    batch_df = table(
        [(str(i), 12.0, 10.0, NOON, NOON) for i in range(20)], SCHEMAS["photos"]
    )
    job.apply(batch_df, 0)
    assert len(scans) == 1
    scans.clear()
    job.apply(batch_df.replace(12.0, 49.0), 1)
    # One scan each for the batch IDs, the stored photos, the batch, its changes and the totals.
    assert len(scans) == 5
    assert job.result().collect() == [(2, 20, 49.0, 10.0)]


def test_current_centres_handle_edge_case_rows_during_compaction(deliver, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_LAYERS", 1)
    filler_rows = [(str(i), 12.0, 10.0, None, NOON) for i in range(20)]
    null_id_row = (None, 12.0, 10.0, None, None)
    batches = [
        [("", 11.0, 10.0, None, None), null_id_row, null_id_row, *filler_rows],
        [("no place", None, 10.0, NOON, NOON)],
        [*filler_rows, *filler_rows],
        [("", 49.0, 10.0, None, NOON), null_id_row],
    ]
    # A null ID never matches a stored ID, so it is counted once per batch that contains it.
    expected = [(1, 22, 12.0, 10.0), (2, 1, 49.0, 10.0)]
    assert_same_rows(deliver(CurrentCentres, "photos", batches, CENTRES), expected)


def test_current_centres_resume_from_state_without_previous_column(
    spark, table, tmp_path
):
    batch_df = table(
        [("a", 12.0, 10.0, NOON, NOON), ("b", 11.0, 10.0, NOON, NOON)],
        SCHEMAS["photos"],
    )
    job = CurrentCentres(spark, tmp_path, CENTRES)
    job.apply(batch_df, 0)
    state_table = VersionedTable(
        spark, tmp_path / "photos", SCHEMAS["photos"], bucket_by="photo_id"
    )
    state_table.replace(batch_df, 0)
    job.apply(batch_df.replace(12.0, 49.0), 1)
    assert_same_rows(job.result().collect(), [(1, 1, 11.0, 10.0), (2, 1, 49.0, 10.0)])


def test_daily_kmeans_assigns_photos_to_start_of_day_centroids(deliver):
    batches = [
        [(1, 2, NOON, "a,29,10")],
        [
            (2, 2, after_noon(hours=1), "b,31,10"),
            (3, 2, after_noon(days=1), "no photo"),
        ],
        [
            (4, 2, after_noon(days=2), "c,29.5,10"),
            (5, 2, after_noon(days=3), "d,35,10"),
        ],
    ]
    expected = [
        (date(2021, 3, day), cluster_id, latitude, 10.0, weight)
        for day, cluster_id, latitude, weight in [
            (10, 1, 29.0, 1),
            (10, 2, 31.0, 1),
            (12, 1, 29.25, 2),
            (12, 2, 31.0, 1),
            (13, 1, 29.25, 2),
            (13, 2, 33.0, 2),
        ]
    ]
    assert_same_rows(deliver(DailyKMeans, "photo_lines", batches, CENTRES), expected)


def test_daily_kmeans_recomputes_history_for_late_day(deliver):
    batches = [[(1, 2, NOON, "a,29,10")], [(2, 2, after_noon(days=-1), "b,31,10")]]
    expected = [
        (date(2021, 3, 9), 1, 10.0, 10.0, 0),
        (date(2021, 3, 9), 2, 31.0, 10.0, 1),
        (date(2021, 3, 10), 1, 10.0, 10.0, 0),
        (date(2021, 3, 10), 2, 30.0, 10.0, 2),
    ]
    assert_same_rows(deliver(DailyKMeans, "photo_lines", batches, CENTRES), expected)


def test_daily_kmeans_history_is_independent_of_batch_size(spark, table, tmp_path):
    def run_job(name, **options):
        job = DailyKMeans(spark, tmp_path / name, CENTRES)
        job.catch_up(read_stream(spark, tmp_path / "landing", "photo_lines", **options))
        return job.result().collect()

    rng = random.Random(0)
    for subdir in "ab":
        lines = [
            (i, 2, after_noon(days=i % 3), f"x,{rng.uniform(5, 55)},10")
            for i in range(20)
        ]
        lines_df = table(lines, SCHEMAS["photo_lines"]).repartition(2)
        lines_df.write.parquet(str(tmp_path / "landing" / subdir))
        small_batch_history = run_job("small", batch_bytes=10)
    assert len(list(tmp_path.glob("small/progress/commits/[0-9]"))) == 4
    assert_same_rows(small_batch_history, run_job("whole"))


@pytest.mark.parametrize("slots_per_period", [1, 3, bursts.SLOTS_PER_PERIOD])
def test_late_photos_extend_and_merge_bursts_across_periods(
    deliver, monkeypatch, slots_per_period
):
    monkeypatch.setattr(bursts, "SLOTS_PER_PERIOD", slots_per_period)

    def make_photos(*minutes: float) -> list[tuple]:
        return [
            ("id", 1.0, 2.0, after_noon(minutes=minute), NOON) for minute in minutes
        ]

    batches = [
        make_photos(0, 0, 10, 70, 70, 70, 70, 71, 500, 501, 502, 503),
        make_photos(40, 533.1),
        make_photos(-30, 70),
    ]
    expected = [(1.0, 2.0, after_noon(minutes=-30), after_noon(minutes=71), 11)]
    assert_same_rows(deliver(PlaceBursts, "photos", batches), expected)
