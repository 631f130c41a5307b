"""Tests that stateful jobs can be interrupted and safely rerun."""

from datetime import datetime

import numpy as np
import pytest

from geoseason.operators import cleaning
from geoseason.operators.seasonal_model import SeasonalModel
from geoseason.plans import maintenance
from geoseason.plans.inputs import Inputs
from geoseason.plans.maintenance import (
    PhotoArchive,
    IngestTables,
    RefreshOutput,
    fit_resumably,
    refresh,
)
from geoseason.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows


@pytest.fixture
def small(spark, small_dir) -> Inputs:
    return Inputs(spark, small_dir)


def test_resumed_fit_matches_uninterrupted_fit(small, tmp_path):
    expected = SeasonalModel.train(
        cleaning.parse_photos_3d(small.lines()), small.centres_3d()
    ).fit
    state_dir = tmp_path / "state"
    output_path = tmp_path / "hotspots.csv"
    fit_args = (small.lines(), small.centres_3d(), state_dir, output_path)

    assert (
        fit_resumably(*fit_args, stop_after=1).fit.iterations == 1
        and not output_path.exists()
    )
    # Simulate a checkpoint truncated by an interrupted write.
    (state_dir / "000000000001.json").write_text('{"bounds": {"lat_m')
    assert fit_resumably(*fit_args, stop_after=1).fit.iterations == 2
    resumed = fit_resumably(*fit_args)

    assert (resumed.fit.sizes, resumed.fit.iterations) == (
        expected.sizes,
        expected.iterations,
    )
    assert np.allclose(
        list(resumed.fit.centres.values()), list(expected.centres.values())
    )
    assert len(list(state_dir.glob("[0-9]*.json"))) == expected.iterations + 1
    assert len(output_path.read_text().splitlines()) == len(expected.centres)
    assert fit_resumably(small.lines().limit(0), *fit_args[1:]) == resumed


def test_model_save_load_round_trip(spark, small, tmp_path):
    assert SeasonalModel.load(spark, tmp_path) is None
    model = SeasonalModel.train(small.dated_photos(), small.centres_3d())
    model.save(spark, tmp_path)
    assert SeasonalModel.load(spark, tmp_path) == model


def test_merge_is_idempotent(spark, small, tmp_path):
    runs = []
    for _ in range(2):
        archive = PhotoArchive(spark, tmp_path)
        archive.create(small.table("photos"))
        archive.merge(small.lines())
        runs.append(archive.read().collect())
    assert {row.action for row in runs[0]} == {"inserted", "updated", "unchanged"}
    assert_same_rows(runs[1], [(*row[:-1], "unchanged") for row in runs[0]])


def test_single_line_merge_writes_one_row(spark, small, table, tmp_path):
    archive = PhotoArchive(spark, tmp_path)
    archive.create(small.table("photos"))
    existing_files = set(tmp_path.rglob("*.parquet"))
    archive.merge(table([(1, 2, None, "made-up id,1,2")], SCHEMAS["photo_lines"]))
    (new_file,) = set(tmp_path.rglob("*.parquet")) - existing_files
    assert spark.read.parquet(str(new_file)).count() == 1
    assert archive.read().filter("action <> 'unchanged'").collect() == [
        ("made-up id", 1, 2, None, "inserted")
    ]


@pytest.mark.usefixtures("either_strategy")
def test_merge_avoids_count_only_scans(spark, small, scans, tmp_path):
    archive = PhotoArchive(spark, tmp_path)
    archive.create(small.table("photos"))
    scans.clear()
    archive.merge(small.lines())
    # One scan each for the input lines, the update IDs, the archive and the updates.
    assert len(scans) == 4


@pytest.mark.usefixtures("either_strategy")
def test_merge_handles_nulls_duplicates_and_empty_batches(spark, table, tmp_path):
    # Synthetic photos and lines. The extra IDs push the merge over the lowered broadcast limit.
    day = datetime(2021, 3, 10)
    extra_ids = [str(i) for i in range(20)]
    photos = [
        (photo_id, 1.0, 2.0, None, day)
        for photo_id in (None, None, "", "same", "moved", "moved")
    ]
    raw_lines = [
        None,
        "",
        ",3,4",
        "same,1,2",
        "moved,5,6",
        "moved,7,8",
        *(f"{n},1,2" for n in extra_ids),
    ]
    lines = [(1, line_no, day, text) for line_no, text in enumerate(raw_lines, 2)]
    expected = [
        (None, 1.0, 2.0, None, "unchanged"),
        ("", 3.0, 4.0, None, "updated"),
        ("same", 1.0, 2.0, None, "unchanged"),
        ("moved", 7.0, 8.0, None, "updated"),
        *((photo_id, 1.0, 2.0, None, "inserted") for photo_id in extra_ids),
    ]
    archive = PhotoArchive(spark, tmp_path)
    archive.create(table(photos, SCHEMAS["photos"]))
    archive.merge(table(lines * 2, SCHEMAS["photo_lines"]))
    assert_same_rows(archive.read().collect(), expected)
    archive.merge(table([], SCHEMAS["photo_lines"]))
    assert_same_rows(
        archive.read().collect(), [(*row[:-1], "unchanged") for row in expected]
    )


def test_interrupted_refresh_keeps_old_model_for_rerun(
    spark, small, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    old_model = SeasonalModel.train(small.dated_photos(), small.centres_3d())
    old_model.save(spark, tmp_path / "model")
    archive = PhotoArchive(spark, tmp_path / "archive")
    output = RefreshOutput(spark, tmp_path / "out")
    archive.create(small.table("photos"))
    refresh_args = (archive, small.lines(), tmp_path / "model", output)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(maintenance, "write_centres", raise_interrupted)
        refresh(*refresh_args)
    assert SeasonalModel.load(spark, tmp_path / "model") == old_model

    report = refresh(*refresh_args).collect()
    new_model = SeasonalModel.load(spark, tmp_path / "model")
    assert_same_rows(
        report, maintenance.refresh_hotspots_3d(spark, small.data_dir).collect()
    )
    assert (
        output.members.read().count()
        == new_model.bounds.n
        == sum(row.n for row in report)
    )
    assert len((tmp_path / "out/hotspots.csv").read_text().splitlines()) == len(
        new_model.fit.centres
    )


def test_every_line_is_either_accepted_or_quarantined(spark, small, tmp_path):
    ingest_tables = IngestTables(spark, tmp_path)
    ingest_tables.sort(small.lines())
    photos_df = ingest_tables.photos.read()
    quarantine_df = ingest_tables.quarantine.read()
    expected_df = cleaning.parse_photos_3d(small.lines()).select(photos_df.columns)
    assert_same_rows(photos_df.collect(), expected_df.collect())
    keys = [row[:2] for row in (*photos_df.collect(), *quarantine_df.collect())]
    assert sorted(keys) == sorted(row[:2] for row in small.lines().collect())
