"""Tests for the command-line interface."""

import shutil

import pytest

from geoseason import cli
from geoseason.operators import cleaning
from geoseason.plans.catalogue import JOBS
from geoseason.plans.inputs import Inputs
from geoseason.plans.maintenance import PhotoArchive, IngestTables
from geoseason.streaming.totals import DailyCounts


def run(*args: object) -> None:
    cli.main([str(arg) for arg in args])


def test_hotspots_applies_cli_options(spark, exports, tmp_path):
    def run_hotspots(*options: str) -> list[list[str]]:
        run("hotspots", exports, tmp_path / "out", "--max-steps", 1, *options)
        return [line.split(",") for line in (tmp_path / "out").read_text().splitlines()]

    centres_2d = run_hotspots("--mode", "2d", "--k", "3")
    assert [len(fields) for fields in centres_2d] == [2, 2, 2]
    assert run_hotspots("--mode", "2d", "--k", "3") == centres_2d
    assert run_hotspots("--mode", "2d", "--k", "3", "--seed", "1") != centres_2d
    assert [len(fields) for fields in run_hotspots("--k", "1")] == [3]


def test_lists_and_runs_jobs(spark, small_dir, tmp_path, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    run("run", "season_calendar", small_dir, "--output", tmp_path / "calendar")
    assert spark.read.parquet(str(tmp_path / "calendar")).count() == 366


def test_score_and_refresh_load_model_from_completed_fit(
    spark, small_dir, exports, tmp_path
):
    score_args = ("score", exports, tmp_path / "scores", "--model", tmp_path / "state")
    with pytest.raises(FileNotFoundError):
        run(*score_args)
    centres_path = f"{small_dir}/centres_3d.parquet"
    run(
        "resume",
        exports,
        tmp_path / "out",
        "--centres",
        centres_path,
        "--state",
        tmp_path / "state",
    )
    run(*score_args)
    in_bounds_df = spark.read.parquet(str(tmp_path / "scores")).filter(
        "NOT outside_bounds"
    )
    assert (
        in_bounds_df.count()
        == cleaning.parse_photos_3d(Inputs(spark, small_dir).lines()).count()
    )
    run(
        "refresh",
        exports,
        tmp_path / "archive",
        tmp_path / "new",
        "--model",
        tmp_path / "state",
    )
    assert (tmp_path / "new/hotspots.csv").read_text()


def test_ingests_and_merges_export_files(spark, small_dir, exports, tmp_path):
    lines = Inputs(spark, small_dir).lines()
    run("intake", exports, tmp_path / "intake")
    run("merge", exports, tmp_path / "archive")
    ingest_tables = IngestTables(spark, tmp_path / "intake")
    archive = PhotoArchive(spark, tmp_path / "archive")
    assert (
        ingest_tables.photos.read().count() == cleaning.parse_photos_3d(lines).count()
    )
    photo_ids = cleaning.parse_photos_2d(lines).select("photo_id").distinct()
    assert archive.read().count() == photo_ids.count()


def test_stream_processes_backlog_and_preserves_session_conf(
    spark, small_dir, tmp_path
):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{small_dir}/photos.parquet", tmp_path / "landing")
    stream_args = ("stream", "daily_counts", tmp_path / "landing", tmp_path / "job")
    with pytest.raises(SystemExit, match="needs --centres"):
        run(*stream_args)
    original_conf = dict(spark.conf.getAll)
    run(*stream_args, "--centres", f"{small_dir}/centres_2d.parquet")
    counts = DailyCounts(spark, tmp_path / "job", {}).result().collect()
    assert (
        sum(row.n for row in counts) == Inputs(spark, small_dir).dated_photos().count()
    )
    assert spark.conf.getAll == original_conf
