"""Tests for text file sources, versioned tables, journals and scratch storage."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from geoseason.sources import stored_table
from geoseason.sources.exports import read_export_lines
from geoseason.sources.files import SharedPath
from geoseason.sources.journal import Journal
from geoseason.sources.scratch import (
    cached,
    materialise,
    scratch_scope,
    get_checkpoint_dir,
    shuffles_released,
)
from geoseason.sources.stored_table import VersionedTable
from geoseason.sources.tables import collect_at_most

KEY_VALUE_DDL = "key string, value bigint"


@contextmanager
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path):
    files = {"big.csv": [f"line {i}" for i in range(3000)], "small.csv": ["", "x", ""]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    with small_splits(spark):
        rows = read_export_lines(spark, tmp_path).collect()
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert (
        sorted((Path(row.path).name, row.line_no, row.line) for row in rows) == expected
    )
    assert len({row.file_id for row in rows}) == 2


def test_line_numbering_ignores_split_size_and_preserves_session_conf(spark, tmp_path):
    (tmp_path / "big.csv").write_text("".join(f"{i}\n" for i in range(1, 3001)))
    original_conf = dict(spark.conf.getAll)
    lines_df = read_export_lines(spark, tmp_path)
    assert spark.conf.getAll == original_conf
    with small_splits(spark):
        assert lines_df.filter(F.col("line") == F.col("line_no")).count() == 3000


@pytest.mark.parametrize("kept_bytes", [0, 5])
def test_journal_skips_truncated_record(spark, tmp_path, kept_bytes):
    journal = Journal(SharedPath(spark, tmp_path))
    journal.write({"step": 1})
    journal.write({"step": 2})
    latest_file = max(tmp_path.glob("[0-9]*.json"))
    latest_file.write_bytes(latest_file.read_bytes()[:kept_bytes])
    assert journal.latest() == {"step": 1}
    journal.write({"step": 3})
    assert journal.latest() == {"step": 3}


def test_upsert_replaces_by_key_and_compacts_layers(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_LAYERS", 2)
    target = VersionedTable(spark, tmp_path, KEY_VALUE_DDL, ["key"])
    expected = {}
    for updates in ({"a": 1, "b": 2}, {"b": None, "c": 3}, {"a": 4}, {}):
        target.upsert(table(updates.items(), KEY_VALUE_DDL))
        expected |= updates
        assert dict(target.read().collect()) == expected
    assert len(list(tmp_path.glob("rows-*"))) - len(target.unused_folders()) == 1
    assert target.read(matching=table([("c",), ("z",)], "key string")).collect() == [
        ("c", 3)
    ]


def test_merge_on_read_is_single_pass_and_null_safe(spark, table, tmp_path, capsys):
    ddl = "key string, value string"
    target = VersionedTable(spark, tmp_path, ddl, ["key"])
    expected = {}
    for updates in (
        {None: "a", "": "b", "kept": "c"},
        {None: "d", "": "e"},
        {"": None},
    ):
        target.upsert(table(updates.items(), ddl))
        expected |= updates
    assert Counter(map(tuple, target.read().collect())) == Counter(expected.items())
    target.read().explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_small_batch_reads_and_rewrites_only_matching_bucket(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_LAYERS", 2)
    target = VersionedTable(spark, tmp_path, KEY_VALUE_DDL, ["key"], bucket_by="key")
    rows = {str(i): i for i in range(2000)}
    target.upsert(table(rows.items(), KEY_VALUE_DDL))
    original_dirs = set(tmp_path.glob("rows-*/bucket=*"))
    lookup_df = target.read(matching=table([("7",)], "key string"))
    (bucket,) = {Path(file).parent.name for file in lookup_df.inputFiles()}
    for value in (-1, -2):
        target.upsert(table([("7", value)], KEY_VALUE_DDL))
    assert len(original_dirs) == 8 and lookup_df.collect() == [("7", 7)]
    assert {
        path.name for path in set(tmp_path.glob("rows-*/bucket=*")) - original_dirs
    } == {bucket}
    assert (
        dict(target.read().collect()) == rows | {"7": -2}
        and len(target.unused_folders()) == 3
    )


def test_staged_batch_lookup_reads_only_matching_bucket(spark, table, tmp_path):
    target = VersionedTable(spark, tmp_path, KEY_VALUE_DDL, ["key"], bucket_by="key")
    target.upsert(table([(str(i), i) for i in range(200)], KEY_VALUE_DDL))
    batch_df, batch_stats = target.stage(table([("7",)], "key string"))
    lookup_df = target.read(matching=batch_df, footprint=batch_stats)
    assert batch_stats.rows == 1 and lookup_df.collect() == [("7", 7)]
    assert sum("bucket=" in file for file in lookup_df.inputFiles()) == 1


def test_shuffle_cleanup_restores_session_conf(spark):
    original_conf = dict(spark.conf.getAll)
    with shuffles_released(spark):
        counts = materialise(
            spark.range(100).groupBy(F.col("id") % 3).count().select("count")
        )
    assert (
        sorted(counts.collect()) == [(33,), (33,), (34,)]
        and spark.conf.getAll == original_conf
    )


def test_append_is_idempotent_per_version(spark, table, tmp_path):
    target = VersionedTable(spark, tmp_path, KEY_VALUE_DDL)
    for version in (0, 1, 1):
        target.append(table([("a", version)], KEY_VALUE_DDL), version)
    assert sorted(target.read().collect()) == [("a", 0), ("a", 1)]
    assert target.read(before=1).collect() == [("a", 0)]


def test_failed_write_leaves_table_unchanged(spark, table, tmp_path):
    target = VersionedTable(spark, tmp_path, KEY_VALUE_DDL)
    target.replace(table([("a", 1)], KEY_VALUE_DDL))
    key = F.when(F.col("id") < 90, "b").otherwise(F.raise_error("stopped"))
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        target.replace(
            spark.range(100).select(key.alias("key"), F.col("id").alias("value"))
        )
    assert target.read().collect() == [("a", 1)]


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = materialise(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(urlparse(materialise(spark.range(3)).inputFiles()[0]).path)
        assert scoped_path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert not scoped_path.exists() and outer_df.count() == 3


def test_cached_unpersists_only_dataframes_it_persisted(spark):
    uncached_df = spark.range(7)
    persisted_df = spark.range(8).persist()
    with cached(uncached_df), cached(persisted_df):
        assert uncached_df.storageLevel.useMemory
    assert (
        persisted_df.storageLevel.useMemory and not uncached_df.storageLevel.useMemory
    )
    persisted_df.unpersist()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_at_most(spark.range(5), 4, "rows")
