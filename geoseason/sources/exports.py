"""Reader for export files: unquoted text lines of `id, latitude, longitude, capture time`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoseason import limits
from geoseason.sources.scratch import materialise, materialise_with_count

SPLIT_KEY = ["file_id", "split_start"]
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_export_lines(
    spark: SparkSession,
    path: str,
    *,
    header: bool = True,
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read a text file, a glob or a directory of text files as one row per line.

    Columns: `line`, any `name=value` partition columns, `path`, `file_id` (a hash of the path),
    `received_at` (the file's modification time) and `line_no` (1-based within each file). A
    leading byte order mark is dropped. Cleaning treats line 1 as a header, so files without a
    `header` are numbered from 2.

    The input splits are scanned once into a scratch table. Line numbers are then derived from
    per-split row counts, so no file is ever sorted or loaded into a single task. `condense` may
    reduce `line` to the content needed before it is materialised, and drop `path` and
    `received_at`; it must preserve every row.
    """
    lines_df = _text(spark, str(path)).select(
        "*",
        F.col("_metadata.file_path").alias("path"),
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        # Directly after a file scan, these IDs are consecutive within each split.
        F.monotonically_increasing_id().alias("serial"),
    )
    condensed_df = condense(lines_df)
    staged_df = materialise(
        condensed_df.select([c for c in lines_df.columns if c in condensed_df.columns])
    )
    return (
        staged_df.join(_compute_split_offsets(staged_df), SPLIT_KEY)
        .withColumn("line_no", F.col("serial") + F.col("offset") + (0 if header else 1))
        .drop("split_start", "serial", "offset")
    )


def _text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, using one file listing task per core unless the session overrides it.

    By default Spark launches a task per directory, which takes far longer than the listing itself.
    """
    is_unset = spark.conf.get(LISTING_TASKS_SETTING, None) is None
    if is_unset:
        spark.conf.set(LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        return spark.read.schema("line string").text(path)
    finally:
        if is_unset:
            spark.conf.unset(LISTING_TASKS_SETTING)


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute the per-split `offset` that converts `serial` values to line numbers."""
    splits_df = lines_df.groupBy(SPLIT_KEY).agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offset = (last_line_no - F.col("last")).alias("offset")
    offsets_df, split_count = materialise_with_count(
        splits_df.select(*SPLIT_KEY, offset)
    )
    return (
        F.broadcast(offsets_df)
        if split_count <= limits.BROADCAST_SPLITS
        else offsets_df
    )
