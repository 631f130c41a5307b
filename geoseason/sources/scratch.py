"""Caching and checkpointing of intermediate results that tolerate executor loss.

A cached DataFrame keeps its lineage and is recomputed when an executor is lost. A materialised
table truncates the lineage and is stored in the shared directory set by `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from geoseason.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Target number of cached rows per task, and the minimum that justifies launching a task.
ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 30_000

_get_session_workspace = lru_cache(maxsize=16)(TemporaryFolder)
_scoped_workspace: ContextVar[TemporaryFolder | None] = ContextVar(
    "workspace", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode may fall back to the system temp directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, kept until the application or `scratch_scope` ends."""
    workspace = _scoped_workspace.get() or _get_session_workspace(
        spark, get_checkpoint_dir(spark)
    )
    return f"{workspace}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, for long-running applications.

    Results must be written or collected inside the block.
    """
    workspace = TemporaryFolder(spark, get_checkpoint_dir(spark))
    try:
        with _use_workspace(workspace):
            yield
    finally:
        workspace.discard()


@contextmanager
def _use_workspace(workspace: TemporaryFolder) -> Iterator[None]:
    token = _scoped_workspace.set(workspace)
    try:
        yield
    finally:
        _scoped_workspace.reset(token)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in the block as soon as the action completes.

    Otherwise they accumulate on executor disks until the next JVM garbage collection. Use this
    around steps that are materialised to tables, whose shuffle output is never reused.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialise(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage."""
    spark = frame.sparkSession
    path = scratch_path(spark, "table")
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def materialise_measured(frame: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialise a DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialise(frame.observe(observation, *metric_exprs)), observation.get


def materialise_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a DataFrame and return it with the row count observed during the write."""
    materialised_df, metrics = materialise_measured(frame, rows=F.count("*"))
    return materialised_df, metrics["rows"]


class IterationCheckpoint:
    """A checkpoint of an iterative algorithm's state. Only the latest iteration is retained."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = scratch_path(spark, "loop")
        self._latest: TemporaryFolder | None = None

    def advance(
        self, step: Callable[[], DataFrame], **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialise a step with metrics, then delete its scratch tables and the prior checkpoint."""
        step_dir = TemporaryFolder(self._spark, self._parent)
        with scratch_scope(self._spark):
            step_df = step()
            with _use_workspace(step_dir):
                result = materialise_measured(
                    step_df, **{"rows": F.count("*"), **metrics}
                )
        if self._latest:
            self._latest.discard()
        self._latest = step_dir
        return result


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for repeated scans, coalescing its partitions according to its row count."""
    cached_by_caller = frame.storageLevel.useMemory or frame.storageLevel.useDisk
    frame.persist()
    try:
        row_count = frame.count()
        num_cores = frame.sparkSession.sparkContext.defaultParallelism
        usable_cores = min(num_cores, row_count // MIN_ROWS_PER_TASK)
        yield frame.coalesce(max(1, usable_cores, row_count // ROWS_PER_TASK))
    finally:
        if not cached_by_caller:
            frame.unpersist()
