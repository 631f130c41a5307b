"""Streaming detection of photo bursts: sessions of photos with identical coordinates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoseason.functions.columns import floor_div
from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.functions.seasons import wall_clock_micros
from geoseason.operators import cleaning
from geoseason.sources.scratch import materialise
from geoseason.sources.stored_table import VersionedTable
from geoseason.streaming.base import ForeachBatchJob

# Event time is bucketed into slots of `gap_seconds` each; this many slots form one period.
SLOTS_PER_PERIOD = 1000
PLACE_PERIOD = (*COORDINATE_COLUMNS, "period")
RUN_KEY = (*PLACE_PERIOD, "first_taken_at")
RUNS_DDL = (
    "latitude double, longitude double, period bigint, first_taken_at timestamp_ntz, "
    "last_taken_at timestamp_ntz, n bigint"
)


class PlaceBursts(ForeachBatchJob):
    """Sessionise photos by location and report the runs with at least `min_photos` photos.

    A run is a session of photos with gaps of at most `gap_seconds`. A photo that arrives years late
    can extend a run or merge two, so runs are stored in a table instead of watermarked state. Each
    micro-batch is pre-aggregated to one interval per location and slot, and intervals are merged
    within their period, so even a hot key such as a default map pin is split into many small groups.
    The few runs that cross a period boundary are merged at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 1800,
        min_photos: int = 5,
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        self.min_photos = min_photos
        self.runs = VersionedTable(
            spark, f"{folder}/runs", RUNS_DDL, RUN_KEY, bucket_by="period"
        )
        self._gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_time = F.col("taken_at")
        return cleaning.filter_geotagged_with_time(stream_df).withColumns(
            {"slot": self._slot(event_time), "period": self._period(event_time)}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        slots_df = batch_df.groupBy(*PLACE_PERIOD, "slot").agg(
            F.min("taken_at").alias("first_taken_at"),
            F.max("taken_at").alias("last_taken_at"),
            F.count("*").alias("n"),
        )
        new_df = materialise(slots_df.drop("slot"))
        existing_df = self.runs.read(
            batch_id, matching=new_df.select(*PLACE_PERIOD)
        ).filter(F.col("n") > 0)
        new_df = new_df.selectExpr("*", "true AS fresh")
        existing_df = existing_df.selectExpr("*", "false")
        self.runs.upsert(self._changed_runs(new_df.union(existing_df)), batch_id)

    def result(self) -> DataFrame:
        start_time = F.col("first_taken_at")
        end_time = F.col("last_taken_at")
        n = F.col("n")
        near_boundary = self._period(start_time - self._gap) != self._period(
            end_time + self._gap
        )
        runs_df = self.runs.read().filter(
            (n >= self.min_photos) | (near_boundary & (n > 0))
        )
        # A run away from the period boundaries is complete, so it gets its own window partition.
        keyed_df = runs_df.withColumn("complete", F.when(~near_boundary, start_time))
        return (
            self._chained(keyed_df, "complete")
            .groupBy(
                *COORDINATE_COLUMNS, "complete", F.col("run").alias("first_taken_at")
            )
            .agg(F.max(end_time).alias("last_taken_at"), F.sum(n).alias("n"))
            .filter(n >= self.min_photos)
            .drop("complete")
        )

    def _slot(self, event_time: Column) -> Column:
        return floor_div(wall_clock_micros(event_time), self.gap_seconds * 1_000_000)

    def _period(self, event_time: Column) -> Column:
        return floor_div(
            wall_clock_micros(event_time),
            self.gap_seconds * 1_000_000 * SLOTS_PER_PERIOD,
        )

    def _chained(self, intervals_df: DataFrame, partition_col: str) -> DataFrame:
        """Add `run`, the start time of each interval's run, per location and `partition_col`."""
        start_time = F.col("first_taken_at")
        window = Window.partitionBy(*COORDINATE_COLUMNS, partition_col).orderBy(
            start_time
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        max_prior_end = F.max("last_taken_at").over(preceding_window)
        is_run_start = max_prior_end.isNull() | (start_time > max_prior_end + self._gap)
        flagged_df = intervals_df.withColumn(
            "opening", F.when(is_run_start, start_time)
        )
        return flagged_df.withColumn("run", F.max("opening").over(window))

    def _changed_runs(self, intervals_df: DataFrame) -> DataFrame:
        """Return new and updated runs, plus a tombstone (n = 0) per stored run merged into another."""
        start_time = F.col("first_taken_at")
        is_new = F.col("fresh")
        contribution = F.struct(
            F.col("run").alias("first_taken_at"), "n", is_new.alias("changed")
        )
        tombstone = F.struct(
            start_time, F.lit(0).cast("long").alias("n"), F.lit(True).alias("changed")
        )
        is_merged = ~is_new & (start_time != F.col("run"))
        entries = F.when(is_merged, F.array(contribution, tombstone)).otherwise(
            F.array(contribution)
        )
        return (
            self._chained(intervals_df, "period")
            .select(*PLACE_PERIOD, "last_taken_at", F.inline(entries))
            .groupBy(*RUN_KEY)
            .agg(
                F.max("last_taken_at").alias("last_taken_at"),
                F.sum("n").alias("n"),
                F.bool_or("changed").alias("changed"),
            )
            .filter("changed")
        )
