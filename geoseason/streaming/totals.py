"""Streaming jobs that incrementally maintain per-hotspot aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.operators import cleaning
from geoseason.operators.nearest import assign
from geoseason.operators.spaces import FLAT_MAP, Centres
from geoseason.operators.versions import ARCHIVE_ORDER
from geoseason.sources.stored_table import VersionedTable
from geoseason.sources.tables import SCHEMAS
from geoseason.streaming.base import ForeachBatchJob

LATE_ARRIVAL_THRESHOLD = "INTERVAL 168 HOURS"
COUNTS_DDL = "cluster_id bigint, day date, n bigint, n_late bigint"
# Degrees are summed as decimals so that retracting a superseded version leaves no rounding error.
DEGREES_DECIMAL_TYPE = "decimal(38, 15)"
TOTALS_DDL = f"cluster_id bigint, n bigint, latitude {DEGREES_DECIMAL_TYPE}, longitude {DEGREES_DECIMAL_TYPE}"
# A photo's current version, with the coordinates of the version it replaced, if any.
CURRENT_VERSION_DDL = (
    f"{SCHEMAS['photos']}, previous struct<latitude: double, longitude: double>"
)


class DailyCounts(ForeachBatchJob):
    """Count photos per hotspot and capture date, and how many arrived more than a week late.

    No watermark is needed: state is only one row per hotspot and day, so all late data is counted.
    """

    state_partitions = 4

    def __init__(self, spark: SparkSession, folder: str, centres: Centres):
        super().__init__(spark, folder)
        self.centres = centres
        self.counts = VersionedTable(
            spark, f"{folder}/counts", COUNTS_DDL, ["cluster_id", "day"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_late = F.col("received_at") > F.col("taken_at") + F.expr(
            LATE_ARRIVAL_THRESHOLD
        )
        return (
            assign(
                cleaning.filter_geotagged_with_time(stream_df), self.centres, FLAT_MAP
            )
            .groupBy("cluster_id", F.col("taken_at").cast("date").alias("day"))
            .agg(F.count("*").alias("n"), F.count_if(is_late).alias("n_late"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class CurrentCentres(ForeachBatchJob):
    """Maintain each hotspot's photo count and centroid, using only each photo's latest version.

    Each batch looks up the stored versions of its photo ids, reading only the matching buckets. When
    a newer version arrives, the old one is retracted from its hotspot's totals and the new one added.
    """

    def __init__(self, spark: SparkSession, folder: str, centres: Centres):
        super().__init__(spark, folder)
        self.centres = centres
        self.photos = VersionedTable(
            spark,
            f"{folder}/photos",
            CURRENT_VERSION_DDL,
            ["photo_id"],
            bucket_by="photo_id",
        )
        self.totals = VersionedTable(spark, f"{folder}/totals", TOTALS_DDL)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return cleaning.filter_geotagged(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        version = F.struct(*ARCHIVE_ORDER)
        old = F.col("old")
        new = F.col("new")
        incoming_df = batch_df.groupBy("photo_id").agg(F.max(version).alias("new"))
        # The first batch has nothing to look up, so it is evaluated only once and needs no staging.
        incoming_df, footprint = (
            self.photos.stage(incoming_df) if batch_id > 0 else (incoming_df, None)
        )
        existing_df = self.photos.read(
            batch_id, matching=incoming_df.select("photo_id"), footprint=footprint
        )
        joined_df = incoming_df.join(
            existing_df.select("photo_id", version.alias("old")), "photo_id", "left"
        )
        previous = F.when(old.isNotNull(), F.struct("old.latitude", "old.longitude"))
        updates_df = joined_df.filter(old.isNull() | (new > old)).withColumn(
            "previous", previous
        )
        written = self.photos.upsert(
            updates_df.select("photo_id", "new.*", "previous"), batch_id
        )

        changes_df = self.photos.read_back(written)
        combined_df = self.totals.read(batch_id).unionByName(
            self._signed_members(changes_df)
        )
        totals_df = combined_df.groupBy("cluster_id").agg(
            *(F.sum(c).alias(c) for c in ("n", *COORDINATE_COLUMNS))
        )
        self.totals.replace(totals_df.filter(F.col("n") > 0), batch_id)

    def result(self) -> DataFrame:
        means = {
            axis: F.col(axis).cast("double") / F.col("n") for axis in COORDINATE_COLUMNS
        }
        return self.totals.read().withColumns(means)

    def _signed_members(self, changes_df: DataFrame) -> DataFrame:
        """Return deltas for the totals, weighted +1 per new version and -1 per superseded one."""
        coordinates_df = changes_df.select(
            F.struct(*COORDINATE_COLUMNS).alias("new"), "previous"
        )
        signed_df = coordinates_df.selectExpr(
            "stack(2, 1, new, -1, previous) AS (n, version)"
        )
        versions_df = signed_df.filter(F.isnotnull("version")).select("n", "version.*")
        return assign(versions_df, self.centres, FLAT_MAP).select(
            "cluster_id",
            "n",
            *(
                (F.col("n") * F.col(axis)).cast(DEGREES_DECIMAL_TYPE).alias(axis)
                for axis in COORDINATE_COLUMNS
            ),
        )
