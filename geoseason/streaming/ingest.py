"""Streaming jobs that append photos to a table with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from geoseason.operators import cleaning
from geoseason.operators.nearest import assign
from geoseason.operators.spaces import FLAT_MAP, Centres
from geoseason.sources.stored_table import VersionedTable
from geoseason.sources.tables import LINE_KEY, LINE_KEY_DDL, PHOTO_COLUMNS, PHOTO_DDL
from geoseason.streaming.base import ForeachBatchJob, StreamJob


class CleanAndAssign(StreamJob):
    """Clean export lines and append each photo with its hotspot. Stateless and shuffle-free."""

    def __init__(self, spark: SparkSession, folder: str, centres: Centres):
        super().__init__(spark, folder)
        self.centres = centres
        self.path = f"{folder}/photos"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        photos_df = cleaning.parse_geotagged_photos(stream_df).select(
            *LINE_KEY, *PHOTO_COLUMNS
        )
        assigned_df = assign(photos_df, self.centres, FLAT_MAP).select(
            *photos_df.columns, "cluster_id"
        )
        return assigned_df.writeStream.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        schema = f"{LINE_KEY_DDL}, {PHOTO_DDL}, cluster_id bigint"
        return self.spark.read.schema(schema).parquet(self.path)


class DeduplicatePhotos(ForeachBatchJob):
    """Append the first occurrence of each photo and drop duplicates, however late they arrive.

    Uses an aggregation instead of `dropDuplicates`, which would shuffle every copy of a heavily
    duplicated row to one task. A photo is new if its first and last batch timestamps are equal.
    """

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        super().__init__(spark, folder)
        self.state_partitions = state_partitions
        self.photos = VersionedTable(spark, f"{folder}/photos", PHOTO_DDL)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # In streaming, current_timestamp() is the checkpointed batch time, so it is stable on replay.
        timestamped_df = cleaning.filter_geotagged(stream_df).withColumn(
            "batch", F.current_timestamp()
        )
        flagged_df = timestamped_df.groupBy(*PHOTO_COLUMNS).agg(
            (F.min("batch") == F.max("batch")).alias("is_new")
        )
        return flagged_df.filter("is_new")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.photos.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.photos.read()
