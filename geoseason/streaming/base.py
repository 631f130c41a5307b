"""Shared source, checkpointing and query startup logic for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from geoseason.sources.scratch import scratch_scope
from geoseason.sources.tables import SCHEMAS

# State is never evicted, since a photo may arrive arbitrarily late. This requires a state store
# that spills to disk, checkpoints incrementally and does not read before every write.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, folder: str, table_name: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.option("recursiveFileLookup", True).parquet(str(folder))


class StreamJob(ABC):
    """Base class for a streaming job whose output and checkpoint live under one shared directory."""

    state_partitions: int | None = None
    """Number of state partitions, fixed at first start; defaults to the session's setting."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume from its checkpoint. `trigger` is passed to the stream writer."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with self._state_settings():
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    @contextmanager
    def _state_settings(self) -> Iterator[None]:
        """Override the session config only during query startup, when the query copies it."""
        conf = self.spark.conf
        overrides = {
            name: conf.get(name, value) for name, value in STATE_STORE_SETTINGS.items()
        }
        if self.state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        previous_values = {name: conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                conf.set(name, value)
            yield
        finally:
            for name, value in previous_values.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)


class ForeachBatchJob(StreamJob):
    """A streaming job that applies each micro-batch to stored tables.

    `apply` reads the table snapshots preceding its batch ID and commits with that ID as the
    version, so replaying a batch after a failure is idempotent.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose new or updated rows form each micro-batch."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, batch_id)

        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
