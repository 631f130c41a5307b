"""A versioned Parquet table with atomic commits."""

import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoseason.operators.joins import lookup_join
from geoseason.sources.files import SharedPath
from geoseason.sources.journal import Journal
from geoseason.sources.scratch import materialise_measured
from geoseason.sources.tables import create_small_table

# An upsert compacts any bucket that would span more layers than this.
MAX_LAYERS = 16

# Maps each layer (data directory) of a version, oldest first, to its active buckets.
BucketsByLayer = dict[str, list[int]]


class BatchStats(NamedTuple):
    """A batch's row count and the table buckets that its rows hash to."""

    rows: int
    buckets: Collection[int]


class VersionedTable:
    """Directories of Parquet files (layers), with a journal that lists the layers of each version.

    Every write goes to a new directory and becomes visible only once committed to the journal, so
    an interrupted writer leaves the previous version intact. Passing a `version`, such as a
    streaming batch ID, makes a write idempotent: a retry replaces the earlier attempt.

    If `bucket_by` names one of the key columns, rows are hash-partitioned by it, and a lookup or
    upsert touches only the buckets of its own rows. As with streaming state, the bucket count is
    fixed at the number of shuffle partitions when the table is first written.

    Only one writer at a time is supported. Old directories are never deleted; see `unused_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str] = (),
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.ddl = ddl
        self.keys = list(keys)
        self.bucket_by = bucket_by
        self.columns = StructType.fromDDL(ddl).names
        self._root = SharedPath(spark, path)
        self._journal = Journal(self._root / "_versions")

    def version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        return (self._journal.latest() or {}).get("version")

    def stage(self, batch_df: DataFrame) -> tuple[DataFrame, BatchStats]:
        """Write a batch to scratch storage, collecting its row count and buckets in the same pass."""
        buckets = F.collect_set(self._bucket())
        staged_df, metrics = materialise_measured(
            batch_df, rows=F.count("*"), buckets=buckets
        )
        return staged_df, BatchStats(metrics["rows"], set(metrics["buckets"]))

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        footprint: BatchStats | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the last snapshot preceding version `before`.

        `matching` holds some or all key columns and filters the table before it is shuffled. The
        semi join uses their hash so that long keys add no cost; a rare collision lets an extra row
        through. Passing its `BatchStats` from `stage` as `footprint` avoids a scan of `matching`.
        """
        layers = self._layers(before)
        if matching is None or not layers:
            return self._newest(self._scan(layers), layers)
        row_count, matching_buckets = footprint or self._footprint(matching)
        layers = _filter_layers(layers, matching_buckets)
        key_hash = F.xxhash64(*matching.columns).alias("key_hash")
        stored_df = self._scan(layers).select("*", key_hash)
        lookup_df = matching.select(key_hash)
        # A full key has at most one row per layer, so only a partial key can be skewed.
        skewed = set(matching.columns) != set(self.keys)
        matched_df = lookup_join(
            stored_df, lookup_df, ["key_hash"], "left_semi", row_count, skewed=skewed
        )
        return self._newest(matched_df, layers)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with the given rows."""
        self._commit(self._write(rows), version)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows to a table that has no key columns."""
        self._commit(self._layers(version) | self._write(rows), version)

    def upsert(self, rows: DataFrame, version: int | None = None) -> BucketsByLayer:
        """Insert rows, replacing any stored row with the same key. Input keys must be unique.

        Returns the layer and buckets written, for use with `read_back`.
        """
        new_layers = self._write(rows)
        layers = self._layers(version) | new_layers
        layer_counts = _count_layers_per_bucket(layers)
        if buckets_to_compact := {
            bucket for bucket, count in layer_counts.items() if count > MAX_LAYERS
        }:
            compacted_df = self._newest(
                self._scan(_filter_layers(layers, buckets_to_compact)), layers
            )
            layers = _filter_layers(
                layers, layer_counts.keys() - buckets_to_compact
            ) | self._write(compacted_df)
        self._commit(layers, version)
        return new_layers

    def read_back(self, written_layers: BucketsByLayer) -> DataFrame:
        """Read the rows written by an `upsert` without recomputing them."""
        return self._scan(written_layers).select(self.columns)

    def unused_folders(self) -> list[str]:
        """List the paths not referenced by the current version, for a retention job to delete."""
        active_layers = self._layers()
        unused_paths = [
            name for name in self._root.names() if name not in active_layers
        ]
        for name, buckets in active_layers.items():
            unused_paths += [
                f"{name}/bucket={n}"
                for n in set(self._buckets_in(name)).difference(buckets)
            ]
        return [f"{self._root}/{name}" for name in unused_paths]

    def _layers(self, before: int | None = None) -> BucketsByLayer:
        return (self._journal.latest(before) or {"layers": {}})["layers"]

    def _bucket_count(self) -> int:
        if record := self._journal.latest():
            return record["buckets"]
        return (
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            if self.bucket_by
            else 1
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(self.bucket_by or F.lit(0)), F.lit(self._bucket_count())
        )

    def _footprint(self, batch_df: DataFrame) -> BatchStats:
        rows_per_bucket = dict(batch_df.groupBy(self._bucket()).count().collect())
        return BatchStats(sum(rows_per_bucket.values()), set(rows_per_bucket))

    def _buckets_in(self, folder: str) -> list[int]:
        return [
            int(name.removeprefix("bucket=")) for name in (self._root / folder).names()
        ]

    def _scan(self, layers: BucketsByLayer) -> DataFrame:
        """Read the stored rows with their `layer` index; an unkeyed table is read as one layer."""
        root = str(self._root)
        path_groups = [
            [f"{root}/{name}/bucket={n}" for n in buckets]
            for name, buckets in layers.items()
        ]
        if path_groups and not self.keys:
            path_groups = [[path for paths in path_groups for path in paths]]
        layer_dfs = [
            self.spark.read.schema(self.ddl).parquet(*paths) for paths in path_groups
        ]
        layer_dfs = layer_dfs or [create_small_table(self.spark, [], self.ddl)]
        indexed_dfs = (
            df.withColumn("layer", F.lit(index)) for index, df in enumerate(layer_dfs)
        )
        return reduce(DataFrame.union, indexed_dfs)

    def _newest(self, rows: DataFrame, layers: BucketsByLayer) -> DataFrame:
        """Deduplicate by key, keeping the row from the latest layer.

        A key has at most one row per layer, so partial aggregation would not reduce the shuffle.
        """
        if self.keys and max(_count_layers_per_bucket(layers).values(), default=0) > 1:
            next_layer = F.lead("layer").over(
                Window.partitionBy(self.keys).orderBy("layer")
            )
            rows = rows.withColumn("later_layer", next_layer).filter(
                F.isnull("later_layer")
            )
        return rows.select(self.columns)

    def _write(self, rows: DataFrame) -> BucketsByLayer:
        folder = f"rows-{uuid.uuid4().hex}"
        bucketed_df = rows.select(*self.columns, self._bucket().alias("bucket"))
        if self.bucket_by:
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        bucketed_df.write.partitionBy("bucket").parquet(f"{self._root}/{folder}")
        return {folder: buckets} if (buckets := self._buckets_in(folder)) else {}

    def _commit(self, layers: BucketsByLayer, version: int | None) -> None:
        version = self._journal.next_number() if version is None else version
        record = {"version": version, "buckets": self._bucket_count(), "layers": layers}
        self._journal.write(record, version)


def _count_layers_per_bucket(layers: BucketsByLayer) -> Counter:
    """Count the layers that contain each bucket."""
    return Counter(bucket for buckets in layers.values() for bucket in buckets)


def _filter_layers(
    layers: BucketsByLayer, selected_buckets: Collection[int]
) -> BucketsByLayer:
    filtered_layers = {
        name: [n for n in buckets if n in selected_buckets]
        for name, buckets in layers.items()
    }
    return {name: buckets for name, buckets in filtered_layers.items() if buckets}
