"""Connected components for graphs whose edges mostly connect nodes with nearby ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason import limits
from geoseason.kernels.graph import label_components
from geoseason.operators.joins import lookup_join
from geoseason.sources.scratch import materialise, materialise_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `a`-`b` with its `component`, the smallest connected node id.

    Edges are range-partitioned into bounded partitions, and each is labelled locally. A node that
    appears in several partitions links their labels, and this much smaller label graph is solved
    recursively. The number of passes does not depend on the graph's diameter.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            endpoints = map(np.asarray, pa.Table.from_batches(buffered).columns)
            yield pa.record_batch(
                list(label_components(*endpoints)), ["node", "component"]
            )

    edges, edge_count = materialise_with_count(edges.select("a", "b"))
    num_partitions = math.ceil(
        edge_count / limits.EDGES_PER_TASK.of(edges.sparkSession)
    )
    partitioned = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    local_labels = materialise(
        partitioned.mapInArrow(label_partition, "node bigint, component bigint")
    )
    if num_partitions <= 1:
        return local_labels

    # A node has at most one label per partition, so the collected sets stay small.
    agg_exprs = F.min("component").alias("least"), F.collect_set("component").alias(
        "labels"
    )
    node_labels = materialise(local_labels.groupBy("node").agg(*agg_exprs))
    label_edges = (
        node_labels.select("least", F.explode("labels"))
        .toDF("a", "b")
        .filter("a <> b")
        .distinct()
    )
    merged_labels = connected_components(label_edges).toDF("least", "merged")
    joined = lookup_join(node_labels.drop("labels"), merged_labels, ["least"], "left")
    return materialise(
        joined.select("node", F.coalesce("merged", "least").alias("component"))
    )
