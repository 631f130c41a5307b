"""Connected components of the links within groups of any size, without enumerating all pairs.

A group that fits in one block is linked by a single task. A larger group is randomly partitioned
into blocks twice, which connects large sets of duplicates in linear time. Members left outside the
group's main component are then compared with all other members, block by block, so no link is
missed. When that would be expensive, a linear-time prefilter first drops members that cannot link
to another component.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.limits import Limit
from geoseason.llm.kernels.batches import run_starts, rebatch_by_group
from geoseason.operators.components import connected_components
from geoseason.operators.joins import materialised_lookup_join, lookup_join
from geoseason.sources.scratch import (
    materialise,
    materialise_with_count,
    materialise_measured,
)

# Approximate maximum members per block. A task compares at most two blocks at a time.
BLOCK_MEMBERS = Limit("spark.geoseason.llm.blockMembers", 1000)
# Up to this many outer blocks, comparing block pairs directly is cheaper than prefiltering.
FEW_BLOCKS = 4

# Takes nodes, tile offsets and payloads; returns the smallest node reachable from each node.
TileLinker = Callable[[np.ndarray, np.ndarray, pa.Array], np.ndarray]


def link_within_groups(
    members: DataFrame,
    group: str,
    linker: TileLinker,
    prefilter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Label each linked `node` with its `component`, the smallest node it is connected to.

    Besides the column named by `group`, `members` must have a `node`, the `payload` that `linker`
    compares, and a `load`, the fraction of a block it occupies. A node may be in multiple groups.

    `prefilter` takes rows of `node` and `component`, and must return at least every `node` that
    links to another of those components.
    """
    min_load = 1 / BLOCK_MEMBERS.of(members.sparkSession)
    members = members.withColumn("load", F.greatest("load", F.lit(min_load)))
    sizes = members.groupBy(group).agg(F.ceil(F.sum("load")).alias("blocks"))
    large_groups, n_large = materialise_with_count(sizes.filter("blocks > 1"))

    rounds = F.explode(F.when(F.isnull("blocks"), F.lit([0])).otherwise(F.lit([0, 1])))
    tile = F.xxhash64(
        group, "deal", F.pmod(F.xxhash64("node", group, "deal"), "blocks")
    )
    replicas = lookup_join(members, large_groups, [group], "left", n_large).withColumn(
        "deal", rounds
    )
    components = connected_components(
        _build_spanning_edges(replicas.withColumn("tile", tile), linker)
    )
    if not n_large:
        return components

    large_group_members = lookup_join(members, large_groups, [group], "inner", n_large)
    labelled = lookup_join(large_group_members, components, ["node"], "left")
    labelled = materialise(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    split_groups, stats = materialise_measured(
        _find_multi_component_groups(labelled, group), outer=F.max("outer")
    )
    if stats["outer"] is None:
        return components
    if stats["outer"] > FEW_BLOCKS:
        labelled = lookup_join(labelled, split_groups, [group], "left_semi")
        candidates = prefilter(labelled.select("node", "component").distinct())
        labelled = materialised_lookup_join(labelled, candidates, ["node"], "left_semi")
        split_groups = _find_multi_component_groups(labelled, group)
    remaining = _remaining_tiles(
        materialised_lookup_join(labelled, split_groups, [group]), group
    )
    return connected_components(
        _build_spanning_edges(remaining, linker).union(
            components.select("component", "node")
        )
    )


def _find_multi_component_groups(members: DataFrame, group: str) -> DataFrame:
    """Return groups that have more than one component.

    `main` is the component with the largest load, `inner` is its block count, and `outer` is the
    block count of the remaining components.
    """
    component_loads = members.groupBy(group, "component").agg(
        F.sum("load").alias("load")
    )
    group_stats = component_loads.groupBy(group).agg(
        F.max(F.struct("load", "component")).alias("main"),
        F.sum("load").alias("load"),
        F.count("*").alias("parts"),
    )
    return group_stats.filter("parts > 1").select(
        group,
        F.col("main.component").alias("main"),
        F.ceil("main.load").alias("inner"),
        F.ceil(F.col("load") - F.col("main.load")).alias("outer"),
    )


def _remaining_tiles(members: DataFrame, group: str) -> DataFrame:
    """Pair each outer block with every other block. Inner blocks are already connected."""
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    node_hash = F.xxhash64("node")
    is_inner = F.col("component") == F.col("main")
    block = F.when(is_inner, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    partners = F.sequence(
        F.lit(0), F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    paired = members.withColumn("block", block).withColumn(
        "partner", F.explode(partners)
    )
    tile = F.xxhash64(
        group, F.least("block", "partner"), F.greatest("block", "partner")
    )
    return paired.filter("block <> partner").withColumns(
        {"tile": tile, "node": F.col("component")}
    )


def _build_spanning_edges(tiles: DataFrame, linker: TileLinker) -> DataFrame:
    """Return edges (`a`, `b`) that span each tile's components, at most one per input row."""

    def find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
        return run_starts(batch["tile"].to_numpy())

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, find_tile_starts):
            nodes = batch["node"].to_numpy()
            roots = linker(
                nodes, np.append(find_tile_starts(batch), len(batch)), batch["payload"]
            )
            yield pa.record_batch([roots, nodes], ["a", "b"]).filter(roots != nodes)

    rows = tiles.select("tile", "node", "payload")
    sorted_rows = rows.repartition("tile").sortWithinPartitions("tile")
    return sorted_rows.mapInArrow(emit_edges, "a bigint, b bigint").distinct()
