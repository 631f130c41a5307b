"""Bisecting k-means: build a tree of hotspots by repeatedly splitting the highest-cost leaves.

Each split is a 2-means fit on all locations in the leaf. All leaves split in the same round, with
several trials each, share the same scans, and only aggregates are collected to the driver.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.functions.chance import DEFAULT_SEED
from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.operators.kmeans import DEFAULT_K, KMeans, ClusterStats
from geoseason.operators.nearest import CentreSets
from geoseason.operators.places import count_places, mean_place
from geoseason.operators.seeding import outlying_member
from geoseason.operators.spaces import FLAT_MAP, Centres, Position
from geoseason.sources.scratch import IterationCheckpoint, scratch_scope
from geoseason.sources.tables import create_small_table

TRIALS_PER_SPLIT = 3
TWO_MEANS = KMeans(weight="n", max_steps=3)
# Each round splits the leaves whose cost is at least this fraction of the highest leaf cost.
SPLIT_COST_RATIO = 0.4
TREE_DDL = (
    "node_id int, parent_id int, is_leaf boolean, latitude double, longitude double, "
    "n bigint, cost double, total bigint"
)


@dataclass(frozen=True)
class Node:
    """A tree node with its parent id, centre and the statistics of its assigned photos."""

    parent: int | None
    centre: Position
    total: ClusterStats

    def ends(self) -> Centres:
        """Return the min and max location. If distinct, they seed two non-empty children."""
        return dict(enumerate(map(tuple, self.total.details["ends"])))


def fit_bisecting_kmeans(
    photos: DataFrame, leaves: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit bisecting k-means and return each node's parent, centre, photo count and cost.

    Split s creates nodes 2s - 1 and 2s, so the first 2k - 1 nodes form the tree with k leaves.
    A photo is always assigned to the nearer child.
    """
    with scratch_scope(photos.sparkSession):
        nodes = _grow_tree(photos, leaves, seed)
    parent_ids = {node.parent for node in nodes}
    photo_count = sum(node.total.weight for node in nodes[:1])
    rows = [
        (
            node_id,
            node.parent,
            node_id not in parent_ids,
            *node.centre,
            node.total.weight,
            node.total.cost,
            photo_count,
        )
        for node_id, node in enumerate(nodes)
    ]
    return create_small_table(photos.sparkSession, rows, TREE_DDL)


def _grow_tree(photos: DataFrame, max_leaves: int, seed: int) -> list[Node]:
    checkpoint = IterationCheckpoint(photos.sparkSession)
    location = F.struct(*COORDINATE_COLUMNS)
    places, _ = checkpoint.advance(
        lambda: count_places(photos).withColumn("node", F.lit(0))
    )
    outliers = (outlying_member(seed + trial) for trial in range(TRIALS_PER_SPLIT))
    extremes = F.array(F.min(location), F.max(location))
    extra_aggs = extremes.alias("ends"), F.array(*outliers).alias("outliers")
    root = mean_place(places)
    nodes = [
        Node(None, root[0], stats)
        for stats in TWO_MEANS.tally(places, root, extra=extra_aggs)
    ]

    splits: dict[int, Centres] = {}
    while leaf_ids := _select_leaves_to_split(nodes)[
        : max_leaves - 1 - len(nodes) // 2
    ]:
        if splits:
            places, _ = checkpoint.advance(
                partial(_assign_to_children, places, splits, len(nodes))
            )
        splits = {}
        for leaf, (centres, child_stats) in _find_best_splits(
            places, nodes, leaf_ids, extra_aggs
        ).items():
            splits[leaf] = centres
            nodes += [Node(leaf, centres[side], child_stats[side]) for side in (0, 1)]
    return nodes


def _select_leaves_to_split(nodes: list[Node]) -> list[int]:
    """Return the ids of the leaves to split next, in descending order of cost."""
    parent_ids = {node.parent for node in nodes}
    costs = {
        node_id: node.total.cost
        for node_id, node in enumerate(nodes)
        if node_id not in parent_ids and len(set(node.ends().values())) > 1
    }
    ranked = sorted(costs, key=costs.get, reverse=True)
    return [
        node_id
        for node_id in ranked
        if costs[node_id] >= SPLIT_COST_RATIO * costs[ranked[0]]
    ]


def _find_best_splits(
    places: DataFrame, nodes: list[Node], leaf_ids: list[int], extra_aggs: tuple
) -> dict[int, tuple[Centres, dict[int, ClusterStats]]]:
    """Return the centres and stats of each leaf's lowest-cost split with no empty child."""
    num_trials = TRIALS_PER_SPLIT + 1
    trial_id = F.explode(
        F.sequence(
            F.col("node") * num_trials, F.col("node") * num_trials + num_trials - 1
        )
    )
    members = places.filter(F.col("node").isin(leaf_ids)).withColumn("trial", trial_id)
    initial_centres = {
        leaf * num_trials + trial: {0: nodes[leaf].centre, 1: tuple(outlier)}
        for leaf in leaf_ids
        for trial, outlier in enumerate(nodes[leaf].total.details["outliers"], 1)
    }
    fits = TWO_MEANS.fit_groups(members, "trial", initial_centres)
    centre_pairs = {trial: fit.centres for trial, fit in fits.items()}
    centre_pairs |= {leaf * num_trials: nodes[leaf].ends() for leaf in leaf_ids}
    trial_stats = TWO_MEANS.tally_sets(members, centre_pairs, "trial", extra=extra_aggs)

    def score_trial(trial: int) -> tuple[int, float]:
        # Round the cost: equivalent trials differ in the last digits due to summation order.
        return len(trial_stats[trial]), -float(
            f"{sum(child.cost for child in trial_stats[trial]):.9g}"
        )

    best_trials = {
        leaf: max(
            range(leaf * num_trials, leaf * num_trials + num_trials), key=score_trial
        )
        for leaf in leaf_ids
    }
    return {
        leaf: (
            centre_pairs[trial],
            {child.cluster_id: child for child in trial_stats[trial]},
        )
        for leaf, trial in best_trials.items()
    }


def _assign_to_children(
    places: DataFrame, splits: dict[int, Centres], node_count: int
) -> DataFrame:
    """Reassign the locations in each newly split leaf to the nearer of its two children."""
    matched = CentreSets(FLAT_MAP, list(splits.values())).match_own(
        places, "node", list(splits)
    )
    child_id = node_count - 2 * len(splits) + 2 * F.col("centres_no") + F.col("slot")
    reassigned = matched.withColumn("node", child_id).select(places.columns)
    return places.filter(~F.col("node").isin(*splits)).union(reassigned)
