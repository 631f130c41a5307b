"""Exact nearest-neighbour search with a k-d tree, vectorised over batches of query points."""

from collections.abc import Iterator

import numpy as np
from numpy.typing import ArrayLike

from geoseason.kernels.geometry import MapMetric, Metric

LEAF_SIZE = 8
# Maximum number of (query, node) pairs examined at once, which bounds search memory.
MAX_FRONTIER = 100_000
# Maximum number of leaves scanned per query group; larger groups fall back to per-point search.
LEAVES_PER_BUNCH = 24
# Tolerance that stops floating-point error from pruning a box with an equidistant neighbour.
SLACK = 1 + 1e-9

Array = np.ndarray
Pair = tuple[Array, Array]


class KdTree:
    """A balanced k-d tree in heap layout: node n has children 2n and 2n + 1.

    Requires at least one point. Indexed points (`places`) and query points are passed as one array
    per axis. Equirectangular distance violates the triangle inequality, so nodes are pruned by
    bounding boxes rather than bounding spheres.
    """

    def __init__(
        self, *axes: ArrayLike, metric: Metric = MapMetric(), leaf_size: int = LEAF_SIZE
    ):
        self.metric = metric
        points = metric.coordinates(*axes)
        self.dimensions, self.count = points.shape
        self.depth = ((self.count - 1) // leaf_size).bit_length()
        self.leaves = 2**self.depth
        self.cuts, self.cut_axes = np.zeros(self.leaves), np.zeros(
            self.leaves, dtype=np.int8
        )
        # Pad with duplicate indices so that all nodes on a level have the same size.
        places = np.resize(
            np.arange(self.count), -(-self.count // self.leaves) * self.leaves
        )
        for level in range(self.depth):
            places = self._split(level, places.reshape(2**level, -1), points)
        self.places = np.sort(places.reshape(self.leaves, -1))
        self.members = points.take(self.places, axis=1)
        self.low = np.tile(self.members.min(axis=2), 2)
        self.high = np.tile(self.members.max(axis=2), 2)
        self._merge_boxes()

    def widen(self, leaves: Array, low: Array, high: Array) -> None:
        """Expand the bounding boxes of `leaves` to cover more points between `low` and `high`."""
        nodes = self.leaves + leaves
        self.low[:, nodes] = np.minimum(self.low[:, nodes], low)
        self.high[:, nodes] = np.maximum(self.high[:, nodes], high)
        self._merge_boxes()

    def home_leaf(self, *axes: ArrayLike) -> Array:
        """Return the home leaf of each query point: the leaf whose region contains it."""
        return self._locate(axes)[1]

    def nearest(self, *axes: ArrayLike) -> Pair:
        """Return each query's nearest neighbour (lowest index on ties) and its squared distance."""
        points, home_leaves = self._locate(axes)
        best_idx, best_sq_dist = self._best_in_leaf(home_leaves, points)
        for queries, leaves in self._other_leaves(
            points, home_leaves, best_sq_dist.copy(), tighten=True
        ):
            candidates, sq_dists = self._best_in_leaf(leaves, points[:, queries])
            # Reset the index where a closer candidate exists, then break ties by lowest index.
            best_idx[queries[sq_dists < best_sq_dist[queries]]] = np.iinfo(
                best_idx.dtype
            ).max
            np.minimum.at(best_sq_dist, queries, sq_dists)
            is_best = sq_dists == best_sq_dist[queries]
            np.minimum.at(best_idx, queries[is_best], candidates[is_best])
        return best_idx, best_sq_dist

    def nearest_in_bunches(self, *axes: Array) -> Pair:
        """Run `nearest` on axes with one row per group of queries, returning flattened results.

        The tree is traversed once per group instead of per point, which is faster when a group's
        points are close together. One point's nearest neighbour gives an upper bound on the
        nearest-neighbour distance for the rest of its group.
        """
        points = self.metric.coordinates(*axes)
        members = self.members.reshape(self.dimensions, -1)
        places = self.places.ravel()
        slot_by_idx = np.empty(self.count, int)
        slot_by_idx[places] = np.arange(len(places))
        guess = members.take(
            slot_by_idx[self.nearest(*(axis[:, 0] for axis in axes))[0]], axis=1
        )
        bound = self.metric.gaps(points, guess[:, :, None])
        groups, slots = self._slots_in_reach(points, bound)

        # Sort by descending candidate count so that the active groups always form a prefix.
        sizes = np.bincount(groups, minlength=len(bound))
        order = np.argsort(-sizes, kind="stable")
        offsets = (np.cumsum(sizes) - sizes)[order]
        sorted_points = points.take(order, axis=1)
        best_idx, best_sq_dist = np.zeros(bound.shape, int), np.full(
            bound.shape, np.inf
        )
        for i in range(sizes.max()):
            n_active = np.count_nonzero(sizes > i)
            candidates = slots[offsets[:n_active] + i, None]
            sq_dists = self.metric.gaps(
                sorted_points[:, :n_active], members.take(candidates, axis=1)
            )
            np.copyto(
                best_idx[:n_active],
                places[candidates],
                where=sq_dists < best_sq_dist[:n_active],
            )
            np.minimum(best_sq_dist[:n_active], sq_dists, out=best_sq_dist[:n_active])
        best_idx, best_sq_dist = (
            arr.take(np.argsort(order), axis=0).ravel()
            for arr in (best_idx, best_sq_dist)
        )
        unmatched = np.flatnonzero(np.isinf(best_sq_dist))
        best_idx[unmatched], best_sq_dist[unmatched] = self.nearest(
            *(axis.take(unmatched) for axis in axes)
        )
        return best_idx, best_sq_dist

    def several_nearest(
        self,
        count: int,
        *axes: ArrayLike,
        margin: float = 0.0,
        at_most: ArrayLike = np.inf,
    ) -> tuple[Array, Array, Array]:
        """Return (queries, neighbours, squared distances) including each query's `count` nearest.

        Results are sorted by query and distance. They also include all neighbours up to `margin`
        farther away, but none beyond the squared distance `at_most`.
        """
        points, home_leaves = self._locate(axes)
        bound = np.minimum(
            (np.sqrt(self._gap_holding(count, points, home_leaves)) + margin) ** 2,
            at_most,
        )
        matches = []
        for queries, leaves in self._all_leaves(
            points, home_leaves, bound, tighten=False
        ):
            sq_dists = self.metric.gaps(
                points[:, queries, None], self.members[:, leaves]
            )
            row, column = np.nonzero(sq_dists <= bound[queries, None] * SLACK)
            matches.append(
                (queries[row], self.places[leaves[row], column], sq_dists[row, column])
            )
        queries, places, sq_dists = map(np.concatenate, zip(*matches, strict=True))
        unique_idx = np.unique(queries * self.count + places, return_index=True)[1]
        order = unique_idx[np.lexsort((sq_dists[unique_idx], queries[unique_idx]))]
        return queries[order], places[order], sq_dists[order]

    def near_edge(self, count: int, *axes: ArrayLike, margin: float = 0.0) -> Array:
        """Flag queries whose `several_nearest` search may extend beyond the tree's bounding box."""
        points, home_leaves = self._locate(axes)
        distances = np.sqrt(self._gap_holding(count, points, home_leaves)) + margin
        radius = self.metric.reach(points, distances * SLACK)
        out_of_bounds = (points - radius < self.low[:, [1]]) | (
            points + radius > self.high[:, [1]]
        )
        return out_of_bounds.any(axis=0)

    def leaves_to_visit(self, *axes: ArrayLike, within: Array | None = None) -> Pair:
        """Return candidate (queries, leaves) pairs, sorted by query.

        A leaf is a candidate if it may contain a point within the squared distance `within` or,
        if `within` is None, the query's nearest neighbour.
        """
        bound = self.nearest(*axes)[1] if within is None else within
        candidate_pairs = self._all_leaves(
            *self._locate(axes), bound, tighten=within is None
        )
        queries, leaves = np.hstack(list(candidate_pairs))
        order = np.argsort(queries, kind="stable")
        return queries[order], leaves[order]

    def _locate(self, axes: tuple[ArrayLike, ...]) -> Pair:
        """Return the coordinates and home leaf of each query point."""
        points = self.metric.coordinates(*axes)
        query_idx = np.arange(points.shape[1])
        node = np.ones_like(query_idx)
        for _ in range(self.depth):
            node = 2 * node + (
                points[self.cut_axes[node], query_idx] >= self.cuts[node]
            )
        return points, node - self.leaves

    def _all_leaves(
        self, points: Array, home_leaves: Array, bound: Array, tighten: bool
    ) -> Iterator[Pair]:
        yield np.arange(len(home_leaves)), home_leaves
        yield from self._other_leaves(points, home_leaves, bound, tighten)

    def _other_leaves(
        self, points: Array, home_leaves: Array, bound: Array, tighten: bool
    ) -> Iterator[Pair]:
        """Yield (queries, leaves) for non-home leaves within the squared distance `bound`.

        With `tighten`, only the nearest neighbour is needed, so `bound` is lowered in place
        during traversal.
        """
        stack = [self._branches_in_reach(points, home_leaves, bound)]
        while stack:
            queries, nodes = stack.pop()
            if len(queries) > MAX_FRONTIER:
                stack += zip(
                    np.array_split(queries, 2), np.array_split(nodes, 2), strict=True
                )
                continue
            min_sq_dist = self.metric.box_gaps(
                points[:, queries], self.low[:, nodes], self.high[:, nodes]
            )
            in_range = min_sq_dist <= bound[queries] * SLACK
            queries = queries[in_range]
            nodes = nodes[in_range]
            is_leaf = nodes >= self.leaves
            yield queries[is_leaf], nodes[is_leaf] - self.leaves
            queries = queries[~is_leaf]
            nodes = nodes[~is_leaf]
            if tighten:
                np.minimum.at(
                    bound, queries, self._member_gap(nodes, points[:, queries])
                )
            if len(queries):
                stack.append(
                    (np.repeat(queries, 2), (2 * nodes[:, None] + (0, 1)).ravel())
                )

    def _slots_in_reach(self, points: Array, bound: Array) -> Pair:
        """Return (groups, slots) for the indexed points that may be within a query's `bound`.

        A slot is a flat index into `self.places`. Results are sorted by group and point index.
        Groups that overlap too many leaves are omitted.
        """
        radius = self.metric.reach(
            points.reshape(len(points), -1), np.sqrt(bound.ravel()) * SLACK
        )
        radius = radius.reshape(points.shape)
        low = (points - radius).min(axis=2)
        high = (points + radius).max(axis=2)

        def intersects(groups: Array, box_low: Array, box_high: Array) -> Array:
            disjoint = (box_low > high.take(groups, axis=1)) | (
                box_high < low.take(groups, axis=1)
            )
            return ~disjoint.any(axis=0)

        groups, nodes = np.arange(len(bound)), np.ones(len(bound), int)
        for _ in range(self.depth):
            groups, nodes = np.tile(groups, 2), np.concatenate(
                [2 * nodes, 2 * nodes + 1]
            )
            mask = intersects(
                groups, self.low.take(nodes, axis=1), self.high.take(nodes, axis=1)
            )
            mask &= np.bincount(groups, mask)[groups] <= LEAVES_PER_BUNCH
            groups, nodes = groups.compress(mask), nodes.compress(mask)
        leaves = nodes - self.leaves
        members = self.members.take(leaves, axis=1)
        row, column = np.nonzero(intersects(groups[:, None], members, members))
        groups, slots = groups[row], leaves[row] * self.places.shape[1] + column
        unique_idx = np.unique(
            groups * self.count + self.places.take(slots), return_index=True
        )[1]
        return groups[unique_idx], slots[unique_idx]

    def _split(self, level: int, places: Array, points: Array) -> Array:
        """Split every node on a level at the median of its widest axis."""
        nodes = slice(2**level, 2 ** (level + 1))
        members = points.take(places, axis=1)
        self.cut_axes[nodes] = np.ptp(members, axis=2).argmax(axis=0)
        values = members[self.cut_axes[nodes], np.arange(len(places))]
        mid = places.shape[1] // 2
        order = np.argpartition(values, mid, axis=1)
        values = np.take_along_axis(values, order, axis=1)
        self.cuts[nodes] = (values[:, :mid].max(axis=1) + values[:, mid]) / 2
        return np.take_along_axis(places, order, axis=1)

    def _merge_boxes(self) -> None:
        """Recompute each internal node's bounding box from its children, bottom-up."""
        for level in reversed(range(self.depth)):
            nodes = np.arange(2**level, 2 ** (level + 1))
            self.low[:, nodes] = np.minimum(
                self.low[:, 2 * nodes], self.low[:, 2 * nodes + 1]
            )
            self.high[:, nodes] = np.maximum(
                self.high[:, 2 * nodes], self.high[:, 2 * nodes + 1]
            )

    def _best_in_leaf(self, leaves: Array, points: Array) -> Pair:
        """Return each query's nearest neighbour in the given leaf and its squared distance."""
        sq_dists = self.metric.gaps(points[:, :, None], self.members[:, leaves])
        column = sq_dists.argmin(axis=1)
        return self.places[leaves, column], sq_dists[np.arange(len(leaves)), column]

    def _gap_holding(self, count: int, points: Array, home_leaves: Array) -> Array:
        """Return a squared radius per query that covers `count` points near its home leaf."""
        if self.places.size < 2 * count:
            return np.full(len(home_leaves), np.inf)
        n_leaves = min(
            self.leaves, 2 ** (2 * count // self.places.shape[1]).bit_length()
        )
        leaves = home_leaves[:, None] ^ np.arange(n_leaves)
        sq_dists = self.metric.gaps(points[:, :, None, None], self.members[:, leaves])
        sq_dists = sq_dists.reshape(len(home_leaves), -1)
        places = self.places[leaves].reshape(len(home_leaves), -1)
        order = np.argsort(places)
        sq_dists = np.take_along_axis(sq_dists, order, axis=1)
        sq_dists[:, 1:][np.diff(np.take_along_axis(places, order, axis=1)) == 0] = (
            np.inf
        )
        return np.partition(sq_dists, count - 1)[:, count - 1]

    def _branches_in_reach(
        self, points: Array, home_leaves: Array, bound: Array
    ) -> Pair:
        """Return (queries, sibling nodes) on each leaf-to-root path with a split within `bound`."""
        radius = self.metric.reach(points, np.sqrt(bound) * SLACK)
        node = home_leaves + self.leaves
        query_idx = np.arange(len(home_leaves))
        queries = [home_leaves[:0]]
        siblings = [home_leaves[:0]]
        for _ in range(self.depth):
            parent = node // 2
            split_idx = self.cut_axes[parent], query_idx
            queries.append(
                np.flatnonzero(
                    np.abs(points[split_idx] - self.cuts[parent]) <= radius[split_idx]
                )
            )
            siblings.append(node[queries[-1]] ^ 1)
            node = parent
        return np.concatenate(queries), np.concatenate(siblings)

    def _member_gap(self, nodes: Array, points: Array) -> Array:
        """Return the squared distance to one representative point under each internal node."""
        levels_below = self.depth - np.frexp(nodes)[1]
        leaves = ((2 * nodes + 1) << levels_below) - self.leaves
        return self.metric.gaps(points, self.members[:, leaves, 0])
