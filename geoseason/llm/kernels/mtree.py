"""An M-tree (Ciaccia, Patella and Zezula, 1997) for exact maximum inner product search.

Vectors are augmented with an extra coordinate that gives them all the same norm; queries have 0
in that coordinate. Euclidean distance to a query then decreases as the inner product increases
(Bachrach et al., 2014), so a metric tree can be used. Distances are only used for pruning, with a
margin for rounding error; scores are exact.
"""

import heapq
import itertools
from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
# Pruning tolerance, relative to the vector norms. Rounding error in distances is far smaller.
MARGIN = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node, holding its entries' vector `rows`, covering `radii` and parent distances.

    Each entry of an internal page routes to one of `children`. A leaf has no children, and its
    radii are 0.
    """

    rows: np.ndarray
    radii: np.ndarray
    to_parent: np.ndarray
    children: list["Page"]


class MTree:
    """A bulk-loaded M-tree over integer vectors. `computed` counts search distance evaluations."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_size: int = 64):
        self.ids = ids
        self.vectors = vectors
        self.page_size = page_size
        self.computed = 0
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        self._square = squared_norms.max()
        self._lifted = np.column_stack([vectors, np.sqrt(self._square - squared_norms)])
        self.root = self._page(np.arange(len(ids)), parent=0)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, group_size: int = 256
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each query's top k matches, excluding its own id.

        Queries are batched by their nearest root entry, and each batch traverses the tree together.
        """
        order = np.argsort((queries @ self.vectors[self.root.rows].T).argmax(axis=1))
        ids, scores = np.empty((2, len(queries), k), np.int64)
        for group in np.split(order, range(group_size, len(order), group_size)):
            ids[group], scores[group] = self._best_first(
                query_ids[group], queries[group], k
            )
        found = scores > NO_SCORE
        return np.nonzero(found)[0], ids[found], scores[found]

    def _best_first(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), NO_SCORE)
        squared_norm_sums = np.square(queries, dtype=float).sum(axis=1) + self._square
        margin = MARGIN * np.sqrt(squared_norm_sums)
        # Floating-point products are much faster, and exact while they stay below 2^53.
        dtype = np.float64 if squared_norm_sums.max() < 2**53 else np.int64
        queries = queries.astype(dtype)

        def scores_to_distances(
            active_queries: np.ndarray, scores: np.ndarray
        ) -> np.ndarray:
            return np.sqrt(
                np.maximum(squared_norm_sums[active_queries, None] - 2.0 * scores, 0)
            )

        def get_search_radii(active_queries: np.ndarray) -> np.ndarray:
            return (
                scores_to_distances(active_queries, best_scores[active_queries, -1:])
                + margin[active_queries, None]
            )

        all_queries = np.arange(len(queries))
        tiebreaker = itertools.count()
        root_distances = scores_to_distances(all_queries, queries @ self.vectors[:1].T)
        queue = [(0.0, next(tiebreaker), self.root, all_queries, root_distances)]
        while queue:
            _, _, page, active_queries, parent_distances = heapq.heappop(queue)
            # Prune entries with the triangle inequality, using only precomputed distances.
            is_candidate = np.abs(
                parent_distances - page.to_parent
            ) - page.radii <= get_search_radii(active_queries)
            active_queries, entries = active_queries[
                is_candidate.any(axis=1)
            ], np.flatnonzero(is_candidate.any(axis=0))
            rows = page.rows[entries]
            scores = (
                queries[active_queries] @ self.vectors[rows].T.astype(dtype)
            ).astype(np.int64)
            self.computed += scores.size
            if not page.children:
                scores[query_ids[active_queries, None] == self.ids[rows]] = NO_SCORE
                _merge_top_k(
                    best_ids, best_scores, active_queries, self.ids[rows], scores
                )
                continue
            entry_distances = scores_to_distances(active_queries, scores)
            lower_bounds = entry_distances - page.radii[entries]
            for column, in_range in enumerate(
                (lower_bounds <= get_search_radii(active_queries)).T
            ):
                if in_range.any():
                    child = page.children[entries[column]]
                    queue_item = (
                        child,
                        active_queries[in_range],
                        entry_distances[in_range, column, None],
                    )
                    heapq.heappush(
                        queue,
                        (
                            lower_bounds[in_range, column].min(),
                            next(tiebreaker),
                            *queue_item,
                        ),
                    )
        return best_ids, best_scores

    def _page(self, rows: np.ndarray, parent: int) -> Page:
        if len(rows) <= self.page_size:
            return Page(
                rows, np.zeros(len(rows)), self._apart(rows, self._lifted[parent]), []
            )
        clusters = [rows]
        while (
            2 * len(clusters) <= self.page_size
            and max(map(len, clusters)) > self.page_size
        ):
            clusters = [half for cluster in clusters for half in self._halves(cluster)]
        pivots = np.array([self._most_central(cluster) for cluster in clusters])
        cluster_pivots = list(zip(clusters, pivots, strict=True))
        radii = np.array(
            [
                self._apart(cluster, self._lifted[pivot]).max()
                for cluster, pivot in cluster_pivots
            ]
        )
        children = list(itertools.starmap(self._page, cluster_pivots))
        return Page(pivots, radii, self._apart(pivots, self._lifted[parent]), children)

    def _halves(self, rows: np.ndarray) -> list[np.ndarray]:
        """Split rows evenly between two distant points, so duplicates cannot unbalance the tree."""
        point_a = self._lifted[rows[self._apart(rows, self._lifted[rows[0]]).argmax()]]
        point_b = self._lifted[rows[self._apart(rows, point_a).argmax()]]
        return np.array_split(
            rows[np.argsort(self._lifted[rows] @ (point_a - point_b))], 2
        )

    def _most_central(self, rows: np.ndarray) -> int:
        return rows[self._apart(rows, self._lifted[rows].mean(axis=0)).argmin()]

    def _apart(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        diffs = self._lifted[rows] - point
        return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def _merge_top_k(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    active_queries: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge a leaf's scores into each query's running top k in place; the smaller id wins ties."""
    can_improve = (scores >= best_scores[active_queries, -1:]).any(axis=1)
    active_queries = active_queries[can_improve]
    scores = scores[can_improve]
    all_ids = np.hstack([best_ids[active_queries], np.broadcast_to(ids, scores.shape)])
    all_scores = np.hstack([best_scores[active_queries], scores])
    order = np.lexsort((all_ids, ~all_scores))[:, : best_scores.shape[1]]
    best_ids[active_queries] = np.take_along_axis(all_ids, order, axis=1)
    best_scores[active_queries] = np.take_along_axis(all_scores, order, axis=1)
