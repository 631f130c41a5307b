"""In-memory clustering of small sets of weighted points sampled or aggregated by Spark."""

from dataclasses import dataclass

import numpy as np

from geoseason.kernels.geometry import distance_matrix, distance_metres


@dataclass(frozen=True)
class WeightedPoints:
    """(latitude, longitude) rows, each weighted by the number of photos it represents."""

    positions: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.weights)

    def __getitem__(self, index: np.ndarray) -> "WeightedPoints":
        return WeightedPoints(self.positions[index], self.weights[index])

    def mean(self) -> np.ndarray:
        """Return the weighted mean position, which is exact on an axis where all points agree."""
        origin = self.positions[0]
        return origin + self.weights @ (self.positions - origin) / self.weights.sum()

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centre, breaking ties by lowest index."""
        return distance_matrix(self.positions, centres).argmin(axis=1)

    def cost(self, centres: np.ndarray) -> float:
        """Return the weighted sum of squared distances (in metres) to the nearest centre."""
        return float(
            self.weights @ distance_matrix(self.positions, centres).min(axis=1) ** 2
        )

    def spread_out(self, k: int) -> np.ndarray:
        """Greedily select up to `k` positions as centres, minimising the cost at each step."""
        costs = distance_matrix(self.positions, self.positions) ** 2 * self.weights
        selected: list[int] = []
        for _ in range(min(k, len(self))):
            totals = costs.sum(axis=1)
            totals[selected] = np.inf
            selected.append(totals.argmin())
            costs = np.minimum(costs, costs[selected[-1]])
        return self.positions[selected]

    def settle(
        self, centres: np.ndarray, tolerance: float, max_iterations: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run k-means and return the original indices and final centres of non-empty clusters."""
        active_indices = np.arange(len(centres))
        for _ in range(max_iterations):
            non_empty, labels = np.unique(self.nearest(centres), return_inverse=True)
            updated = np.array(
                [self[labels == label].mean() for label in range(len(non_empty))]
            )
            shifts = distance_metres(*centres[non_empty].T, *updated.T)
            active_indices = active_indices[non_empty]
            centres = updated
            if shifts.max() <= tolerance:
                break
        return active_indices, centres
