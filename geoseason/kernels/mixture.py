"""EM kernels for a mixture model with Gaussian locations and von Mises seasons.

A component's log density is linear in a point's features, and the feature sums are its sufficient
statistics. Tasks therefore only multiply matrices and emit one row per component.
"""

from dataclasses import dataclass

import numpy as np

# Maximum von Mises concentration, equivalent to a standard deviation of under three days.
MAX_KAPPA = 500.0


def features(points: np.ndarray) -> np.ndarray:
    """Return 1, x, y, xx, xy, yy per (latitude, longitude), plus cos and sin of any season angle."""
    x, y, *angles = points.T
    trig_terms = [func(angle) for angle in angles for func in (np.cos, np.sin)]
    return np.column_stack([np.ones_like(x), x, y, x * x, x * y, y * y, *trig_terms])


@dataclass(frozen=True)
class Mixture:
    """Mixture parameters, one row per component. Without seasons, `season_pull` has no columns."""

    weight: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray
    season_pull: np.ndarray
    """Mean resultant vector of each component's season angles."""

    @classmethod
    def from_sums(cls, sums: np.ndarray, min_variance: float) -> "Mixture":
        """Estimate the maximum-likelihood mixture from per-component feature sums (the M-step)."""
        # Add a tiny fraction of the global sums so that empty components stay well defined.
        sums = sums + 1e-15 * sums.sum(axis=0)
        moments = sums / sums[:, :1]
        mean = moments[:, 1:3]
        covariance = moments[:, [[3, 4], [4, 5]]] - mean[:, :, None] * mean[:, None, :]
        variances, axes = np.linalg.eigh(covariance)
        variances = np.maximum(variances, min_variance * (1 + 1e-6))
        covariance = axes * variances[:, None, :] @ axes.transpose(0, 2, 1)
        return cls(sums[:, 0] / sums[:, 0].sum(), mean, covariance, moments[:, 6:])

    @property
    def kappa(self) -> np.ndarray:
        """Von Mises concentration per component, approximated as in Banerjee et al. (2005)."""
        r_bar = np.minimum(np.linalg.norm(self.season_pull, axis=1), 1 - 1e-9)
        return np.minimum(r_bar * (2 - r_bar**2) / (1 - r_bar**2), MAX_KAPPA)

    def coefficients(self) -> np.ndarray:
        """Return the coefficients that map features to each component's log weighted density."""
        precision = np.linalg.inv(self.covariance)
        linear = np.einsum("kij,kj->ki", precision, self.mean)
        quadratic = precision[:, [0, 0, 1], [0, 1, 1]] * (-0.5, -1, -0.5)
        log_det = np.linalg.slogdet(2 * np.pi * self.covariance)[1]
        constant = (
            np.log(self.weight) - (log_det + (linear * self.mean).sum(axis=1)) / 2
        )
        if not self.season_pull.size:
            return np.column_stack([constant, linear, quadratic])
        kappa = self.kappa
        mu = np.arctan2(self.season_pull[:, 1], self.season_pull[:, 0])
        constant -= np.log(2 * np.pi * np.i0(kappa))
        seasonal = kappa * np.cos(mu), kappa * np.sin(mu)
        return np.column_stack([constant, linear, quadratic, *seasonal])


def expectation_step(
    coefficients: np.ndarray, feature_matrix: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Soft-assign weighted feature rows to the components (the E-step).

    Returns each component's feature sums, plus the total weight and log-likelihood of the rows
    for which it is the most likely component.
    """
    scores = coefficients @ feature_matrix.T
    labels = scores.argmax(axis=0)
    max_scores = scores.max(axis=0)
    # Clamp the exponent: smaller values do not affect the sums and are slow to compute with.
    exp_scores = np.exp(np.maximum(scores - max_scores, -100))
    normaliser = exp_scores.sum(axis=0)
    n_components = len(coefficients)
    return (
        exp_scores * (weights / normaliser) @ feature_matrix,
        np.bincount(labels, weights, n_components),
        np.bincount(labels, weights * (max_scores + np.log(normaliser)), n_components),
    )
