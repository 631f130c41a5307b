"""A binary linear-chain conditional random field (Lafferty et al., 2001).

Sequences are concatenated into one array, and `sizes` gives their lengths. The score of a
labelling is the sum of the emissions at positions labelled 1, plus `coupling` for each pair of
adjacent positions with the same label.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from geoseason.llm.kernels.batches import sizes_to_offsets


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters. `weights` has one column each for the previous, current and next position."""

    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, sizes: np.ndarray, ridge: float
    ) -> "ChainCrf":
        """Fit the model by maximising the L2-regularised conditional log-likelihood."""
        non_initial = _non_initial_positions(sizes)
        observed_agreements = np.sum(labels[non_initial] == labels[non_initial - 1])

        def build_model(params: np.ndarray) -> "ChainCrf":
            return cls(params[2:].reshape(-1, 3), params[0], params[1])

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            emissions = model._emissions(features, sizes)
            coupling = model.coupling
            forward, backward = model._messages(emissions, sizes)
            # Log odds of both positions in each adjacent pair, excluding messages between the two.
            left = (emissions + forward)[non_initial - 1]
            right = (emissions + backward)[non_initial]
            log_partition = np.logaddexp(left, coupling).sum()
            log_partition += np.logaddexp(
                (emissions + forward)[sizes_to_offsets(sizes)[1:] - 1], 0
            ).sum()
            loss = log_partition - emissions @ labels - coupling * observed_agreements

            residuals = np.zeros((len(labels), 3))
            residuals[:, 1] = _sigmoid(emissions + forward + backward) - labels
            residuals[non_initial - 1, 0], residuals[non_initial, 2] = (
                residuals[non_initial, 1],
                residuals[non_initial - 1, 1],
            )
            agreement_probs = _sigmoid(
                coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
            )
            weight_gradient = (features.T @ residuals).flat
            gradient = np.r_[
                residuals[:, 1].sum(),
                agreement_probs.sum() - observed_agreements,
                weight_gradient,
            ]
            return loss + ridge * params @ params / 2, gradient + ridge * params

        return build_model(
            _minimise_lbfgs(loss_and_gradient, np.zeros(2 + 3 * features.shape[1]))
        )

    def marginals(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at each position (forward-backward algorithm)."""
        emissions = self._emissions(features, sizes)
        return _sigmoid(emissions + sum(self._messages(emissions, sizes)))

    def _emissions(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        non_initial, (prev_scores, current_scores, next_scores) = (
            _non_initial_positions(sizes),
            (features @ self.weights).T,
        )
        emissions = current_scores + self.bias
        emissions[non_initial] += prev_scores[non_initial - 1]
        emissions[non_initial - 1] += next_scores[non_initial]
        return emissions

    def _messages(
        self, emissions: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward messages at each position, as log odds of label 1."""
        return (
            self._sweep(emissions, sizes),
            self._sweep(emissions[::-1], sizes[::-1])[::-1],
        )

    def _sweep(self, emissions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        messages = np.zeros(len(emissions))
        offsets = sizes_to_offsets(sizes)
        positions, ends = offsets[:-1], offsets[1:]
        while (has_next := positions + 1 < ends).any():
            positions = positions[has_next] + 1
            ends = ends[has_next]
            log_odds = emissions[positions - 1] + messages[positions - 1]
            messages[positions] = np.logaddexp(
                log_odds + self.coupling, 0
            ) - np.logaddexp(log_odds, self.coupling)
        return messages


def _non_initial_positions(sizes: np.ndarray) -> np.ndarray:
    """Return all positions except the first of each sequence."""
    offsets = sizes_to_offsets(sizes)
    return np.delete(np.arange(offsets[-1]), offsets[:-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int = 150,
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=30)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction *= (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + abs(gradient).max())
        )
        for step, grad_diff in history:
            direction += step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )
        if -gradient @ direction <= 1e-6 * loss:
            break
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
