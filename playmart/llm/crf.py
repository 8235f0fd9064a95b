"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

The score of a labelling is the sum of the unary scores of items labelled 1, plus ``coupling`` for
each adjacent pair with equal labels. With two labels, every forward or backward message is a
single log-odds value.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from playmart.llm.ragged import lengths_to_offsets, positions_in_sequence

_MAX_ITERATIONS = 2_000
_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 30


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _forward(
    unary_scores: np.ndarray, coupling: float, lengths: np.ndarray
) -> np.ndarray:
    """Compute each item's log-odds given the sequence up to and including that item."""
    log_odds = unary_scores.copy()
    offsets = lengths_to_offsets(lengths)
    positions, ends = offsets[:-1], offsets[1:]
    while (has_next := positions + 1 < ends).any():
        positions = positions[has_next] + 1
        ends = ends[has_next]
        previous = log_odds[positions - 1]
        log_odds[positions] += np.logaddexp(previous + coupling, 0) - np.logaddexp(
            previous, coupling
        )
    return log_odds


def _backward(
    unary_scores: np.ndarray, coupling: float, lengths: np.ndarray
) -> np.ndarray:
    return _forward(unary_scores[::-1], coupling, lengths[::-1])[::-1]


def _minimise(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search.

    ``objective`` must be strictly convex and return ``(loss, gradient)``.
    """
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (expected_decrease := -gradient @ direction) > _TOLERANCE * (1 + loss):
            new_loss, new_gradient = objective(params + direction)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            direction = direction / 2
        else:
            return params
        history.append((direction, new_gradient - gradient))
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    raise RuntimeError(f"training has not converged after {_MAX_ITERATIONS} steps")


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF over sequences given as one feature row per item and their ``lengths``."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1 given its full sequence."""
        unary_scores = features @ self.weights + self.bias
        forward = _forward(unary_scores, self.coupling, lengths)
        return _sigmoid(
            forward + _backward(unary_scores, self.coupling, lengths) - unary_scores
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float,
    ) -> LinearChainCRF:
        """Maximise the conditional likelihood, with an L2 ``penalty`` on standardised weights."""
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.01
        design_matrix = np.column_stack(
            [(features - mean) / scale, np.ones(len(labels))]
        )
        right_indices = np.flatnonzero(positions_in_sequence(lengths))
        n_agreements = np.count_nonzero(
            labels[right_indices] == labels[right_indices - 1]
        )

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            unary_scores = design_matrix @ params[:-1]
            coupling = params[-1]
            forward = _forward(unary_scores, coupling, lengths)
            backward = _backward(unary_scores, coupling, lengths)
            next_coupling = np.zeros(len(labels))
            next_coupling[right_indices - 1] = coupling
            log_partition = np.logaddexp(forward, next_coupling).sum()

            left = forward[right_indices - 1]
            right = backward[right_indices]
            agreement_log_odds = (
                coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
            )
            residuals = _sigmoid(forward + backward - unary_scores) - labels
            gradient = np.append(
                residuals @ design_matrix,
                _sigmoid(agreement_log_odds).sum() - n_agreements,
            )
            loss = log_partition - unary_scores @ labels - coupling * n_agreements
            return loss + penalty / 2 * params @ params, gradient + penalty * params

        *standardised_weights, bias, coupling = _minimise(
            compute_loss_and_gradient, np.zeros(design_matrix.shape[1] + 1)
        )
        weights = np.array(standardised_weights) / scale
        return cls(weights, bias - mean @ weights, coupling)
