"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.training import Adam, sigmoid

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_MIN_THRESHOLD_GAP = 1e-3
# The L2 term of the penalty spreads weight across features that usually co-occur.
_RIDGE_SHARE = 0.25


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> SparseRows:
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


class OrdinalModel(NamedTuple):
    """Proportional-odds model: P(grade > grades[k]) = sigmoid(row @ weights - thresholds[k])."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseRows, labels: np.ndarray, penalty: float
    ) -> OrdinalModel:
        """Minimise the summed log loss plus an elastic-net penalty, with non-negative weights.

        The grades are the distinct labels, or just 0 if there are no labels.
        """
        grades, ranks = np.unique(labels, return_inverse=True)
        weights = np.zeros(features.shape[1])
        if len(grades) < 2:
            return cls(
                grades if len(grades) else np.zeros(1, int), weights, np.zeros(0)
            )
        cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
        thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
        gaps = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
        optimiser = Adam([weights, thresholds], _LEARNING_RATE, _TRAINING_STEPS)
        for _ in range(_TRAINING_STEPS):
            score_grad, threshold_grad = loss_gradients(
                features.times(weights), thresholds, ranks
            )
            penalty_grad = penalty * (1 + _RIDGE_SHARE * weights)
            optimiser.step(
                [features.transposed().times(score_grad) + penalty_grad, threshold_grad]
            )
            np.maximum(weights, 0, out=weights)
            thresholds[:] = np.maximum.accumulate(thresholds - gaps) + gaps
        return cls(grades, weights, thresholds)

    def chances_above(self, features: SparseRows) -> np.ndarray:
        """Return each row's probability of exceeding each grade except the highest."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def loss_gradients(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the summed log loss with respect to the scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_cdf = sigmoid(cutpoints[ranks] - scores)
    upper_cdf = sigmoid(cutpoints[ranks + 1] - scores)
    # This form avoids dividing by the row's likelihood, which may round to zero.
    gap_term = 1 / np.expm1(np.diff(cutpoints))[ranks]
    cutpoint_grad = np.bincount(ranks, lower_cdf + gap_term, len(cutpoints))
    cutpoint_grad += np.bincount(ranks + 1, upper_cdf - 1 - gap_term, len(cutpoints))
    return 1 - lower_cdf - upper_cdf, cutpoint_grad[1:-1]
