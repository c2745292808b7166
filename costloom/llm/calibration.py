"""Probability calibration of raw scores with Platt scaling (Platt, 1999)."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 50
_RIDGE_PENALTY = 1e-6


class Sigmoid(NamedTuple):
    """A non-decreasing logistic function mapping scores to positive-class probabilities."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((self.slope * scores + self.intercept) / 2)


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> Sigmoid:
    """Fit a maximum-likelihood sigmoid to held-out scores and labels, weighted by ``counts``.

    Labels are Laplace-smoothed, which keeps the slope finite when the classes are separable.
    Falls back to a constant probability if the fitted slope is not positive.
    """
    n_positive = counts[labels].sum()
    n_negative = counts[~labels].sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    base_rate = np.average(targets, weights=counts)
    baseline = Sigmoid(0.0, float(np.log(base_rate / (1 - base_rate))))
    design = np.column_stack([scores, np.ones(len(scores))])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    weights = np.array(baseline)
    for _ in range(_NEWTON_STEPS):
        predicted = Sigmoid(*weights)(scores)
        hessian = design.T * (
            counts * predicted * (1 - predicted)
        ) @ design + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (predicted - targets)))
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return Sigmoid(*weights.tolist()) if weights[0] > 0 else baseline
