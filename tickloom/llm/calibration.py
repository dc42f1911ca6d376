"""Calibrate raw classifier scores into probabilities with Platt scaling (Platt, 1999)."""

from typing import NamedTuple

import numpy as np

_PENALTY = 0.05


class Calibration(NamedTuple):
    """A logistic calibration model whose log odds are `scores @ slopes + intercept`."""

    slopes: tuple[float, ...]
    intercept: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of scores."""
        return 0.5 + 0.5 * np.tanh((scores @ self.slopes + self.intercept) / 2)


def fit_calibration(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> Calibration:
    """Fit a logistic regression to the positive and negative example counts for each row of scores.

    Targets use add-one smoothing, so slopes stay finite even when the classes are separable.
    With no examples, every probability is 0.5.
    """
    counts = positives + negatives
    targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    weights = np.zeros(design.shape[1])
    penalty = _PENALTY * np.eye(design.shape[1])
    for _ in range(100):
        probs = Calibration(weights[:-1], weights[-1]).probability(scores)
        hessian = (design.T * (counts * probs * (1 - probs))) @ design + penalty
        step = np.linalg.solve(
            hessian, design.T @ (targets - counts * probs) - penalty @ weights
        )
        # Damp the update: a full Newton step can overshoot into the region where the sigmoid saturates.
        weights += step / max(1, np.abs(design @ step).max(initial=0) / 8)
        if np.abs(step).max() < 1e-9:
            break
    return Calibration(tuple(weights[:-1].tolist()), float(weights[-1]))
