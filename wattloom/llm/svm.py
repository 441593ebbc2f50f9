"""Linear SVM (hinge loss) training on a bounded sample, with Platt scaling to convert margins to probabilities."""

from __future__ import annotations

import numpy as np

_MAX_EPOCHS = 30
_TOLERANCE = 0.05
_NEWTON_STEPS = 50
# With few calibration samples, the prior keeps the fit near this slope and an intercept of 0.
_PRIOR_SLOPE = 3.0
_MIN_SLOPE = 0.1


def fit_linear_svm(
    examples: list[tuple[np.ndarray, np.ndarray]],
    is_positive: np.ndarray,
    width: int,
    cost: float,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to sparse ``(indices, values)`` examples by dual coordinate descent (Hsieh et al., 2008)."""
    labels = np.where(is_positive, 1.0, -1.0).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    weights = np.zeros(width)
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(seed)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            gradient = labels[i] * (float(weights[indices] @ values) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step = (dual - duals[i]) * labels[i]
                weights[indices] += step * values
                bias += step
                duals[i], max_violation = dual, max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(values / 2)) / 2


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic calibration curve to held-out margins and return its slope and intercept (Platt, 1999)."""
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([_PRIOR_SLOPE, 0.0])
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design @ coefficients)
        gradient = design.T @ (probabilities - is_positive) + coefficients - prior
        step = np.linalg.solve(
            design.T * (probabilities * (1 - probabilities)) @ design + np.eye(2),
            gradient,
        )
        coefficients -= step / max(1.0, np.abs(step).max())
    return max(float(coefficients[0]), _MIN_SLOPE), float(coefficients[1])
