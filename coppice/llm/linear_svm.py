"""A linear SVM for sparse features, trained by dual coordinate descent (Hsieh et al., ICML 2008)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Example = tuple[np.ndarray, np.ndarray]

_MAX_EPOCHS = 50
_TOLERANCE = 0.05


def fit_svm(
    examples: Sequence[Example],
    is_positive: np.ndarray,
    n_features: int,
    cost: float,
    seed: int,
) -> np.ndarray:
    """Return the weights that minimise the squared hinge loss, using balanced class weights.

    Each example is a pair of unique feature indices and their values. To fit an intercept, add a constant feature
    to every example.
    """
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    class_sizes = np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    ridge = (class_sizes / (cost * len(examples))).tolist()
    hessian_diag = [
        float(values @ values) + penalty
        for (_, values), penalty in zip(examples, ridge, strict=True)
    ]
    weights = np.zeros(n_features)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(seed)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(examples)).tolist():
            indices, values = examples[row]
            gradient = (
                signs[row] * float(weights[indices] @ values)
                - 1
                + ridge[row] * duals[row]
            )
            if step := max(-duals[row], -gradient / hessian_diag[row]):
                duals[row] += step
                weights[indices] += step * signs[row] * values
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights
