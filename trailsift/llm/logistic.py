"""Sparse logistic regression for a bounded sample, by coordinate descent with an L1 penalty."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Each pass adds the highest-scoring inactive features to the active set, then sweeps over all active features.
PASSES = 12
SWEEPS_PER_PASS = 4
INITIAL_ACTIVE_FEATURES = 16


class SparseFeature(NamedTuple):
    """One column of the design matrix, stored as the row indices and values of its non-zero entries."""

    rows: np.ndarray | slice
    values: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, clipping the exponent to avoid overflow."""
    return 1 / (1 + np.exp(np.minimum(-logits, 700)))


def fit_weights(
    features: Sequence[SparseFeature],
    labels: np.ndarray,
    train_mask: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the examples in ``train_mask``. Return the feature weights and predicted probabilities for all examples.

    The first feature is the intercept and is not penalised. Any other weight stays at zero unless the magnitude of
    its gradient, summed over the training examples, exceeds ``l1_penalty``.
    """
    weights = np.zeros(len(features))
    logits = np.zeros(len(labels))
    for pass_index in range(PASSES):
        residuals = (labels - sigmoid(logits)) * train_mask
        scores = (
            np.abs([residuals[rows] @ values for rows, values in features]) - l1_penalty
        )
        scores = np.where(
            weights == 0,
            scores / np.sqrt([1 + len(values) for _, values in features]),
            0,
        )
        newly_active = np.argsort(-scores, kind="stable")[
            : min(INITIAL_ACTIVE_FEATURES << pass_index, np.sum(scores > 0))
        ]
        for index in SWEEPS_PER_PASS * list(
            dict.fromkeys([0, *np.flatnonzero(weights), *newly_active])
        ):
            rows, values = features[index]
            predicted = sigmoid(logits[rows])
            train_values = values * train_mask[rows]
            curvature = (predicted * (1 - predicted) * values) @ train_values + 1e-6
            unpenalised = (
                weights[index] + (labels[rows] - predicted) @ train_values / curvature
            )
            thresholded = np.sign(unpenalised) * max(
                0.0, abs(unpenalised) - (l1_penalty / curvature if index else 0)
            )
            # Clip the Newton step, which overshoots when the predictions are saturated.
            step = min(1.0, max(-1.0, thresholded - weights[index]))
            weights[index] += step
            logits[rows] += step * values
    return weights, sigmoid(logits)
