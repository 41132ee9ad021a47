"""Gradient descent utilities for fitting small models on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Compute a numerically stable softmax along ``axis``."""
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


def minimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
    bounds: tuple = (-np.inf, np.inf),
) -> np.ndarray:
    """Minimise using Adam with linear learning rate decay, clipping weights to ``bounds``."""
    weights = initial_weights
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.9 * moment2 + 0.1 * grad**2
        direction = moment1 / (np.sqrt(moment2 * (1 - 0.9**step)) + 1e-12)
        weights = np.clip(
            weights - rate * (1 - (step - 1) / steps) * direction, *bounds
        )
    return weights


def fit_softmax(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised multinomial logistic regression to rows of class probabilities.

    The last row of the returned weights is the bias.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))]).astype(
        np.float32
    )
    targets = targets.astype(np.float32)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            design_matrix.T @ (softmax(design_matrix @ weights, 1) - targets)
            + penalty * weights
        )

    initial_weights = np.zeros((design_matrix.shape[1], targets.shape[1]), np.float32)
    return minimise_adam(compute_gradient, initial_weights, steps=150, rate=0.3).astype(
        np.float64
    )
