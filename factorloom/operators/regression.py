"""Lasso, elastic net and ridge regression on mean-imputed, standardised features.

Spark aggregates the rows into their second moments. The remaining optimisation problem has one
unknown per feature, regardless of the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.features import filter_finite_target
from factorloom.operators.moments import Moments, segment_moments
from factorloom.sources.models import LinearModel, Term
from factorloom.study import TARGET

Key = TypeVar("Key")

_TOLERANCE = 1e-13
_MAX_ITERATIONS = 1_000_000


@dataclass(frozen=True)
class Penalty:
    """Regularisation strengths for a linear model. The intercept is not penalised.

    The objective is ``(RSS + ridge * ||w||_2^2) / 2n + l1 * ||w||_1 + l2 * ||w||_2^2 / 2``.
    """

    l1: float = 0.0
    l2: float = 0.0
    ridge: float = 0.0

    def __post_init__(self) -> None:
        if not (self.l1 >= 0 and self.l2 >= 0 and self.ridge >= 0):
            raise ValueError(f"penalties cannot be negative: {self}")


def lasso(alpha: float = 0.1) -> Penalty:
    """Return the penalty for the objective ``RSS / 2n + alpha * ||w||_1``."""
    return Penalty(l1=alpha)


def elastic_net(alpha: float = 0.1, l1_ratio: float = 0.5) -> Penalty:
    """Return the elastic net penalty.

    The objective is ``RSS / 2n + alpha * (l1_ratio * ||w||_1 + (1 - l1_ratio) * ||w||_2^2 / 2)``.
    """
    return Penalty(l1=alpha * l1_ratio, l2=alpha * (1 - l1_ratio))


def ridge(alpha: float = 0.1) -> Penalty:
    """Return the penalty for the objective ``RSS + alpha * ||w||_2^2``.

    Unlike the other penalties, its effect decreases as the row count grows.
    """
    return Penalty(ridge=alpha)


def standard_candidates(alpha: float = 0.1) -> dict[str, Penalty]:
    """Return the penalties of the three models that a study compares, in tie-break order."""
    return {
        "lasso": lasso(alpha),
        "elastic_net": elastic_net(alpha),
        "ridge": ridge(alpha),
    }


def fit_models(
    df: DataFrame,
    features: Sequence[str],
    penalties: Mapping[Key, Penalty],
    target: str = TARGET,
) -> dict[Key, LinearModel]:
    """Fit one model per penalty in a single scan of the rows with a finite target.

    Return an empty dict if there are no such rows.
    """
    moments = segment_moments(
        filter_finite_target(df, target), features, target, F.lit(0)
    )
    if not moments:
        return {}
    return {
        key: fit_from_moments(moments[0], features, penalty)
        for key, penalty in penalties.items()
    }


def fit_from_moments(
    train: Moments,
    features: Sequence[str],
    penalty: Penalty,
    ignore: Sequence[str] = (),
) -> LinearModel:
    """Fit a model from training moments. Constant, empty and ignored features get weight 0."""
    active_indices = np.flatnonzero(
        [varies and name not in ignore for name, varies in zip(features, train.varies)]
    )
    scale = train.scale[active_indices]
    gram = (
        train.products[np.ix_(active_indices, active_indices)]
        / np.outer(scale, scale)
        / train.rows
    )
    gram += np.eye(len(active_indices)) * (penalty.l2 + penalty.ridge / train.rows)
    covariance = train.products[active_indices, -1] / scale / train.rows

    weights = np.zeros(len(features))
    if np.abs(covariance).max(initial=0) > penalty.l1:
        weights[active_indices] = _minimise_quadratic_l1(gram, covariance, penalty.l1)
    terms = map(
        Term, features, train.mean.tolist(), train.scale.tolist(), weights.tolist()
    )
    return LinearModel(float(train.mean[-1]), tuple(terms))


def _minimise_quadratic_l1(
    gram: np.ndarray, covariance: np.ndarray, l1: float
) -> np.ndarray:
    """Minimise ``w'Gw / 2 - c'w + l1 * ||w||_1``.

    With an L1 term this uses FISTA, the accelerated proximal gradient method (Beck and Teboulle,
    2009), with gradient-based adaptive restart (O'Donoghue and Candes, 2015).
    """
    if l1 == 0:
        return np.linalg.lstsq(gram, covariance, rcond=1e-14)[0]
    step_size = 1 / np.linalg.eigvalsh(gram)[-1]
    tolerance = _TOLERANCE * np.abs(covariance).max()
    weights = lookahead = np.zeros_like(covariance)
    momentum_steps = 0
    for _ in range(_MAX_ITERATIONS):
        gradient_update = lookahead - step_size * (gram @ lookahead - covariance)
        new_weights = gradient_update - gradient_update.clip(
            -step_size * l1, step_size * l1
        )
        if np.abs(new_weights - lookahead).max() <= tolerance:
            return new_weights
        momentum_steps = (
            0
            if (lookahead - new_weights) @ (new_weights - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
    raise ArithmeticError(f"the fit did not converge in {_MAX_ITERATIONS} steps")


def evaluate_holdout(model: LinearModel, test: Moments) -> tuple[float, float]:
    """Return the MSE and R-squared of a :func:`fit_from_moments` model on the ``test`` moments.

    If the test target is constant, R-squared is 1 for a perfect fit and 0 otherwise.
    """
    train_means = np.array([*(term.mean for term in model.terms), model.intercept])
    residual_weights = np.array(
        [*(-term.coefficient / term.scale for term in model.terms), 1.0]
    )
    _, products = test.about(train_means)
    mse = max(float(residual_weights @ products @ residual_weights), 0.0) / test.rows
    if not test.varies[-1]:
        return mse, float(mse == 0)
    return mse, 1 - mse * test.rows / float(test.products[-1, -1])
