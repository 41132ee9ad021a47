"""Brute-force reference implementations of the numerical operators, independent of the library."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd


class LinearFit(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    intercept: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        imputed = np.where(np.isfinite(x), x, self.mean)
        return self.intercept + (imputed - self.mean) / self.scale @ self.weights


def prepare(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the column means, column scales and the mean-imputed, standardised matrix."""
    finite_values = [column[np.isfinite(column)] for column in x.T]
    mean = np.array([column.mean() if len(column) else 0.0 for column in finite_values])
    has_variance = np.array([len(set(column)) > 1 for column in finite_values])
    imputed = np.where(np.isfinite(x), x, mean)
    scale = np.where(has_variance, imputed.std(axis=0), 1.0)
    return mean, scale, (imputed - mean) / scale * has_variance


def fit(
    x: np.ndarray, y: np.ndarray, l1: float = 0, l2: float = 0, ridge: float = 0
) -> LinearFit:
    """Fit penalised least squares in closed form, or by coordinate descent if ``l1`` is nonzero."""
    mean, scale, z = prepare(x)
    n, p = z.shape
    residual = y - y.mean()
    if l1 == 0:
        weights = np.linalg.solve(
            z.T @ z + (ridge + n * l2) * np.eye(p), z.T @ residual
        )
        return LinearFit(mean, scale, weights, y.mean())
    weights = np.zeros(p)
    max_step = np.inf
    columns = np.ascontiguousarray(z.T)
    while max_step > 1e-12:
        max_step = 0.0
        for j, column in enumerate(columns):
            rho = column @ residual / n + weights[j]
            step = np.sign(rho) * max(abs(rho) - l1, 0) / (1 + l2) - weights[j]
            if step:
                residual -= step * column
                weights[j] += step
                max_step = max(max_step, abs(step))
    return LinearFit(mean, scale, weights, y.mean())


class BoostedTrees(NamedTuple):
    """A tree ensemble. ``nodes`` maps ``(tree, node)`` to ``(column, threshold, value, rows)``."""

    mean: np.ndarray
    nodes: dict

    def predict(self, x: np.ndarray) -> np.ndarray:
        def predict_tree(tree, row, node=1):
            column, threshold, value, _ = self.nodes[tree, node]
            if column is None:
                return value
            return predict_tree(tree, row, 2 * node + (row[column] > threshold))

        trees = {tree for tree, _ in self.nodes}
        imputed = np.where(np.isfinite(x), x, self.mean)
        return np.array(
            [sum(predict_tree(tree, row) for tree in trees) for row in imputed]
        )


def fit_boosted_trees(
    x, y, num_trees=20, max_depth=4, min_rows=20, learning_rate=0.3
) -> BoostedTrees:
    """Fit gradient-boosted trees using exact greedy splits over each node's sorted rows."""
    mean = prepare(x)[0]
    x, residual = np.where(np.isfinite(x), x, mean), y - y.mean()
    nodes = {(0, 1): (None, None, y.mean(), len(y))}

    def grow_node(tree, node, row_indices):
        n = len(row_indices)
        order = np.argsort(x[row_indices], axis=0)
        sorted_x = np.take_along_axis(x[row_indices], order, 0)
        sums = residual[row_indices][order].cumsum(0)
        n_left = np.arange(1, n)[:, None]
        gain = (
            sums[:-1] ** 2 / n_left
            + (sums[-1] - sums[:-1]) ** 2 / (n - n_left)
            - sums[-1] ** 2 / n
        )
        gain *= (sorted_x[:-1] < sorted_x[1:]) & (
            np.minimum(n_left, n - n_left) >= min_rows
        )
        if node >= 2 ** max_depth or gain.max(initial=0) < 1e-18:
            nodes[tree, node] = (
                None,
                None,
                learning_rate * residual[row_indices].mean(),
                n,
            )
            residual[row_indices] -= nodes[tree, node][2]
            return
        column, split_index = np.argwhere(gain.T >= gain.max() * (1 - 1e-9))[0]
        values = x[:, column]
        left_max = sorted_x[split_index, column]
        candidates = np.append(values, mean[column])
        nodes[tree, node] = (
            column,
            (left_max + candidates[candidates > left_max].min()) / 2,
            None,
            n,
        )
        grow_node(tree, 2 * node, row_indices[values[row_indices] <= left_max])
        grow_node(tree, 2 * node + 1, row_indices[values[row_indices] > left_max])

    for tree in range(1, num_trees + 1):
        grow_node(tree, 1, np.arange(len(y)))
    return BoostedTrees(mean, nodes)


def permutation_importance(model, x, y, line_ids, seed=42) -> np.ndarray:
    """Return the increase in MSE when each column is permuted. Rows must be in time order."""
    permutation = np.argsort(
        [
            hashlib.sha256(f"{seed}:{line_id}".encode()).hexdigest()
            for line_id in line_ids
        ]
    )
    permuted = (
        np.where(np.arange(x.shape[1]) == j, x[permutation], x)
        for j in range(x.shape[1])
    )
    errors = np.array(
        [np.mean((model.predict(features) - y) ** 2) for features in (x, *permuted)]
    )
    return errors[1:] - errors[0]


def expanding_splits(n: int, folds: int = 5) -> list[tuple[slice, slice]]:
    test_size = n // (folds + 1)
    test_starts = [n - (folds - fold) * test_size for fold in range(folds)]
    return [(slice(0, start), slice(start, start + test_size)) for start in test_starts]


def cross_validation_metrics(
    x: np.ndarray, y: np.ndarray, **penalty: float
) -> np.ndarray:
    """Return the MSE and R² of each expanding-window fold. Rows must be in time order."""
    metrics = []
    for train, test in expanding_splits(len(y)):
        mse = np.mean(
            (fit(x[train], y[train], **penalty).predict(x[test]) - y[test]) ** 2
        )
        metrics.append((mse, 1 - mse / y[test].var()))
    return np.array(metrics)


def factor_returns(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return one date's z-scores and the intercept and slopes of a ridge fit on finite returns."""
    z, is_finite = prepare(x)[2], np.isfinite(y)
    centred = z[is_finite] - z[is_finite].mean(axis=0)
    slopes = np.linalg.solve(
        centred.T @ centred + 0.1 * np.eye(z.shape[1]), centred.T @ y[is_finite]
    )
    return z, np.mean(y[is_finite] - z[is_finite] @ slopes), slopes


def neighbour_counts(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's k-th nearest neighbour distance and per-axis counts of closer points."""
    distances = np.abs(points[:, :, None] - points[:, None, :])
    radius = np.partition(distances.max(axis=0), k, axis=1)[:, k]
    return radius, np.maximum((distances < radius[:, None]).sum(axis=2) - 1, 0)


def mutual_information(x: np.ndarray, y: np.ndarray, k: int = 3) -> float:
    z = prepare(np.column_stack([x, y]))[2].T
    if len(y) <= k or not z.any(axis=1).all():
        return 0.0
    _, counts = neighbour_counts(
        z + 1e-10 * np.random.default_rng(0).normal(size=z.shape), k
    )
    harmonic = np.concatenate([[0], np.cumsum(1 / np.arange(1, len(y)))])
    return max(
        harmonic[-1] + harmonic[k - 1] - harmonic[counts].sum(axis=0).mean(), 0.0
    )


def run_backtest(
    bars,
    sentiment_threshold=0.0,
    prediction_threshold=0.0,
    cash=100_000.0,
    stake=0.95,
    commission=0.001,
) -> pd.DataFrame:
    """Return the account state at each ``(close, sentiment, prediction)`` bar, before its order."""
    units, fees, trades, states = 0.0, 0.0, 0, []
    for close, *signals in bars:
        sentiment, prediction = (
            np.nan if value is None else value for value in signals
        )
        states.append((cash, units, cash + units * close, fees, trades))
        if (
            units == 0
            and sentiment > sentiment_threshold
            and prediction > prediction_threshold
        ):
            units, trades = stake * cash / close, trades + 1
            fees += commission * units * close
            cash -= units * close * (1 + commission)
        elif units > 0 and (
            sentiment < -sentiment_threshold or prediction < -prediction_threshold
        ):
            fees += commission * units * close
            cash = cash + units * close * (1 - commission)
            units = 0.0
    return pd.DataFrame(states, columns=["cash", "units", "equity", "fees", "trades"])


def load_study_panel(data_dir: str) -> tuple[pd.DataFrame, list[str]]:
    """Load the valid panel rows in time order, and the catalog factors present in the panel."""
    panel = pd.read_parquet(f"{data_dir}/stock_panel.parquet")
    date_strings = (
        panel["date"].where(panel["date"] >= 10_000_000).astype("Int64").astype(str)
    )
    panel["date"] = pd.to_datetime(date_strings, format="%Y%m%d", errors="coerce")
    panel = panel[
        panel["stock_ticker"].notna() & panel["date"].dt.year.between(2000, 2023)
    ]
    catalog_factors = set(
        pd.read_parquet(f"{data_dir}/factor_catalog.parquet")["variable"].str.strip()
    )
    sorted_panel = panel.sort_values(
        ["date", "stock_ticker", "line_id"], ignore_index=True
    )
    return sorted_panel, sorted(catalog_factors & set(panel.columns))
