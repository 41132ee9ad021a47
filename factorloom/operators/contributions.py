"""Exact per-feature contributions (SHAP values) to model predictions.

A feature's contribution is its Shapley value (Lundberg et al., 2020). To marginalise out a feature,
a linear model uses its mean, and a tree weights both children of a split by their training row
counts. The baseline is the prediction with all features marginalised out, and the contributions
sum to the prediction minus the baseline.

Feature subsets are never enumerated. A leaf's contribution depends only on which of the few
features on its path have their split conditions met by a row, so it is computed once per distinct
pattern in a batch. Contributions need no shuffle; the summary shuffles only partial aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.arrays import (
    to_double_array,
    matrix_to_arrays,
    arrays_to_matrix,
    matrix_to_columns,
)
from factorloom.functions.columns import find_missing_columns, quoted
from factorloom.operators.features import slot_to_name
from factorloom.sources.models import LinearModel, TreeModel

CONTRIBUTION_PREFIX = "from_"

# For each feature on the path to a leaf: a mask of the rows that satisfy all its splits, and the
# fraction of training rows that followed those splits (the cover fraction).
_LeafPath = dict[str, tuple[np.ndarray, float]]


def compute_contributions(
    df: DataFrame, model: LinearModel | TreeModel, keep: Sequence[str]
) -> DataFrame:
    """Return ``keep``, the ``baseline`` and one ``from_<feature>`` column per model feature.

    The values sum to the model's prediction and are never null. Missing columns and null or
    non-finite values are imputed with the training mean. Duplicate rows are preserved.
    """
    keep_cols = [*map(quoted, keep)]
    output_cols = [quoted(CONTRIBUTION_PREFIX + name) for name in model.features]
    result_df = df.withColumn("_baseline", F.lit(baseline_prediction(model)))
    if isinstance(model, TreeModel) and output_cols:
        missing_cols = dict.fromkeys(
            find_missing_columns(df, model.features), F.lit(None)
        )
        result_df = result_df.withColumns(missing_cols).withColumn(
            "_parts", _tree_shap_column(model)
        )
        exprs = [f"_parts[{slot}]" for slot in range(len(output_cols))]
    else:
        exprs = [model.part_reading(name).sql(df.columns) for name in model.features]
    return result_df.selectExpr(
        *keep_cols, "_baseline AS baseline", *map("{} AS {}".format, exprs, output_cols)
    )


def baseline_prediction(model: LinearModel | TreeModel) -> float:
    """Return the model's mean prediction over its training rows."""
    if isinstance(model, LinearModel):
        return float(model.intercept)
    leaves = _iter_leaf_paths(model, dict.fromkeys(model.features, np.empty(0)))
    return float(
        sum(value * prod(cover for _, cover in path.values()) for value, path in leaves)
    )


def contribution_summary(contributions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the output of :func:`compute_contributions` per group and ``feature``.

    Returns ``n_rows``, ``mean_contribution``, ``mean_size`` (the mean absolute contribution) and
    ``share``: ``mean_size`` as a fraction of the group's total, or null if that total is zero.
    """
    columns = [
        name
        for name in contributions.columns
        if name.startswith(CONTRIBUTION_PREFIX) and name not in by
    ]
    feature = slot_to_name(
        [name.removeprefix(CONTRIBUTION_PREFIX) for name in columns]
    ).cast("string")
    total = F.sum("mean_size").over(Window.partitionBy(*by))
    return (
        contributions.select(
            *by, F.posexplode(to_double_array(columns)).alias("slot", "part")
        )
        .groupBy(*by, "slot")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("part").alias("mean_contribution"),
            F.avg(F.abs("part")).alias("mean_size"),
        )
        .select(
            *by, feature.alias("feature"), "n_rows", "mean_contribution", "mean_size"
        )
        .withColumn("share", F.try_divide("mean_size", total))
    )


def _tree_shap_column(model: TreeModel) -> Column:
    features = model.features
    slots = {name: slot for slot, name in enumerate(features)}

    @F.arrow_udf("array<double>")
    def tree_shap_udf(values: pa.Array) -> pa.Array:
        shap_values = np.zeros((len(features), len(values)))
        for value, path in _iter_leaf_paths(
            model, matrix_to_columns(arrays_to_matrix(values), features)
        ):
            if path:
                shap_values[
                    [slots[name] for name in path]
                ] += value * _leaf_shapley_values(path)
        return matrix_to_arrays(shap_values.T)

    # Mark as nondeterministic so the optimiser does not inline the UDF into every output column.
    return tree_shap_udf.asNondeterministic()(to_double_array(features))


def _iter_leaf_paths(
    model: TreeModel, columns: Mapping[str, np.ndarray]
) -> Iterator[tuple[float, _LeafPath]]:
    """Yield each leaf's value and its path from the root."""
    nodes = {(node.tree, node.node): node for node in model.nodes}
    stack = [(node, {}) for node in model.nodes if node.node == 1]
    while stack:
        node, path = stack.pop()
        if node.feature is None:
            yield node.value, path
            continue
        values, (path_mask, cover) = columns[node.feature], path.get(
            node.feature, (True, 1.0)
        )
        left_mask = np.where(np.isfinite(values), values, node.fill) <= node.threshold
        children = [nodes[node.tree, 2 * node.node + side] for side in (0, 1)]
        if not all(child.n_rows for child in children):
            raise ValueError(
                f"tree {node.tree} lacks the row counts below node {node.node}"
            )
        for child, child_mask in zip(children, (left_mask, ~left_mask)):
            child_cover = child.n_rows / (children[0].n_rows + children[1].n_rows)
            stack.append(
                (
                    child,
                    path
                    | {node.feature: (path_mask & child_mask, cover * child_cover)},
                )
            )


def _leaf_shapley_values(path: _LeafPath) -> np.ndarray:
    """Compute Shapley values for the probability of reaching a leaf, per path feature and row.

    Each value is the feature's marginal contribution when every other feature is present with
    probability ``t``, integrated over ``t`` from 0 to 1 (Owen, 1972). The integrand is a polynomial
    in ``t``, so Gauss-Legendre quadrature is exact.
    """
    masks, covers = map(np.array, zip(*path.values()))
    patterns = 2 ** np.arange(len(path)) @ masks
    _, unique_indices, inverse_indices = np.unique(
        patterns, return_index=True, return_inverse=True
    )
    deltas = masks[:, unique_indices] - covers[:, None]
    points, weights = np.polynomial.legendre.leggauss((len(path) + 1) // 2)
    probs = covers[:, None, None] + deltas[..., None] * (points + 1) / 2
    return (deltas * ((probs.prod(axis=0) / probs) @ weights) / 2)[:, inverse_indices]
