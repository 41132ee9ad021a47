"""Test feature contributions against the definition of a Shapley value."""

from itertools import permutations

import numpy as np
import pytest
from pytest import approx
from factorloom.operators.contributions import (
    contribution_summary,
    compute_contributions,
)
from factorloom.sources.models import LinearModel, Node, Term, TreeModel
from factorloom.sources.tables import write_table
from tests.support import INF, NAN, final_plan, rows
from tests.test_boosting import STUMPS


def expected_prediction(model, known):
    """Predict from the known features, weighting both branches of other splits by row count."""
    nodes = {(node.tree, node.node): node for node in model.nodes}

    def evaluate_subtree(node):
        if node.feature is None:
            return node.value
        children = [nodes[node.tree, 2 * node.node + offset] for offset in (0, 1)]
        if node.feature not in known:
            return (
                sum(child.n_rows * evaluate_subtree(child) for child in children)
                / node.n_rows
            )
        value = known[node.feature] if np.isfinite(known[node.feature]) else node.fill
        return evaluate_subtree(children[int(value > node.threshold)])

    return sum(evaluate_subtree(node) for node in model.nodes if node.node == 1)


def shapley_values(model, row):
    """Return each feature's marginal contribution, averaged over all feature permutations."""
    marginals = {name: [] for name in model.features}
    for order in permutations(model.features):
        coalitions = [
            {name: row[name] for name in order[:size]} for size in range(len(order) + 1)
        ]
        for name, delta in zip(
            order, np.diff([expected_prediction(model, c) for c in coalitions])
        ):
            marginals[name].append(delta)
    return [np.mean(deltas) for deltas in marginals.values()]


def test_contributions_handle_missing_values_missing_columns_and_duplicates(table):
    df = table("no int, a double", [(0, 2.0), (0, 2.0), (1, None), (2, NAN), (3, INF)])
    above_threshold = (154 / 9, 4 / 9, 40 / 9)
    imputed = (154 / 9, -5 / 9, 40 / 9)
    expected = [
        (0, *above_threshold),
        (0, *above_threshold),
        *((i, *imputed) for i in (1, 2, 3)),
    ]
    assert rows(compute_contributions(df, STUMPS, ["no"])) == list(
        map(approx, expected)
    )
    assert compute_contributions(df.limit(0), STUMPS, ["no"]).collect() == []


def test_linear_model_contributions_are_computed_in_jvm(table):
    model = LinearModel(
        0.5, (Term("a.b", 1.0, 2.0, 3.0), Term("absent", 0.0, 1.0, 7.0))
    )
    df = table("no int, `a.b` double", [(0, 5.0), (1, NAN), (2, None)]).repartition(2)
    contributions = compute_contributions(df, model, ["no"])
    assert rows(contributions, "*") == [(0, 0.5, 6, 0), (1, 0.5, 0, 0), (2, 0.5, 0, 0)]
    assert "Python" not in final_plan(contributions)
    shares = rows(
        contribution_summary(contributions.filter("no < 2"), ["no"]),
        "no",
        "feature",
        "share",
    )
    assert shares == [
        (0, "a.b", 1),
        (0, "absent", 0),
        (1, "a.b", None),
        (1, "absent", None),
    ]


def test_constant_model_returns_only_baseline_and_trees_require_row_counts(table):
    df = table("no int, a double", [(0, 2.0)])
    contributions = compute_contributions(
        df, TreeModel((Node(0, 1, None, None, None, 0.25, 9),)), ["no"]
    )
    assert (
        rows(contributions) == [(0, 0.25)]
        and rows(contribution_summary(contributions, ["no"])) == []
    )
    model_without_counts = TreeModel(
        tuple(node._replace(n_rows=None) for node in STUMPS.nodes)
    )
    with pytest.raises(ValueError, match="lacks the row counts"):
        compute_contributions(df, model_without_counts, ["no"])
