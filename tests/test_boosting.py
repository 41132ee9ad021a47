"""Tests for boosted trees and for model validation, persistence and explanation."""

import numpy as np
import pytest
from pytest import approx
from factorloom.jobs.portfolio import build_portfolio
from factorloom.operators import passes, scoring
from factorloom.sources.models import (
    LinearModel,
    Node,
    TreeModel,
    load_model,
    read_models,
    save_models,
)
from factorloom.sources.tables import write_table
from tests import brute_force
from tests.support import INF, NAN, final_plan, month_ends, rows, values

FEATURES = ["a", "b", "same as a", "constant", "empty", "noise"]
SCHEMA = (
    "line_id long, date date, stock_ticker string, stock_exret double, "
    + ", ".join(f"`{name}` double" for name in FEATURES)
)
STUMPS = TreeModel(
    (
        Node(0, 1, "a", 1.0, 0.5, None, 9),
        Node(0, 2, None, None, None, 1.0, 4),
        Node(0, 3, None, None, None, 2.0, 5),
        Node(1, 1, "b", 1.0, 1.5, None, 9),
        Node(1, 2, None, None, None, 10.0, 4),
        Node(1, 3, None, None, None, 20.0, 5),
    )
)


def sample(size=360):
    """Generate time-ordered features and returns, with high returns where two factors share a sign."""
    rng = np.random.default_rng(3)
    a, b, noise = rng.normal(size=(3, size))
    y = (a * b > 0) + 0.5 * (abs(a) > 1) + 0.1 * rng.normal(size=size)
    a = np.where(rng.random(size) < 0.1, rng.choice([NAN, INF, -INF], size), a.round(1))
    return np.column_stack([a, b, a, np.full(size, 0.1), np.full(size, NAN), noise]), y


X, Y = sample()


def make_panel(table, x=X, y=Y):
    dates = month_ends(len(y) // 10 + 1, 2001)
    panel_rows = [(i, dates[i // 10], f"T{i % 10}", y[i], *x[i]) for i in range(len(y))]
    return table(SCHEMA, [*panel_rows, (-1, dates[0], "T0", NAN, *[9.0] * 6)])


def assert_same_trees(model, reference):
    actual = {
        (n.tree, n.node): (
            n.feature and FEATURES.index(n.feature),
            n.threshold,
            n.value,
            n.n_rows,
        )
        for n in model.nodes
    }
    assert actual == {
        key: approx(node, abs=1e-12) for key, node in reference.nodes.items()
    }
    means = dict(zip(FEATURES, reference.mean))
    assert [n.fill for n in model.nodes] == approx(
        [means.get(n.feature) for n in model.nodes]
    )


def test_tree_prediction_runs_in_jvm_and_imputes_missing_values(table):
    cases = {1.0: 11, 1.5: 22, -1e308: 11, NAN: 21, INF: 21, -INF: 21, None: 21}
    df = table("no int, a double, b double", [(i, x, x) for i, x in enumerate(cases)])
    scored = scoring.predict(df.repartition(2), STUMPS)
    assert values(scored, "predicted_return", "no") == list(cases.values())
    assert "Python" not in final_plan(scored)
    column = np.array(list(cases), float)
    assert STUMPS.predict({"a": column, "b": column}, len(column)).tolist() == list(
        cases.values()
    )
    without_b = scoring.predict(df.drop("b"), STUMPS)
    assert values(without_b, "predicted_return", "no")[:2] == [21, 22]


def test_tree_and_linear_models_round_trip_through_one_table(spark, tmp_path):
    path = str(tmp_path / "models.csv")
    linear_model = LinearModel(0.5, ())
    save_models(spark, {"trees": STUMPS, "flat": linear_model}, path)
    assert [load_model(spark, path, name) for name in ("trees", "flat")] == [
        STUMPS,
        linear_model,
    ]
    assert rows(read_models(spark, path), "model_name") == [("flat",)]
    save_models(spark, {"cut": TreeModel(STUMPS.nodes[:-1])}, path)
    with pytest.raises(ValueError, match="tree 1 of the model lacks node 3"):
        load_model(spark, path)


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "factors.txt").write_text("\n".join(FEATURES))
    names = (
        "panel.parquet factors.txt model.parquet top.csv predictions.parquet report.csv"
    )
    return [str(tmp_path / name) for name in names.split()]
