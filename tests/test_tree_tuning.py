"""Test the grid search over depth and tree count against a separate fit of each combination."""

import numpy as np
import pytest
from pytest import approx

from factorloom import cli
from factorloom.sources.models import load_model
from factorloom.sources.tables import read_table, write_table
from tests import brute_force
from tests.support import rows
from tests.test_boosting import FEATURES, X, Y, assert_same_trees, make_panel


def mean_errors(depth, num_trees):
    fold_metrics = []
    for train, test in brute_force.expanding_splits(len(Y)):
        reference_model = brute_force.fit_boosted_trees(
            X[train], Y[train], num_trees, depth, 5, 1.0
        )
        mse = np.mean((reference_model.predict(X[test]) - Y[test]) ** 2)
        fold_metrics.append((mse, 1 - mse / Y[test].var()))
    return tuple(np.mean(fold_metrics, axis=0))


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "factors.txt").write_text("\n".join(FEATURES))
    names = "panel.parquet", "factors.txt", "model.parquet", "report.csv"
    return [str(tmp_path / name) for name in names]


def test_grid_search_scores_all_combinations_and_saves_best_model(spark, table, paths):
    panel_path, _, model_path, report_path = paths
    write_table(make_panel(table), panel_path)
    path_args = map(
        "--{}={}".format, ("panel", "factor-list", "model", "report"), paths
    )
    tuning_args = "--depths 1 3 --trees 3 --min-rows 5 --rate 1"
    cli.main(["tune-tree-model", *path_args, *tuning_args.split()], spark)

    cv_metrics = {
        (depth, num_trees): mean_errors(depth, num_trees)
        for depth in (1, 3)
        for num_trees in range(4)
    }
    depth, num_trees = best_params = max(
        cv_metrics, key=lambda params: cv_metrics[params][1]
    )
    assert rows(read_table(spark, report_path)) == [
        approx((*params, *metrics, params == best_params))
        for params, metrics in cv_metrics.items()
    ]
    assert_same_trees(
        load_model(spark, model_path),
        brute_force.fit_boosted_trees(X, Y, num_trees, depth, 5, 1.0),
    )
