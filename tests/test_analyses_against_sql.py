"""Test that analyses expressible in SQL match DuckDB and have scalable physical plans."""

import importlib
import pkgutil
import re

import pytest

from factorloom import plans
from factorloom.plans.catalogue import ANALYSES
from tests.support import assert_matches_sql, connect_duckdb, final_plan

REFERENCE_QUERIES = {
    name.lower(): sql
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    if module.name.endswith("_sql")
    for name, sql in vars(importlib.import_module(module.name)).items()
    if name.lower() in ANALYSES
}


@pytest.fixture(scope="module")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.mark.parametrize("name", sorted(REFERENCE_QUERIES))
def test_analysis_matches_reference_sql(spark, duck, data_dir, name):
    result = ANALYSES[name](spark, data_dir)
    assert_matches_sql(result, duck, REFERENCE_QUERIES[name])
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", final_plan(result)
    )


def test_ticker_universe_uses_column_pruning_and_predicate_pushdown(
    spark, data_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(ANALYSES["ticker_universe"](spark, data_dir))
    assert "ReadSchema: struct<date:int,stock_ticker:string>" in plan
    assert "GreaterThanOrEqual(date,20000101)" in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("predict_returns", 0),
        ("portfolio_returns", 1),
        ("risk_summary", 2),
        ("ticker_month_grid", 2),
        ("equity_curve", 2),
        ("trade_ledger", 2),
        ("drawdown_periods", 2),
        ("overlapping_signal_backtest", 2),
        ("threshold_sweep", 3),
    ],
)
def test_analysis_runs_in_jvm_with_single_scan_and_expected_shuffles(
    spark, data_dir, name, shuffles
):
    plan = final_plan(ANALYSES[name](spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert plan.count("FileScan") == 1
    assert not re.search("SinglePartition|Python|Arrow", plan)


def test_single_factor_strategies_shuffle_wide_panel_once(spark, data_dir):
    plan = final_plan(ANALYSES["single_factor_strategies"](spark, data_dir))
    assert plan.partition("MapInArrow")[2].count("Exchange hashpartitioning") == 1
