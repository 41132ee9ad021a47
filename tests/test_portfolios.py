import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from factorloom.operators import performance
from factorloom.operators.factor_strategies import factor_returns
from factorloom.operators.portfolio import (
    pooled_portfolio,
    quantile_returns,
    rebalanced_portfolio,
)
from tests.support import HOLDINGS_SCHEMA, INF, MARKET_SCHEMA, NAN, month_ends, rows

DATES = month_ends(8)
PREDICTIONS_SCHEMA = "date date, stock_ticker string, predicted_return double"


def test_stock_in_both_pooled_legs_gets_long_weight_in_each(table):
    predictions = table(
        PREDICTIONS_SCHEMA, zip(DATES, "ABCDE", [3.0, 2.0, 1.0, None, NAN])
    )
    holdings = pooled_portfolio(predictions, ["stock_ticker"], n=2)
    assert rows(holdings, "leg", "stock_ticker", "weight") == [
        ("long", "A", 0.5),
        ("long", "B", 0.5),
        ("short", "B", 0.5),
        ("short", "C", -0.5),
    ]


def test_rebalanced_legs_shrink_to_avoid_overlap_and_break_ties_by_ticker(table):
    universes = zip(DATES, ["A", "ABC", "ABCDEFa"])
    predictions = table(
        PREDICTIONS_SCHEMA,
        [
            (date, t, 1e-12 * ord(t) % 1e-11)
            for date, tickers in universes
            for t in tickers
        ],
    )
    assert rows(
        rebalanced_portfolio(predictions, n=2), "date", "stock_ticker", "weight"
    ) == [
        (DATES[1], "A", 1),
        (DATES[1], "C", -1),
        (DATES[2], "A", 0.5),
        (DATES[2], "B", 0.5),
        (DATES[2], "F", -0.5),
        (DATES[2], "a", -0.5),
    ]


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_factor_returns_match_per_factor_portfolios_for_any_batch_size(
    table, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rng = np.random.default_rng(5)
    records = [
        (
            date,
            f"T{i}",
            rng.choice([*rng.normal(size=9), NAN]),
            rng.normal(),
            tied_value,
            None,
        )
        for date, n_stocks in zip(DATES, [1, 2, 7, 120])
        for i, tied_value in enumerate(
            rng.choice([-0.0, 0.0, 1.0, NAN, -INF], n_stocks)
        )
    ]
    schema = "date date, stock_ticker string, stock_exret double, a double, b double, c double"
    panel = table(schema, records)
    actual = factor_returns(panel, ["a", "b", "c"], n=5)
    for factor in "abc":
        finite_df = panel.filter(f"abs({factor}) < 99 AND abs(stock_exret) < 99")
        returns = performance.portfolio_returns(
            rebalanced_portfolio(finite_df, 5, signal=F.col(factor))
        )
        expected = [
            (d, n // 2, approx(r))
            for d, n, r in rows(returns, "date", "n_rows", "portfolio_return")
        ]
        assert rows(actual.filter(F.col("factor") == factor).drop("factor")) == expected


def test_portfolio_returns_skip_non_finite_values_and_default_to_zero(table):
    lots = [(0.5, 0.1), (0.5, 0.1), (-2.0, 0.2), (1.0, NAN), (INF, 0.1), (None, 0.1)]
    holdings = table(
        HOLDINGS_SCHEMA,
        [*((1, DATES[0], None, *lot) for lot in lots), (1, DATES[1], "A", NAN, 0.1)],
    )
    assert [row[1:] for row in rows(performance.portfolio_returns(holdings))] == [
        approx((6, -0.3, 0.1, -0.4, 2)),
        (1, 0, 0, 0, 0),
    ]


@pytest.fixture
def market(table):
    return table(
        MARKET_SCHEMA,
        [
            (d, 0.001, r)
            for d, r in zip(DATES[1:], [-0.04, 0.02, -0.01, 0.03, 0.01, 0.02])
        ],
    )


@pytest.fixture
def returns(table):
    """Build portfolio returns whose first and last dates are missing from the market table."""
    records = zip(
        DATES, [5.0, -0.10, 0.05, -0.02, 0.08, -0.03, 0.04, -0.9], [8.0] + [1.0] * 7
    )
    return table("date date, portfolio_return double, half_gross double", records)


def test_metrics_use_market_dates_and_turnover_uses_all_dates(returns, market):
    report = performance.performance_report(returns, market).first().asDict()
    expected = {
        "months": 6,
        "sharpe": 0.122600,
        "alpha": -0.086627,
        "beta": 2.388060,
        "information_ratio": -0.135457,
        "worst_month": -0.1,
        "max_drawdown": -0.031,
        "turnover": 12,
    }
    assert report == approx(expected, abs=1e-6)


def test_drawdown_from_initial_capital_includes_first_month_loss(returns, market):
    metrics = performance.performance_metrics(
        returns, market, from_initial=True
    ).first()
    assert (metrics.max_drawdown, metrics.tracking_error) == approx(
        (-0.101, 0.147648), abs=1e-6
    )
    wealth = rows(
        performance.cumulative_excess_returns(returns, market), "date", "wealth"
    )
    assert wealth[-1] == (DATES[6], approx(1.002949))


def test_report_has_nulls_for_single_month_and_is_empty_without_market_data(
    returns, market
):
    report = performance.performance_report(
        returns.filter(F.col("date") == DATES[1]), market
    )
    assert rows(report) == [(1, None, None, None, None, -0.1, 0, None)]
    assert rows(performance.performance_report(returns, market.limit(0))) == []


def test_replacing_all_holdings_affects_only_weight_turnover(table):
    lots = [
        (DATES[0], "A", 1.0),
        (DATES[0], "B", -1.0),
        (DATES[5], "C", 1.0),
        (DATES[5], "D", -1.0),
    ]
    holdings = table(HOLDINGS_SCHEMA, [(1, *lot, 0.0) for lot in lots])
    assert rows(
        performance.exposure_turnover(performance.portfolio_returns(holdings))
    ) == [(0,)]
    assert rows(performance.weight_turnover(holdings)) == [(1, 24, 2)]


def test_weight_turnover_nets_lots_and_uses_per_portfolio_dates(table):
    lots = [
        (1, 0, "A", 3.0),
        (1, 0, "A", -2.0),
        (1, 1, "B", 1.0),
        (1, 2, None, 9.0),
        (1, 3, "A", 2.0),
    ]
    lots += [(2, 2, "A", 1.0), (2, 3, "A", NAN)]
    holdings = table(
        HOLDINGS_SCHEMA, [(p, DATES[d], ticker, w, None) for p, d, ticker, w in lots]
    )
    actual = rows(performance.weight_turnover(holdings, ["portfolio_id"]))
    assert actual == [(1, 2, 15, 1.5), (2, 0, None, None)]


def test_commission_applies_to_opening_positions_and_weight_changes(table):
    lots = [(0, "A", 1.0), (0, "B", -1.0), (1, "A", 1.0), (1, "B", -1.0), (2, "B", 1.0)]
    holdings = table(
        HOLDINGS_SCHEMA, [(1, DATES[month], *lot, 0.1) for month, *lot in lots]
    )
    actual = [
        row[1:] for row in rows(performance.net_returns(holdings, commission=0.01))
    ]
    assert actual == [approx((0, 0.02, -0.02)), (0, 0, 0), approx((0.1, 0.03, 0.07))]


def test_quantiles_are_assigned_per_date_and_skip_dates_with_too_few_stocks(table):
    records = [
        (0, "A", 9.0, 9.0),
        (0, "B", 8.0, NAN),
        (1, "B", 1.0, 0.3),
        (1, "A", 1.0, 0.1),
    ]
    records += [(2, "A", 7.0, 0.5), (2, "B", 5.0, 0.0), (2, "C", 6.0, 0.2)]
    predictions = table(
        f"{PREDICTIONS_SCHEMA}, stock_exret double",
        [(DATES[m], *rest) for m, *rest in records],
    )
    actual = rows(quantile_returns(predictions, groups=2).drop("sharpe"))
    assert actual == [approx((1, 2, 3.25, 0.1)), approx((2, 2, 4, 0.4))]
