import numpy as np
import pandas as pd
import pytest
from pytest import approx

from factorloom.operators import reports, series
from tests.support import day, month_ends, rows, values

DATES = month_ends(60)


@pytest.fixture
def dated(table):
    def build_series(observations, market_returns=None):
        return table(
            "date date, r double, sp_ret double",
            zip(DATES, observations, market_returns or observations),
        )

    return build_series


def test_losses_of_100_percent_or_more_compound_normally(dated):
    total_loss_df, negative_equity_df = (
        series.cumulative_returns(dated([0.1, loss, 0.2]), {"w": "r"})
        for loss in (-1, -2)
    )
    assert values(total_loss_df, "w") == approx([1.1, 0, 0])
    assert values(negative_equity_df, "w") == approx([1.1, -1.1, -1.32])
    assert reports.risk_summary(dated([0.1, -2, 0.2]), "r").first().cagr is None
    assert reports.risk_summary(dated([-1, 0.2]), "r").first().max_drawdown is None


def test_period_return_is_exactly_zero_for_unchanged_values(dated):
    returns = series.period_returns(dated([0.3, 0.3, 0.6]), "r")
    assert values(returns, "period_return") == [None, 0, 1]


def test_drawdown_periods_end_on_recovery_to_peak(dated):
    drawdowns = series.drawdown_periods(
        dated([10, 9, 10, 5, 5, 8, 20, 19, 21, 20]), "r", n=3
    )
    assert rows(drawdowns) == [
        (1, DATES[3], DATES[3], DATES[5], 3, -0.5, True),
        (2, DATES[1], DATES[1], DATES[1], 1, -0.1, True),
        (3, DATES[7], DATES[7], DATES[7], 1, -0.05, True),
    ]
    assert rows(series.drawdown_periods(dated([2, 1]), "r"), "recovered") == [(False,)]


def test_rolling_metrics_require_full_window_and_handle_zero_variance(dated):
    returns = dated([0.1, 0.1, 0.1, 0.4], [0.01, 0.01, 0.01, 0.04])
    rolling = series.rolling_risk(
        series.rolling_beta(returns, "r", periods=3), "r", periods=3
    )
    assert values(rolling, "beta") == [None, None, None, approx(10)]
    assert values(rolling, "volatility") == [None, None, 0, approx(0.6)]
    assert values(rolling, "sharpe") == [None, None, None, approx(4)]


def test_calendar_reports_compound_returns_within_each_period(table):
    days = ["2019-02-28", "2019-03-31", "2019-12-31", "2020-02-10", "2020-02-29"]
    returns = table(
        "date date, r double, sp_ret double", [(day(d), 1.0, -0.5) for d in days]
    )
    assert rows(reports.yearly_returns(returns, "r")) == [
        (2019, 3, 7, -0.875),
        (2020, 2, 3, -0.75),
    ]
    assert rows(reports.monthly_return_matrix(returns, "r"))[1] == (
        2020,
        0,
        3,
        *[0] * 10,
    )
    trailing = rows(reports.trailing_returns(returns, "r"), "horizon", "months", "r")
    assert trailing == [("12m", 4, 15), ("3m", 3, 7), ("6m", 3, 7), ("ytd", 2, 3)]


def test_risk_summary(dated):
    summary = reports.risk_summary(dated([1.0, -0.5, 1.0]), "r").first()
    assert summary == approx((3, 1, 15, 3, 2, 6, -0.5, 30, 2, 0.125**0.5))


def test_zero_return_ends_streak(dated):
    summary = reports.win_loss_summary(
        dated([0.1, 0.2, 0, 0.3, -0.1, 0, -0.3]), "r"
    ).first()
    assert summary == approx((7, 0.3, -0.3, 0.6, 0.2, -0.2, 1, 1.5, 2, 1))
    loss_only_summary = reports.win_loss_summary(dated([-0.1]), "r")
    assert rows(loss_only_summary, "payoff_ratio", "profit_factor", "win_streak") == [
        (None, 0, 0)
    ]


def test_tail_risk_metrics_match_pandas(dated):
    r = pd.Series(np.random.default_rng(2).standard_t(3, 60))
    value_at_risk = r.mean() - 1.644854 * r.std()
    tail_ratio = abs(r.quantile(0.95) / r.quantile(0.05))
    expected = (
        60,
        r.skew(),
        r.kurt(),
        value_at_risk,
        r[r < value_at_risk].mean(),
        tail_ratio,
    )
    assert reports.tail_risk_summary(dated(r.tolist()), "r").first() == approx(expected)


def test_tail_risk_metrics_handle_short_and_constant_series(dated):
    assert rows(reports.tail_risk_summary(dated([0.0]), "r")) == [(1, *[None] * 5)]
    assert rows(reports.tail_risk_summary(dated([0.1] * 3), "r")) == [
        (3, None, None, 0.1, None, 1)
    ]


def test_constant_returns_have_zero_beta_and_null_correlation(dated):
    summary = reports.benchmark_summary(
        dated([0.1, 0.1, 0.1, 9], [0.1, 0.2, 0.4, None]), "r"
    )
    assert rows(summary) == [(3, None, None, approx(1.2), 0)]
