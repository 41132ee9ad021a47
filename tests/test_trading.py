from dataclasses import astuple
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from factorloom.operators import trading
from factorloom.operators.trading import TradingRule
from tests import brute_force
from tests.support import BARS_SCHEMA, INF, NAN, month_ends, rows, values

DATES = month_ends(40)
EXAMPLE_HISTORY = [
    (100, 0, 0.01),
    (100, 0.5, 0.02),
    (110, 0, 0.01),
    (121, -0.2, 0.01),
    (90, 0.3, -0.01),
    (95, 0.4, 0.03),
]


def make_bars(table, **histories):
    bars = [
        (0, ticker, date, *bar)
        for ticker, history in histories.items()
        for date, bar in zip(DATES, history)
    ]
    return trading.get_latest_valid_bars(table(BARS_SCHEMA, reversed(bars)))


def test_keeps_latest_correction_with_valid_price(table):
    closes = [10.0, 11.0, None, NAN, INF, 0.0, -1.0]
    raw_bars = table(
        BARS_SCHEMA,
        [
            (bar_id, "A", DATES[0], close, None, None)
            for bar_id, close in enumerate(closes)
        ]
        * 2,
    )
    assert rows(trading.get_latest_valid_bars(raw_bars), "close") == [(11,)]


def test_round_trip_trade_followed_by_unfilled_order(table):
    bars = make_bars(table, A=EXAMPLE_HISTORY)
    states = trading.position_states(trading.threshold_signals(bars))
    assert values(states, "state") == [0, 1, 1, 0, 0, 1]
    assert values(states, "held") == [0, 0, 1, 1, 0, 0]
    curve = trading.equity_curve(bars)
    assert values(curve, "equity") == approx(
        [1e5, 1e5, 109405, 119855, 119740.05, 119740.05]
    )
    assert values(curve, "period_return")[-1] == 0
    (trade,) = rows(trading.trade_ledger(bars))
    assert trade == (
        "A",
        1,
        DATES[1],
        100,
        950,
        DATES[3],
        121,
        approx(209.95),
        approx(19740.05),
    )


def test_sell_on_last_bar_leaves_trade_open(table):
    bars = make_bars(table, A=EXAMPLE_HISTORY[:4])
    ledger = rows(
        trading.trade_ledger(bars), "exit_date", "exit_price", "fees", "profit"
    )
    assert ledger == [(None, None, 95, approx(19855))]
    assert rows(trading.backtest(bars)) == [
        ("A", 4, 1, 95, True, 1e5, approx(119855), 121000)
    ]


SIGNALS = st.sampled_from([0.5, 0.5, 0.1, 0.0, -0.1, -0.5, None, NAN, INF, -INF])
HISTORIES = st.lists(
    st.tuples(st.floats(0.5, 500), SIGNALS, SIGNALS), min_size=1, max_size=40
)
RULES = [
    TradingRule(),
    TradingRule(0.1, 0.1, cash=50, stake=0.5, commission=0.02),
    TradingRule(-0.2, 0.0),
    TradingRule(-INF, -0.5),
]


def test_position_states_match_reference_for_all_signal_sequences(table):
    signals, expected = [], []
    for ticker_id, history in enumerate(
        product(product([True, False, None], [True, False]), repeat=4)
    ):
        state = 0
        for date, (enter_signal, exit_signal) in zip(DATES, history):
            held = state
            state = int(not exit_signal if state else bool(enter_signal))
            signals.append((ticker_id, date, enter_signal, exit_signal))
            expected.append((ticker_id, date, held, state))
    schema = "stock_ticker long, date date, enter_signal boolean, exit_signal boolean"
    states = trading.position_states(table(schema, signals))
    assert rows(states, "stock_ticker", "date", "held", "state") == expected


@pytest.mark.parametrize("rule", RULES)
@settings(max_examples=4)
@given(st.lists(HISTORIES, min_size=8, max_size=8))
def test_accounts_match_reference_backtest(table, rule, histories):
    bars = make_bars(table, **{f"T{i}": history for i, history in enumerate(histories)})
    expected = [
        brute_force.run_backtest(history, *astuple(rule)) for history in histories
    ]
    curve = [row[2:5] for row in rows(trading.equity_curve(bars, rule))]
    assert np.array(curve) == approx(
        np.vstack([r[["cash", "units", "equity"]] for r in expected])
    )
    summaries = rows(
        trading.backtest(bars, rule), "stock_ticker", "final_value", "fees", "trades"
    )
    assert [row[1:] for row in summaries] == [
        approx(tuple(r.iloc[-1, 2:])) for r in expected
    ]


def test_sweep_counts_idle_accounts_and_uses_exclusive_thresholds(table):
    sweep = trading.threshold_sweep(
        make_bars(table, A=EXAMPLE_HISTORY, B=EXAMPLE_HISTORY[:1]), [0, 0.5], [0]
    )
    assert rows(sweep) == [(0, 0, 2, 1, 1, approx(109870.025)), (0.5, 0, 2, 0, 0, 1e5)]


def test_aggregate_equity_forward_fills_accounts_across_gaps_and_after_last_bar(table):
    missing_bar = (None, 0, 0)
    bars = make_bars(
        table, A=EXAMPLE_HISTORY[:3], B=[missing_bar, (5, 0, 0), missing_bar, (6, 0, 0)]
    )
    assert [
        row[1:]
        for row in rows(trading.aggregate_equity_curves(trading.equity_curve(bars)))
    ] == [
        (1, 0, 1, 1e5, 1),
        (2, 0, 2, 2e5, 1),
        approx((2, 1, 1, 209405, 1.047025)),
        approx((2, 1, 1, 209405, 1.047025)),
    ]


@pytest.mark.parametrize(
    "bad", [{"return_threshold": NAN}, {"cash": 0}, {"stake": 1}, {"commission": NAN}]
)
def test_rejects_invalid_trading_rules(bad):
    with pytest.raises(ValueError):
        TradingRule(**bad)
