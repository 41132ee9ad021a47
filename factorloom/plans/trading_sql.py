"""DuckDB SQL queries for the trading analyses. Unlike the operators, they simulate bar by bar."""

from factorloom.plans.dataset_sql import (
    BARS,
    EVENTS,
    MONTH_END_RECORDS,
    annualised_ratio,
    sample_stddev,
    finite_or_null,
    predictions,
    regression_aggregates,
)
from factorloom.plans.filings_sql import ATTACH_SENTIMENT_MONTHLY
from factorloom.plans.models_sql import PREDICT_RETURNS
from factorloom.plans.prices_sql import (
    benchmark_metrics_sql,
    tail_risk_sql,
    win_loss_sql,
)


def signals_sql(
    bars: str, sentiment_threshold: str = "0", return_threshold: str = "0"
) -> str:
    """Build SQL that adds entry and exit signals to the bars using the given thresholds."""
    sentiment, prediction = (
        f"if(isnan({c}), NULL, {c})" for c in ("sentiment", "predicted_return")
    )
    return f"""
    SELECT *, coalesce({sentiment} > {sentiment_threshold} AND {prediction} > {return_threshold}, false) AS enter_signal,
           coalesce({sentiment} < -{sentiment_threshold} OR {prediction} < -{return_threshold}, false) AS exit_signal
    FROM ({bars})
    """


def backtest_sql(bars_with_signals: str, account_key: str = "stock_ticker") -> str:
    """Build SQL for each bar's pre-trade ``cash``, ``units``, ``fees`` and ``trades``."""
    return f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY {account_key} ORDER BY date) AS step
        FROM ({bars_with_signals})),
    states AS (
        SELECT {account_key}, step, 1e5 AS cash, 0e0 AS units, 0e0 AS fees, 0::BIGINT AS trades
        FROM steps WHERE step = 1
        UNION ALL
        SELECT {account_key}, step + 1, cash - 1.001 * bought + 0.999 * sold,
               CASE WHEN sold > 0 THEN 0 ELSE units + bought / close END,
               fees + 0.001 * (bought + sold), trades + (bought > 0)::INT
        FROM (SELECT *, CASE WHEN units = 0 AND enter_signal THEN 0.95 * cash ELSE 0 END AS bought,
                     CASE WHEN exit_signal THEN units * close ELSE 0 END AS sold
              FROM states JOIN steps USING ({account_key}, step)))
    SELECT *, cash + units * close AS equity FROM states JOIN steps USING ({account_key}, step)
    """


THRESHOLD_POSITIONS = f"""
WITH states AS (
    SELECT stock_ticker, date, enter_signal, exit_signal,
           coalesce(last(CASE WHEN enter_signal THEN 1 WHEN exit_signal THEN 0 END IGNORE NULLS)
                    OVER (PARTITION BY stock_ticker ORDER BY date), 0) AS state
    FROM ({signals_sql(BARS)}))
SELECT *, lag(state, 1, 0) OVER (PARTITION BY stock_ticker ORDER BY date) AS held FROM states
"""

ACCOUNT_STATES = backtest_sql(signals_sql(BARS))

EQUITY_CURVE = f"""
SELECT stock_ticker, date, cash, units, equity,
       equity / lag(equity) OVER (PARTITION BY stock_ticker ORDER BY date) - 1 AS period_return
FROM ({ACCOUNT_STATES})
"""

_OVERLAPPING_SIGNALS = signals_sql(
    f"FROM ({BARS}), (VALUES (-1e-1, 0e0), (0e0, -5e-3), (-1e-1, -5e-3)) AS pairs (s, p)",
    "s",
    "p",
)

OVERLAPPING_SIGNAL_BACKTEST = f"""
SELECT s AS sentiment_threshold, p AS return_threshold, stock_ticker, date, enter_signal,
       exit_signal, if(units = 0, enter_signal, NOT exit_signal)::INT AS state, equity
FROM ({backtest_sql(_OVERLAPPING_SIGNALS, "stock_ticker, s, p")})
"""

TRADE_LEDGER = f"""
WITH held AS (
    SELECT *, lag(date) OVER ticker AS date_before, lag(close) OVER ticker AS close_before,
           lead(units) OVER ticker = 0 AS sells
    FROM ({ACCOUNT_STATES}) WINDOW ticker AS (PARTITION BY stock_ticker ORDER BY date)
    QUALIFY units > 0),
trades AS (
    SELECT stock_ticker, trades::INT AS trade_no, min(date_before) AS entry_date,
           arg_min(close_before, date) AS entry_price, max(units) AS units,
           max(date) FILTER (sells) AS exit_date, max(close) FILTER (sells) AS exit_price,
           arg_max(close, date) AS mark
    FROM held GROUP BY ALL)
SELECT * EXCLUDE (mark), 0.001 * units * (entry_price + coalesce(exit_price, 0)) AS fees,
       units * (mark - entry_price) - fees AS profit
FROM trades
"""

_THRESHOLD_GRID_BARS = f"""
SELECT *, unnest([0e0, 5e-3, 1e-2]) AS p
FROM (SELECT *, unnest([0e0, 1e-1, 3e-1]) AS s FROM ({BARS}))
"""

THRESHOLD_SWEEP = f"""
SELECT s AS sentiment_threshold, p AS return_threshold, count(*) AS accounts,
       sum(trades)::BIGINT AS trades, count(*) FILTER (final_value > 100000) AS winners,
       avg(final_value) AS mean_final_value
FROM (SELECT s, p, max(trades) AS trades, arg_max(equity, date) AS final_value
      FROM ({backtest_sql(signals_sql(_THRESHOLD_GRID_BARS, "s", "p"), "stock_ticker, s, p")})
      GROUP BY stock_ticker, s, p)
GROUP BY s, p
"""

COMBINED_BOOK_VALUE = f"""
WITH curve AS (
    SELECT *, lead(date, 1, DATE 'infinity') OVER (PARTITION BY stock_ticker ORDER BY date)
        AS next_date
    FROM ({ACCOUNT_STATES}))
SELECT day AS date, count(*) AS accounts, count(*) FILTER (units > 0) AS accounts_long,
       count(*) FILTER (curve.date = day) AS accounts_quoted, sum(equity) AS book_value,
       book_value / (100000 * accounts) AS book_multiple
FROM (SELECT DISTINCT date AS day FROM curve) JOIN curve ON curve.date <= day AND day < next_date
GROUP BY day
"""

_PANEL_BARS = f"""
SELECT l.stock_ticker, l.date, price AS close, round(sentiment, 9) AS sentiment,
       round(predicted_return, 9) AS predicted_return
FROM ({MONTH_END_RECORDS}) AS l
JOIN ({PREDICT_RETURNS}) USING (line_id) JOIN ({ATTACH_SENTIMENT_MONTHLY}) USING (line_id)
WHERE isfinite(price) AND price > 0
QUALIFY row_number() OVER (PARTITION BY l.stock_ticker, l.date ORDER BY line_id DESC) = 1
"""

PANEL_TO_BACKTEST = f"""
SELECT stock_ticker, count(*) AS bars, max(trades) AS trades, arg_max(equity, date) AS final_value,
       100000 * arg_max(close, date) / arg_min(close, date) AS hold_value
FROM ({backtest_sql(signals_sql(_PANEL_BARS))}) GROUP BY stock_ticker
"""

BUCKETED_BARS_JOB = f"""
WITH tones AS (
    SELECT stock_ticker, date, avg({finite_or_null("sentiment")}) AS tone FROM ({EVENTS}) GROUP BY ALL)
SELECT line_id, stock_ticker, date, {finite_or_null("price")} AS close, coalesce(tone, 0) AS sentiment,
       predicted_return, {finite_or_null("stock_exret")} AS stock_exret, sp_ret
FROM ({predictions(MONTH_END_RECORDS)})
LEFT JOIN tones USING (stock_ticker, date) LEFT JOIN market_series USING (date)
WHERE model_name = 'main'
"""

BACKTEST_REPORT_JOB = f"""
WITH curve AS (
    SELECT *, period_return AS r,
           equity / max(equity) OVER (PARTITION BY stock_ticker ORDER BY date) - 1 AS drawdown
    FROM ({EQUITY_CURVE}) LEFT JOIN market_series USING (date))
SELECT stock_ticker, count(r) AS periods, arg_max(equity, date) / 100000 - 1 AS total_return,
       (1 + total_return) ** (12 / periods) - 1 AS cagr, sqrt(12) * {sample_stddev("r")} AS volatility,
       {annualised_ratio("r")} AS sharpe,
       sqrt(12) * avg(r) / nullif(sqrt(sum(least(r, 0) ** 2) / periods), 0) AS sortino,
       min(drawdown) AS max_drawdown, {regression_aggregates("r", "sp_ret")}
FROM curve GROUP BY stock_ticker HAVING count(r) > 0
"""

_TRAILING_RETURN_COLUMNS = ", ".join(
    f"product(1 + {column}) FILTER (date_diff('month', date, as_of) < {months}) - 1"
    f" AS {prefix}_{horizon}"
    for prefix, column in (("return", "r"), ("benchmark", "sp_ret"))
    for horizon, months in (("3m", 3), ("6m", 6), ("12m", 12), ("ytd", "month(as_of)"))
)

BACKTEST_TEARSHEET_JOB = f"""
WITH curve AS MATERIALIZED (
    SELECT *, equity / max(equity) OVER (PARTITION BY stock_ticker ORDER BY date) - 1 AS drawdown
    FROM ({EQUITY_CURVE})),
earned AS (
    SELECT stock_ticker, date, if(abs(period_return) <= 1e-12, 0, period_return) AS r
    FROM curve WHERE period_return IS NOT NULL),
depths AS (
    SELECT stock_ticker, count(period_return) AS n, arg_max(equity, date) / 100000 AS wealth,
           nullif(-min(drawdown), 0) AS depth, sum(drawdown ** 2) AS squares
    FROM curve GROUP BY stock_ticker),
dated AS (
    SELECT *, max(date) OVER (PARTITION BY stock_ticker) AS as_of
    FROM earned JOIN market_series USING (date))
SELECT w.* RENAME (n AS periods), t.* EXCLUDE (stock_ticker, n),
       (wealth ** (12 / d.n) - 1) / depth AS calmar, (wealth - 1) / depth AS recovery_factor,
       sqrt(squares / nullif(d.n - 1, 0)) AS ulcer_index, correlation, r_squared,
       h.* EXCLUDE (stock_ticker)
FROM ({win_loss_sql("FROM earned")}) AS w
JOIN ({tail_risk_sql("FROM earned")}) AS t USING (stock_ticker)
JOIN depths AS d USING (stock_ticker)
LEFT JOIN ({benchmark_metrics_sql("FROM earned")}) USING (stock_ticker)
LEFT JOIN (SELECT stock_ticker, as_of, {_TRAILING_RETURN_COLUMNS} FROM dated GROUP BY 1, 2) AS h
    USING (stock_ticker)
"""
