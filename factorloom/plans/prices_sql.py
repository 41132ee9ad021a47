"""DuckDB SQL queries for the price analyses."""

from factorloom.plans.dataset_sql import (
    BARS,
    sample_stddev,
    finite_or_null,
    regression_aggregates,
)

PRICE_PERIOD_RETURNS = f"""
SELECT stock_ticker, date, close, lag(date) OVER ticker AS previous_date,
       close / lag(close) OVER ticker - 1 AS period_return,
       close / first(close) OVER ticker AS growth
FROM ({BARS}) WINDOW ticker AS (PARTITION BY stock_ticker ORDER BY date)
"""

_RETURNS = f"""
SELECT stock_ticker, date, period_return AS r FROM ({PRICE_PERIOD_RETURNS}) WHERE r IS NOT NULL
"""

DRAWDOWN_PERIODS = f"""
WITH peaks AS (
    SELECT stock_ticker, date, close, max(close) OVER ticker AS peak,
           row_number() OVER ticker AS place, lead(date) OVER ticker IS NULL AS is_last
    FROM ({BARS}) WINDOW ticker AS (PARTITION BY stock_ticker ORDER BY date)),
under_water AS (
    SELECT *, place - row_number() OVER (PARTITION BY stock_ticker ORDER BY date) AS spell
    FROM peaks WHERE close < peak)
SELECT stock_ticker,
       (row_number() OVER (PARTITION BY stock_ticker ORDER BY count(*) DESC, min(date)))::INT
           AS rank_no,
       min(date) AS start_date, first(date ORDER BY close, date) AS trough_date,
       max(date) AS end_date, count(*) AS bars, min(close) / max(peak) - 1 AS depth,
       NOT bool_or(is_last) AS recovered
FROM under_water GROUP BY stock_ticker, spell
QUALIFY rank_no <= 5
"""

ROLLING_VOLATILITY_SHARPE = f"""
SELECT stock_ticker, date,
       CASE WHEN count(*) OVER six < 6 THEN NULL WHEN min(r) OVER six = max(r) OVER six THEN 0
            ELSE sqrt(12) * stddev_samp(r) OVER six END AS volatility,
       12 * avg(r) OVER six / nullif(volatility, 0) AS sharpe
FROM ({_RETURNS}) WINDOW six AS (PARTITION BY stock_ticker ORDER BY date ROWS 5 PRECEDING)
"""


def win_loss_sql(returns: str) -> str:
    """Build SQL for the win, loss and streak statistics of each ticker's returns ``r``."""
    return f"""
    WITH runs AS (
        SELECT *, row_number() OVER (PARTITION BY stock_ticker ORDER BY date)
                  - row_number() OVER (PARTITION BY stock_ticker, sign(r) ORDER BY date) AS run
        FROM ({returns})),
    streaks AS (
        SELECT *, count(*) OVER (PARTITION BY stock_ticker, sign(r), run) AS streak FROM runs)
    SELECT stock_ticker, count(*) AS n, max(r) AS best, min(r) AS worst,
           count(*) FILTER (r > 0) / nullif(count(*) FILTER (r <> 0), 0) AS win_rate,
           avg(r) FILTER (r > 0) AS mean_win, avg(r) FILTER (r < 0) AS mean_loss,
           mean_win / abs(mean_loss) AS payoff_ratio,
           coalesce(sum(r) FILTER (r > 0), 0) / abs(sum(r) FILTER (r < 0)) AS profit_factor,
           coalesce(max(streak) FILTER (r > 0), 0)::INT AS win_streak,
           coalesce(max(streak) FILTER (r < 0), 0)::INT AS loss_streak
    FROM streaks GROUP BY stock_ticker
    """


def tail_risk_sql(returns: str) -> str:
    """Build SQL for the tail risk metrics of each ticker's returns ``r``."""
    return f"""
    WITH summary AS (
        SELECT stock_ticker, count(*) AS n,
               CASE WHEN min(r) < max(r) THEN {finite_or_null("skewness(r)")} END AS skew,
               CASE WHEN min(r) < max(r) THEN {finite_or_null("kurtosis(r)")} END AS excess_kurtosis,
               least(avg(r), max(r)) - 1.644854 * {sample_stddev("r")} AS var_95, list(r) AS returns,
               abs(quantile_cont(r, 0.95) / nullif(quantile_cont(r, 0.05), 0)) AS tail_ratio
        FROM ({returns}) GROUP BY stock_ticker)
    SELECT stock_ticker, n, skew, excess_kurtosis, var_95,
           list_avg([r FOR r IN returns IF r < var_95]) AS shortfall, tail_ratio
    FROM summary
    """


def benchmark_metrics_sql(returns: str) -> str:
    """Build SQL for the benchmark-relative metrics of each ticker's returns ``r``."""
    return f"""
    SELECT stock_ticker, count(*) AS n,
           CASE WHEN min(r) < max(r) THEN {finite_or_null("corr(r, sp_ret)")} END AS correlation,
           correlation ** 2 AS r_squared, {regression_aggregates("r", "sp_ret")}
    FROM ({returns}) JOIN market_series USING (date) GROUP BY stock_ticker
    """


WIN_LOSS_SUMMARY = win_loss_sql(_RETURNS)

TAIL_RISK_SUMMARY = tail_risk_sql(_RETURNS)

BENCHMARK_SUMMARY = benchmark_metrics_sql(_RETURNS)
