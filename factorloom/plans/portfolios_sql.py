"""DuckDB SQL queries for the portfolio analyses."""

from factorloom.plans.dataset_sql import (
    STUDY_PERIOD_FILTER,
    LATEST_RECORDS,
    LISTED_FACTORS,
    annualised_ratio,
    sample_stddev,
    unpivot_factors,
    finite_or_null,
    predictions,
    regression_aggregates,
)
from factorloom.plans.models_sql import ERROR_METRICS

_HOLDINGS = f"SELECT * FROM holdings WHERE {STUDY_PERIOD_FILTER}"
_WEIGHTED_RETURN = finite_or_null("weight * stock_exret")

PORTFOLIO_RETURNS = f"""
SELECT portfolio_id, date, count(*) AS n_rows, coalesce(sum({_WEIGHTED_RETURN}), 0) AS portfolio_return,
       coalesce(sum({_WEIGHTED_RETURN}) FILTER (weight > 0), 0) AS long_return,
       coalesce(sum({_WEIGHTED_RETURN}) FILTER (weight < 0), 0) AS short_return,
       coalesce(sum(abs({finite_or_null("weight")})), 0) / 2 AS half_gross
FROM ({_HOLDINGS}) GROUP BY ALL
"""

RETURN_SERIES = (
    f"SELECT portfolio_id, date, portfolio_return AS r FROM ({PORTFOLIO_RETURNS})"
)

_RETURNS_WITH_BENCHMARK = (
    f"SELECT * FROM ({RETURN_SERIES}) JOIN market_series USING (date)"
)


def market_metrics_sql(returns: str, key: str) -> str:
    """Build SQL for market-relative metrics of returns ``r`` per ``key``, excluding turnover."""
    return f"""
    WITH wealth AS (
        SELECT *, r - rf AS e, sp_ret - rf AS x,
               product(1 + r - rf) OVER (PARTITION BY {key} ORDER BY date) AS w
        FROM ({returns}) JOIN market_series USING (date)),
    peaks AS (SELECT *, max(w) OVER (PARTITION BY {key} ORDER BY date) AS peak FROM wealth)
    SELECT {key}, count(*) AS months, {annualised_ratio("e")} AS sharpe, {regression_aggregates("e", "x")},
           {annualised_ratio("e - x")} AS information_ratio, min(r) AS worst_month,
           min((w - peak) / nullif(peak, 0)) AS max_drawdown
    FROM peaks GROUP BY {key}
    """


def _weight_turnover_sql(holdings: str, key: str) -> str:
    return f"""
    WITH positions AS (
        SELECT {key}, stock_ticker, sum(weight) AS weight,
               dense_rank() OVER (PARTITION BY {key} ORDER BY date) AS step
        FROM ({holdings}) WHERE stock_ticker IS NOT NULL AND isfinite(weight)
        GROUP BY {key}, date, stock_ticker),
    steps AS (
        SELECT {key}, step, max(step) OVER (PARTITION BY {key}) AS beyond,
               sum(abs(coalesce(now.weight, 0) - coalesce(before.weight, 0))) / 2 AS change
        FROM positions AS now
        FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM positions) AS before
            USING ({key}, stock_ticker, step)
        GROUP BY {key}, step)
    SELECT {key}, count(traded) AS rebalances, 12 * avg(traded) AS turnover,
           max(traded) AS max_traded
    FROM (SELECT *, CASE WHEN step > 1 AND step < beyond THEN change END AS traded FROM steps)
    GROUP BY {key}
    """


_MODEL_HOLDINGS = f"""
WITH ranked AS (
    SELECT *, count(*) OVER model_date AS c, least(50, c // 2) AS n,
           row_number() OVER (model_date ORDER BY round(predicted_return, 9) DESC, stock_ticker)
               AS place
    FROM ({predictions(LATEST_RECORDS)})
    WINDOW model_date AS (PARTITION BY model_name, date))
SELECT model_name, date, stock_ticker, predicted_return,
       CASE WHEN place <= n THEN 1 ELSE -1 END / n AS weight, {finite_or_null("stock_exret")} AS stock_exret
FROM ranked WHERE place <= n OR place > c - n
"""

MONTHLY_LONG_SHORT = f"""
SELECT * EXCLUDE (model_name) FROM ({_MODEL_HOLDINGS}) WHERE model_name = 'main'
"""

LONG_SHORT_NET_RETURNS = f"""
WITH held AS (SELECT *, dense_rank() OVER (ORDER BY date) AS step FROM ({MONTHLY_LONG_SHORT})),
costs AS (
    SELECT step, 0.001 * sum(abs(coalesce(now.weight, 0) - coalesce(before.weight, 0))) AS cost
    FROM held AS now
    FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM held) AS before USING (stock_ticker, step)
    GROUP BY step)
SELECT date, coalesce(sum({_WEIGHTED_RETURN}), 0) AS portfolio_return, cost,
       portfolio_return - cost AS net_return
FROM held JOIN costs USING (step) GROUP BY date, cost
"""

PREDICTION_DECILE_RETURNS = f"""
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY date) AS c,
           row_number() OVER (PARTITION BY date ORDER BY round(predicted_return, 9), stock_ticker)
               AS place
    FROM ({predictions(LATEST_RECORDS)}) WHERE model_name = 'main' AND isfinite(stock_exret)),
tenths AS (
    SELECT ((place - 1) * 10 // c + 1)::INT AS quantile, avg(predicted_return) AS p,
           avg(stock_exret) AS r
    FROM ranked WHERE c >= 10 GROUP BY date, quantile)
SELECT quantile, count(*) AS months, avg(p) AS mean_prediction, avg(r) AS mean_return,
       {annualised_ratio("r")} AS sharpe
FROM tenths GROUP BY quantile
"""

_MODEL_RETURNS = f"""
SELECT model_name, date, coalesce(sum({_WEIGHTED_RETURN}), 0) AS r FROM held GROUP BY ALL
"""

MODEL_STRATEGY_PERFORMANCE = f"""
WITH held AS ({_MODEL_HOLDINGS})
SELECT * EXCLUDE (rebalances, max_traded)
FROM ({market_metrics_sql(_MODEL_RETURNS, "model_name")})
JOIN ({_weight_turnover_sql("FROM held", "model_name")}) USING (model_name)
"""

STOCK_PERFORMANCE_METRICS = f"""
WITH wealth AS (
    SELECT stock_ticker, date, stock_exret AS e, sp_ret - rf AS x,
           product(1 + stock_exret) OVER (PARTITION BY stock_ticker ORDER BY date) AS w
    FROM ({LATEST_RECORDS}) JOIN market_series USING (date) WHERE isfinite(stock_exret)),
peaks AS (
    SELECT *, greatest(1, max(w) OVER (PARTITION BY stock_ticker ORDER BY date)) AS peak
    FROM wealth)
SELECT stock_ticker, count(*) AS months, {annualised_ratio("e")} AS sharpe, {regression_aggregates("e", "x")},
       sqrt(12) * {sample_stddev("e - x")} AS tracking_error,
       {annualised_ratio("e - x")} AS information_ratio,
       min(e) AS worst_month, min(w / peak - 1) AS max_drawdown
FROM peaks GROUP BY stock_ticker
"""

PORTFOLIO_ACTIVE_RISK = f"""
SELECT portfolio_id, year(date)::INT AS year, count(*) AS months,
       12 * avg(r - sp_ret) AS active_return,
       sqrt(12) * {sample_stddev("r - sp_ret")} AS tracking_error,
       active_return / nullif(tracking_error, 0) AS information_ratio
FROM ({_RETURNS_WITH_BENCHMARK}) GROUP BY 1, 2
"""

PORTFOLIO_WEIGHT_TURNOVER = _weight_turnover_sql(_HOLDINGS, "portfolio_id")

PORTFOLIO_CUMULATIVE_RETURNS = f"""
SELECT portfolio_id, date, r - rf AS excess_return, sp_ret - rf AS market_excess,
       product(1 + r - rf) OVER so_far AS wealth,
       product(1 + sp_ret - rf) OVER so_far AS market_wealth
FROM ({_RETURNS_WITH_BENCHMARK}) WINDOW so_far AS (PARTITION BY portfolio_id ORDER BY date)
"""

PORTFOLIO_DRAWDOWN_SERIES = f"""
SELECT portfolio_id, date, wealth,
       max(wealth) OVER (PARTITION BY portfolio_id ORDER BY date) AS peak,
       (wealth - peak) / nullif(peak, 0) AS drawdown,
       wealth / greatest(peak, 1) - 1 AS drawdown_from_initial
FROM ({PORTFOLIO_CUMULATIVE_RETURNS})
"""

PORTFOLIO_FORECAST_ACCURACY = f"""
SELECT portfolio_id, count(*) AS n_rows, avg(predicted_return - stock_exret) AS bias, {ERROR_METRICS}
FROM ({_HOLDINGS}) WHERE isfinite(predicted_return) AND isfinite(stock_exret)
GROUP BY portfolio_id
"""

ROLLING_BETA = f"""
SELECT portfolio_id, date, r AS portfolio_return,
       CASE WHEN count(*) OVER six = 6 AND min(sp_ret) OVER six < max(sp_ret) OVER six
            THEN covar_pop(r, sp_ret) OVER six / var_pop(sp_ret) OVER six END AS beta
FROM ({_RETURNS_WITH_BENCHMARK})
WINDOW six AS (PARTITION BY portfolio_id ORDER BY date ROWS 5 PRECEDING)
"""

_COMPOUNDED_RETURN_COLUMNS = """
count(*) AS months, product(1 + r) - 1 AS portfolio_return,
product(1 + sp_ret) - 1 AS benchmark_return
"""

YEARLY_RETURNS = f"""
SELECT portfolio_id, year(date)::INT AS year, {_COMPOUNDED_RETURN_COLUMNS} FROM ({_RETURNS_WITH_BENCHMARK}) GROUP BY ALL
"""

_MONTHLY_RETURN_COLUMNS = ", ".join(
    f"coalesce(product(1 + r) FILTER (month(date) = {month}) - 1, 0) AS m{month:02d}"
    for month in range(1, 13)
)

MONTHLY_RETURN_MATRIX = f"""
SELECT portfolio_id, year(date)::INT AS year, {_MONTHLY_RETURN_COLUMNS} FROM ({RETURN_SERIES}) GROUP BY ALL
"""

TRAILING_RETURNS = f"""
WITH dated AS (SELECT *, max(date) OVER (PARTITION BY portfolio_id) AS as_of FROM ({_RETURNS_WITH_BENCHMARK}))
SELECT portfolio_id, horizon, as_of, {_COMPOUNDED_RETURN_COLUMNS}
FROM (SELECT *, unnest(['3m', '6m', '12m', 'ytd']) AS horizon FROM dated)
WHERE CASE WHEN horizon = 'ytd' THEN year(date) = year(as_of)
           ELSE date_diff('month', date, as_of) < rtrim(horizon, 'm')::INT END
GROUP BY ALL
"""

RISK_SUMMARY = f"""
WITH wealth AS (
    SELECT *, product(1 + r) OVER (PARTITION BY portfolio_id ORDER BY date) AS w
    FROM ({RETURN_SERIES})),
drawdowns AS (
    SELECT *, w / nullif(max(w) OVER (PARTITION BY portfolio_id ORDER BY date), 0) - 1 AS drawdown
    FROM wealth)
SELECT portfolio_id, count(*) AS n, arg_max(w, date) - 1 AS total_return,
       CASE WHEN arg_max(w, date) >= 0 THEN arg_max(w, date) ** (12 / n) - 1 END AS cagr,
       sqrt(12) * {sample_stddev("r")} AS volatility, 12 * avg(r) / nullif(volatility, 0) AS sharpe,
       sqrt(12) * avg(r) / nullif(sqrt(avg(least(r, 0) ** 2)), 0) AS sortino,
       min(drawdown) AS max_drawdown, cagr / nullif(abs(max_drawdown), 0) AS calmar,
       total_return / nullif(abs(max_drawdown), 0) AS recovery_factor,
       sqrt(sum(drawdown ** 2) / nullif(n - 1, 0)) AS ulcer_index
FROM drawdowns GROUP BY portfolio_id
"""

PORTFOLIO_FACTOR_EXPOSURES = f"""
WITH cells AS (
    SELECT stock_ticker, date, factor, value - avg(value) OVER section AS deviation,
           min(value) OVER section < max(value) OVER section AS varies
    FROM ({unpivot_factors(LATEST_RECORDS)}) JOIN ({LISTED_FACTORS}) USING (factor)
    WINDOW section AS (PARTITION BY date, factor)),
scores AS (
    SELECT *, CASE WHEN varies AND deviation IS NOT NULL
                   THEN deviation / stddev_pop(coalesce(deviation, 0)) OVER section ELSE 0 END AS z
    FROM cells WINDOW section AS (PARTITION BY date, factor)),
exposures AS (
    SELECT portfolio_id, factor, date, count(*) AS lots, sum(weight * z) AS exposure
    FROM holdings JOIN scores USING (stock_ticker, date) WHERE isfinite(weight) GROUP BY ALL)
SELECT portfolio_id, factor, count(*) AS months, sum(lots)::BIGINT AS matched_rows,
       avg(exposure) AS mean_exposure, max(date) AS as_of,
       arg_max(exposure, date) AS latest_exposure
FROM exposures GROUP BY ALL
"""
