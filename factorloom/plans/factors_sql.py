"""DuckDB reference queries for the factor analyses that have an exact result."""

from factorloom.plans.dataset_sql import (
    LATEST_RECORDS,
    LISTED_FACTORS,
    MONTH_END_RECORDS,
    annualised_ratio,
    sample_stddev,
    unpivot_factors,
)

STANDARDIZE_FEATURES = f"""
WITH cells AS (
    SELECT line_id, factor, value, avg(value) OVER same_factor AS mean,
           min(value) OVER same_factor < max(value) OVER same_factor AS varies
    FROM ({unpivot_factors(MONTH_END_RECORDS)}) JOIN ({LISTED_FACTORS}) USING (factor)
    WINDOW same_factor AS (PARTITION BY factor))
SELECT line_id, factor,
       CASE WHEN varies AND value IS NOT NULL
            THEN (value - mean) / stddev_pop(coalesce(value, mean)) OVER (PARTITION BY factor)
            ELSE 0 END AS z,
       value IS NULL AS imputed
FROM cells
"""

SINGLE_FACTOR_STRATEGIES = f"""
WITH ranked AS (
    SELECT factor, date, stock_exret,
           row_number() OVER (factor_date ORDER BY value DESC, stock_ticker) AS place,
           count(*) OVER factor_date AS c, least(50, c // 2) AS n
    FROM ({unpivot_factors(LATEST_RECORDS)}) JOIN ({LISTED_FACTORS}) USING (factor)
    WHERE value IS NOT NULL AND isfinite(stock_exret)
    WINDOW factor_date AS (PARTITION BY factor, date)),
returns AS (
    SELECT factor,
           avg(stock_exret) FILTER (place <= n) - avg(stock_exret) FILTER (place > c - n) AS r
    FROM ranked WHERE n > 0 GROUP BY factor, date)
SELECT factor, count(*) AS months, avg(r) AS mean_return, {annualised_ratio("r")} AS sharpe,
       min(r) AS worst_month
FROM returns GROUP BY factor
"""

FACTOR_INFORMATION_COEFFICIENTS = f"""
WITH by_date AS (
    SELECT factor, corr(value, stock_exret) AS ic
    FROM ({unpivot_factors(LATEST_RECORDS)}) JOIN ({LISTED_FACTORS}) USING (factor)
    WHERE value IS NOT NULL AND isfinite(stock_exret)
    GROUP BY factor, date
    HAVING count(*) >= 3 AND min(value) < max(value) AND min(stock_exret) < max(stock_exret))
SELECT factor, count(*) AS months, avg(ic) AS mean_ic, {sample_stddev("ic")} AS sd_ic,
       mean_ic * sqrt(months) / nullif(sd_ic, 0) AS t_statistic
FROM by_date GROUP BY factor
"""

FACTOR_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (
    SELECT line_id, factor, value, coalesce(value, avg(value) OVER same_factor) AS filled,
           min(value) OVER same_factor < max(value) OVER same_factor AS varies
    FROM ({unpivot_factors(LATEST_RECORDS)}) JOIN ({LISTED_FACTORS}) USING (factor)
    WINDOW same_factor AS (PARTITION BY factor))
SELECT a.factor AS factor_a, b.factor AS factor_b, count(a.value + b.value) AS n_rows,
       CASE WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
             AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value)
            THEN corr(a.value, b.value) END AS correlation,
       CASE WHEN bool_and(a.varies AND b.varies) THEN corr(a.filled, b.filled) END
           AS filled_correlation
FROM cells AS a JOIN cells AS b ON a.line_id = b.line_id AND a.factor < b.factor
GROUP BY ALL
"""
