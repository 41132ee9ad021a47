"""DuckDB queries for the model analyses that do not require a solver."""

from factorloom.plans.dataset_sql import (
    DATED_RECORDS,
    LISTED_FACTORS,
    TARGET_RECORDS,
    unpivot_factors,
    predictions,
)

EXPANDING_FOLDS = f"""
WITH numbered AS (
    SELECT line_id, date, stock_ticker,
           row_number() OVER (ORDER BY date, stock_ticker, line_id) - 1 AS row_no,
           count(*) OVER () AS n
    FROM ({TARGET_RECORDS})),
roles AS (SELECT *, unnest(range(5)) AS fold, n // 6 AS t FROM numbered WHERE n >= 6)
SELECT line_id, date, stock_ticker, row_no,
       (max(fold) FILTER (row_no >= n - (5 - fold) * t))::INT AS test_fold,
       (count(*) FILTER (row_no < n - (5 - fold) * t))::INT AS train_folds
FROM roles GROUP BY ALL
"""

EXPANDING_FOLDS_BY_MONTH = f"""
WITH lines AS (
    SELECT stock_ticker, last_day(date) AS month,
           dense_rank() OVER (ORDER BY last_day(date)) AS month_no
    FROM ({TARGET_RECORDS})),
sized AS (
    SELECT *, max(month_no) OVER () AS m, min(month_no) OVER (PARTITION BY stock_ticker) AS debut
    FROM lines),
roles AS (
    SELECT *, m - (5 - fold) * (m // 6) AS cut, month_no <= cut AS trains,
           month_no > cut AND month_no <= cut + m // 6 AS tests
    FROM (SELECT *, unnest(range(5))::INT AS fold FROM sized WHERE m >= 6))
SELECT fold, max(month) FILTER (trains) AS train_end, min(month) FILTER (tests) AS test_start,
       max(month) FILTER (tests) AS test_end, count(*) FILTER (trains) AS train_rows,
       count(*) FILTER (tests) AS test_rows,
       count(DISTINCT stock_ticker) FILTER (tests AND debut > cut) AS new_tickers
FROM roles GROUP BY fold
"""

FEATURE_SCALING_BY_FOLD = f"""
WITH cells AS (
    SELECT factor, value, coalesce(test_fold, -1) AS test_fold, unnest(range(5))::INT AS fold
    FROM ({unpivot_factors(TARGET_RECORDS)}) JOIN ({LISTED_FACTORS}) USING (factor)
    JOIN ({EXPANDING_FOLDS}) USING (line_id)),
means AS (
    SELECT fold, factor, count(value) AS n_values, coalesce(avg(value), 0) AS mean
    FROM cells WHERE test_fold < fold GROUP BY ALL),
fits AS (
    SELECT fold, factor, n_values, mean,
           CASE WHEN min(value) < max(value) THEN stddev_pop(coalesce(value, mean)) ELSE 1 END
               AS scale
    FROM cells JOIN means USING (fold, factor) WHERE test_fold < fold GROUP BY ALL)
SELECT fold, factor, n_values, mean, scale, avg(coalesce((value - mean) / scale, 0)) AS test_mean_z
FROM cells JOIN fits USING (fold, factor) WHERE test_fold = fold GROUP BY ALL
"""

PREDICT_RETURNS = f"""
WITH features AS (
    SELECT feature FROM saved_models WHERE model_name = 'main' AND feature <> '(intercept)'),
known AS (
    SELECT line_id, count(value) FILTER (factor IN (FROM features)) AS present
    FROM ({unpivot_factors(DATED_RECORDS)}) GROUP BY line_id)
SELECT line_id, stock_ticker, date, predicted_return,
       ((SELECT count(*) FROM features) - present)::INT AS imputed
FROM ({predictions(DATED_RECORDS)}) JOIN known USING (line_id)
WHERE model_name = 'main'
"""

ERROR_METRICS = """
avg((predicted_return - stock_exret) ** 2) AS mse,
CASE WHEN min(stock_exret) < max(stock_exret) THEN 1 - mse / var_pop(stock_exret)
     WHEN mse = 0 THEN 1 ELSE 0 END AS r2
"""

SAVED_MODEL_METRICS = f"""
SELECT model_name, year(date)::INT AS year, count(*) AS n_rows, {ERROR_METRICS}
FROM ({predictions(TARGET_RECORDS)}) GROUP BY 1, 2
"""

TOP_STOCKS_BY_MODEL = f"""
SELECT model_name,
       (row_number() OVER (
           PARTITION BY model_name ORDER BY round(avg(predicted_return), 9) DESC, stock_ticker
       ))::INT AS rank_no,
       stock_ticker, avg(predicted_return) AS mean_prediction, count(*) AS n_rows
FROM ({predictions(DATED_RECORDS)}) GROUP BY model_name, stock_ticker
QUALIFY rank_no <= 100
"""

FEATURE_IMPORTANCE = """
SELECT model_name, feature, abs(coefficient) AS importance,
       (row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature))::INT
           AS rank_no
FROM saved_models WHERE feature <> '(intercept)'
"""

PREDICTION_CONTRIBUTIONS = f"""
WITH parts AS (
    SELECT year(date)::INT AS year, feature,
           coalesce(coefficient * (value - mean) / scale, 0) AS part
    FROM ({unpivot_factors(DATED_RECORDS)}) JOIN saved_models ON feature = factor
    WHERE model_name = 'main'),
means AS (
    SELECT year, feature, count(*) AS n_rows, avg(part) AS mean_contribution,
           avg(abs(part)) AS mean_size
    FROM parts GROUP BY ALL)
SELECT *, mean_size / nullif(sum(mean_size) OVER (PARTITION BY year), 0) AS share FROM means
"""
