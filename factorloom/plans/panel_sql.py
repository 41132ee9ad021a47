"""DuckDB queries for the panel analyses."""

from factorloom.plans.dataset_sql import (
    DATED_RECORDS,
    FACTOR_COLUMNS,
    STUDY_PERIOD_FILTER,
    PARSED_RECORDS,
    finite_or_null,
)

PANEL_VALIDATION_REPORT = f"""
WITH lines AS (
    SELECT *, CASE WHEN date IS NULL THEN 'bad_date'
                   WHEN stock_ticker IS NULL THEN 'no_ticker'
                   WHEN NOT {STUDY_PERIOD_FILTER} THEN 'out_of_range'
                   WHEN date <> last_day(date) THEN 'not_month_end'
                   ELSE 'kept' END AS status
    FROM ({PARSED_RECORDS}))
SELECT line_id, date, status,
       CASE WHEN status = 'kept' THEN count(*) OVER (PARTITION BY stock_ticker, date) END
           AS key_lines,
       coalesce(isfinite(stock_exret), false) AS has_target
FROM lines
"""

PANEL_SNAP_MONTH_END = f"""
SELECT stock_ticker, last_day(l.date) AS date, l.date AS source_date, line_id,
       {finite_or_null("stock_exret")} AS stock_exret, {finite_or_null("price")} AS price,
       count(*) OVER ticker_month AS lines
FROM ({DATED_RECORDS}) AS l
WINDOW ticker_month AS (PARTITION BY stock_ticker, last_day(l.date))
QUALIFY row_number() OVER (ticker_month ORDER BY l.date DESC, line_id DESC) = 1
"""

TICKER_MONTH_GRID = f"""
WITH lines AS (
    SELECT line_id, stock_ticker, date_trunc('month', date)::DATE AS month_start
    FROM ({DATED_RECORDS})),
grid AS (
    SELECT stock_ticker,
           unnest(range(DATE '2000-01-01', DATE '2024-01-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM (SELECT DISTINCT stock_ticker FROM lines))
SELECT stock_ticker, month_start, last_day(month_start) AS month_end, count(line_id) AS n_rows
FROM grid LEFT JOIN lines USING (stock_ticker, month_start)
GROUP BY ALL
"""

TICKER_UNIVERSE = f"""
WITH lines AS (
    SELECT stock_ticker, date,
           date_diff('month', lag(date) OVER (PARTITION BY stock_ticker ORDER BY date), date) - 1
               AS gap
    FROM ({DATED_RECORDS}))
SELECT stock_ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
       count(DISTINCT last_day(date))::INT AS months_present,
       (date_diff('month', first_date, last_date) + 1 - months_present)::INT AS months_missing,
       greatest(max(gap), 0)::INT AS longest_gap
FROM lines GROUP BY stock_ticker
"""

PANEL_UNIVERSE_FILTER = f"""
SELECT line_id, row_number() OVER (ORDER BY date, stock_ticker, line_id) AS row_no,
       date, stock_ticker, {finite_or_null("stock_exret")} AS stock_exret
FROM ({DATED_RECORDS})
WHERE stock_ticker IN (
    SELECT stock_ticker FROM holdings
    WHERE date = (SELECT max(date) FROM holdings WHERE {STUDY_PERIOD_FILTER}))
"""

PANEL_COLUMN_PROFILE = """
WITH schema AS (
    SELECT column_name, (row_number() OVER ())::INT AS column_no,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE stock_panel)),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stock_panel)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT column_name, column_no, data_type, count(cells.column_name) AS n_rows,
       count(cells.column_name) - count(cell) AS n_null,
       count(*) FILTER (data_type = 'double' AND cell IN ('nan', '-nan')) AS n_nan,
       count(*) FILTER (data_type = 'double' AND cell IN ('inf', '-inf')) AS n_infinite
FROM schema LEFT JOIN cells USING (column_name)
GROUP BY ALL
"""

FACTOR_DESCRIBE = f"""
WITH cells AS (
    SELECT column_name, {finite_or_null("cell")} AS v
    FROM (({DATED_RECORDS}) UNION ALL BY NAME SELECT NULL AS line_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (stock_exret, price, {FACTOR_COLUMNS})))
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max_value
FROM cells GROUP BY column_name
"""

PANEL_LABEL_DESCRIBE = f"""
WITH frequencies AS (
    SELECT label, value, count(*) AS times
    FROM (SELECT stock_ticker, date::VARCHAR AS date, strftime(date, '%Y-%m') AS year_month
          FROM ({DATED_RECORDS}))
    UNPIVOT (value FOR label IN (COLUMNS(*)))
    GROUP BY ALL)
SELECT label, coalesce(sum(times), 0)::BIGINT AS n, count(value) AS n_distinct,
       first(value ORDER BY times DESC, value) AS top_value, coalesce(max(times), 0) AS top_count
FROM (VALUES ('stock_ticker'), ('date'), ('year_month')) AS labels(label)
LEFT JOIN frequencies USING (label)
GROUP BY label
"""
