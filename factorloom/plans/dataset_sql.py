"""DuckDB reference queries for the views shared across analyses."""

STUDY_PERIOD_FILTER = "date BETWEEN DATE '2000-01-01' AND DATE '2023-12-31'"

FACTOR_COLUMNS = r"COLUMNS('_\d\d$')"

PARSED_RECORDS = """
SELECT * REPLACE (
    CASE WHEN date BETWEEN 10000000 AND 99999999
         THEN try_strptime(date::VARCHAR, '%Y%m%d')::DATE END AS date)
FROM stock_panel
"""

DATED_RECORDS = f"SELECT * FROM ({PARSED_RECORDS}) WHERE stock_ticker IS NOT NULL AND {STUDY_PERIOD_FILTER}"

MONTH_END_RECORDS = f"{DATED_RECORDS} AND date = last_day(date)"

TARGET_RECORDS = f"{DATED_RECORDS} AND isfinite(stock_exret)"

LATEST_RECORDS = f"""
{MONTH_END_RECORDS}
QUALIFY row_number() OVER (PARTITION BY stock_ticker, date ORDER BY line_id DESC) = 1
"""

LISTED_FACTORS = """
SELECT trim(variable, ' ' || chr(9) || chr(10) || chr(13)) AS factor, min(line_no) AS line_no
FROM factor_catalog GROUP BY 1 HAVING factor NOT IN ('', 'variable')
"""

EVENTS = "SELECT DISTINCT ON (event_id) * FROM sentiment_events"

BARS = """
SELECT * FROM price_bars WHERE isfinite(close) AND close > 0
QUALIFY row_number() OVER (PARTITION BY stock_ticker, date ORDER BY bar_id DESC) = 1
"""


def finite_or_null(column: str) -> str:
    """Return SQL that replaces non-finite values in the column with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def sample_stddev(expr: str) -> str:
    """Return SQL for the sample standard deviation, which is exactly 0 for constant values."""
    return (
        f"CASE WHEN count({expr}) < 2 THEN NULL WHEN min({expr}) = max({expr}) THEN 0"
        f" ELSE stddev_samp({expr}) END"
    )


def annualised_ratio(expr: str) -> str:
    """Return SQL for the annualised ratio of the mean to the standard deviation."""
    return f"sqrt(12) * avg({expr}) / nullif({sample_stddev(expr)}, 0)"


def regression_aggregates(y: str, x: str) -> str:
    """Return SQL for the annualised ``alpha`` and the ``beta`` of ``y`` regressed on ``x``."""
    intercept, slope = (
        finite_or_null(f"regr_{term}({y}, {x})") for term in ("intercept", "slope")
    )
    return f"12 * {intercept} AS alpha, {slope} AS beta"


def unpivot_factors(records_sql: str) -> str:
    """Return SQL that unpivots to one row per record and factor, nulling non-finite values."""
    return f"""
    SELECT * REPLACE ({finite_or_null("value")} AS value)
    FROM ({records_sql}) UNPIVOT INCLUDE NULLS (value FOR factor IN ({FACTOR_COLUMNS}))
    """


def predictions(records_sql: str) -> str:
    """Return SQL for ``predicted_return`` per saved model and record, using only the factors."""
    return f"""
    SELECT model_name, line_id, stock_ticker, date, stock_exret, price,
           any_value(i.coefficient) + coalesce(sum(m.coefficient * (value - m.mean) / m.scale), 0)
               AS predicted_return
    FROM ({unpivot_factors(records_sql)}) AS v
    JOIN saved_models AS i ON i.feature = '(intercept)'
    LEFT JOIN (SELECT * RENAME (feature AS factor) FROM saved_models) AS m
        USING (model_name, factor)
    GROUP BY ALL
    """
