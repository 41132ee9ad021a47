"""Cumulative and rolling metrics, computed for many time series at once.

``by`` names the columns that identify a series, which has at most one row per date. Window
partition size is therefore bounded by the number of dates, regardless of how many holdings or
messages were aggregated into each row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factorloom.functions.columns import ColumnOrName, as_column
from factorloom.operators.keys import top_per_key
from factorloom.study import PERIODS_PER_YEAR

ROLLING_PERIODS = 6


def date_ordered_window(by: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*by).orderBy("date")


def expanding_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over a series' rows up to and including the current row."""
    return date_ordered_window(by).rowsBetween(Window.unboundedPreceding, 0)


def period_returns(series: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``previous_date``, ``period_return`` (null on the first row) and total ``growth``."""
    window = date_ordered_window(by)
    return series.withColumns(
        {
            "previous_date": F.lag("date").over(window),
            "period_return": F.try_divide(value, F.lag(value).over(window)) - 1,
            "growth": F.try_divide(value, F.first(value).over(expanding_window(by))),
        }
    )


def cumulative_returns(
    series: DataFrame, returns: Mapping[str, ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add a wealth index column for each entry in ``returns``.

    Null returns are skipped. Returns of -100% or worse are compounded like any other.
    """
    return series.withColumns(
        {
            name: F.product(1 + as_column(r)).over(expanding_window(by))
            for name, r in returns.items()
        }
    )


def drawdowns(
    series: DataFrame, value: str = "wealth", by: Sequence[str] = ()
) -> DataFrame:
    """Add the running ``peak``, which starts at the first value, and the ``drawdown`` from it."""
    with_peak = series.withColumn("peak", F.max(value).over(expanding_window(by)))
    return with_peak.withColumn("drawdown", _drawdown_from_peak(value, F.col("peak")))


def drawdown_from_initial() -> Column:
    """Return the drawdown with the initial wealth of 1 counted as a peak.

    Use on the output of :func:`drawdowns` for a wealth index.
    """
    return _drawdown_from_peak("wealth", F.greatest("peak", F.lit(1.0)))


def _drawdown_from_peak(value: str, peak: Column) -> Column:
    return F.try_divide(F.col(value) - peak, peak)


def drawdown_periods(
    series: DataFrame, value: str, by: Sequence[str] = (), n: int = 5
) -> DataFrame:
    """Return each series' ``n`` longest drawdown periods, breaking ties by earliest start date.

    A drawdown period is a run of consecutive rows strictly below an earlier peak.
    """
    in_drawdown = F.col(value) < F.col("peak")
    periods_df = (
        drawdowns(series, value, by)
        .withColumn("is_last", F.lead("date").over(date_ordered_window(by)).isNull())
        .withColumn("spell", F.count_if(~in_drawdown).over(expanding_window(by)))
        .filter(in_drawdown)
        .groupBy(*by, "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.min(F.struct(value, "date"))["date"].alias("trough_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("bars"),
            F.min("drawdown").alias("depth"),
            (~F.bool_or("is_last")).alias("recovered"),
        )
        .drop("spell")
    )
    longest_periods = top_per_key(periods_df, by, [F.desc("bars"), "start_date"], n)
    return longest_periods.select(*by, "rank_no", *periods_df.columns[len(by) :])


def rolling_beta(
    series: DataFrame,
    returns: str,
    market: str = "sp_ret",
    by: Sequence[str] = (),
    periods: int = ROLLING_PERIODS,
) -> DataFrame:
    """Add ``beta`` over the last ``periods`` rows; null unless all of them have both returns."""
    window = date_ordered_window(by).rowsBetween(1 - periods, 0)
    is_full_window = F.regr_count(returns, market).over(window) == periods
    market_varies = F.min(market).over(window) < F.max(market).over(window)
    slope = F.regr_slope(returns, market).over(window)
    return series.withColumn("beta", F.when(is_full_window & market_varies, slope))


def rolling_risk(
    series: DataFrame,
    returns: str,
    by: Sequence[str] = (),
    periods: int = ROLLING_PERIODS,
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Add rolling annualised ``volatility`` and ``sharpe``; null unless the window is full."""
    window = date_ordered_window(by).rowsBetween(1 - periods, 0)
    is_full_window = F.count(returns).over(window) == periods
    volatility = F.when(
        is_full_window, periods_per_year**0.5 * F.stddev_samp(returns).over(window)
    )
    sharpe = F.try_divide(periods_per_year * F.avg(returns).over(window), volatility)
    return series.withColumns({"volatility": volatility, "sharpe": sharpe})
