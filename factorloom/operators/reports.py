"""Risk and return report tables, computed for many series at once.

``by`` identifies a series, which has one row per date. Null returns are ignored, and undefined
metrics (too few rows, division by zero) are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions import statistics
from factorloom.functions.columns import ColumnOrName, as_column
from factorloom.functions.dates import month_number
from factorloom.functions.numeric import null_to_zero
from factorloom.operators.series import (
    cumulative_returns,
    drawdowns,
    date_ordered_window,
    expanding_window,
)
from factorloom.study import PERIODS_PER_YEAR

# The 95% quantile of the standard normal distribution.
_Z_SCORE_95 = 1.644854


def _compound_return(returns: ColumnOrName) -> Column:
    return F.product(1 + as_column(returns)) - 1


def _benchmark_comparison_aggregates(returns: str, market: str) -> list[Column]:
    return [
        F.count(returns).alias("months"),
        _compound_return(returns).alias(returns),
        _compound_return(F.when(F.col(returns).isNotNull(), F.col(market))).alias(
            "benchmark_return"
        ),
    ]


def yearly_returns(
    series: DataFrame, returns: str, market: str = "sp_ret", by: Sequence[str] = ()
) -> DataFrame:
    """Compound series and benchmark returns per calendar year. Partial years are not annualised."""
    grouped_by_year = series.groupBy(*by, F.year("date").alias("year"))
    return grouped_by_year.agg(*_benchmark_comparison_aggregates(returns, market))


def monthly_return_matrix(
    series: DataFrame, returns: str, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot compounded returns to one row per year, ``m01`` to ``m12``. Missing months are 0."""
    month_exprs = [
        null_to_zero(
            _compound_return(F.when(F.col("month") == month, F.col(returns)))
        ).alias(f"m{month:02d}")
        for month in range(1, 13)
    ]
    with_year_month = series.withColumns(
        {"year": F.year("date"), "month": F.month("date")}
    )
    return with_year_month.groupBy(*by, "year").agg(*month_exprs)


def trailing_returns(
    series: DataFrame,
    returns: str,
    market: str = "sp_ret",
    by: Sequence[str] = (),
    horizons: Sequence[int] = (3, 6, 12),
) -> DataFrame:
    """Compute trailing calendar-month and year-to-date returns as of each series' last date."""
    horizon_months = {f"{months}m": F.lit(months) for months in horizons} | {
        "ytd": F.month("as_of")
    }
    horizon_structs = [
        F.struct(F.lit(name).alias("horizon"), span.alias("span"))
        for name, span in horizon_months.items()
    ]
    return (
        series.withColumn("as_of", F.max("date").over(Window.partitionBy(*by)))
        .select("*", F.inline(F.array(*horizon_structs)))
        .filter(month_number("as_of") - month_number("date") < F.col("span"))
        .groupBy(*by, "horizon", "as_of")
        .agg(*_benchmark_comparison_aggregates(returns, market))
    )


def return_metric_aggregates(
    returns: str, periods_per_year: int = PERIODS_PER_YEAR
) -> list[Column]:
    """Build aggregates for total return, CAGR, volatility, and Sharpe and Sortino ratios.

    The ratios do not subtract the risk-free rate ``rf``.
    """
    wealth = F.product(1 + F.col(returns))
    return [
        (wealth - 1).alias("total_return"),
        statistics.annualised_growth_rate(
            wealth, F.count(returns), periods_per_year
        ).alias("cagr"),
        statistics.volatility(returns, periods_per_year).alias("volatility"),
        statistics.sharpe_ratio(returns, periods_per_year).alias("sharpe"),
        statistics.sortino_ratio(returns, periods_per_year).alias("sortino"),
    ]


def risk_summary(
    series: DataFrame,
    returns: str,
    by: Sequence[str] = (),
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Compute :func:`return_metric_aggregates`, maximum drawdown and drawdown-based ratios."""
    non_null_df = series.filter(F.col(returns).isNotNull())
    drawdown_df = drawdowns(
        cumulative_returns(non_null_df, {"wealth": returns}, by), by=by
    )
    return drawdown_ratios(drawdown_df, returns, by, periods_per_year)


def drawdown_ratios(
    drawdown_df: DataFrame,
    returns: str,
    by: Sequence[str] = (),
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Compute the :func:`risk_summary` columns for series that already have a ``drawdown``."""
    summary = drawdown_df.groupBy(*by).agg(
        F.count(returns).alias("n"),
        *return_metric_aggregates(returns, periods_per_year),
        F.min("drawdown").alias("max_drawdown"),
        F.sum(F.col("drawdown") ** 2).alias("squared_drawdowns"),
    )
    return summary.withColumns(
        {
            "calmar": F.try_divide("cagr", F.abs("max_drawdown")),
            "recovery_factor": F.try_divide("total_return", F.abs("max_drawdown")),
            "ulcer_index": F.sqrt(F.try_divide("squared_drawdowns", F.col("n") - 1)),
        }
    ).drop("squared_drawdowns")


def win_loss_summary(
    series: DataFrame, returns: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute best and worst returns, win rate, payoff ratio, profit factor and longest streaks.

    A zero return ends a streak.
    """
    r, row_number = F.col(returns), F.col("place")
    wins, losses = F.when(r > 0, r), F.when(r < 0, r)
    streaks = {
        name: row_number
        - null_to_zero(
            F.max(F.when(outcome.isNull(), row_number)).over(expanding_window(by))
        )
        for name, outcome in (("win_streak", wins), ("loss_streak", losses))
    }
    return (
        series.filter(r.isNotNull())
        .withColumn("place", F.row_number().over(date_ordered_window(by)))
        .withColumns(streaks)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.max(r).alias("best"),
            F.min(r).alias("worst"),
            F.try_divide(F.count(wins), F.count(wins) + F.count(losses)).alias(
                "win_rate"
            ),
            F.avg(wins).alias("mean_win"),
            F.avg(losses).alias("mean_loss"),
            F.try_divide(F.avg(wins), -F.avg(losses)).alias("payoff_ratio"),
            F.try_divide(null_to_zero(F.sum(wins)), -F.sum(losses)).alias(
                "profit_factor"
            ),
            *(F.max(name).alias(name) for name in streaks),
        )
    )


def tail_risk_summary(
    series: DataFrame, returns: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute skewness, excess kurtosis, 95% value at risk, expected shortfall and tail ratio.

    Skewness and kurtosis are bias-corrected. Value at risk assumes normally distributed returns.
    """
    r = F.col(returns)
    n = F.count(returns)
    series_window = Window.partitionBy(*by)
    stddev = F.stddev_samp(r).over(series_window)
    mean = F.when(stddev == 0, r).otherwise(F.avg(r).over(series_window))
    skew = F.try_divide(F.skewness(r) * F.sqrt(n * (n - 1)), n - 2)
    kurtosis = F.try_divide(((n + 1) * F.kurtosis(r) + 6) * (n - 1), (n - 2) * (n - 3))
    tail_quantiles = F.percentile(r, [0.05, 0.95])
    return (
        series.filter(r.isNotNull())
        .withColumn("var_95", mean - _Z_SCORE_95 * stddev)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            F.when((n >= 3) & statistics.varies(r), skew).alias("skew"),
            F.when((n >= 4) & statistics.varies(r), kurtosis).alias("excess_kurtosis"),
            F.min("var_95").alias("var_95"),
            F.avg(F.when(r < F.col("var_95"), r)).alias("shortfall"),
            F.abs(F.try_divide(tail_quantiles[1], tail_quantiles[0])).alias(
                "tail_ratio"
            ),
        )
    )


def benchmark_summary(
    series: DataFrame,
    returns: str,
    market: str = "sp_ret",
    by: Sequence[str] = (),
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Compute correlation, R-squared, alpha and beta against the benchmark (no risk-free rate)."""
    correlation = statistics.correlation(returns, market)
    return (
        series.dropna(subset=[returns, market])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            correlation.alias("correlation"),
            (correlation**2).alias("r_squared"),
            statistics.alpha(returns, market, periods_per_year).alias("alpha"),
            statistics.beta(returns, market).alias("beta"),
        )
    )
