"""Portfolio returns, turnover and performance against the market benchmark.

Holdings are first aggregated per portfolio and date, mostly map-side, so a very large fund does
not skew downstream stages. The market table must have one row per date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions import statistics
from factorloom.functions.columns import quoted, require_columns
from factorloom.functions.numeric import finite_or_null, is_finite, null_to_zero
from factorloom.operators.keys import join_skewed
from factorloom.operators.series import (
    cumulative_returns,
    drawdown_from_initial,
    drawdowns,
    date_ordered_window,
)
from factorloom.study import PERIODS_PER_YEAR, TARGET


def portfolio_returns(holdings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute total, long and short returns and half the gross exposure per portfolio and date.

    Weights are not renormalised. Non-finite contributions are skipped, and empty sums are 0.
    """
    require_columns(holdings, ["date", "weight", TARGET], "the holdings")
    weight = F.col("weight")
    contribution = finite_or_null(weight * F.col(TARGET))
    return holdings.groupBy(*by, "date").agg(
        F.count("*").alias("n_rows"),
        null_to_zero(F.sum(contribution)).alias("portfolio_return"),
        null_to_zero(F.sum(F.when(weight > 0, contribution))).alias("long_return"),
        null_to_zero(F.sum(F.when(weight < 0, contribution))).alias("short_return"),
        null_to_zero(F.sum(F.abs(finite_or_null(weight))) / 2).alias("half_gross"),
    )


def align_benchmark(series: DataFrame, market: DataFrame) -> DataFrame:
    """Inner join ``rf`` and ``sp_ret`` on date, dropping dates without market data."""
    return _join_market(series, market, "inner")


def attach_benchmark(series: DataFrame, market: DataFrame) -> DataFrame:
    """Left join ``rf`` and ``sp_ret`` on date, leaving them null on dates without market data."""
    return _join_market(series, market, "left")


def _join_market(series: DataFrame, market: DataFrame, how: str) -> DataFrame:
    """Join market data on date, without a hint: Spark broadcasts it after checking its size."""
    joined_df = series.join(market.select("date", "rf", "sp_ret"), "date", how)
    return joined_df.selectExpr(*map(quoted, series.columns), "rf", "sp_ret")


def with_excess_returns(
    series: DataFrame,
    return_col: str = "portfolio_return",
    already_excess: bool = False,
) -> DataFrame:
    """Add ``excess_return`` and ``market_excess`` over ``rf``, and their difference, ``active_return``.

    Set ``already_excess`` if ``rf`` has already been subtracted from ``return_col``.
    """
    series_return = F.col(return_col)
    market_excess = F.col("sp_ret") - F.col("rf")
    return series.withColumns(
        {
            "excess_return": (
                series_return if already_excess else series_return - F.col("rf")
            ),
            "market_excess": market_excess,
            "active_return": series_return
            - (market_excess if already_excess else F.col("sp_ret")),
        }
    )


def cumulative_excess_returns(
    returns: DataFrame, market: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compound portfolio and market excess returns into ``wealth`` and ``market_wealth``."""
    wealth_cols = {"wealth": "excess_return", "market_wealth": "market_excess"}
    compounded_df = cumulative_returns(
        with_excess_returns(align_benchmark(returns, market)), wealth_cols, by
    )
    return compounded_df.select(*by, "date", *wealth_cols.values(), *wealth_cols)


def performance_metrics(
    series: DataFrame,
    market: DataFrame,
    by: Sequence[str] = (),
    return_col: str = "portfolio_return",
    already_excess: bool = False,
    from_initial: bool = False,
    periods_per_year: int = PERIODS_PER_YEAR,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute Sharpe ratio, alpha, beta, active risk, worst month and maximum drawdown.

    Only dates with market data are used, and a series with no such dates is omitted. ``extra``
    aggregates are evaluated over all rows of the series. With ``from_initial``, the initial
    capital counts as a peak, so a loss in the first period is a drawdown.
    """
    matched_return = F.when(F.col("rf").isNotNull(), F.col(return_col))
    benchmarked_df = attach_benchmark(series, market).withColumn(
        "measured", matched_return
    )
    excess_df = with_excess_returns(benchmarked_df, "measured", already_excess)
    return (
        drawdowns(cumulative_returns(excess_df, {"wealth": "excess_return"}, by), by=by)
        .groupBy(*by)
        .agg(
            F.count("measured").alias("months"),
            statistics.sharpe_ratio("excess_return", periods_per_year).alias("sharpe"),
            statistics.alpha("excess_return", "market_excess", periods_per_year).alias(
                "alpha"
            ),
            statistics.beta("excess_return", "market_excess").alias("beta"),
            *_active_risk_aggregates(periods_per_year),
            F.min("measured").alias("worst_month"),
            F.min(drawdown_from_initial() if from_initial else "drawdown").alias(
                "max_drawdown"
            ),
            *extra,
        )
        .filter(F.col("months") > 0)
    )


def _active_risk_aggregates(periods_per_year: int) -> list[Column]:
    return [
        statistics.volatility("active_return", periods_per_year).alias(
            "tracking_error"
        ),
        statistics.sharpe_ratio("active_return", periods_per_year).alias(
            "information_ratio"
        ),
    ]


def yearly_active_risk(
    returns: DataFrame,
    market: DataFrame,
    by: Sequence[str] = (),
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Compute annualised active return, tracking error and information ratio per calendar year."""
    return (
        with_excess_returns(align_benchmark(returns, market))
        .groupBy(*by, F.year("date").alias("year"))
        .agg(
            F.count("*").alias("months"),
            (periods_per_year * F.avg("active_return")).alias("active_return"),
            *_active_risk_aggregates(periods_per_year),
        )
    )


def exposure_turnover(
    returns: DataFrame, by: Sequence[str] = (), periods_per_year: int = PERIODS_PER_YEAR
) -> DataFrame:
    """Annualise the mean absolute change in ``half_gross``. Equal-size position swaps do not count."""
    return (
        _with_exposure_change(returns, by)
        .groupBy(*by)
        .agg(_annualised_turnover(periods_per_year))
    )


def _annualised_turnover(periods_per_year: int = PERIODS_PER_YEAR) -> Column:
    return (periods_per_year * F.avg("exposure_change")).alias("turnover")


def _with_exposure_change(returns: DataFrame, by: Sequence[str]) -> DataFrame:
    change = F.abs(
        F.col("half_gross") - F.lag("half_gross").over(date_ordered_window(by))
    )
    return returns.withColumn("exposure_change", change)


def traded_weights(holdings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``traded``, half the sum of absolute weight changes, per portfolio and date.

    ``traded`` is null on a portfolio's first date. Each holding emits its weight on its own date
    and the negated weight on the portfolio's next date. Summing these deltas per ticker gives the
    changes without a self-join between consecutive statements.
    """
    positions = holdings.filter(is_finite("weight")).select(
        *by, "date", "stock_ticker", "weight"
    )
    positions = positions.filter(F.col("stock_ticker").isNotNull())
    window = date_ordered_window(by)
    calendar = positions.select(*by, "date").distinct()
    calendar = calendar.withColumn("next_date", F.lead("date").over(window))
    weight_deltas = F.array(
        F.struct("date", "weight"),
        F.struct(F.col("next_date").alias("date"), (-F.col("weight")).alias("weight")),
    )
    return (
        join_skewed(positions, calendar, [*by, "date"], "inner")
        .select(*by, "stock_ticker", F.inline(weight_deltas))
        .filter(F.col("date").isNotNull())
        .groupBy(*by, "date", "stock_ticker")
        .agg(F.abs(F.sum("weight")).alias("change"))
        .groupBy(*by, "date")
        .agg((F.sum("change") / 2).alias("traded"))
        .withColumn("traded", F.when(F.row_number().over(window) > 1, F.col("traded")))
    )


def weight_turnover(
    holdings: DataFrame,
    by: Sequence[str] = (),
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Compute position-level turnover: the annualised mean and maximum of :func:`traded_weights`."""
    traded_df = traded_weights(holdings, by)
    return traded_df.groupBy(*by).agg(
        F.count("traded").alias("rebalances"),
        (periods_per_year * F.avg("traded")).alias("turnover"),
        F.max("traded").alias("max_traded"),
    )


def net_returns(
    holdings: DataFrame, commission: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each date's return before and after ``cost``, the commission on all weight traded.

    The first date is charged for opening all of its positions.
    """
    join_keys = [*by, "date"]
    cost = 2 * commission * F.coalesce("traded", "half_gross")
    joined_df = portfolio_returns(holdings, by).join(
        traded_weights(holdings, by), join_keys, "left"
    )
    costs_df = joined_df.select(*join_keys, "portfolio_return", cost.alias("cost"))
    return costs_df.withColumn("net_return", F.col("portfolio_return") - F.col("cost"))


def performance_report(
    returns: DataFrame, market: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each portfolio's seven headline metrics in one pass over :func:`portfolio_returns`.

    ``turnover`` is defined as in :func:`exposure_turnover` and covers all of the portfolio's dates.
    """
    changes_df = _with_exposure_change(returns, by)
    return performance_metrics(
        changes_df, market, by, extra=[_annualised_turnover()]
    ).drop("tracking_error")


def strategy_report(
    holdings: DataFrame, market: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Build :func:`performance_report` with :func:`weight_turnover`, for constant-exposure portfolios."""
    metrics = performance_report(portfolio_returns(holdings, by), market, by).drop(
        "turnover"
    )
    return metrics.join(
        weight_turnover(holdings, by).select(*by, "turnover"), list(by), "left"
    )
