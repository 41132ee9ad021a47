"""Per-ticker return and risk statistics computed from closing prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import reports, series
from factorloom.operators.performance import align_benchmark
from factorloom.operators.trading import BY_TICKER
from factorloom.plans.dataset import Dataset

_RETURN = "period_return"


def price_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period returns and a growth index from each ticker's closing prices."""
    close_prices = Dataset(spark, data_dir).bars.select("stock_ticker", "date", "close")
    return series.period_returns(close_prices, "close", BY_TICKER)


def drawdown_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest drawdown periods for each ticker."""
    return series.drawdown_periods(Dataset(spark, data_dir).bars, "close", BY_TICKER)


def rolling_volatility_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's volatility and Sharpe ratio over a six-period rolling window."""
    rolling = series.rolling_risk(
        Dataset(spark, data_dir).price_returns, _RETURN, BY_TICKER
    )
    return rolling.select("stock_ticker", "date", "volatility", "sharpe")


def win_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ticker's winning and losing periods, including its longest streaks."""
    return reports.win_loss_summary(
        Dataset(spark, data_dir).price_returns, _RETURN, BY_TICKER
    )


def tail_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tail risk metrics for each ticker's returns."""
    return reports.tail_risk_summary(
        Dataset(spark, data_dir).price_returns, _RETURN, BY_TICKER
    )


def benchmark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute benchmark-relative metrics for each ticker's returns."""
    dataset = Dataset(spark, data_dir)
    returns = align_benchmark(dataset.price_returns, dataset.market)
    return reports.benchmark_summary(returns, _RETURN, by=BY_TICKER)
