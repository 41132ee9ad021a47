"""Model-driven portfolio construction and performance analysis of manager-reported portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.dates import is_month_end
from factorloom.functions.numeric import finite_or_null
from factorloom.jobs import portfolio as portfolio_jobs
from factorloom.operators import (
    exposures,
    performance,
    profile,
    reports,
    scoring,
    series,
)
from factorloom.operators.keys import latest_per_key
from factorloom.operators.panel import PANEL_KEY, get_latest_records
from factorloom.operators.portfolio import quantile_returns, rebalanced_portfolio
from factorloom.operators.trading import DEFAULT_RULE
from factorloom.plans.dataset import BY_PORTFOLIO, Dataset
from factorloom.plans.models import yearly_ridge_forecasts
from factorloom.sources.tables import read_table, write_and_reload
from factorloom.study import TARGET
from factorloom.workspace import materialize

_LINE = ("line_id", *PANEL_KEY, TARGET)
_RETURN = "portfolio_return"


def _predict_with_main_model(data: Dataset) -> DataFrame:
    """Score month-end records before deduplicating, so only narrow rows are shuffled."""
    scored_df = scoring.predict(data.month_end_lines, data.model())
    return get_latest_records(scored_df.select(*_LINE, "predicted_return"))


def monthly_long_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a long/short portfolio that is rebalanced monthly on the main model's predictions."""
    data = Dataset(spark, data_dir)
    holdings_df = rebalanced_portfolio(_predict_with_main_model(data)).select(
        "date",
        "stock_ticker",
        "predicted_return",
        "weight",
        finite_or_null(TARGET).alias(TARGET),
    )
    return write_and_reload(holdings_df, data.output("monthly_holdings.parquet"))


def long_short_net_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly long/short returns net of the backtest commission on all trades."""
    holdings_df = materialize(
        rebalanced_portfolio(_predict_with_main_model(Dataset(spark, data_dir)))
    )
    return performance.net_returns(holdings_df, DEFAULT_RULE.commission)


def prediction_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly realised returns by decile of the main model's predictions."""
    return quantile_returns(_predict_with_main_model(Dataset(spark, data_dir)))


def model_strategy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the performance of each saved model's monthly long/short portfolio."""
    data = Dataset(spark, data_dir)
    group_cols = ["model_name"]
    scored_df = scoring.predict_with_model_table(
        data.month_end_lines, data.models, keep=_LINE
    )
    holdings_df = rebalanced_portfolio(
        latest_per_key(scored_df, [*group_cols, *PANEL_KEY], "line_id"), by=group_cols
    )
    return performance.strategy_report(
        materialize(holdings_df), data.market, group_cols
    )


def walk_forward_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long/short strategy on yearly out-of-sample forecasts against the market."""
    data = Dataset(spark, data_dir)
    scored_df = yearly_ridge_forecasts(data).filter(is_month_end("date"))
    holdings_df = rebalanced_portfolio(
        get_latest_records(scored_df.select(*_LINE, "predicted_return"))
    )
    returns_df = performance.attach_benchmark(
        performance.portfolio_returns(holdings_df), data.market
    )
    leg_size = (F.col("n_rows") / 2).cast("int").alias("leg_size")
    excess_returns_df = performance.with_excess_returns(returns_df)
    return excess_returns_df.select(
        "date", leg_size, _RETURN, "excess_return", "active_return"
    )


def stock_performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-stock performance against the market; the inputs are already excess returns."""
    data = Dataset(spark, data_dir)
    returns_df = get_latest_records(data.month_end_lines.select(*_LINE)).withColumn(
        TARGET, finite_or_null(TARGET)
    )
    return performance.performance_metrics(
        returns_df,
        data.market,
        ["stock_ticker"],
        TARGET,
        already_excess=True,
        from_initial=True,
    )


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's return and exposure per date, split into long and short legs."""
    return Dataset(spark, data_dir).portfolio_returns


def portfolio_active_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's active return, tracking error and information ratio per year."""
    data = Dataset(spark, data_dir)
    return performance.yearly_active_risk(
        data.portfolio_returns, data.market, BY_PORTFOLIO
    )


def portfolio_weight_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's turnover from weight changes between holdings snapshots."""
    return performance.weight_turnover(Dataset(spark, data_dir).holdings, BY_PORTFOLIO)


def portfolio_cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative excess returns for each portfolio and the market."""
    data = Dataset(spark, data_dir)
    return performance.cumulative_excess_returns(
        data.portfolio_returns, data.market, BY_PORTFOLIO
    )


def portfolio_drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's drawdowns, with and without initial capital counted as a peak."""
    drawdowns_df = series.drawdowns(
        portfolio_cumulative_returns(spark, data_dir), by=BY_PORTFOLIO
    )
    drawdown_from_initial = series.drawdown_from_initial().alias(
        "drawdown_from_initial"
    )
    return drawdowns_df.select(
        *BY_PORTFOLIO, "date", "wealth", "peak", "drawdown", drawdown_from_initial
    )


def portfolio_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each manager's forecasts against the realised returns of their holdings."""
    return scoring.regression_metrics(Dataset(spark, data_dir).holdings, BY_PORTFOLIO)


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's market beta over a rolling six-period window."""
    returns_df = Dataset(spark, data_dir).benchmarked_returns
    beta_df = series.rolling_beta(returns_df, _RETURN, by=BY_PORTFOLIO)
    return beta_df.select(*BY_PORTFOLIO, "date", _RETURN, "beta")


def yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compounded calendar-year returns for each portfolio and the benchmark."""
    returns_df = Dataset(spark, data_dir).benchmarked_returns
    return reports.yearly_returns(returns_df, _RETURN, by=BY_PORTFOLIO)


def monthly_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each portfolio's returns into a year-by-month table."""
    returns_df = Dataset(spark, data_dir).portfolio_returns
    return reports.monthly_return_matrix(returns_df, _RETURN, BY_PORTFOLIO)


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's trailing 3-, 6- and 12-month and year-to-date returns."""
    returns_df = Dataset(spark, data_dir).benchmarked_returns
    return reports.trailing_returns(returns_df, _RETURN, by=BY_PORTFOLIO)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each portfolio's growth, volatility and drawdowns."""
    return reports.risk_summary(
        Dataset(spark, data_dir).portfolio_returns, _RETURN, BY_PORTFOLIO
    )


def held_universe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stock and portfolio counts in the holdings by month, year and overall."""
    return profile.summarise_holdings_universe(Dataset(spark, data_dir).holdings)


def portfolio_factor_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's average and latest factor exposures."""
    data = Dataset(spark, data_dir)
    return exposures.factor_exposures(
        data.holdings, data.current_lines, data.factors, BY_PORTFOLIO
    )


def return_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the factor returns and attribute each portfolio's return per date to the factors."""
    data = Dataset(spark, data_dir)
    output_path = data.output("return_attribution.parquet")
    portfolio_jobs.attribute_returns(
        spark,
        *map(data.path, ("holdings", "stock_panel", "factor_catalog")),
        factor_returns=data.output("factor_returns.parquet"),
        output=output_path,
    )
    return read_table(spark, output_path)
