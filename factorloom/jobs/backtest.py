"""Jobs that build bars, backtest the threshold trading rule and report account performance."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from factorloom.functions.columns import find_missing_columns
from factorloom.functions.dates import is_month_end
from factorloom.operators import reports, series, trading
from factorloom.operators.panel import month_end_lines, sort_panel
from factorloom.operators.performance import attach_benchmark
from factorloom.operators.trading import BY_TICKER, DEFAULT_RULE, TradingRule
from factorloom.sources.inputs import (
    get_panel_bucket_spec,
    read_bars,
    read_benchmark,
    read_panel,
    read_sentiment,
)
from factorloom.sources.models import load_model
from factorloom.sources.tables import write_table, write_tables
from factorloom.study import STUDY_PERIOD, TARGET, Period
from factorloom.workspace import cached

log = logging.getLogger(__name__)


def build_bars(
    spark: SparkSession,
    panel: str,
    sentiment: str,
    model: str,
    market: str,
    output: str,
    model_name: str | None = None,
    price: str = "price",
    period: Period = STUDY_PERIOD,
) -> None:
    """Write one bar per clean panel row, sorted by date, with its signals and the benchmark.

    Logs a warning for bar columns with no input data. Missing sentiment defaults to a neutral 0.
    """
    fitted_model = load_model(spark, model, model_name)
    panel_df = month_end_lines(read_panel(spark, panel), period)
    sentiment_df = read_sentiment(spark, sentiment, required=()).filter(
        is_month_end("date")
    )
    benchmark_df = read_benchmark(spark, market, period)
    column_mapping = {price: "close", TARGET: TARGET}
    missing_cols = [
        column_mapping[name] for name in find_missing_columns(panel_df, column_mapping)
    ]
    if (
        fitted_model.features
        and find_missing_columns(panel_df, fitted_model.features)
        == fitted_model.features
    ):
        missing_cols.append("predicted_return")
    if "sentiment" not in sentiment_df.columns:
        missing_cols.append("sentiment")
        sentiment_df = sentiment_df.limit(0).withColumn("sentiment", F.lit(0.0))
    if missing_cols:
        log.warning(
            "the inputs have no data for these bar columns: %s", ", ".join(missing_cols)
        )

    is_bucketed = bool(get_panel_bucket_spec(spark, panel))
    bars = trading.build_bars(
        panel_df, fitted_model, sentiment_df, price=price, bucketed=is_bucketed
    )
    # A global sort samples its input first, so cache to avoid scoring the wide panel twice.
    with cached(attach_benchmark(bars, benchmark_df).drop("rf")) as bars:
        write_table(sort_panel(bars), output)


def backtest(
    spark: SparkSession, bars: str, output: str, rule: TradingRule = DEFAULT_RULE
) -> None:
    """Backtest each ticker in a separate account and write each account's final state."""
    write_table(
        trading.backtest(trading.get_latest_valid_bars(read_bars(spark, bars)), rule),
        output,
    )


def backtest_report(
    spark: SparkSession,
    bars: str,
    market: str,
    output: str,
    table_format: str = "parquet",
    rule: TradingRule = DEFAULT_RULE,
) -> None:
    """Write per-account risk and return metrics and chart data to a report folder."""
    benchmark_df = read_benchmark(spark, market, period=None)
    return_col = "period_return"
    key_cols = ["stock_ticker", "date"]
    with cached(
        trading.equity_curve(
            trading.get_latest_valid_bars(read_bars(spark, bars)), rule
        )
    ) as equity_df:
        returns_df = attach_benchmark(
            equity_df.dropna(subset=[return_col]), benchmark_df
        )
        wealth_cols = {"wealth": return_col, "benchmark_wealth": "sp_ret"}
        cumulative_df = series.cumulative_returns(returns_df, wealth_cols, BY_TICKER)
        rolling_df = series.rolling_risk(
            series.rolling_beta(returns_df, return_col, by=BY_TICKER),
            return_col,
            BY_TICKER,
        )
        tables = {
            "metrics": trading.account_metrics(equity_df, benchmark_df),
            "cumulative": cumulative_df.select(*key_cols, *wealth_cols),
            "yearly": reports.yearly_returns(returns_df, return_col, by=BY_TICKER),
            "monthly": reports.monthly_return_matrix(returns_df, return_col, BY_TICKER),
            "drawdowns": series.drawdowns(equity_df, "equity", BY_TICKER).drop(
                "cash", "units", return_col
            ),
            "longest_drawdowns": series.drawdown_periods(
                equity_df, "equity", BY_TICKER
            ),
            "rolling": rolling_df.select(*key_cols, "beta", "volatility", "sharpe"),
        }
        write_tables(
            spark,
            {f"{output}/{name}.{table_format}": df for name, df in tables.items()},
        )


def backtest_tearsheet(
    spark: SparkSession,
    bars: str,
    market: str,
    output: str,
    table_format: str = "parquet",
    rule: TradingRule = DEFAULT_RULE,
) -> None:
    """Write per-account win/loss statistics, tail risk and trailing returns to a report folder.

    The ``tearsheet`` table also includes drawdown ratios and the correlation with the benchmark.
    """
    benchmark_df = read_benchmark(spark, market, period=None)
    with cached(
        trading.equity_curve(
            trading.get_latest_valid_bars(read_bars(spark, bars)), rule
        )
    ) as equity_df:
        tearsheet_df = trading.account_tearsheet(equity_df, benchmark_df)
        write_table(tearsheet_df, f"{output}/tearsheet.{table_format}")
