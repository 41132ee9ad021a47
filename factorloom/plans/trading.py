"""Per-ticker backtests of the threshold strategy: positions, trades, equity curves and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.jobs.backtest import backtest_report, backtest_tearsheet, build_bars
from factorloom.jobs.cleaning import clean_panel
from factorloom.operators import trading
from factorloom.plans.dataset import Dataset
from factorloom.sources.tables import estimate_bucket_count, read_table
from factorloom.study import RANK_DECIMALS

SENTIMENT_THRESHOLDS = (0.0, 0.1, 0.3)
RETURN_THRESHOLDS = (0.0, 0.005, 0.01)
OVERLAPPING_THRESHOLDS = ((-0.1, 0.0), (0.0, -0.005), (-0.1, -0.005))


def threshold_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entry and exit signals and the position state (long or flat) for each bar."""
    states = trading.position_states(
        trading.threshold_signals(Dataset(spark, data_dir).bars)
    )
    return states.select(
        "stock_ticker", "date", "enter_signal", "exit_signal", "state", "held"
    )


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every trade with its dates, prices, units, fees and profit."""
    return trading.trade_ledger(Dataset(spark, data_dir).bars)


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's account equity at every bar."""
    return trading.equity_curve(Dataset(spark, data_dir).bars)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a grid of sentiment and return thresholds to compare their profitability."""
    bars = Dataset(spark, data_dir).bars
    return trading.threshold_sweep(bars, SENTIMENT_THRESHOLDS, RETURN_THRESHOLDS)


def overlapping_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest with negative thresholds, where one bar can signal both entry and exit."""
    accounts = trading.account_states_by_thresholds(
        Dataset(spark, data_dir).bars, OVERLAPPING_THRESHOLDS
    )
    key_columns = [*trading.THRESHOLD_COLUMNS, "stock_ticker", "date"]
    return accounts.select(
        *key_columns, "enter_signal", "exit_signal", "state", "equity"
    )


def combined_book_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate equity across all accounts into a total book value per date."""
    return trading.aggregate_equity_curves(equity_curve(spark, data_dir))


def panel_to_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end backtest from the panel, the main model and monthly sentiment."""
    dataset = Dataset(spark, data_dir)
    bars = trading.build_bars(
        dataset.month_end_lines, dataset.model(), dataset.events, span="month"
    )
    # Scores that cancel out must be exactly 0, or floating-point error would trigger trades.
    signals = {
        name: F.round(name, RANK_DECIMALS) for name in ("sentiment", "predicted_return")
    }
    accounts = trading.backtest(
        trading.get_latest_valid_bars(bars.withColumns(signals), version="line_id")
    )
    return accounts.select(
        "stock_ticker", "bars", "trades", "final_value", "hold_value"
    )


def bucketed_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned panel as a bucketed table, then join signals without reshuffling it."""
    dataset = Dataset(spark, data_dir)
    clean_path, quarantine_path, bars_path = (
        dataset.output(f"{name}.parquet")
        for name in ("bucketed_panel", "unreadable_lines", "bars")
    )
    raw_path = dataset.path("stock_panel")
    clean_panel(
        spark,
        raw_path,
        clean_path,
        quarantine_path,
        buckets=estimate_bucket_count(spark, raw_path),
    )
    signal_paths = map(
        dataset.path, ("sentiment_events", "saved_models", "market_series")
    )
    build_bars(spark, clean_path, *signal_paths, bars_path, model_name="main")
    return read_table(spark, bars_path)


def backtest_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backtest report tables and return the per-account metrics."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output("backtest_report")
    backtest_report(
        spark, dataset.path("price_bars"), dataset.path("market_series"), output_dir
    )
    return read_table(spark, f"{output_dir}/metrics.parquet")


def backtest_tearsheet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the per-account tearsheet: wins, losses, tail risk and trailing returns."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output("backtest_report")
    backtest_tearsheet(
        spark, dataset.path("price_bars"), dataset.path("market_series"), output_dir
    )
    return read_table(spark, f"{output_dir}/tearsheet.parquet")
