"""Validation, profiling and derived views of the stock panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.numeric import finite_or_null
from factorloom.operators import features, panel, profile
from factorloom.operators.ordering import number_rows
from factorloom.plans.dataset import Dataset
from factorloom.sources.tables import read_table, write_and_reload, write_table
from factorloom.study import TARGET


def panel_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's validation status and quarantine the rejected records."""
    data = Dataset(spark, data_dir)
    report_df = panel.validate_records(data.raw_panel)
    write_table(
        panel.get_rejected_records(data.raw_panel), data.output("quarantine.parquet")
    )
    return report_df


def panel_snap_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record per ticker and month, with its date aligned to month end."""
    data = Dataset(spark, data_dir)
    month_end_df = panel.snap_to_month_end(data.raw_panel)
    return write_and_reload(month_end_df, data.output("snapped_panel.parquet")).select(
        "stock_ticker", "date", "source_date", "line_id", TARGET, "price", "lines"
    )


def ticker_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per ticker for every month of the study period to expose gaps."""
    return panel.densify_months(Dataset(spark, data_dir).dated_lines)


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and completeness of each ticker's history."""
    return panel.ticker_histories(Dataset(spark, data_dir).dated_lines)


def panel_universe_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records of currently held tickers, with row numbers ordered by date and ticker."""
    data = Dataset(spark, data_dir)
    held_df = panel.filter_universe(data.dated_lines, panel.held_tickers(data.holdings))
    numbered_df = number_rows(held_df, panel.PANEL_ORDER, start=1).drop("total_rows")
    saved_df = write_and_reload(numbered_df, data.output("held_panel.parquet"))
    return saved_df.select(
        "line_id",
        "row_no",
        "date",
        "stock_ticker",
        finite_or_null(TARGET).alias(TARGET),
    )


def panel_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing-value counts of each column in the raw panel."""
    return profile.profile_columns(
        read_table(spark, Dataset(spark, data_dir).path("stock_panel"))
    )


def factor_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for the target, price and all factors."""
    panel_df = Dataset(spark, data_dir).dated_lines
    return profile.describe_numbers(
        panel_df, [TARGET, "price", *features.factor_columns(panel_df)]
    )


def panel_label_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, cardinality and most frequent value of ticker, date and month."""
    panel_df = Dataset(spark, data_dir).dated_lines
    with_month_df = panel_df.withColumn("year_month", F.date_format("date", "yyyy-MM"))
    return profile.describe_labels(
        with_month_df, ["stock_ticker", "date", "year_month"]
    )


def factor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each factor by year."""
    panel_df = Dataset(spark, data_dir).dated_lines.withColumn("year", F.year("date"))
    return profile.approximate_quantiles(
        panel_df, features.factor_columns(panel_df), by=["year"]
    )
