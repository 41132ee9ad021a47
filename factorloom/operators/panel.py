"""Cleaning, validation and monthly calendar operations for the stock panel.

Tickers are matched exactly throughout: comparisons are case- and whitespace-sensitive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from factorloom.functions.columns import require_columns
from factorloom.functions.dates import (
    to_date_column,
    is_month_end,
    month_end,
    month_number,
    month_start,
)
from factorloom.functions.numeric import (
    finite_or_null,
    nullify_non_finite,
    null_to_zero,
)
from factorloom.operators.keys import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    join_skewed,
    filter_by_keys,
    latest_per_key,
    top_per_key,
)
from factorloom.study import STUDY_PERIOD, TARGET, Period
from factorloom.workspace import materialize_to_parquet

PANEL_KEY = ("stock_ticker", "date")
PANEL_ORDER = ("date", "stock_ticker", "line_id")


def dated_lines(raw_df: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Parse ``date`` and keep rows with a non-null ticker and a valid date in the period."""
    require_columns(raw_df, PANEL_KEY, "the panel")
    if isinstance(raw_df.schema["date"].dataType, IntegralType):
        # A filter on the yyyyMMdd integer is pushed down to the scan; one on the parsed date is not.
        bounds = (int(day.strftime("%Y%m%d")) for day in (period.start, period.end))
        raw_df = raw_df.filter(F.col("date").between(*bounds))
    parsed_df = raw_df.withColumn("date", to_date_column(raw_df))
    return parsed_df.filter(F.col("stock_ticker").isNotNull() & period.contains())


def month_end_lines(raw_df: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Filter :func:`dated_lines` to rows dated on the last calendar day of a month."""
    return dated_lines(raw_df, period).filter(is_month_end("date"))


def clean_panel(raw_df: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return month-end rows with NaN and infinities set to null. Duplicate keys are retained."""
    return nullify_non_finite(month_end_lines(raw_df, period))


def get_latest_records(panel: DataFrame) -> DataFrame:
    """Deduplicate by ticker and date, keeping the record with the highest ``line_id``."""
    return latest_per_key(panel, PANEL_KEY, "line_id")


def drop_superseded_records(panel: DataFrame) -> DataFrame:
    """Deduplicate like :func:`get_latest_records`, for a wide stored panel with unique ``line_id``.

    Superseded records are identified from just three columns. If there are few enough to
    broadcast, the wide rows are filtered without a shuffle.
    """
    keys_df = panel.select(*PANEL_KEY, "line_id")
    superseded_ids = keys_df.select("line_id").join(
        get_latest_records(keys_df), "line_id", "left_anti"
    )
    return panel.join(
        broadcast_if_small(materialize_to_parquet(superseded_ids)),
        "line_id",
        "left_anti",
    )


def sort_panel(panel: DataFrame) -> DataFrame:
    """Sort by date, ticker and ``line_id``. The ``line_id`` spreads a hot key across partitions."""
    return panel.orderBy(*PANEL_ORDER)


def validation_status(raw_df: DataFrame, period: Period = STUDY_PERIOD) -> Column:
    """Return a column holding ``kept``, or the first reason :func:`clean_panel` rejects the row."""
    date = to_date_column(require_columns(raw_df, PANEL_KEY, "the panel"))
    return (
        F.when(date.isNull(), "bad_date")
        .when(F.col("stock_ticker").isNull(), "no_ticker")
        .when(~date.between(period.start, period.end), "out_of_range")
        .when(~is_month_end(date), "not_month_end")
        .otherwise("kept")
    )


def get_rejected_records(raw_df: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return the rows that :func:`clean_panel` rejects, unchanged, with the reason in ``status``."""
    return raw_df.withColumn("status", validation_status(raw_df, period)).filter(
        F.col("status") != "kept"
    )


def validate_records(raw_df: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Report each row's parsed date and status, plus the row count per key for valid rows."""
    status_df = require_columns(
        raw_df, ["line_id", *PANEL_KEY, TARGET], "the panel"
    ).select(
        "line_id",
        "stock_ticker",
        to_date_column(raw_df).alias("date"),
        validation_status(raw_df, period).alias("status"),
        finite_or_null(TARGET).isNotNull().alias("has_target"),
    )
    key_counts = (
        month_end_lines(raw_df, period)
        .groupBy(*PANEL_KEY)
        .agg(F.count("*").alias("key_lines"))
    )
    report = join_skewed(status_df, key_counts, PANEL_KEY, "left")
    return report.select("line_id", "date", "status", "key_lines", "has_target")


def snap_to_month_end(raw_df: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Clean the panel, keeping each ticker's latest row per month so last trading days are retained.

    ``date`` is set to the month end, ``source_date`` holds the original date, and ``lines`` counts
    the ticker's rows in that month.
    """
    snapped_df = dated_lines(raw_df.drop("source_date", "lines"), period).withColumns(
        {"source_date": F.col("date"), "date": month_end("date")}
    )
    newest_first = [F.desc("source_date"), F.desc("line_id")]
    latest_df = top_per_key(snapped_df, PANEL_KEY, newest_first, 1, "_place").drop(
        "_place"
    )
    key_counts = snapped_df.groupBy(*PANEL_KEY).agg(F.count("*").alias("lines"))
    return nullify_non_finite(latest_df.join(key_counts, list(PANEL_KEY)))


def distinct_tickers(panel: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers."""
    return (
        panel.select("stock_ticker")
        .filter(F.col("stock_ticker").isNotNull())
        .distinct()
    )


def monthly_counts(panel: DataFrame) -> DataFrame:
    """Count rows per ticker and ``month_start`` as ``n_rows``."""
    grouped = panel.groupBy("stock_ticker", month_start("date").alias("month_start"))
    return grouped.agg(F.count("*").alias("n_rows"))


def calendar_grid(tickers: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Repeat each row for every month of the period, adding ``month_start`` and ``month_end``."""
    start_date = F.lit(period.start.replace(day=1))
    end_date = F.lit(period.end)
    months = F.explode(F.sequence(start_date, end_date, F.expr("INTERVAL 1 MONTH")))
    grid = tickers.withColumn("month_start", months)
    return grid.withColumn("month_end", month_end("month_start"))


def densify_months(panel: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return row counts for every ticker and month of the period, filling missing months with 0.

    Counts are collected into a map per ticker, with at most one entry per month, before the grid
    is generated. This avoids shuffling the grid, which is far larger than the counts.
    """
    entries = F.collect_list(F.struct("month_start", "n_rows"))
    counts = monthly_counts(panel.filter(period.contains()))
    tickers = counts.groupBy("stock_ticker").agg(
        F.map_from_entries(entries).alias("counts")
    )
    n_rows = null_to_zero(F.try_element_at("counts", "month_start"))
    return calendar_grid(tickers, period).withColumn("n_rows", n_rows).drop("counts")


def ticker_histories(panel: DataFrame) -> DataFrame:
    """Summarise each ticker's date range, row count and missing months within that range."""
    monthly_df = panel.groupBy("stock_ticker", month_number("date").alias("month")).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("n_rows"),
    )
    previous_month = F.lag("month").over(
        Window.partitionBy("stock_ticker").orderBy("month")
    )
    return (
        monthly_df.withColumn("gap", null_to_zero(F.col("month") - previous_month - 1))
        .groupBy("stock_ticker")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_rows").alias("n_rows"),
            F.count("*").cast("int").alias("months_present"),
            F.sum("gap").cast("int").alias("months_missing"),
            F.max("gap").alias("longest_gap"),
        )
    )


def held_tickers(holdings: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return the tickers held by any portfolio on the period's latest statement date."""
    latest_date = holdings.filter(period.contains()).agg(F.max("date")).first()[0]
    return distinct_tickers(holdings.filter(F.col("date") == F.lit(latest_date)))


def filter_universe(
    panel: DataFrame,
    universe: DataFrame | Iterable[str],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Keep rows whose ticker is in ``universe``, a DataFrame with ``stock_ticker`` or a list.

    The panel is salted and shuffled only for a DataFrame of over ``max_broadcast_keys`` tickers.
    """
    if isinstance(universe, DataFrame):
        return filter_by_keys(
            panel,
            materialize_to_parquet(distinct_tickers(universe)),
            max_broadcast_keys,
        )
    return panel.filter(F.col("stock_ticker").isin(list(universe)))
