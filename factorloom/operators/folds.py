"""Expanding-window folds for time-series cross-validation.

``n`` ordered units (rows or months) are split into ``num_folds + 1`` segments. All but the first
hold ``n // (num_folds + 1)`` units. Fold ``i`` trains on segments 0 to ``i`` and tests on segment
``i + 1``. No folds are produced if there are fewer units than segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.dates import month_end
from factorloom.operators.ordering import number_rows
from factorloom.operators.panel import PANEL_ORDER

DEFAULT_NUM_FOLDS = 5


def _with_segment(numbered_df: DataFrame, num_folds: int) -> DataFrame:
    if num_folds < 1:
        raise ValueError("there must be at least one fold")
    segments_after = F.expr(
        f"(total_rows - 1 - row_no) div nullif(total_rows div {num_folds + 1}, 0)"
    )
    segment = F.greatest(num_folds - segments_after, F.lit(0)).cast("int")
    return numbered_df.filter(F.col("total_rows") > num_folds).withColumn(
        "segment", segment
    )


def expanding_folds(
    df: DataFrame,
    order_by: Sequence[str] = PANEL_ORDER,
    num_folds: int = DEFAULT_NUM_FOLDS,
) -> DataFrame:
    """Add ``row_no``, the row's ``test_fold``, and ``train_folds``: how many folds train on it.

    ``order_by`` must uniquely identify a row. ``test_fold`` is null for the first segment.
    """
    segment = F.col("segment")
    return (
        _with_segment(number_rows(df, order_by), num_folds)
        .withColumn("test_fold", F.when(segment > 0, segment - 1))
        .withColumn("train_folds", num_folds - segment)
        .drop("segment", "total_rows")
    )


def fold_index_column(
    df: DataFrame,
    order_by: Sequence[str] = PANEL_ORDER,
    num_folds: int = DEFAULT_NUM_FOLDS,
) -> Column:
    """Return an expression for a row's test fold index, or -1 if it is in no test fold.

    Only the ordering columns are sorted, to find the first key of each segment. The wide rows are
    then labelled by comparison with those boundary keys, without a shuffle.
    """
    sort_key = F.struct(*order_by)
    boundary_rows = (
        _with_segment(number_rows(df.select(*order_by), order_by), num_folds)
        .filter(F.col("segment") > 0)
        .filter(
            F.expr(
                f"(total_rows - row_no) % nullif(total_rows div {num_folds + 1}, 0) = 0"
            )
        )
        .select(*order_by)
        .collect()
    )
    boundaries = [
        F.struct(*(F.lit(row[name]).alias(name) for name in order_by))
        for row in boundary_rows
    ]
    return sum(
        ((sort_key >= boundary).cast("int") for boundary in boundaries), F.lit(-1)
    )


def monthly_folds(df: DataFrame, num_folds: int = DEFAULT_NUM_FOLDS) -> DataFrame:
    """Return month-aligned folds with their boundaries, sizes and counts of unseen tickers."""
    first_month = F.min("month").over(Window.partitionBy("stock_ticker"))
    monthly_counts = (
        df.groupBy("stock_ticker", month_end("date").alias("month"))
        .count()
        .withColumn("debut", F.col("month") == first_month)
        .groupBy("month")
        .agg(F.sum("count").alias("n_rows"), F.count_if("debut").alias("debuts"))
    )
    # There is only one row per calendar month from here on, so unpartitioned windows are safe.
    month_window = Window.orderBy("month")
    numbered_df = monthly_counts.withColumns(
        {
            "row_no": F.row_number().over(month_window) - 1,
            "total_rows": F.count("*").over(Window.partitionBy()),
            "previous_month": F.lag("month").over(month_window),
            "rows_before": F.sum("n_rows").over(month_window) - F.col("n_rows"),
        }
    )
    return (
        _with_segment(numbered_df, num_folds)
        .filter(F.col("segment") > 0)
        .groupBy((F.col("segment") - 1).alias("fold"))
        .agg(
            F.min("previous_month").alias("train_end"),
            F.min("month").alias("test_start"),
            F.max("month").alias("test_end"),
            F.min("rows_before").alias("train_rows"),
            F.sum("n_rows").alias("test_rows"),
            F.sum("debuts").alias("new_tickers"),
        )
    )
