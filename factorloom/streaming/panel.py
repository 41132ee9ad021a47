"""Incremental panel updates: clean incoming files and upsert restatements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorloom.functions.dates import to_date_column
from factorloom.operators.panel import (
    clean_panel,
    get_latest_records,
    get_rejected_records,
)
from factorloom.sources import files
from factorloom.sources.inputs import read_panel
from factorloom.sources.merged import (
    DEFAULT_PARTITION_MONTHS,
    MergeTable,
    month_partition_expr,
)
from factorloom.streaming.feeds import Feed, start_append_stream
from factorloom.study import STUDY_PERIOD, Period


def clean_panel_stream(
    spark: SparkSession,
    raw: Feed,
    clean: str,
    quarantine: str,
    period: Period = STUDY_PERIOD,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append valid records to the clean panel and quarantine the rest with a rejection reason."""
    raw_df = raw.read(spark)
    return [
        start_append_stream(clean_panel(raw_df, period), clean, interval),
        start_append_stream(get_rejected_records(raw_df, period), quarantine, interval),
    ]


def cleaning_summary(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count clean rows, rejected rows and distinct clean tickers per month.

    Rows without a valid date are grouped under ``invalid``.
    """
    combined_df = clean.select("date", "stock_ticker").unionByName(
        quarantine.select(to_date_column(quarantine).alias("date")),
        allowMissingColumns=True,
    )
    period = F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("invalid"))
    return combined_df.groupBy(period.alias("period")).agg(
        F.count("stock_ticker").alias("clean_rows"),
        F.count_if(F.col("stock_ticker").isNull()).alias("rejected_rows"),
        F.count_distinct("stock_ticker").alias("tickers"),
    )


def upsert_panel(
    spark: SparkSession,
    deliveries: Sequence[str],
    table: str,
    period: Period = STUDY_PERIOD,
    partition_months: int = DEFAULT_PARTITION_MONTHS,
) -> None:
    """Upsert raw deliveries into a panel table with one clean row per ticker and date.

    The record with the highest ``line_id`` replaces the entire row, so delivery order does not
    matter. Only affected partitions are rewritten. A path is skipped if its files are unchanged
    since it was merged.
    """
    target_table = MergeTable(
        spark, table, month_partition_expr("date", partition_months)
    )
    for path in deliveries:
        fingerprint = files.fingerprint(spark, path)
        if not target_table.has_merged(fingerprint):
            clean_df = clean_panel(
                read_panel(spark, path, required=["line_id"]), period
            )
            target_table.merge(
                fingerprint,
                clean_df,
                lambda old, new: get_latest_records(old.unionByName(new)),
            )
