"""Job that cleans the raw panel file for downstream stages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from factorloom.functions.dates import to_date_column
from factorloom.functions.numeric import nullify_non_finite
from factorloom.operators import panel
from factorloom.session import run_concurrently
from factorloom.sources.inputs import read_panel
from factorloom.sources.tables import BucketSpec, write_table
from factorloom.study import STUDY_PERIOD, Period


def clean_panel(
    spark: SparkSession,
    raw_panel: str,
    output: str,
    unreadable: str,
    snap: bool = False,
    period: Period = STUDY_PERIOD,
    buckets: int = 0,
) -> None:
    """Write the month-end rows of the raw panel, sorted by date and ticker.

    With ``snap``, each ticker's latest row in a month is redated to the month end instead. Rows
    with unparseable dates do not fail the job; they are quarantined in ``unreadable``.

    With ``buckets``, the output is instead hash-bucketed by ticker and date into that many Parquet
    files. The sentiment and bar jobs can then join the wide panel without shuffling it.
    """

    def row_filter(df: DataFrame) -> Column:
        output_statuses = ["kept", "bad_date", *(["not_month_end"] if snap else [])]
        return panel.validation_status(df, period).isin(output_statuses)

    raw_df = read_panel(spark, raw_panel, reused=True, needed=row_filter)
    month_end_df = (
        panel.snap_to_month_end(raw_df, period)
        if snap
        else panel.month_end_lines(raw_df, period)
    )
    output_df = month_end_df if buckets else panel.sort_panel(month_end_df)
    bucket_spec = BucketSpec(buckets, panel.PANEL_KEY) if buckets else None
    writes = [
        partial(
            write_table,
            output_df if snap else nullify_non_finite(output_df),
            output,
            bucket_spec,
        ),
        partial(
            write_table, raw_df.filter(to_date_column(raw_df).isNull()), unreadable
        ),
    ]
    run_concurrently(spark, writes)
