"""Incremental updates of portfolio returns from positions and late-arriving statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorloom.operators.performance import (
    attach_benchmark,
    portfolio_returns,
    with_excess_returns,
)
from factorloom.sources.inputs import read_benchmark
from factorloom.sources.merged import (
    DEFAULT_PARTITION_MONTHS,
    MergeTable,
    month_partition_expr,
)
from factorloom.streaming.feeds import Feed, start_merge_stream
from factorloom.study import STUDY_PERIOD, TARGET, Period
from factorloom.workspace import cached

_KEY_COLUMNS = ("portfolio_id", "date")
_SUM_COLUMNS = ("n_rows", "portfolio_return")


def portfolio_returns_stream(
    spark: SparkSession,
    holdings: Feed,
    market: str,
    table: str,
    period: Period = STUDY_PERIOD,
    partition_months: int = DEFAULT_PARTITION_MONTHS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a merge table of total, excess and active returns per portfolio and date.

    Returns are additive, so each micro-batch is added to the stored totals. The table is the only
    state, so statements are accepted however late they arrive.
    """
    target_table = MergeTable(
        spark, table, month_partition_expr("date", partition_months)
    )
    benchmark_df = read_benchmark(spark, market, period)

    def merge_returns(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = existing_df.select(updates_df.columns).unionByName(updates_df)
        totals_df = combined_df.groupBy(*_KEY_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        returns_df = with_excess_returns(attach_benchmark(totals_df, benchmark_df))
        return returns_df.select(
            *_KEY_COLUMNS, *_SUM_COLUMNS, "excess_return", "active_return"
        )

    def merge_batch(batch_name: str, batch_df: DataFrame) -> None:
        with cached(
            portfolio_returns(batch_df, ["portfolio_id"]).select(
                *_KEY_COLUMNS, *_SUM_COLUMNS
            )
        ) as sums_df:
            target_table.merge(batch_name, sums_df, merge_returns)

    positions_df = holdings.read_dated(spark).filter(period.contains())
    return start_merge_stream(
        positions_df.select(*_KEY_COLUMNS, "weight", TARGET),
        table,
        merge_batch,
        interval,
    )
