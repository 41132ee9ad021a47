"""Incremental monthly sentiment aggregation over a stream of scored filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorloom.functions.dates import month_end
from factorloom.functions.numeric import is_finite
from factorloom.session import configured
from factorloom.sources.merged import (
    DEFAULT_PARTITION_MONTHS,
    MergeTable,
    month_partition_expr,
)
from factorloom.streaming.feeds import Feed, start_merge_stream, pre_deduplicate
from factorloom.study import STUDY_PERIOD, Period
from factorloom.workspace import cached

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def monthly_sentiment_stream(
    spark: SparkSession,
    events: Feed,
    table: str,
    period: Period = STUDY_PERIOD,
    partition_months: int = DEFAULT_PARTITION_MONTHS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a merge table of mean sentiment per ticker and month, deduplicated by ``event_id``.

    Duplicate and late events can arrive at any time, so there is no watermark and every ID stays
    in the state store. RocksDB is used to keep that state on disk rather than on the heap.
    """
    target_table = MergeTable(
        spark, table, month_partition_expr("month_end", partition_months)
    )
    scored_df = (
        events.read_dated(spark)
        .filter(period.contains() & is_finite("sentiment"))
        .select("event_id", "stock_ticker", "date", "sentiment")
    )
    deduplicated_df = (
        pre_deduplicate(scored_df, ["event_id"], "event_id")
        .dropDuplicates(["event_id"])
        .select(
            "stock_ticker",
            month_end("date").alias("month_end"),
            F.lit(1).cast("long").alias("events"),
            "sentiment",
            F.col("date").alias("last_filing"),
        )
    )

    def merge_batch(batch_name: str, batch_df: DataFrame) -> None:
        # Caching reads the batch exactly once, which the state store requires even on a replay.
        with cached(batch_df):
            target_table.merge(batch_name, batch_df, _merge_monthly_sentiment)

    with configured(spark, _ROCKSDB_STATE_STORE_CONF):
        return start_merge_stream(deduplicated_df, table, merge_batch, interval)


def _merge_monthly_sentiment(old: DataFrame, new: DataFrame) -> DataFrame:
    return (
        old.unionByName(new)
        .groupBy("stock_ticker", "month_end")
        .agg(
            F.sum("events").alias("events"),
            (F.sum(F.col("sentiment") * F.col("events")) / F.sum("events")).alias(
                "sentiment"
            ),
            F.max("last_filing").alias("last_filing"),
        )
    )
