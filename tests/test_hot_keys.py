"""Data skew tests: a key with a third of the rows must not change results or go to a single task."""

import re

import pytest
from pyspark.sql import functions as F

from factorloom.operators.exposures import factor_exposures
from factorloom.operators.keys import (
    join_skewed,
    latest_per_key,
    top_per_key,
    with_key_count,
)
from factorloom.operators.ordering import number_rows, running_total
from factorloom.operators.panel import filter_universe
from factorloom.operators.sentiment import attach_events, attach_mean_sentiment
from tests.support import day, final_plan, rows

NUM_ROWS = 60_000


@pytest.fixture
def lines(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        }
    )
    ticker = F.when(F.col("id") % 3 == 0, "HOT").otherwise(F.col("id").cast("string"))
    return spark.range(0, NUM_ROWS, numPartitions=8).select(
        F.col("id").alias("line_id"),
        ticker.alias("stock_ticker"),
        F.lit(day("2020-01-31")).alias("date"),
    )


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_with_key_count_uses_skew_join(lines):
    counted = with_key_count(lines, ["stock_ticker"], "n")
    assert "skew=true" in final_plan(counted)
    assert rows(counted.groupBy("n").count()) == [
        (1, NUM_ROWS * 2 // 3),
        (NUM_ROWS // 3, NUM_ROWS // 3),
    ]


def test_attach_mean_sentiment_splits_hot_panel_key(lines):
    events = lines.withColumn("sentiment", F.lit(0.5)).withColumnRenamed(
        "line_id", "event_id"
    )
    assert "skew=true" in final_plan(attach_mean_sentiment(lines, events, "month"))


def test_attach_events_splits_hot_event_key(lines):
    exploded_df = lines.withColumn(
        "sentiment", F.explode(F.lit([0.1, 0.2, 0.3, 0.4, 0.5, 0.6]))
    )
    events = exploded_df.withColumnRenamed("line_id", "event_id")
    joined_df = attach_events(lines.filter("line_id < 3"), events)
    assert "skew=true" in final_plan(joined_df)
    assert joined_df.count() == 6 * (NUM_ROWS // 3 + 2)


@pytest.mark.parametrize("max_broadcast", [1, 1000])
def test_filter_universe_splits_hot_ticker(lines, configure, max_broadcast):
    configure({"spark.sql.adaptive.enabled": "false"})
    filtered_df = filter_universe(lines, lines.filter("line_id < 100"), max_broadcast)
    assert (
        filtered_df.count() == NUM_ROWS // 3 + 66
        and max_partition_rows(filtered_df) < NUM_ROWS // 3 / 5
    )


def test_number_rows_splits_hot_key_without_gaps(lines):
    numbered = number_rows(lines, ["stock_ticker", "line_id"], start=1)
    assert max_partition_rows(numbered) < NUM_ROWS / 8
    actual = rows(numbered, "stock_ticker", "line_id", "row_no", "total_rows")
    assert [row[2:] for row in actual] == [(i + 1, NUM_ROWS) for i in range(NUM_ROWS)]


def test_running_totals_carry_across_partitions(lines):
    totals = rows(
        running_total(lines, ["line_id"], "line_id", "total"), "line_id", "total"
    )
    assert totals == [(n, n * (n + 1) // 2) for n in range(NUM_ROWS)]


@pytest.mark.parametrize("payload", ["double(line_id)", "string(line_id)"])
def test_latest_per_key_deduplicates_before_shuffle(lines, payload):
    latest = latest_per_key(
        lines.withColumn("x", F.expr(payload)), ["stock_ticker"], "line_id"
    )
    before_shuffle = final_plan(latest).partition("Exchange")[2]
    assert re.search("partial_max_by|WindowGroupLimit.*Partial", before_shuffle)
    assert latest.filter("stock_ticker = 'HOT'").first().line_id == NUM_ROWS - 3


@pytest.mark.parametrize(("kind", "old"), [("double", 1.0), ("string", "old")])
def test_latest_per_key_preserves_nulls_in_latest_row(table, kind, old):
    df = table(
        f"version int, key string, x {kind}",
        [(1, "a", old), (2, "a", None), (2, "a", None)],
    )
    assert rows(latest_per_key(df, ["key"], "version")) == [(2, "a", None)]


def test_global_top_n_avoids_full_sort(lines):
    top_df = top_per_key(lines, [], [F.desc("line_id")], 2)
    assert "TakeOrderedAndProject" in final_plan(top_df)
    assert rows(top_df, "rank_no", "line_id") == [(1, NUM_ROWS - 1), (2, NUM_ROWS - 2)]


def test_null_keys_never_match(table):
    left = table("x int, key string", [(1, None)])
    right = table("key string, y int", [(None, 2)])
    assert rows(join_skewed(left, right, ["key"], "left")) == [(1, None, None)]


def test_large_portfolio_is_aggregated_in_chunks(spark, monkeypatch):
    stocks = spark.range(NUM_ROWS).selectExpr(
        "string(id) AS stock_ticker",
        "DATE'2020-01-31' AS date",
        "double(id % 2) AS x",
        "if(id % 3 = 0, -1, id % 100) AS portfolio_id",
        "if(id % 2 = 0, 1D, 3D) AS weight",
    )
    max_group_sizes = []
    original_hint = type(stocks).hint

    def hint_spy(df, name, *keys):
        max_group_sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return original_hint(df, name, *keys)

    monkeypatch.setattr(type(stocks), "hint", hint_spy)
    actual = factor_exposures(stocks.drop("x"), stocks, ["x"], ["portfolio_id"])
    hot_key_rows = rows(
        actual.filter("portfolio_id = -1"),
        "matched_rows",
        "mean_exposure",
        "latest_exposure",
    )
    assert hot_key_rows == [pytest.approx((NUM_ROWS // 3,) * 3)]
    assert max(max_group_sizes) < NUM_ROWS // 3 / 4
