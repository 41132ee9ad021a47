"""Streaming jobs that apply the trading rule to incoming bars.

Each ticker's bars must arrive in ``bar_id`` order across batches. Within a batch, file layout and
row order do not matter, because a micro-batch reads all available files. Duplicates are skipped,
but a new bar with a lower ``bar_id`` than one already processed fails the query. With
``quarantine``, such out-of-order bars are instead counted and written to the table's ``quarantine``
folder, which also lets a failed query resume.

Trading decisions are irreversible, so a bar is accepted only if its date is later than that of
every previous bar for its ticker. Late bars and corrections are dropped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorloom.operators.keys import join_skewed
from factorloom.operators.trading import (
    BY_TICKER,
    DEFAULT_RULE,
    TradingRule,
    account_states,
    has_valid_price,
    position_states,
    threshold_signals,
)
from factorloom.session import run_concurrently
from factorloom.sources.merged import AppendTable
from factorloom.streaming.feeds import Feed, start_merge_stream
from factorloom.workspace import cached

log = logging.getLogger(__name__)

ACCOUNT_COLUMNS = (
    "stock_ticker",
    "last_date",
    "accepted",
    "dropped",
    "cash",
    "units",
    "equity",
    "pending",
)

_ACCOUNT_SCHEMA = (
    "stock_ticker string, last_date date, accepted long, dropped long, cash double, units double, "
    "equity double, pending string, close double, capital double, entry_price double, "
    "last_bar_id long"
)
_DECISION_SCHEMA = (
    "stock_ticker string, date date, bar_id long, action string, state int"
)
_POSITION_SCHEMA = "stock_ticker string, last_date date, state int, last_bar_id long"
_QUARANTINE_SCHEMA = "stock_ticker string, date date, bar_id long, last_bar_id long"
_BAR_KEY_COLUMNS = ("stock_ticker", "date", "bar_id")
_SIGNAL_COLUMNS = ("enter_signal", "exit_signal")

_TableWrites = list[tuple[AppendTable, DataFrame]]


def positions_stream(
    spark: SparkSession,
    bars: Feed,
    table: str,
    rule: TradingRule = DEFAULT_RULE,
    interval: str | None = None,
    quarantine: bool = False,
) -> StreamingQuery:
    """Append the ``action`` and resulting ``state`` of every accepted bar to a table."""
    decisions_table = AppendTable(spark, table, _DECISION_SCHEMA)
    positions_table = AppendTable(
        spark, f"{table}/positions", _POSITION_SCHEMA, BY_TICKER
    )

    def build_writes(previous_state: DataFrame, new_bars: DataFrame) -> _TableWrites:
        decisions = _compute_decisions(previous_state, new_bars)
        new_state = decisions.groupBy("stock_ticker").agg(
            F.max("date").alias("last_date"),
            F.max_by("state", "date").alias("state"),
            F.max("last_bar_id").alias("last_bar_id"),
        )
        return [
            (decisions_table, decisions.filter(F.col("accepted") == 1)),
            (positions_table, new_state),
        ]

    signals = _read_signal_stream(spark, bars, rule).select(
        *_BAR_KEY_COLUMNS, *_SIGNAL_COLUMNS
    )
    return _start_stateful_query(
        signals, table, positions_table, build_writes, interval, quarantine
    )


def account_values_stream(
    spark: SparkSession,
    bars: Feed,
    table: str,
    rule: TradingRule = DEFAULT_RULE,
    interval: str | None = None,
    quarantine: bool = False,
) -> StreamingQuery:
    """Upsert each ticker's account into a table whose public columns are ``ACCOUNT_COLUMNS``.

    Bars without a valid price are ignored. An order stays ``pending`` until the next accepted bar.
    """
    accounts_table = AppendTable(spark, table, _ACCOUNT_SCHEMA, BY_TICKER)

    def build_writes(previous_state: DataFrame, new_bars: DataFrame) -> _TableWrites:
        return [(accounts_table, _update_accounts(previous_state, new_bars, rule))]

    signals = (
        _read_signal_stream(spark, bars, rule)
        .filter(has_valid_price())
        .select(*_BAR_KEY_COLUMNS, *_SIGNAL_COLUMNS, "close")
    )
    return _start_stateful_query(
        signals, table, accounts_table, build_writes, interval, quarantine
    )


def _read_signal_stream(
    spark: SparkSession, bars: Feed, rule: TradingRule
) -> DataFrame:
    """Stream signals with no batch size limit, since a limit splits by file, not by ``bar_id``."""
    return threshold_signals(replace(bars, batch_bytes=None).read_dated(spark), rule)


def _start_stateful_query(
    signals: DataFrame,
    table: str,
    state_table: AppendTable,
    build_writes: Callable[[DataFrame, DataFrame], _TableWrites],
    interval: str | None,
    quarantine: bool,
) -> StreamingQuery:
    """Start a query that appends the output of ``build_writes(previous_state, new_bars)``.

    For each micro-batch, all tables are written concurrently and committed in order.
    ``state_table`` must be committed last, so that a replayed batch starts from the same state. A
    table of processed bar IDs distinguishes duplicates from out-of-order bars; it is read only if
    a batch contains either.
    """
    spark = signals.sparkSession
    bar_ids_table = AppendTable(spark, f"{table}/bar_ids", "bar_id long")
    quarantine_table = AppendTable(
        spark, f"{table}/quarantine", _QUARANTINE_SCHEMA, ["bar_id"]
    )

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        if state_table.has_merged(batch_id):
            return
        previous_state = state_table.read(among=batch_df.select("stock_ticker"))
        high_water_marks = previous_state.select("stock_ticker", "last_bar_id")
        is_stale = F.coalesce(F.col("bar_id") <= F.col("last_bar_id"), F.lit(False))
        with cached(
            join_skewed(batch_df.distinct(), high_water_marks, BY_TICKER, "left"),
            eager=False,
        ) as bars:
            new_bars = bars.filter(~is_stale).select(batch_df.columns)
            writes = [
                (bar_ids_table, new_bars),
                *build_writes(previous_state, new_bars),
            ]
            if (
                out_of_order := _check_out_of_order_bars(
                    bars.filter(is_stale), bar_ids_table, quarantine
                )
            ) is not None:
                writes.insert(0, (quarantine_table, out_of_order))
            prepare_tasks = [
                partial(target.prepare, batch_id, df) for target, df in writes
            ]
            for commit in run_concurrently(spark, prepare_tasks):
                commit()

    return start_merge_stream(signals, table, process_batch, interval)


def _check_out_of_order_bars(
    stale_bars: DataFrame, bar_ids_table: AppendTable, quarantine: bool
) -> DataFrame | None:
    """Return stale bars that are not duplicates, or None. Raise on any unless ``quarantine``."""
    min_id, max_id = stale_bars.agg(F.min("bar_id"), F.max("bar_id")).first()
    if min_id is None:
        return None
    processed_ids = bar_ids_table.read().filter(F.col("bar_id").between(min_id, max_id))
    out_of_order = stale_bars.join(processed_ids, "bar_id", "left_anti")
    count, first = out_of_order.agg(
        F.count("*"), F.min_by(F.struct("*"), "bar_id")
    ).first()
    if not count:
        return None
    message = f"bar {first.bar_id} of {first.stock_ticker!r} landed after bar {first.last_bar_id}"
    if not quarantine:
        raise ValueError(f"{message}; deliver in bar_id order, or run with quarantine")
    log.warning("%d bars go to the quarantine; %s", count, message)
    return out_of_order


def _merge_accepted_bars(seed_bars: DataFrame, bars: DataFrame) -> DataFrame:
    """Union the seed bars with the new bars, add per-ticker totals and drop late bars.

    Only the first bar of a day can be accepted, so bars are deduplicated by ticker and date before
    the window functions run. ``seen`` counts all bars, including the dropped ones.
    """
    first_daily_bars = bars.groupBy("stock_ticker", "date").agg(
        F.min("bar_id").alias("bar_id"),
        *(
            F.min_by(name, "bar_id").alias(name)
            for name in bars.columns
            if name not in _BAR_KEY_COLUMNS
        ),
        F.lit(1).alias("accepted"),
        F.count("*").alias("seen"),
        F.max("bar_id").alias("last_bar_id"),
    )
    ticker_window = Window.partitionBy("stock_ticker")
    preceding_window = ticker_window.orderBy("bar_id", "date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        seed_bars.unionByName(first_daily_bars, allowMissingColumns=True)
        .withColumns(
            {
                "is_late": F.col("date") <= F.max("date").over(preceding_window),
                "seen": F.sum("seen").over(ticker_window),
                "last_bar_id": F.max("last_bar_id").over(ticker_window),
            }
        )
        .filter(~F.col("is_late").eqNullSafe(True))
    )


def _compute_decisions(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Apply the batch trading rule to accepted bars, restoring each position from a seed bar."""
    state = F.col("state")
    previous_state = F.col("held")
    seed_bars = positions.select(
        "stock_ticker",
        F.col("last_date").alias("date"),
        F.col("last_bar_id").alias("bar_id"),
        (state == 1).alias("enter_signal"),
        "last_bar_id",
    )
    action = (
        F.when(state > previous_state, "buy")
        .when(state < previous_state, "sell")
        .otherwise("none")
    )
    return position_states(_merge_accepted_bars(seed_bars, bars)).withColumn(
        "action", action
    )


def _update_accounts(
    accounts: DataFrame, bars: DataFrame, rule: TradingRule
) -> DataFrame:
    """Run the batch backtest over each account's seed bars and newly accepted bars."""
    seed_cash = F.max("opening").over(Window.partitionBy("stock_ticker"))
    accepted_bars = _merge_accepted_bars(
        _accounts_to_seed_bars(accounts), bars
    ).withColumn("opening", F.coalesce(seed_cash, F.lit(float(rule.cash))))
    state_cols = [
        "cash",
        "units",
        "equity",
        "pending",
        "close",
        "capital",
        "entry_price",
        "last_bar_id",
    ]
    return (
        account_states(accepted_bars, rule, opening_cash=F.col("opening"))
        .withColumnRenamed("order", "pending")
        .groupBy("stock_ticker")
        .agg(
            F.max("date").alias("last_date"),
            F.sum("accepted").alias("accepted"),
            (F.max("seen") - F.sum("accepted")).alias("dropped"),
            *(F.max_by(name, "date").alias(name) for name in state_cols),
        )
    )


def _accounts_to_seed_bars(accounts: DataFrame) -> DataFrame:
    """Build seed bars that restore each account: an entry bar for any open trade, then its last bar."""
    last_bars = accounts.select(
        "stock_ticker",
        F.col("last_date").alias("date"),
        F.col("last_bar_id").alias("bar_id"),
        "close",
        (F.col("pending") == "buy").alias("enter_signal"),
        (F.col("pending") == "sell").alias("exit_signal"),
        "accepted",
        (F.col("accepted") + F.col("dropped")).alias("seen"),
        "last_bar_id",
        F.col("capital").alias("opening"),
    )
    entry_bars = accounts.filter(F.col("units") > 0).select(
        "stock_ticker",
        F.date_sub("last_date", 1).alias("date"),
        F.col("last_bar_id").alias("bar_id"),
        F.col("entry_price").alias("close"),
        F.lit(True).alias("enter_signal"),
    )
    return last_bars.unionByName(entry_bars, allowMissingColumns=True)
