"""Vectorised backtest of a long-or-flat threshold rule, with one account per ticker.

There is no bar-by-bar loop. Positions are a prefix scan over the bars' state transitions. Because
each buy invests a fixed fraction of cash, a closed trade scales the account by a factor that
depends only on its entry and exit prices. Balances therefore reduce to cumulative sums and
products, which need a single shuffle by ticker.

An order fills at its signal bar's close, but only if another bar follows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions import statistics
from factorloom.functions.numeric import finite_or_null, is_finite, null_to_zero
from factorloom.operators import reports
from factorloom.operators.keys import latest_per_key
from factorloom.operators.performance import align_benchmark, attach_benchmark
from factorloom.operators.scoring import prediction_column
from factorloom.operators.sentiment import attach_mean_sentiment
from factorloom.operators.series import (
    drawdowns,
    date_ordered_window,
    period_returns,
    expanding_window,
)
from factorloom.sources.models import TableModel
from factorloom.study import TARGET

BY_TICKER = ("stock_ticker",)
THRESHOLD_COLUMNS = ("sentiment_threshold", "return_threshold")

_ROUNDING_TOLERANCE = 1e-12
_HORIZONS = ("3m", "6m", "12m", "ytd")


@dataclass(frozen=True)
class TradingRule:
    """Buy when sentiment and prediction both exceed their thresholds; sell when either is below its
    negated threshold. A buy invests the ``stake`` fraction of cash; each fill pays ``commission``.

    With a negative threshold, a bar can trigger both signals; the current position determines
    which one applies.
    """

    sentiment_threshold: float = 0.0
    return_threshold: float = 0.0
    cash: float = 100_000.0
    stake: float = 0.95
    commission: float = 0.001

    def __post_init__(self) -> None:
        if math.isnan(self.sentiment_threshold) or math.isnan(self.return_threshold):
            raise ValueError("the thresholds must be numbers")
        if not (self.cash > 0 and self.stake > 0 and 0 <= self.commission < 1):
            raise ValueError(
                "cash and stake must be positive, and commission within [0, 1)"
            )
        if self.kept_share < 0:
            raise ValueError("the stake and its commission exceed the cash")

    @property
    def kept_share(self) -> float:
        """The fraction of cash remaining after a buy and its commission."""
        return 1 - self.stake * (1 + self.commission)


DEFAULT_RULE = TradingRule()


def build_bars(
    panel: DataFrame,
    model: TableModel,
    events: DataFrame,
    span: str = "day",
    price: str = "price",
    bucketed: bool = False,
) -> DataFrame:
    """Build one bar per panel record with its close, predicted return and mean ticker sentiment.

    A missing price or target column is filled with nulls. ``span`` and ``bucketed`` are passed to
    :func:`attach_mean_sentiment`.
    """
    close, target = (
        finite_or_null(name) if name in panel.columns else F.lit(None).cast("double")
        for name in (price, TARGET)
    )
    scored = panel.select(
        "line_id",
        "stock_ticker",
        "date",
        close.alias("close"),
        prediction_column(model, panel.columns).alias("predicted_return"),
        target.alias(TARGET),
    )
    return attach_mean_sentiment(scored, events, span, bucketed).select(
        "line_id",
        "stock_ticker",
        "date",
        "close",
        "sentiment",
        "predicted_return",
        TARGET,
    )


def has_valid_price() -> Column:
    """Return whether a bar's close is finite and positive."""
    return is_finite("close") & (F.col("close") > 0)


def get_latest_valid_bars(bars: DataFrame, version: str = "bar_id") -> DataFrame:
    """Drop bars without a valid price, then keep the latest version per ticker and date."""
    valid_bars = bars.filter(has_valid_price()).select(
        "stock_ticker", "date", version, "close", "sentiment", "predicted_return"
    )
    return latest_per_key(valid_bars, ["stock_ticker", "date"], version).drop(version)


def threshold_signals(bars: DataFrame, rule: TradingRule = DEFAULT_RULE) -> DataFrame:
    """Add ``enter_signal`` and ``exit_signal``. Comparisons are strict; null and NaN are false."""
    return _with_signals(
        bars, F.lit(rule.sentiment_threshold), F.lit(rule.return_threshold)
    )


def _with_signals(
    bars: DataFrame, sentiment_threshold: Column, return_threshold: Column
) -> DataFrame:
    sentiment, prediction = (
        F.when(~F.isnan(c), F.col(c)) for c in ("sentiment", "predicted_return")
    )
    is_entry = (sentiment > sentiment_threshold) & (prediction > return_threshold)
    is_exit = (sentiment < -sentiment_threshold) | (prediction < -return_threshold)
    return bars.withColumns(
        {
            "enter_signal": is_entry.eqNullSafe(True),
            "exit_signal": is_exit.eqNullSafe(True),
        }
    )


def position_states(signals: DataFrame, by: Sequence[str] = BY_TICKER) -> DataFrame:
    """Add the position after (``state``) and before (``held``) each bar: 1 for long, 0 for flat.

    Accepts arbitrary ``enter_signal`` and ``exit_signal`` columns. Only entries apply when flat and
    only exits when long, so a bar with one signal sets the state and a bar with both toggles it.
    The state is therefore the last value set plus the number of toggles since then, modulo 2. That
    number is computed as a difference of cumulative counts.
    """
    is_entry, is_exit = (
        F.col(name).eqNullSafe(True) for name in ("enter_signal", "exit_signal")
    )
    toggle_count = F.col("_flips")
    offset = F.last(
        F.when(is_entry != is_exit, is_entry.cast("int") - toggle_count),
        ignorenulls=True,
    )
    preceding_window = date_ordered_window(by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = {
        "state": null_to_zero(offset.over(expanding_window(by))) + toggle_count,
        "held": null_to_zero(offset.over(preceding_window))
        + toggle_count
        - (is_entry & is_exit).cast("int"),
    }
    return (
        signals.withColumn(
            "_flips", F.count_if(is_entry & is_exit).over(expanding_window(by))
        )
        .withColumns({name: (total % 2).cast("int") for name, total in totals.items()})
        .drop("_flips")
    )


def account_states(
    signals: DataFrame,
    rule: TradingRule = DEFAULT_RULE,
    by: Sequence[str] = BY_TICKER,
    opening_cash: Column | None = None,
) -> DataFrame:
    """Add the account state at each bar, before that bar's order is filled.

    Adds ``cash``, ``units``, ``equity``, ``capital`` (cash after the last closed trade), the latest
    ``entry_price``, ``is_last``, and the bar's ``order`` and ``fee``.
    """
    return _with_balances(_numbered_positions(signals, by), rule, by, opening_cash)


def _sparse_account_states(
    signals: DataFrame, rule: TradingRule, by: Sequence[str]
) -> DataFrame:
    """Compute :func:`account_states` for only the first bar, last bar and bars with an order."""
    is_required = (
        (F.col("state") != F.col("held")) | (F.col("bar_no") == 1) | F.col("is_last")
    )
    return _with_balances(
        _numbered_positions(signals, by).filter(is_required), rule, by
    )


def _numbered_positions(signals: DataFrame, by: Sequence[str]) -> DataFrame:
    window = date_ordered_window(by)
    return position_states(signals, by).withColumns(
        {
            "bar_no": F.row_number().over(window),
            "is_last": F.lead("date").over(window).isNull(),
        }
    )


def _with_balances(
    positions: DataFrame,
    rule: TradingRule,
    by: Sequence[str],
    opening_cash: Column | None = None,
) -> DataFrame:
    close = F.col("close")
    state = F.col("state")
    held = F.col("held")
    capital = F.col("capital")
    entry_price = F.col("entry_price")
    units = F.col("units")
    preceding_window = date_ordered_window(by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_buy, is_sell = state > held, state < held
    last_buy_price = F.last(F.when(is_buy, close), ignorenulls=True).over(
        preceding_window
    )
    trade_growth = (
        rule.kept_share + rule.stake * (1 - rule.commission) * close / entry_price
    )
    cumulative_growth = F.coalesce(
        F.product(F.when(is_sell, trade_growth)).over(preceding_window), F.lit(1.0)
    )
    initial_capital = F.lit(float(rule.cash)) if opening_cash is None else opening_cash
    notional = (
        F.when(is_buy, capital * rule.stake).when(is_sell, units * close).otherwise(0.0)
    )
    return (
        positions.withColumn("entry_price", last_buy_price)
        .withColumn("capital", initial_capital * cumulative_growth)
        .withColumns(
            {
                "cash": F.when(held == 1, capital * rule.kept_share).otherwise(capital),
                "units": F.when(
                    held == 1, capital * rule.stake / entry_price
                ).otherwise(0.0),
                "order": F.when(is_buy, "buy").when(is_sell, "sell").otherwise("none"),
            }
        )
        .withColumns(
            {
                "equity": F.col("cash") + units * close,
                "fee": F.when(F.col("is_last"), 0.0).otherwise(
                    notional * rule.commission
                ),
            }
        )
    )


def _is_order_filled(side: str) -> Column:
    return (F.col("order") == side) & ~F.col("is_last")


def _last_by_date(column: str) -> Column:
    return F.max_by(column, "date")


def equity_curve(bars: DataFrame, rule: TradingRule = DEFAULT_RULE) -> DataFrame:
    """Return ``cash``, ``units``, ``equity`` and ``period_return`` per ticker and valid bar."""
    accounts = account_states(threshold_signals(bars, rule), rule)
    return period_returns(accounts, "equity", BY_TICKER).select(
        "stock_ticker", "date", "cash", "units", "equity", "period_return"
    )


def trade_ledger(bars: DataFrame, rule: TradingRule = DEFAULT_RULE) -> DataFrame:
    """Return one row per filled buy. Open trades have no exit and are marked at the last close."""
    is_buy_fill = _is_order_filled("buy")
    is_sell_fill = _is_order_filled("sell")
    trades = (
        _sparse_account_states(threshold_signals(bars, rule), rule, BY_TICKER)
        .filter(is_buy_fill | is_sell_fill | (F.col("is_last") & (F.col("held") == 1)))
        .withColumn(
            "trade_no",
            F.count_if(is_buy_fill).over(expanding_window(BY_TICKER)).cast("int"),
        )
        .groupBy("stock_ticker", "trade_no")
        .agg(
            F.min("date").alias("entry_date"),
            _last_by_date("entry_price").alias("entry_price"),
            _last_by_date("units").alias("units"),
            F.max(F.when(is_sell_fill, F.col("date"))).alias("exit_date"),
            F.max(F.when(is_sell_fill, F.col("close"))).alias("exit_price"),
            F.sum("fee").alias("fees"),
            _last_by_date("close").alias("mark"),
        )
    )
    profit = F.col("units") * (F.col("mark") - F.col("entry_price")) - F.col("fees")
    return trades.withColumn("profit", profit).drop("mark")


def backtest(bars: DataFrame, rule: TradingRule = DEFAULT_RULE) -> DataFrame:
    """Return each account's trade count, fees, final value and buy-and-hold value."""
    return _summarise_accounts(threshold_signals(bars, rule), rule, BY_TICKER)


def _summarise_accounts(
    signals: DataFrame, rule: TradingRule, by: Sequence[str]
) -> DataFrame:
    return (
        _sparse_account_states(signals, rule, by)
        .groupBy(*by)
        .agg(
            F.max("bar_no").cast("long").alias("bars"),
            F.count_if(_is_order_filled("buy")).alias("trades"),
            F.sum("fee").alias("fees"),
            (_last_by_date("held") == 1).alias("ends_long"),
            F.lit(float(rule.cash)).alias("starting_value"),
            _last_by_date("equity").alias("final_value"),
            (rule.cash * _last_by_date("close") / F.min_by("close", "date")).alias(
                "hold_value"
            ),
        )
    )


def threshold_sweep(
    bars: DataFrame,
    sentiment_thresholds: Sequence[float],
    return_thresholds: Sequence[float],
    rule: TradingRule = DEFAULT_RULE,
) -> DataFrame:
    """Backtest every pair of thresholds over all tickers, with the rule's cash, stake and fees."""
    signals = _signals_by_thresholds(
        bars, product(sentiment_thresholds, return_thresholds)
    )
    return (
        _summarise_accounts(signals, rule, [*BY_TICKER, *THRESHOLD_COLUMNS])
        .groupBy(*THRESHOLD_COLUMNS)
        .agg(
            F.count("*").alias("accounts"),
            F.sum("trades").alias("trades"),
            F.count_if(F.col("final_value") > rule.cash).alias("winners"),
            F.avg("final_value").alias("mean_final_value"),
        )
    )


def account_states_by_thresholds(
    bars: DataFrame,
    threshold_pairs: Iterable[tuple[float, float]],
    rule: TradingRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute :func:`account_states` for each (sentiment, return) threshold pair."""
    return account_states(
        _signals_by_thresholds(bars, threshold_pairs),
        rule,
        [*BY_TICKER, *THRESHOLD_COLUMNS],
    )


def _signals_by_thresholds(
    bars: DataFrame, threshold_pairs: Iterable[tuple[float, float]]
) -> DataFrame:
    """Compute signals per distinct threshold pair, shuffling the bars once before exploding them.

    The partition count is set explicitly because adaptive query execution would size partitions
    for the data before it is exploded.
    """
    grid = [
        F.struct(
            *(
                F.lit(float(getattr(rule, name))).alias(name)
                for name in THRESHOLD_COLUMNS
            )
        )
        for rule in {TradingRule(*pair) for pair in threshold_pairs}
    ]
    num_partitions = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exploded = bars.repartition(num_partitions, "stock_ticker").select(
        "*", F.inline(F.array(*grid))
    )
    return _with_signals(exploded, *map(F.col, THRESHOLD_COLUMNS))


def aggregate_equity_curves(curve: DataFrame) -> DataFrame:
    """Sum the :func:`equity_curve` accounts by date, carrying each one's last value forward.

    Accumulating per-account deltas avoids generating rows for dates on which an account has no bar.
    The final window is unpartitioned, but processes only one row per date.
    """
    window = date_ordered_window(BY_TICKER)
    equity = F.col("equity")
    is_long = (F.col("units") > 0).cast("long")
    is_first_bar = F.lag("date").over(window).isNull()
    deltas = {
        "accounts": is_first_bar.cast("long"),
        "accounts_long": is_long - F.lag(is_long, default=0).over(window),
        "book_value": equity - F.lag(equity, default=0.0).over(window),
        "paid_in": F.when(is_first_bar, equity).otherwise(0.0),
    }
    return (
        curve.withColumns(deltas)
        .groupBy("date")
        .agg(
            F.count("*").alias("accounts_quoted"),
            *(F.sum(name).alias(name) for name in deltas),
        )
        .withColumns({name: F.sum(name).over(expanding_window(())) for name in deltas})
        .withColumn("book_multiple", F.col("book_value") / F.col("paid_in"))
        .select(
            "date",
            "accounts",
            "accounts_long",
            "accounts_quoted",
            "book_value",
            "book_multiple",
        )
    )


def account_metrics(curve: DataFrame, market: DataFrame) -> DataFrame:
    """Compute risk and return for each :func:`equity_curve` account with at least one period."""
    return (
        attach_benchmark(drawdowns(curve, "equity", BY_TICKER), market)
        .groupBy("stock_ticker")
        .agg(
            F.count("period_return").alias("periods"),
            *reports.return_metric_aggregates("period_return"),
            F.min("drawdown").alias("max_drawdown"),
            statistics.alpha("period_return", "sp_ret").alias("alpha"),
            statistics.beta("period_return", "sp_ret").alias("beta"),
        )
        .filter(F.col("periods") > 0)
    )


def account_tearsheet(curve: DataFrame, market: DataFrame) -> DataFrame:
    """Compute win/loss, tail risk, drawdown and benchmark metrics for each account.

    ``curve`` should be a cached or materialised :func:`equity_curve`. Returns within rounding
    tolerance of 0 count as neither wins nor losses. Benchmark metrics use only dates present in
    ``market``, and are null for accounts with no overlapping dates.
    """
    return_col, by = "period_return", list(BY_TICKER)
    cleaned_return = F.when(F.abs(return_col) <= _ROUNDING_TOLERANCE, 0.0).otherwise(
        F.col(return_col)
    )
    returns = curve.withColumn(return_col, cleaned_return).dropna(subset=[return_col])
    ratios = reports.drawdown_ratios(drawdowns(curve, "equity", by), return_col, by)
    benchmarked = align_benchmark(returns, market)
    benchmark_stats = reports.benchmark_summary(benchmarked, return_col, by=by)
    horizon_aggs = [
        F.max(F.when(F.col("horizon") == horizon, F.col(column))).alias(
            f"{prefix}_{horizon}"
        )
        for prefix, column in (
            ("return", return_col),
            ("benchmark", "benchmark_return"),
        )
        for horizon in _HORIZONS
    ]
    trailing_returns = reports.trailing_returns(benchmarked, return_col, by=by)
    pivoted_returns = trailing_returns.groupBy(*by, "as_of").agg(*horizon_aggs)
    return (
        reports.win_loss_summary(returns, return_col, by)
        .withColumnRenamed("n", "periods")
        .join(reports.tail_risk_summary(returns, return_col, by).drop("n"), by)
        .join(ratios.select(*by, "calmar", "recovery_factor", "ulcer_index"), by)
        .join(benchmark_stats.select(*by, "correlation", "r_squared"), by, "left")
        .join(pivoted_returns, by, "left")
    )
