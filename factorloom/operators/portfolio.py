"""Long/short portfolios from ranked signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.statistics import sharpe_ratio
from factorloom.operators.features import filter_finite_target
from factorloom.operators.keys import join_skewed, top_per_key
from factorloom.operators.ordering import number_rows
from factorloom.study import RANK_DECIMALS, TARGET

LEG_SIZE = 50


def _rounded_prediction() -> Column:
    return F.round("predicted_return", RANK_DECIMALS)


def _leg_sort_orders(tie_break_cols: Sequence[str]) -> dict[str, list[Column]]:
    """Return each leg's sort order. The short leg exactly reverses the long, including tie-breakers."""
    return {
        "long": [F.desc("_signal"), *map(F.asc, tie_break_cols)],
        "short": [F.asc("_signal"), *map(F.desc, tie_break_cols)],
    }


def _with_signal(scored_df: DataFrame, signal: Column | None, n: int) -> DataFrame:
    if n < 1:
        raise ValueError(f"a size of {n} makes no portfolio")
    signal_df = scored_df.withColumn(
        "_signal", _rounded_prediction() if signal is None else signal
    )
    return signal_df.filter(~F.isnan("_signal") & F.col("_signal").isNotNull())


def pooled_portfolio(
    scored_df: DataFrame, tie_break_cols: Sequence[str], n: int = LEG_SIZE
) -> DataFrame:
    """Select the top and bottom ``n`` predictions across all dates, adding ``leg`` and ``weight``.

    ``tie_break_cols`` must uniquely identify a row. Weights are ``1/n`` for rows in the long leg and
    ``-1/n`` otherwise. With fewer than ``2n`` rows, a row in both legs appears twice at ``1/n``.
    """
    signal_df = _with_signal(scored_df, None, n)
    long_leg, short_leg = (
        signal_df.orderBy(*sort_order).limit(n).withColumn("leg", F.lit(leg))
        for leg, sort_order in _leg_sort_orders(tie_break_cols).items()
    )
    is_long = F.bool_or(F.col("leg") == "long").over(
        Window.partitionBy(*tie_break_cols)
    )
    weight = F.when(is_long, 1 / n).otherwise(-1 / n)
    return long_leg.unionByName(short_leg).withColumn("weight", weight).drop("_signal")


def rebalanced_portfolio(
    scored_df: DataFrame,
    n: int = LEG_SIZE,
    by: Sequence[str] = (),
    signal: Column | None = None,
) -> DataFrame:
    """Build an equal-weighted, dollar-neutral portfolio per date: long the top tickers, short the bottom.

    ``scored_df`` must have one row per ticker and date in each group. ``signal`` defaults to the
    predicted return, and ties are broken by ticker. Each leg holds ``n`` tickers, or half of the
    date's tickers if that is fewer.
    """
    partition_keys = [*by, "date"]
    signal_df = _with_signal(scored_df, signal, n)
    # Taking the top 2n rows reveals whether a date has fewer than 2n, avoiding a separate count.
    leg_size = F.floor(F.count("*").over(Window.partitionBy(*partition_keys)) / 2)
    long_leg, short_leg = (
        top_per_key(signal_df, partition_keys, sort_order, 2 * n, "_place")
        .withColumn("_size", leg_size)
        .filter(F.col("_place") <= F.col("_size"))
        .withColumn("weight", (1.0 if leg == "long" else -1.0) / F.col("_size"))
        for leg, sort_order in _leg_sort_orders(["stock_ticker"]).items()
    )
    return long_leg.unionByName(short_leg).drop("_signal", "_place", "_size")


def quantile_returns(scored_df: DataFrame, groups: int = 10) -> DataFrame:
    """Compute the realised return of each prediction ``quantile`` (1 is lowest), averaged over dates.

    A good model's returns increase across all quantiles, not just in the two legs. ``scored_df``
    must have one row per ticker and date. Dates with fewer than ``groups`` finite targets are
    excluded. Ranks within a date come from global row numbers, so no date has to fit in one task.
    """
    labelled_df = filter_finite_target(scored_df).select(
        "date", "stock_ticker", "predicted_return", TARGET
    )
    ranked_df = number_rows(
        _with_signal(labelled_df, None, groups), ["date", "_signal", "stock_ticker"]
    )
    date_stats = ranked_df.groupBy("date").agg(
        F.min("row_no").alias("first"), F.count("*").alias("size")
    )
    quantile = F.expr(f"int((row_no - first) * {groups} div size) + 1").alias(
        "quantile"
    )
    return (
        join_skewed(
            ranked_df, date_stats.filter(F.col("size") >= groups), ["date"], "inner"
        )
        .groupBy("date", quantile)
        .agg(
            F.avg("predicted_return").alias("predicted"), F.avg(TARGET).alias("earned")
        )
        .groupBy("quantile")
        .agg(
            F.count("*").alias("months"),
            F.avg("predicted").alias("mean_prediction"),
            F.avg("earned").alias("mean_return"),
            sharpe_ratio("earned").alias("sharpe"),
        )
    )
