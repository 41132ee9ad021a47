"""Single-factor long/short portfolios.

Unpivoting the panel and ranking it with window functions would sort one row per panel row and
factor, twice. Instead, each batch is reduced to the top ``n`` and bottom ``n`` candidates per date,
for all factors at once. Candidate lists can be merged, so a date may span any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.arrays import (
    to_double_array,
    arrays_to_matrix,
    iter_group_indices,
)
from factorloom.functions.statistics import correlation, sample_stddev, sharpe_ratio
from factorloom.operators.features import (
    stack_finite_values,
    slot_to_name,
    filter_finite_target,
)
from factorloom.operators.portfolio import LEG_SIZE
from factorloom.study import TARGET

_MERGE_FAN_IN = 256
_CANDIDATES_SCHEMA = "day int, slot int, members array<struct<negated: double, ticker: string, outcome: double>>"


def factor_returns(
    panel: DataFrame, factors: Sequence[str], n: int = LEG_SIZE
) -> DataFrame:
    """Compute the long/short return per ``factor`` and ``date``.

    The return is the mean target of the top ``leg_size`` stocks minus that of the bottom ones.
    ``panel`` must have one row per ticker and date. Rows with a non-finite factor or target are
    excluded, and ties are broken by ticker. Each leg holds ``n`` rows, capped at half the rows left.
    """
    values_df = filter_finite_target(panel).select(
        F.unix_date("date").alias("day"),
        "stock_ticker",
        F.col(TARGET).cast("double").alias("outcome"),
        to_double_array(factors).alias("values"),
    )
    # The rebalance hint co-locates a date's rows, but splits a date that is too large for one task.
    candidates = (
        values_df.hint("rebalance", "day")
        .sortWithinPartitions("day", "stock_ticker")
        .mapInArrow(partial(_select_leg_candidates, n=n), _CANDIDATES_SCHEMA)
        .withColumn("branch", F.floor(F.spark_partition_id() / _MERGE_FAN_IN))
    )
    merged = _merge_leg_candidates(
        _merge_leg_candidates(candidates, ["day", "slot", "branch"], n),
        ["day", "slot"],
        n,
    )
    size = F.col("leg_size")
    return (
        merged.withColumn("leg_size", F.floor(F.size("members") / 2).cast("int"))
        .filter(size > 0)
        .select(
            slot_to_name(factors).alias("factor"),
            F.date_from_unix_date("day").alias("date"),
            size,
            (
                (_sum_leg_returns(F.lit(1), size) - _sum_leg_returns(-size, size))
                / size
            ).alias("factor_return"),
        )
    )


def factor_performance(returns: DataFrame) -> DataFrame:
    """Summarise :func:`factor_returns` per factor. The Sharpe ratio uses a zero risk-free rate."""
    return returns.groupBy("factor").agg(
        F.count("*").alias("months"),
        F.avg("factor_return").alias("mean_return"),
        sharpe_ratio("factor_return").alias("sharpe"),
        F.min("factor_return").alias("worst_month"),
    )


def information_coefficients(panel: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute each factor's cross-sectional correlation with the target, summarised over dates.

    Unlike mutual information it is signed, so it indicates which way to trade the factor. ``panel``
    must have one row per ticker and date. A date is included if at least three stocks have both
    values finite, and neither value is constant across them.
    """
    ic_by_date = (
        stack_finite_values(filter_finite_target(panel), factors, ["date", TARGET])
        .groupBy("slot", "date")
        .agg(F.when(F.count("*") >= 3, correlation("value", TARGET)).alias("ic"))
        .dropna(subset=["ic"])
    )
    return ic_by_date.groupBy(slot_to_name(factors).alias("factor")).agg(
        F.count("*").alias("months"),
        F.avg("ic").alias("mean_ic"),
        sample_stddev("ic").alias("sd_ic"),
        F.try_divide(F.avg("ic") * F.sqrt(F.count("*")), sample_stddev("ic")).alias(
            "t_statistic"
        ),
    )


def _select_leg_candidates(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    """Select the top and bottom ``n`` rows per date and factor in each batch.

    Rows arrive in ticker order, so a stable sort breaks ties by ticker.
    """
    for batch in batches:
        values = arrays_to_matrix(batch["values"])
        for day, indices in iter_group_indices(batch["day"]):
            finite = np.isfinite(values[indices]).T
            negated = np.where(finite, 0.0 - values[indices].T, np.inf)
            rank = np.arange(len(indices))
            count = finite.sum(axis=1, keepdims=True)
            is_candidate = (rank < count) & ((rank < n) | (rank >= count - n))
            slots, selected = (
                is_candidate.nonzero()[0],
                negated.argsort(axis=1, kind="stable")[is_candidate],
            )
            fields = [
                batch[name].take(indices[selected])
                for name in ("stock_ticker", "outcome")
            ]
            members = pa.StructArray.from_arrays(
                [negated[slots, selected], *fields],
                names=["negated", "ticker", "outcome"],
            )
            offsets = np.concatenate([[0], is_candidate.sum(axis=1).cumsum()])
            yield pa.record_batch(
                {
                    "day": np.full(len(finite), day, dtype=np.int32),
                    "slot": np.arange(len(finite), dtype=np.int32),
                    "members": pa.ListArray.from_arrays(offsets, members),
                }
            )


def _merge_leg_candidates(
    candidates: DataFrame, keys: Sequence[str], n: int
) -> DataFrame:
    ranked = F.sort_array(F.flatten(F.collect_list("members"))).alias("members")
    top_and_bottom = F.concat(F.slice("members", 1, n), F.slice("members", -n, n))
    trimmed = F.when(F.size("members") > 2 * n, top_and_bottom).otherwise(
        F.col("members")
    )
    return candidates.groupBy(*keys).agg(ranked).withColumn("members", trimmed)


def _sum_leg_returns(start: Column, size: Column) -> Column:
    return F.aggregate(
        F.slice("members.outcome", start, size), F.lit(0.0), lambda acc, x: acc + x
    )
