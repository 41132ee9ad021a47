"""Build the long/short portfolio and evaluate portfolios against the market benchmark."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.columns import find_missing_columns, require_columns
from factorloom.functions.numeric import nullify_non_finite
from factorloom.operators import attribution, performance
from factorloom.operators.exposures import cross_sectional_scores
from factorloom.operators.features import available_factors
from factorloom.operators.keys import top_per_key
from factorloom.operators.panel import (
    PANEL_KEY,
    month_end_lines,
    drop_superseded_records,
)
from factorloom.operators.portfolio import (
    LEG_SIZE,
    pooled_portfolio,
    rebalanced_portfolio,
)
from factorloom.operators.scoring import predict
from factorloom.sources.inputs import (
    read_benchmark,
    read_factor_list,
    read_holdings,
    read_panel,
)
from factorloom.sources.models import load_model
from factorloom.sources.tables import write_table, write_tables
from factorloom.study import STUDY_PERIOD, TARGET, Period
from factorloom.workspace import cached, materialize_to_parquet

log = logging.getLogger(__name__)

# Event and filing columns that distinguish the rows of one panel record after the sentiment join.
_EVENT_KEYS = ("event_id", "form_type", "filing_url")


def build_portfolio(
    spark: SparkSession,
    panel: str,
    model: str,
    output: str,
    model_name: str | None = None,
    leg_size: int = LEG_SIZE,
    rebalance: bool = False,
    period: Period = STUDY_PERIOD,
) -> None:
    """Score the panel with a saved model, then go long the top rows and short the bottom rows.

    By default, rows from all dates are pooled into one pair of legs. With ``rebalance``, legs are
    selected per date from each ticker's latest record.
    """
    fitted_model = load_model(spark, model, model_name)
    panel_df = month_end_lines(read_panel(spark, panel), period)
    if missing_features := find_missing_columns(panel_df, fitted_model.features):
        log.warning(
            "model features that the panel lacks: %s", ", ".join(missing_features)
        )
    event_keys = [name for name in _EVENT_KEYS if name in panel_df.columns]
    row_key = [*PANEL_KEY, "line_id", *event_keys]

    # Select legs on a narrow projection, then join the panel columns back to the selected rows only.
    scored = materialize_to_parquet(
        predict(panel_df, fitted_model).select(*row_key, "predicted_return")
    )
    if rebalance:
        latest = top_per_key(
            scored, PANEL_KEY, [F.desc("line_id"), *event_keys], 1
        ).drop("rank_no")
        legs = rebalanced_portfolio(latest, leg_size)
    else:
        legs = pooled_portfolio(scored, row_key, leg_size)
    write_table(nullify_non_finite(_join_all_columns(legs, panel_df, row_key)), output)


def _join_all_columns(
    legs: DataFrame, panel_df: DataFrame, row_key: list[str]
) -> DataFrame:
    """Join the panel columns onto the legs, using a struct key so that null event keys match."""
    leg_cols = [name for name in legs.columns if name not in row_key]
    join_key = F.struct(*row_key).alias("_key")
    return (
        panel_df.drop(*leg_cols)
        .select("*", join_key)
        .join(legs.select(join_key, *leg_cols), "_key")
        .drop("_key")
    )


def evaluate_performance(
    spark: SparkSession,
    holdings: str,
    market: str,
    output: str,
    cumulative: str,
    period: Period = STUDY_PERIOD,
) -> None:
    """Write each portfolio's metrics and its ``cumulative`` excess returns versus the market's."""
    group_cols = ["portfolio_id"]
    positions = read_holdings(spark, holdings).filter(period.contains())
    benchmark = read_benchmark(spark, market, period)
    with cached(performance.portfolio_returns(positions, group_cols)) as returns:
        metrics = performance.performance_report(returns, benchmark, group_cols)
        cumulative_returns = performance.cumulative_excess_returns(
            returns, benchmark, group_cols
        )
        write_tables(spark, {output: metrics, cumulative: cumulative_returns})


def attribute_returns(
    spark: SparkSession,
    holdings: str,
    panel: str,
    factor_list: str,
    factor_returns: str,
    output: str,
    penalty: float = attribution.PENALTY,
    period: Period = STUDY_PERIOD,
) -> None:
    """Attribute each portfolio's return on each date to that date's factor returns.

    ``factor_returns`` receives the cross-sectional regression of each date's returns on the
    standardised factors, using each stock's latest record. ``output`` decomposes portfolio returns
    into the return common to all stocks, factor exposures, stock selection, and positions outside
    the panel.
    """
    positions = require_columns(
        read_holdings(spark, holdings), ["stock_ticker"], holdings
    )
    panel_df = month_end_lines(
        read_panel(spark, panel, required=[TARGET], reused=True), period
    )
    factors = available_factors(panel_df, read_factor_list(spark, factor_list))
    passthrough_cols = [*PANEL_KEY, TARGET]
    scores = materialize_to_parquet(
        cross_sectional_scores(
            drop_superseded_records(panel_df), factors, passthrough_cols
        )
    )
    fits = materialize_to_parquet(attribution.fit_factor_returns(scores, penalty))
    period_positions = positions.filter(period.contains())
    tables = {
        factor_returns: attribution.unpivot_factor_returns(fits, factors),
        output: attribution.attribute_returns(
            period_positions, scores, fits, ["portfolio_id"]
        ),
    }
    write_tables(spark, tables)
