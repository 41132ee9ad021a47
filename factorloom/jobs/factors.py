"""Rank the listed factors by mutual information with excess returns."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.operators.features import available_factors
from factorloom.operators.information import factor_rank, mutual_information
from factorloom.operators.panel import month_end_lines
from factorloom.operators.profile import profile_columns
from factorloom.session import run_concurrently
from factorloom.sources.inputs import read_factor_list, read_panel
from factorloom.sources.tables import write_table
from factorloom.study import STUDY_PERIOD, TARGET, Period

log = logging.getLogger(__name__)


def rank_factors(
    spark: SparkSession,
    panel: str,
    factor_list: str,
    output: str,
    period: Period = STUDY_PERIOD,
) -> None:
    """Write each listed factor's mutual information with the target, in descending order."""
    panel_df = month_end_lines(
        read_panel(spark, panel, required=[TARGET], reused=True), period
    )
    factors = available_factors(panel_df, read_factor_list(spark, factor_list))
    run_concurrently(
        spark,
        [partial(_log_profile, panel_df), partial(_rank, panel_df, factors, output)],
    )


def _rank(lines: DataFrame, factors: list[str], output: str) -> None:
    ranked = mutual_information(lines, factors).withColumn("rank_no", factor_rank())
    write_table(
        ranked.withColumn("top_20", F.col("rank_no") <= 20).orderBy("rank_no"), output
    )


def _log_profile(lines: DataFrame) -> None:
    profiles = profile_columns(lines).collect()
    log.info("the panel has %d rows and %d columns", profiles[0].n_rows, len(profiles))
    for profile in profiles:
        missing_count = profile.n_null + profile.n_nan + profile.n_infinite
        log.info(
            "%s (%s): %d missing", profile.column_name, profile.data_type, missing_count
        )
