"""Portfolio factor exposures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.arrays import to_double_array
from factorloom.functions.numeric import finite_or_null, is_finite, null_to_zero
from factorloom.operators.features import fit_scaling, slot_to_name
from factorloom.operators.keys import join_skewed
from factorloom.operators.panel import PANEL_KEY
from factorloom.workspace import materialize_to_parquet

_CHUNK_ROWS = 4096


def factor_exposures(
    holdings: DataFrame, panel: DataFrame, factors: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute each portfolio's exposure to each ``factor``: the weighted sum of stock z-scores.

    ``panel`` must have one row per ticker and date. Z-scores are computed over all rows of a date
    after mean imputation. ``matched_rows`` counts the holdings that match a panel row, and
    ``months`` their distinct dates. ``mean_exposure`` is the average over those dates, and
    ``latest_exposure`` is the exposure on the last one.

    Dates and counts are aggregated on narrow rows first. Z-scores are shuffled as one array per row
    and exploded only after repartitioning by portfolio, where they are partially aggregated right
    away. Large portfolios are salted so that no single task has to read all their positions.
    """
    scores = materialize_to_parquet(cross_sectional_scores(panel, factors))
    positions = materialize_to_parquet(
        join_skewed(
            holdings.filter(is_finite("weight")),
            scores.drop("z"),
            PANEL_KEY,
            "left_semi",
        )
        .groupBy(*by, *PANEL_KEY)
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("lots"))
    )
    portfolio_stats = materialize_to_parquet(
        positions.groupBy(*by).agg(
            F.count_distinct("date").alias("months"),
            F.sum("lots").alias("matched_rows"),
            F.max("date").alias("as_of"),
        )
    )
    positions_with_stats = join_skewed(positions, portfolio_stats, by, "inner")
    latest_weight = F.when(F.col("date") == F.col("as_of"), F.col("weight")).alias(
        "latest_weight"
    )
    salt = F.pmod(F.xxhash64(*PANEL_KEY), F.ceil(F.col("matched_rows") / _CHUNK_ROWS))
    exposure_totals = (
        join_skewed(positions_with_stats, scores, PANEL_KEY, "inner")
        .select(*by, salt.alias("_piece"), "weight", latest_weight, "z")
        .hint("rebalance", *by, "_piece")
        .select(
            *by, "weight", "latest_weight", F.posexplode("z").alias("slot", "score")
        )
        .groupBy(*by, "slot")
        .agg(
            F.sum(F.col("weight") * F.col("score")).alias("total"),
            F.sum(F.col("latest_weight") * F.col("score")).alias("latest_exposure"),
        )
    )
    return exposure_totals.join(portfolio_stats, list(by)).select(
        *by,
        slot_to_name(factors).alias("factor"),
        "months",
        "matched_rows",
        (F.col("total") / F.col("months")).alias("mean_exposure"),
        "as_of",
        "latest_exposure",
    )


def cross_sectional_scores(
    panel: DataFrame, factors: Sequence[str], keep: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Return ``keep`` and an array ``z`` of the factors, mean-imputed and standardised per date.

    The z-score is 0 for a missing value, and for a factor that is constant on that date.
    """
    scalings = F.sort_array(F.collect_list(F.struct("slot", "mean", "scale"))).alias(
        "scalings"
    )
    scalings_by_date = (
        fit_scaling(panel, factors, by=["date"]).groupBy("date").agg(scalings)
    )
    values_df = panel.select(*keep, to_double_array(factors).alias("values"))

    def z_score(value: Column, scaling: Column) -> Column:
        return null_to_zero(
            F.try_divide(finite_or_null(value) - scaling["mean"], scaling["scale"])
        )

    if not factors:
        return values_df.withColumnRenamed("values", "z")
    joined_df = values_df.join(materialize_to_parquet(scalings_by_date), "date")
    return joined_df.select(*keep, F.zip_with("values", "scalings", z_score).alias("z"))
