"""Selection, unpivoting, imputation and scaling of factor columns.

Per-column statistics are broadcast because their row count is bounded by the schema width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from factorloom.functions.arrays import to_double_array
from factorloom.functions.columns import require_columns
from factorloom.functions.numeric import finite_or_null, is_finite, null_to_zero
from factorloom.functions.statistics import varies
from factorloom.sources.tables import create_local_df
from factorloom.study import TARGET

_NON_FACTOR_COLUMNS = frozenset(
    "line_id event_id bar_id portfolio_id date year month lines events "
    "stock_exret price close sentiment predicted_return weight rf sp_ret".split()
)


def factor_columns(panel: DataFrame) -> list[str]:
    """Return the numeric columns that are not keys, prices, returns or downstream outputs."""
    numeric_cols = (
        field.name for field in panel.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in _NON_FACTOR_COLUMNS]


def available_factors(panel: DataFrame, factor_list: Sequence[str]) -> list[str]:
    """Return the names in ``factor_list`` that are factor columns (case-sensitive), in order."""
    factor_cols = set(factor_columns(panel))
    return [name for name in factor_list if name in factor_cols]


def model_features(panel: DataFrame, factor_list: Sequence[str]) -> list[str]:
    """Return the available factors, followed by ``sentiment`` if the panel has it."""
    factors = available_factors(panel, factor_list)
    return [*factors, "sentiment"] if "sentiment" in panel.columns else factors


def filter_finite_target(panel: DataFrame, target: str = TARGET) -> DataFrame:
    """Return the rows with a finite target. Raise an error if the column is missing."""
    return require_columns(panel, [target], "the panel").filter(is_finite(target))


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, the column index ``slot`` and its ``value``.

    Exploding a prebuilt array is several times faster than ``unpivot`` on a wide table, and an
    integer slot is cheaper to group by than a name. :func:`slot_to_name` recovers the name.
    """
    values_df = df.select(*keep, to_double_array(columns).alias("_values"))
    # With a non-outer explode, Spark would build each array twice: once just to check it is non-empty.
    explode = F.posexplode_outer if columns else F.posexplode
    return values_df.select(*keep, explode("_values").alias("slot", "value"))


def stack_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot with :func:`stack_columns`, keeping only finite values."""
    return stack_columns(df, columns, keep).filter(is_finite("value"))


def slot_to_name(columns: Sequence[str]) -> Column:
    """Map a ``slot`` index to its column name. Spark constant-folds the split."""
    return F.split(F.lit("\0".join(columns)), "\0")[F.col("slot")]


def label_slot_stats(
    stats: DataFrame, columns: Sequence[str], name_col: str
) -> DataFrame:
    """Add column names to per-slot statistics. Columns without statistics get nulls."""
    slots = create_local_df(
        stats.sparkSession, enumerate(columns), f"slot int, {name_col} string"
    )
    return slots.join(F.broadcast(stats), "slot", "left")


def fit_scaling(
    df: DataFrame, factors: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``mean`` of the finite values and the ``scale`` for each ``slot``.

    ``scale`` is the population standard deviation after mean imputation, or 1 if ``varies`` is
    false. A factor with no finite values has mean 0.
    """
    value = F.col("value")
    imputed_variance = F.var_pop(value) * F.count(value) / F.count("*")
    return (
        stack_columns(df, factors, by)
        .withColumn("value", finite_or_null("value"))
        .groupBy(*by, "slot")
        .agg(
            F.count("*").alias("n_rows"),
            F.coalesce(varies(value), F.lit(False)).alias("varies"),
            F.when(varies(value), F.avg(value))
            .otherwise(null_to_zero(F.min(value)))
            .alias("mean"),
            F.when(varies(value), F.sqrt(imputed_variance))
            .otherwise(1.0)
            .alias("scale"),
        )
    )


def standardize(
    df: DataFrame,
    factors: Sequence[str],
    keep: Sequence[str] = ("line_id",),
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Mean-impute and standardise the factors, returning one row per input row and factor.

    Each row has the ``filled`` value, its z-score ``z`` and an ``imputed`` flag. Means and scales
    are fitted on ``fit_on`` if given, to avoid leakage from test rows.
    """
    scaling = fit_scaling(df if fit_on is None else fit_on, factors)
    value = finite_or_null("value")
    return (
        stack_columns(df, factors, keep)
        .join(F.broadcast(scaling), "slot")
        .select(
            *keep,
            slot_to_name(factors).alias("factor"),
            F.coalesce(value, "mean").alias("filled"),
            null_to_zero(F.try_divide(value - F.col("mean"), "scale")).alias("z"),
            value.isNull().alias("imputed"),
        )
    )


def factor_coverage(panel: DataFrame, factor_list: Sequence[str]) -> DataFrame:
    """Compare the factor list with the panel's columns and report each factor's completeness.

    ``status`` is ``available``, ``missing`` (only in the list) or ``unlisted`` (only in the panel).
    ``feature_no`` numbers the available factors in list order.
    """
    columns = factor_columns(panel)
    feature_numbers = {
        name: i for i, name in enumerate(available_factors(panel, factor_list), start=1)
    }
    rows = [
        (
            slot,
            name,
            "available" if name in feature_numbers else "unlisted",
            feature_numbers.get(name),
        )
        for slot, name in enumerate(columns)
    ] + [
        (None, name, "missing", None)
        for name in factor_list
        if name not in feature_numbers
    ]
    status_df = create_local_df(
        panel.sparkSession,
        rows,
        "slot int, factor string, status string, feature_no int",
    )
    coverage_df = (
        stack_finite_values(panel, columns, ["date"])
        .groupBy("slot")
        .agg(F.count("*").alias("n_values"), F.min("date").alias("first_date"))
    )
    return (
        status_df.join(F.broadcast(coverage_df), "slot", "left")
        .withColumn(
            "n_values", F.when(F.col("slot").isNotNull(), null_to_zero("n_values"))
        )
        .drop("slot")
    )
