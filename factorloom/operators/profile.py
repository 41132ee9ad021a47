"""Data profiling for a wide panel and holdings: missing values, distributions, distinct counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.columns import quoted
from factorloom.functions.dates import month_start
from factorloom.functions.numeric import is_finite_sql, null_to_zero
from factorloom.operators.features import (
    stack_finite_values,
    label_slot_stats,
    slot_to_name,
    stack_columns,
)
from factorloom.operators.ordering import running_total
from factorloom.sources.tables import create_local_df
from factorloom.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
PROFILE_QUANTILES = {"p01": 0.01, **QUARTILES, "p99": 0.99}

_BINS_PER_LOG_UNIT = 32
_DISTINCT_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and counts of null, NaN and infinite values."""
    numeric_df = df.selectExpr(
        *(
            (
                name
                if dtype in ("double", "float")
                else f"IF({name} IS NULL, NULL, 0D) AS {name}"
            )
            for name, dtype in ((quoted(name), dtype) for name, dtype in df.dtypes)
        )
    )
    count_exprs = {
        "n_rows": F.count("*"),
        "n_null": F.count_if(F.isnull("value")),
        "n_nan": F.count_if(F.isnan("value")),
        "n_infinite": F.count_if(F.abs("value") == float("inf")),
    }
    counts = (
        stack_columns(numeric_df, df.columns)
        .groupBy((F.col("slot") + 1).alias("column_no"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    schema_df = create_local_df(
        df.sparkSession,
        [
            (name, position, dtype)
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        ],
        "column_name string, column_no int, data_type string",
    )
    return schema_df.join(F.broadcast(counts), "column_no", "left").select(
        *schema_df.columns, *(null_to_zero(name).alias(name) for name in count_exprs)
    )


def describe_numbers(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quantiles of each column's finite values.

    The built-in exact percentile collects a whole column in one task. To avoid that, a first pass
    builds a histogram to find the bins containing the quantiles, and a second pass sorts only the
    values in those bins.
    """
    values = stack_finite_values(df, columns)
    summary = materialize(_summarise_histogram(values, sorted(quantiles.values())))
    quantiles_df = _exact_quantiles(values, F.broadcast(summary), quantiles)
    return label_slot_stats(
        summary.join(quantiles_df, "slot"), columns, "column_name"
    ).select(
        "column_name",
        null_to_zero("n").alias("n"),
        "mean",
        "sd",
        "min_value",
        *quantiles,
        "max_value",
    )


def _neighbouring_ranks(q: float) -> tuple[Column, Column]:
    position = q * (F.col("n") - 1)
    return F.floor(position), F.ceil(position)


def _summarise_histogram(values: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return one row per slot with its moments and the ``edges`` of a range around each quantile.

    Bins are logarithmic, so they work at any scale and no column has more than about 100,000 bins.
    """
    value = F.col("value")
    size = F.col("size")
    mean = F.col("mean")
    slot_window = Window.partitionBy("slot")
    bins = (
        values.groupBy(
            "slot", value < 0, F.floor(F.log(F.abs(value)) * _BINS_PER_LOG_UNIT)
        )
        .agg(
            F.count("*").alias("size"),
            F.avg(value).alias("centre"),
            F.var_pop(value).alias("variance"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumns(
            {
                "n": F.sum(size).over(slot_window),
                "mean": F.sum(size * F.col("centre")).over(slot_window)
                / F.sum(size).over(slot_window),
                "through": F.sum(size).over(slot_window.orderBy("low")),
            }
        )
    )
    sum_of_squares = F.sum(size * (F.col("variance") + (F.col("centre") - mean) ** 2))
    sum_of_squares = F.when(F.min("low") < F.max("high"), sum_of_squares).otherwise(0.0)
    edges = [
        F.min(F.when(F.col("through") > rank, F.col(bound)))
        for q in quantiles
        for rank, bound in zip(_neighbouring_ranks(q), ("low", "high"))
    ]
    summary = bins.groupBy("slot", "n", "mean").agg(
        F.sqrt(F.try_divide(sum_of_squares, F.col("n") - 1)).alias("sd"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        F.array(*edges).alias("edges"),
    )
    return summary.withColumn(
        "offset", F.sum("n").over(Window.orderBy("slot")) - F.col("n")
    )


def _exact_quantiles(
    values: DataFrame, summary: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Interpolate each quantile between its two neighbouring ranks.

    Values outside the quantile ranges only need to be counted, so each is clamped to the upper edge
    of the range below it, or to the minimum. This preserves the ranks of values inside the ranges.
    """
    value, edges = F.col("value"), F.col("edges")
    clamped_value = F.col("min_value")
    for i in range(len(quantiles)):
        low, high = edges[2 * i], edges[2 * i + 1]
        clamped_value = F.when(value >= low, F.least(value, high)).otherwise(
            clamped_value
        )
    counts = (
        values.join(summary, "slot")
        .groupBy("slot", clamped_value.alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    ranked = running_total(counts, ["slot", "value"], "copies", "through").join(
        summary, "slot"
    )

    def interpolate_quantile(q: float) -> Column:
        lower, upper = (
            F.min(F.when(F.col("through") - F.col("offset") > rank, value))
            for rank in _neighbouring_ranks(q)
        )
        return lower + (upper - lower) * (q * (F.col("n") - 1) % 1)

    quantile_exprs = [
        interpolate_quantile(q).alias(name) for name, q in quantiles.items()
    ]
    return ranked.groupBy("slot", "n").agg(*quantile_exprs).drop("n")


def approximate_quantiles(
    df: DataFrame,
    factors: Sequence[str],
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = PROFILE_QUANTILES,
    sketch_size: int = 1600,
) -> DataFrame:
    """Estimate each factor's quantiles per group in a single pass using KLL sketches.

    Count, min and max are exact. The default sketch size gives a rank error of about 0.2%.
    The sketches are randomised, so reruns may differ by that much.
    """
    sketches_sql = ", ".join(
        f"kll_sketch_agg_double(IF({is_finite_sql(name)}, double({name}), NULL), {sketch_size})"
        for name in map(quoted, factors)
    )
    ranks = {"min_value": 0.0, **quantiles, "max_value": 1.0}
    quantile_values = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(ranks.values()))
    )
    return (
        df.groupBy(*by)
        .agg(F.expr(f"array({sketches_sql})").alias("sketches"))
        .select(*by, F.posexplode("sketches").alias("slot", "sketch"))
        .withColumn("n", F.kll_sketch_get_n_double("sketch"))
        .filter(F.col("n") > 0)
        .select(
            slot_to_name(factors).alias("factor"),
            *by,
            "n",
            quantile_values.alias("found"),
        )
        .withColumns({name: F.col("found")[i] for i, name in enumerate(ranks)})
        .drop("found")
    )


def describe_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, distinct count and most frequent value (the lowest on a tie)."""
    string_values = F.array(*(F.col(name).cast("string") for name in columns))
    frequencies = (
        df.select(F.posexplode(string_values).alias("slot", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy("slot", "value")
        .count()
    )
    summary = frequencies.groupBy("slot").agg(
        F.sum("count").alias("n"),
        F.count("*").alias("n_distinct"),
        F.min(F.struct(-F.col("count"), "value"))["value"].alias("top_value"),
        F.max("count").alias("top_count"),
    )
    labelled_summary = label_slot_stats(summary, columns, "label").drop("slot")
    return labelled_summary.fillna(0, ["n", "n_distinct", "top_count"])


def summarise_holdings_universe(holdings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and portfolios per month, per year and overall.

    Each row is aggregated once into monthly sketches, which are unioned for the years and total.
    A theta sketch depends only on the set of values, so duplicates and row order do not affect it.
    Estimates are exact up to 16,384 values, and have a standard error under 1% above that.
    """
    # Hash the ticker so that empty strings are counted; the sketch would otherwise skip them.
    ticker_hash = F.when(F.col("stock_ticker").isNotNull(), F.xxhash64("stock_ticker"))
    sketch_inputs = {"tickers": ticker_hash, "portfolios": F.col("portfolio_id")}
    monthly_sketches = holdings.groupBy(month_start("date").alias("month")).agg(
        F.count("*").alias("n_rows"),
        *(
            F.theta_sketch_agg(c, _DISTINCT_SKETCH_BITS).alias(name)
            for name, c in sketch_inputs.items()
        ),
    )
    periods = F.array(
        *(F.date_format("month", fmt) for fmt in ("yyyy-MM", "yyyy")), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, _DISTINCT_SKETCH_BITS)
                ).alias(name)
                for name in sketch_inputs
            ),
        )
    )
