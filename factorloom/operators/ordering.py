"""Row numbers, running totals and forward fills over a global order, without a single-task sort.

Rows are range-partitioned on the full sort key, so a hot date or ticker can be split across
partitions. Only the per-partition aggregates, one row each, are processed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.workspace import materialize

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_PLACE_MASK = 2**33 - 1


def number_rows(df: DataFrame, order: Sequence[str], start: int = 0) -> DataFrame:
    """Sort by ``order`` and add a consecutive ``row_no`` and the table's ``total_rows``.

    The sorted rows are checkpointed, because range boundaries are sampled and would change if the
    sort were recomputed.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local_index = F.monotonically_increasing_id().bitwiseAND(_PLACE_MASK)
    partitioned_df = materialize(
        sorted_df.withColumns({"_range": F.spark_partition_id(), "row_no": local_index})
    )
    return (
        _with_partition_offsets(partitioned_df, F.count("*"))
        .withColumn("row_no", F.col("row_no") + F.col("_offset") + start)
        .withColumnRenamed("_total", "total_rows")
        .drop("_range", "_offset")
    )


def running_total(
    df: DataFrame, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` in ``order``, including the current row, as ``name``."""
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _with_partition_offsets(partitioned_df, F.sum(value))
        .withColumn(name, F.sum(value).over(running_window) + F.col("_offset"))
        .drop("_range", "_offset", "_total")
    )


def forward_fill(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each key's last non-null ``value`` in ``order``, including the current row, as ``name``.

    A key may span several range partitions. The last non-null value from the preceding partitions
    is carried into each partition, and applies only to rows with the same key.
    """
    repartitioned_df = df.repartitionByRange(*by, *order)
    partitioned_df = materialize(
        repartitioned_df.withColumn("_range", F.spark_partition_id())
    )
    key = F.struct(*by)
    sort_key = F.when(F.col(value).isNotNull(), F.struct(*by, *order))
    last_non_null = F.max_by(
        F.struct(key.alias("key"), F.col(value).alias("value")), sort_key
    ).alias("last")
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_over_df = (
        partitioned_df.groupBy("_range")
        .agg(last_non_null)
        .select(
            "_range",
            F.last("last", ignorenulls=True).over(preceding_window).alias("_inherited"),
        )
    )
    local_window = Window.partitionBy("_range", *by).orderBy(*order)
    local_value = F.last(value, ignorenulls=True).over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    carried_value = F.when(F.col("_inherited.key") == key, F.col("_inherited.value"))
    return (
        partitioned_df.join(F.broadcast(carry_over_df), "_range")
        .withColumn(name, F.coalesce(local_value, carried_value))
        .drop("_range", "_inherited")
    )


def _with_partition_offsets(partitioned_df: DataFrame, size: Column) -> DataFrame:
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(size.alias("size"))
        .select(
            "_range",
            (F.sum("size").over(Window.orderBy("_range")) - F.col("size")).alias(
                "_offset"
            ),
            F.sum("size").over(Window.partitionBy()).alias("_total"),
        )
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range")
