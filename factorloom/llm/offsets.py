"""Distributed prefix sums over a table, with at most one range partition per task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.columns import ColumnOrName
from factorloom.llm import ragged
from factorloom.llm.corpus import map_batches, stored


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str, output_col: str
) -> DataFrame:
    """Add a column summing the integer ``value_col`` over all preceding rows in ``order_by`` order.

    Each range partition is sorted and summed locally. Only the partition totals, one row each, are
    shuffled to a single task and then broadcast.
    """

    def add_local_prefix_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        running_total = 0
        for batch in batches:
            prefix_sums = running_total + ragged.bounds(batch[value_col].to_numpy())
            running_total = prefix_sums[-1]
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                output_col: prefix_sums[:-1],
            }

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    summed_df = map_batches(
        sorted_df,
        add_local_prefix_sum,
        ", ".join(map(" ".join, [*df.dtypes, (output_col, "long")])),
    )
    partitioned_df = stored(summed_df.withColumn("_range", F.spark_partition_id()))
    totals_df = partitioned_df.groupBy("_range").agg(F.sum(value_col).alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("_range")) - F.col("total")
    return (
        partitioned_df.join(
            F.broadcast(totals_df.select("_range", partition_offset.alias("_offset"))),
            "_range",
        )
        .withColumn(output_col, F.col(output_col) + F.col("_offset"))
        .drop("_range", "_offset")
    )
