"""Partitioning for tables of benchmark items or search queries (``item_id`` and ``text``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.corpus import select_exact_columns, to_valid_utf8
from factorloom.llm.offsets import with_exclusive_prefix_sum

PART_BYTES = 4 * 2**20

# Fixed overhead added to each item's text size, so that the item count per part is also bounded.
_ITEM_OVERHEAD_BYTES = 128


def partition_items(items_df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Deduplicate items and assign each to a ``part`` small enough for a single task.

    Excluding its last item, each part is smaller than ``part_bytes``. Part numbers may have gaps.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    distinct_df = (
        select_exact_columns(items_df, ["item_id", "text"], "the items")
        .withColumn("text", to_valid_utf8(F.col("text")))
        .distinct()
        .withColumn("size", F.octet_length("text").cast("long") + _ITEM_OVERHEAD_BYTES)
    )
    offsets_df = with_exclusive_prefix_sum(
        distinct_df, ["item_id", F.xxhash64("text")], "size", "before"
    )
    return offsets_df.select(
        "item_id", "text", F.expr(f"before div {part_bytes}").alias("part")
    )
