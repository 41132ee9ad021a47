"""As-of joins: match each row to the nearest preceding or following row of another table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.columns import quoted
from factorloom.operators.keys import join_skewed, latest_per_key
from factorloom.operators.ordering import forward_fill


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    version: str,
    tolerance: dt.timedelta | float | None = None,
    inclusive: bool = True,
    forward: bool = False,
) -> DataFrame:
    """Left-join each left row to the latest right row with the same key as of the left row's time.

    Every left row appears exactly once. The time columns must have the same date, timestamp or
    numeric type. A match can be at most ``tolerance`` older than the left row, and can have the same
    time only if ``inclusive``. Ties on time go to the highest ``version``; tied rows with equal
    versions must be exact duplicates. Unmatched rows get nulls in the added columns, and a null key
    or time never matches. With ``forward``, the match is instead the earliest following right row,
    at most ``tolerance`` later.

    To avoid a range join, both sides are deduplicated to one narrow row per key and time, then
    unioned into a sorted, range-partitioned timeline, which spreads a hot key across tasks. The
    matches are then equi-joined back to the left rows.
    """
    added_columns = [name for name in right.columns if name not in by]
    if conflicting_columns := [name for name in added_columns if name in left.columns]:
        raise ValueError(
            f"both sides have these columns: {', '.join(conflicting_columns)}"
        )
    left_keys = [*by, left_time]
    right_keys = [*by, right_time]
    candidates = latest_per_key(
        right.dropna(subset=right_keys), right_keys, version
    ).select(
        *by,
        F.col(right_time).alias(left_time),
        F.struct(*map(quoted, added_columns)).alias("_offer"),
    )
    is_left_row = F.col("_offer").isNull()
    timeline = (
        left.select(left_keys)
        .dropna()
        .distinct()
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn(
            "_clock",
            _descending_time_key(left, left_time) if forward else F.col(left_time),
        )
        .withColumn("_goes_last", is_left_row == inclusive)
    )
    matches = (
        forward_fill(timeline, by, ["_clock", "_goes_last"], "_offer", "_match")
        .filter(is_left_row & F.col("_match").isNotNull())
        .select(*left_keys, "_match.*")
    )
    if tolerance is not None:
        earlier, later = (left_time, right_time) if forward else (right_time, left_time)
        matches = matches.filter(F.col(later) - F.col(earlier) <= F.lit(tolerance))
    return join_skewed(left, matches, left_keys, "left")


def _descending_time_key(df: DataFrame, time_column: str) -> Column:
    """Return a sort key that decreases as the time increases."""
    dtype = dict(df.dtypes)[time_column]
    if dtype == "timestamp":
        # Use epoch micros: timestamp subtraction uses local time, which repeats an hour when DST ends.
        return -F.unix_micros(time_column)
    if dtype in ("date", "timestamp_ntz"):
        return F.lit("1970-01-01").cast(dtype) - F.col(time_column)
    return -F.col(time_column)
