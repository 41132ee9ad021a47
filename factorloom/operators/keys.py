"""Per-key operations that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.columns import ColumnOrName, quoted

MAX_BROADCAST_KEYS = 1_000_000

_MAX_NARROW_COLUMNS = 8
_NUM_SALTS = 64


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the top ``n`` rows per key, or overall if ``keys`` is empty, ranked from 1.

    Spark applies a window group limit in every input partition before the shuffle, so a key's
    final task receives at most ``n`` rows per partition, however skewed the key is. If ``n``
    exceeds the threshold for that optimisation, a salted top-N pass reduces each key first.
    """
    conf = df.sparkSession.conf
    if not keys:
        df = df.orderBy(*order).limit(n)
    elif n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64("*"), F.lit(int(conf.get("spark.sql.shuffle.partitions")))
        )
        salted_rank = F.row_number().over(
            Window.partitionBy(*keys, salt).orderBy(*order)
        )
        df = df.withColumn(rank, salted_rank).filter(F.col(rank) <= n)
    final_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, final_rank).filter(F.col(rank) <= n)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``.

    Rows with the same key and version must be identical. Both strategies reduce each key before
    the shuffle. A hash aggregate suits a few numeric columns; for strings or wide rows, a window
    group limit copies less data.
    """
    value_dtypes = [(name, dtype) for name, dtype in df.dtypes if name not in keys]
    if len(value_dtypes) > _MAX_NARROW_COLUMNS or any(
        dtype == "string" for _, dtype in value_dtypes
    ):
        return top_per_key(df, keys, [F.desc(version)], 1, "_place").drop("_place")
    latest_values = [
        F.max_by(quoted(name), version).alias(name) for name, _ in value_dtypes
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*map(quoted, df.columns))


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    bucketed: bool = False,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A side that was just aggregated by the join key
    violates the first condition. Adding the key's hash to the join keys forces a new shuffle on
    both sides. A side that turns out to be small is still broadcast.

    If the left side is ``bucketed`` by the keys, the hash is omitted so that it is not shuffled.
    """
    hash_column = {} if bucketed else {"_route": F.xxhash64(*keys)}
    hashed_left = left.withColumns(hash_column)
    joined_df = hashed_left.join(
        right.withColumns(hash_column), [*hash_column, *keys], how
    )
    left_columns = set(hashed_left.columns)
    right_columns = [name for name in joined_df.columns if name not in left_columns]
    return joined_df.selectExpr(*map(quoted, [*left.columns, *right_columns]))


def broadcast_if_small(keys: DataFrame, limit: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Add a broadcast hint to a narrow, stored or cached table if it has at most ``limit`` rows."""
    return F.broadcast(keys) if keys.count() <= limit else keys


def filter_by_keys(
    df: DataFrame, wanted: DataFrame, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Semi-join ``df`` with ``wanted``, a materialised table containing only distinct keys.

    Up to ``limit`` keys are broadcast. Above that, the keys are replicated for every salt and each
    row is salted by its hash, so that a hot key is spread across tasks.
    """
    if wanted.count() <= limit:
        matched_df = df.join(F.broadcast(wanted), wanted.columns, "left_semi")
    else:
        salted_keys_df = wanted.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        salted_df = df.withColumn("_salt", F.pmod(F.hash("*"), F.lit(_NUM_SALTS)))
        matched_df = salted_df.join(salted_keys_df, salted_keys_df.columns, "left_semi")
    return matched_df.selectExpr(*map(quoted, df.columns))


def with_key_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the row count per key as column ``name``; it is null if any key column is null."""
    counts_df = df.groupBy(*keys).agg(F.count("*").alias(name))
    return join_skewed(df, counts_df, keys, "left")
