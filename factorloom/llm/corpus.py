"""Shared helpers for corpus operators: column handling, bounded batches and materialisation."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.columns import require_columns
from factorloom.llm import ragged
from factorloom.operators.keys import broadcast_if_small
from factorloom.session import configured
from factorloom.workspace import create_scratch_dir

BATCH_BYTES = 2 * 2**20

_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Corpus:
    """Documents with columns renamed by position, to avoid collisions with temporary columns."""

    def __init__(self, docs: DataFrame, *extra_required: str) -> None:
        self._names = require_columns(
            docs, ["doc_id", "text", *extra_required], "documents"
        ).columns
        self.rows = docs.toDF(*(f"_c{i}" for i in range(len(self._names))))
        self.doc_id = self.column("doc_id").cast("long")
        self.text = to_valid_utf8(self.column("text"))
        self.text_key = F.xxhash64(self.text)

    def column(self, name: str) -> Column:
        """Return the first column whose original name is exactly ``name``."""
        return F.col(f"_c{self._names.index(name)}")

    def texts(self) -> DataFrame:
        """Select ``doc_id`` and a non-null ``text``."""
        return self.rows.select(self.doc_id.alias("doc_id"), self.text.alias("text"))

    def is_row(self) -> Column:
        """Return the join condition for a table keyed by ``doc_id`` and ``text_key``."""
        return self.doc_id.eqNullSafe(F.col("doc_id")) & (
            self.text_key == F.col("text_key")
        )

    def keeping(self, keep_flags: DataFrame) -> DataFrame:
        """Filter the documents by a table of ``doc_id``, ``text_key`` and ``stays``.

        Rows absent from ``keep_flags`` are kept. Among rows with the same id and text, one is kept
        if any has ``stays`` set. If few rows are dropped, the rest are filtered without a shuffle.
        """
        keys_to_filter = stored(
            keep_flags.groupBy("doc_id", "text_key")
            .agg(F.bool_or("stays").alias("stays"), F.count("*").alias("count"))
            .filter(~F.col("stays") | (F.col("count") > 1))
        )
        joined = self.rows.join(
            broadcast_if_small(keys_to_filter), self.is_row(), "left"
        )
        retained = joined.filter(F.col("stays").isNull())
        if not keys_to_filter.filter("stays").isEmpty():
            retained = retained.union(
                joined.filter("stays").dropDuplicates(["doc_id", "text_key"])
            )
        return self.restore(retained)

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the original schema of a DataFrame derived from :attr:`rows`."""
        return df.select(*self.rows.columns).toDF(*self._names)


def select_exact_columns(df: DataFrame, names: list[str], table_name: str) -> DataFrame:
    """Select the first exact match for each name, even if other column names are ambiguous."""
    columns = require_columns(df, names, table_name).columns
    positional_df = df.toDF(*(f"_c{i}" for i in range(len(columns))))
    return positional_df.select(
        *(F.col(f"_c{columns.index(name)}").alias(name) for name in names)
    )


def to_valid_utf8(column: Column) -> Column:
    """Cast the column to valid UTF-8 text, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def slice_by_size(
    rows: pa.RecordBatch | pa.Array, sizes: np.ndarray, limit: int
) -> Iterator:
    """Split the rows into contiguous slices whose sizes sum to about ``limit``."""
    return (rows[chunk] for chunk in ragged.chunk_slices(sizes, limit))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes of a string or binary column."""
    for batch in batches:
        yield from slice_by_size(
            batch, pc.binary_length(batch[column]).to_numpy(), limit
        )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dictionaries of NumPy or Arrow columns."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(pa.record_batch, func(batches))
        # Python workers are reused across tasks and would otherwise hold this memory in later stages.
        pa.default_memory_pool().release_unused()

    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def map_texts(
    texts: DataFrame,
    func: Callable[[pa.Array], dict],
    schema: str,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns that ``func`` computes from size-bounded text arrays."""
    passthrough = [(name, dtype) for name, dtype in texts.dtypes if name != "text"]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches_by_bytes(batches, limit=limit):
            yield {
                **{name: batch[name] for name, _ in passthrough},
                **func(batch["text"]),
            }

    return map_batches(
        texts, map_partition, ", ".join([*map(" ".join, passthrough), schema])
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 8 MB, unless the session already sets a limit.

    Spark's default suits narrow rows. Batches of full texts are buffered several times off-heap,
    where executor memory is tightest.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, str(8_000_000))


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet, by default in scratch space, and clean up its shuffle files."""
    spark = df.sparkSession
    path = path or f"{create_scratch_dir(spark, 'corpus')}/rows.parquet"
    with configured(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Return the ``limit`` distinct rows with the smallest hashes, in hash order.

    A first pass estimates the hash threshold, so that the tasks emit about ``2 * limit`` rows in
    total rather than ``limit`` rows each.
    """
    hashed = df.withColumn(
        "_draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "*"), 1)
    )
    distinct_count = hashed.agg(F.approx_count_distinct("_draw")).first()[0]
    candidates = hashed.filter(
        F.col("_draw") <= 2.0**63 * (2 * limit + 100) / max(distinct_count, 1)
    )
    return candidates.distinct().orderBy("_draw").limit(limit).drop("_draw")


class _CloudpickleWrapper:
    """Serialises a broadcast value with cloudpickle, as Spark does for task closures."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
