"""Repeated map-reduce passes over a DataFrame, each producing a summary of bounded size.

Iterative fits read the same rows many times, so the rows are packed once into NumPy blocks and
cached. Blocks on a lost executor are recomputed from the input. In each pass, every task merges
the summaries of its blocks, and the partial results are tree-reduced on the executors. The driver
collects only the final result, once, regardless of the number of tasks. Summaries are merged in
partition order rather than arrival order.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.session import configured

# Maximum total size of the summaries merged in a single task.
MAX_MERGE_BYTES = 256 * 2**20

_MAX_FAN_IN = 256
_PACKED_SCHEMA = "packed binary"
_KEYED_SCHEMA = f"{_PACKED_SCHEMA}, slot int"
# Without this, shuffle files from every pass accumulate until the driver's next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def reduce_batches(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Iterable],
    merge_fn: Callable[[Any, Any], Any],
    summary_bytes: int,
    num_partitions: int | None = None,
    finalize_fn: Callable[[Any], Any] = lambda summary: summary,
) -> Any:
    """Map each batch to summaries, merge them, and apply ``finalize_fn`` on an executor.

    Returns None if there are no summaries. Summaries and the result must consist of NumPy arrays
    and plain containers. ``summary_bytes`` is an upper bound on the size of one summary, and
    ``num_partitions`` is the partition count of ``df``, if known.
    """

    def map_with_key(batch: pa.RecordBatch) -> Iterator[dict]:
        return ({0: summary} for summary in map_fn(batch))

    results = reduce_by_key(
        df,
        [0],
        map_with_key,
        merge_fn,
        lambda _, x: finalize_fn(x),
        summary_bytes,
        num_partitions,
    )
    return results.get(0)


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[Hashable],
    map_fn: Callable[[pa.RecordBatch], Iterable[dict]],
    merge_fn: Callable[[Any, Any], Any],
    finalize_fn: Callable[[Hashable, Any], Any],
    summary_bytes: int,
    num_partitions: int | None = None,
) -> dict:
    """Reduce like :func:`reduce_batches` for several ``keys`` at once, finalizing them in parallel.

    ``map_fn`` yields dicts of summaries by key. ``finalize_fn`` takes a key and its merged summary.
    """
    spark = df.sparkSession
    key_to_slot = {key: slot for slot, key in enumerate(keys)}

    def merge_by_key(left: dict, right: dict) -> dict:
        shared_keys = left.keys() & right.keys()
        return (
            left | right | {key: merge_fn(left[key], right[key]) for key in shared_keys}
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for merged in _tree_merge(
            (partial for batch in batches for partial in map_fn(batch)), merge_by_key
        ):
            yield from (
                _serialize_with_slot(key_to_slot[key], summary)
                for key, summary in merged.items()
            )

    def merge_in_order(summaries: pa.Table) -> tuple[int, Any]:
        return summaries["slot"][0].as_py(), *_tree_merge(
            _deserialize_rows(summaries.sort_by("no")), merge_fn
        )

    def reduce_branch(summaries: pa.Table) -> pa.Table:
        return pa.table(_serialize_with_slot(*merge_in_order(summaries))).append_column(
            "no", summaries["branch"][:1]
        )

    def finalize_key(summaries: pa.Table) -> pa.Table:
        slot, summary = merge_in_order(summaries)
        return pa.table(_serialize_with_slot(slot, finalize_fn(keys[slot], summary)))

    fan_in = min(max(MAX_MERGE_BYTES // max(summary_bytes, 1), 2), _MAX_FAN_IN)
    num_partials = partition_count(df) if num_partitions is None else num_partitions
    summaries = df.mapInArrow(reduce_partition, _KEYED_SCHEMA).selectExpr(
        "*", "spark_partition_id() AS no"
    )
    while num_partials > fan_in:
        branches = summaries.selectExpr("*", f"no div {fan_in} AS branch").groupBy(
            "slot", "branch"
        )
        summaries, num_partials = (
            branches.applyInArrow(reduce_branch, f"{_KEYED_SCHEMA}, no long"),
            num_partials / fan_in,
        )
    num_reducers = min(max(len(keys), 1), spark.sparkContext.defaultParallelism)
    by_key = summaries.repartitionById(num_reducers, "slot").groupBy("slot")
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        results = by_key.applyInArrow(finalize_key, _KEYED_SCHEMA).collect()
    return {keys[row.slot]: pickle.loads(row.packed) for row in results}


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions in ``df``."""
    return df.rdd.getNumPartitions()


class CachedBlocks:
    """Handle to the serialized blocks cached by :func:`packed_blocks`."""

    def __init__(self, packed: DataFrame, num_partitions: int) -> None:
        self._packed = packed.persist()
        self._tasks = num_partitions

    def reduce(self, map_fn: Callable, merge_fn: Callable, summary_bytes: int) -> Any:
        """Summarise every block and merge the results in one pass, as in :func:`reduce_batches`."""
        map_batch = _make_block_mapper(map_fn)
        return reduce_batches(
            self._packed, map_batch, merge_fn, summary_bytes, self._tasks
        )

    def reduce_by_key(
        self,
        keys: Sequence[Hashable],
        map_fn: Callable,
        merge_fn: Callable,
        finalize_fn: Callable,
        summary_bytes: int,
    ) -> dict:
        """Compute a result for each key in one pass, as in :func:`reduce_by_key`."""
        callbacks = _make_block_mapper(map_fn), merge_fn, finalize_fn
        return reduce_by_key(self._packed, keys, *callbacks, summary_bytes, self._tasks)

    def update(self, update_fn: Callable) -> None:
        """Apply ``update_fn`` to every block and replace the cached blocks with the results."""

        def update_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _packed(
                update_fn(block)
                for batch in batches
                for block in _deserialize_rows(batch)
            )

        previous_df, self._packed = (
            self._packed,
            self._packed.mapInArrow(update_partition, _PACKED_SCHEMA).persist(),
        )
        self._packed.count()
        previous_df.unpersist()

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self._packed.unpersist()


@contextmanager
def packed_blocks(
    df: DataFrame, pack: Callable[[pa.RecordBatch], Iterable]
) -> Iterator[CachedBlocks]:
    """Cache the blocks that ``pack`` builds from each batch, repartitioning if cores would be idle."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(block for batch in batches for block in pack(batch))

    packed = df.mapInArrow(pack_partition, _PACKED_SCHEMA)
    num_partitions = partition_count(df)
    if num_partitions < (num_cores := df.sparkSession.sparkContext.defaultParallelism):
        indexed_df = packed.withColumn(
            "no", F.monotonically_increasing_id()
        ).repartition(num_cores, "no")
        packed = indexed_df.sortWithinPartitions("no").drop("no")
        num_partitions = num_cores
    blocks = CachedBlocks(packed, num_partitions)
    try:
        yield blocks
    finally:
        blocks.release()


def _make_block_mapper(map_fn: Callable) -> Callable[[pa.RecordBatch], Iterator]:
    return lambda batch: map(map_fn, _deserialize_rows(batch))


def _tree_merge(summaries: Iterable, merge_fn: Callable) -> list:
    """Merge summaries in a balanced tree. Return a one-element list, or ``[]`` for empty input."""
    stack = []
    for count, summary in enumerate(summaries, start=1):
        while count % 2 == 0:
            summary = merge_fn(stack.pop(), summary)
            count = count // 2
        stack.append(summary)
    return [reduce(merge_fn, stack)] if stack else []


def _packed(values: Iterable) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"packed": [pickle.dumps(value, protocol=5)]})
        for value in values
    )


def _serialize_with_slot(slot: int, value: Any) -> pa.RecordBatch:
    return next(_packed([value])).append_column("slot", pa.array([slot], pa.int32()))


def _deserialize_rows(rows: pa.RecordBatch | pa.Table) -> Iterator:
    return (pickle.loads(value.as_buffer()) for value in rows["packed"])
