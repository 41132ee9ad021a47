"""Count all n-grams in a corpus for Kneser-Ney smoothing, from the highest order down.

Word ids are assigned by descending frequency. Each task counts its n-grams in chunks and sends
every shard one compressed payload per chunk. Each shard's task aggregates its payloads and writes
the shard's hash arrays. It then emits each n-gram's contribution to the next lower order: one more
left extension for its suffix and one more right extension for its prefix.

Sharding uses the hash of the whole n-gram, so no word or context, however common, is a hot key.
When there are too many shards for a chunk to fill a payload for each, payloads go to shard groups,
whose tasks combine and forward them. The number of shuffle stages is logarithmic in corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm import ragged
from factorloom.llm.corpus import (
    BATCH_BYTES,
    split_batches_by_bytes,
    map_batches,
    stored,
)
from factorloom.llm.hash_arrays import (
    ShardedHashTable,
    get_shard_ids,
    write_shard,
    write_table,
)
from factorloom.llm.offsets import with_exclusive_prefix_sum
from factorloom.llm.words import hash_columns, split_words

UNKNOWN_ID, START_ID, _FIRST_WORD_ID = 0, 1, 2

# Below the highest order, each n-gram stores its own count plus four context statistics: the total
# count of its extensions, and the number of extensions with a count of 1, 2, and 3 or more.
CONTEXT_COLUMNS = 5

_END_HASH = 0
_PAYLOAD_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "parcel": pa.binary(),
        "n": pa.int32(),
        "tally": pa.list_(pa.int64()),
    }
)
_PAYLOAD_DDL = "shard int, parcel binary, n int, tally array<long>"


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of each text's lowercased words plus an end token, and per-text token counts."""
    words = split_words(texts)
    return (
        np.insert(words.hashes(lower=True), words.bounds[1:], _END_HASH),
        words.counts + 1,
    )


def lookup_deduplicated(table: ShardedHashTable, keys: np.ndarray) -> np.ndarray:
    """Look up keys with many duplicates, querying each distinct key only once."""
    codes, unique_keys = pd.factorize(keys)
    return np.ascontiguousarray(table.lookup(unique_keys)).take(codes, axis=1)


def pad_token_ids(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with ``order - 1`` start tokens; return padded ids and token positions."""
    offsets = ragged.bounds(lengths + order - 1)
    positions = ragged.concat_ranges(offsets[:-1] + order - 1, lengths)
    padded = np.full(offsets[-1], START_ID, np.uint32)
    padded[positions] = ids
    return padded, positions


def count_words(texts: DataFrame) -> DataFrame:
    """Return each ``token`` hash with its occurrence count in ``uses``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches_by_bytes(batches, limit=4 * BATCH_BYTES):
            tokens, counts = np.unique(
                hash_tokens(batch["text"])[0], return_counts=True
            )
            yield {"token": tokens.view(np.int64), "uses": counts}

    partial_counts_df = map_batches(texts, count_partition, "token long, uses long")
    return stored(partial_counts_df.groupBy("token").agg(F.sum("uses").alias("uses")))


def write_vocabulary(counts_df: DataFrame, prefix: str, num_shards: int) -> list[int]:
    """Write each token's id and count, keyed by its hash, and return the non-empty volumes."""
    sort_cols = [F.desc("uses"), "token"]
    ranked_df = with_exclusive_prefix_sum(
        counts_df.withColumn("one", F.lit(1)), sort_cols, "one", "rank"
    )
    entries_df = ranked_df.select(
        "token", (F.col("rank") + _FIRST_WORD_ID).alias("id"), "uses"
    )
    return write_table(entries_df, prefix, num_shards)


def write_ngrams(
    texts: DataFrame,
    vocabulary: Broadcast,
    prefix: str,
    shard_counts: dict[int, int],
    chunk_rows: int,
    fan_out: int,
) -> DataFrame:
    """Write the counts of each order ``n`` to ``shard_counts[n]`` shards under ``{prefix}{n}``.

    Returns one row per written shard: ``n``, ``shard`` and ``tally``, which holds the shard's total
    count followed by the number of n-grams with a count of 1, 2, 3, 4, and 5 or more.
    """
    order = max(shard_counts)
    stages = {n: _route(count, fan_out) for n, count in shard_counts.items()}

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[_NgramCounts]:
        for batch in split_batches_by_bytes(batches):
            hashes, lengths = hash_tokens(batch["text"])
            ids, positions = pad_token_ids(
                lookup_deduplicated(vocabulary.value, hashes)[0], lengths, order
            )
            ngrams = np.stack([ids[positions - lag] for lag in reversed(range(order))])
            yield _NgramCounts(ngrams, np.ones((1, len(positions)), np.uint8))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_counts(extract_ngrams(batches), chunk_rows):
            yield _NgramCounts.total(chunk).parcels(stages[order][0])

    payloads_df = map_batches(texts, count_partition, _PAYLOAD_DDL)
    for n in range(order, 0, -1):
        combiners = [_Combiner(stage, chunk_rows) for stage in stages[n][1:]]
        lower_order_stage = stages[n - 1][0] if n > 1 else None
        for task in (
            *combiners,
            _ShardWriter(n, f"{prefix}{n}", lower_order_stage, 2 * chunk_rows),
        ):
            payloads_df = map_batches(
                payloads_df.repartitionById(shard_counts[n], "shard"),
                task,
                _PAYLOAD_DDL,
            )
    return stored(payloads_df.select("n", "shard", "tally"))


@dataclass(frozen=True)
class _ShuffleStage:
    """A shuffle that routes each n-gram to a task in its shard's group of ``group`` shards."""

    shards: int
    group: int

    def receivers(self, keys: np.ndarray) -> np.ndarray:
        """Return the target partition for each key.

        The source partition id selects the task within a group, so retries are deterministic.
        """
        group_starts = (
            get_shard_ids(keys, self.shards).astype(np.int32) // self.group * self.group
        )
        group_sizes = np.minimum(self.group, self.shards - group_starts)
        return group_starts + TaskContext.get().partitionId() % group_sizes


def _route(num_shards: int, fan_out: int) -> list[_ShuffleStage]:
    """Plan the fewest stages that reach single shards with at most ``fan_out`` targets per task."""
    num_stages = max(math.ceil(math.log(num_shards, fan_out)), 1)
    branching_factor = min(math.ceil(num_shards ** (1 / num_stages)), fan_out)
    return [
        _ShuffleStage(num_shards, branching_factor**level)
        for level in reversed(range(num_stages))
    ]


@dataclass(frozen=True)
class _NgramCounts:
    """N-grams stored as columns of word ids, with additive count columns."""

    grams: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return self.grams.shape[1]

    @staticmethod
    def total(parts: list[_NgramCounts]) -> _NgramCounts:
        """Merge partial counts, summing them per distinct n-gram."""
        ngrams = np.hstack([p.grams for p in parts])
        counts = np.hstack([p.counts for p in parts])
        keys = hash_columns(ngrams)
        sort_idx = np.argsort(keys)
        run_starts = np.flatnonzero(ragged.run_start_mask(keys[sort_idx]))
        run_ends = np.append(run_starts[1:], len(keys)) - 1
        cumulative_sums = (column[sort_idx].cumsum(dtype=np.int64) for column in counts)
        sums = (np.diff(column[run_ends], prepend=0) for column in cumulative_sums)
        downcast_sums = [
            column.astype(np.min_scalar_type(column.max())) for column in sums
        ]
        return _NgramCounts(
            ngrams.take(sort_idx[run_starts], axis=1), np.stack(downcast_sums)
        )

    def parcels(self, stage: _ShuffleStage) -> pa.RecordBatch:
        """Serialize the n-grams into one payload row per non-empty target partition.

        Each payload is sorted by first word id, which is delta-encoded. Every byte plane of every
        column is compressed separately; frequent words have small ids, so most planes are sparse.
        """
        targets = stage.receivers(hash_columns(self.grams))
        sort_idx = np.argsort(targets.astype(np.uint64) << 32 | self.grams[0])
        targets = targets[sort_idx]
        ngrams = self.grams.take(sort_idx, axis=1)
        is_run_start = ragged.run_start_mask(targets)
        ngrams[0] -= np.roll(ngrams[0], 1) * ~is_run_start
        columns = [*ngrams, *self.counts.take(sort_idx, axis=1)]
        planes = np.vstack(
            [column[:, None].view(np.uint8).T.copy() for column in columns]
        )
        header = bytes([len(ngrams), len(self.counts), self.counts.itemsize])
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = []
        for start, end in pairwise([*np.flatnonzero(is_run_start).tolist(), len(self)]):
            stream = compressor.compressobj(len(planes) * (end - start))
            blocks = [
                stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
                for plane in planes[:, start:end]
            ]
            payloads.append(b"".join([header, *blocks, stream.flush()]))
        nulls = pa.nulls(len(payloads))
        batch = pa.record_batch(
            [targets[is_run_start], payloads, nulls, nulls], _PAYLOAD_SCHEMA.names
        )
        return batch.cast(_PAYLOAD_SCHEMA)

    @staticmethod
    def unpack(payload: bytes) -> _NgramCounts:
        """Deserialize the n-gram counts in one payload."""
        n, num_count_cols, itemsize = payload[:3]
        planes = np.frombuffer(zstandard.decompress(payload[3:]), np.uint8)
        planes = planes.reshape(4 * n + num_count_cols * itemsize, -1)

        def decode_planes(planes: np.ndarray, byte_width: int) -> np.ndarray:
            interleaved = np.stack(
                [planes[byte::byte_width] for byte in range(byte_width)], axis=-1
            )
            return interleaved.view(f"<u{byte_width}")[..., 0]

        ngrams = decode_planes(planes[: 4 * n], 4)
        ngrams[0] = ngrams[0].cumsum()
        return _NgramCounts(ngrams, decode_planes(planes[4 * n :], itemsize))

    def for_lower_order(self) -> Iterator[_NgramCounts]:
        """Yield continuation counts for the suffixes and context statistics for the prefixes."""
        is_observed = self.counts[0] > 0
        ngrams = self.grams.compress(is_observed, axis=1)
        counts = self.counts[0][is_observed]
        suffix_counts = np.zeros((CONTEXT_COLUMNS, len(counts)), np.uint8)
        suffix_counts[0] = 1
        prefix_counts = np.stack(
            [0 * counts, counts, counts == 1, counts == 2, counts > 2]
        )
        if len(counts):
            yield _NgramCounts.total([_NgramCounts(ngrams[1:], suffix_counts)])
            yield _NgramCounts.total([_NgramCounts(ngrams[:-1], prefix_counts)])


@dataclass(frozen=True)
class _Combiner:
    """Aggregates payloads in chunks between two shuffles. Shard statistics rows pass through."""

    onwards: _ShuffleStage
    chunk_rows: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats_rows = []

        def read_payloads() -> Iterator[_NgramCounts]:
            for batch in batches:
                stats_rows.extend(batch.filter(batch["parcel"].is_null()).to_pylist())
                yield from map(
                    _NgramCounts.unpack, batch["parcel"].drop_null().to_pylist()
                )

        for chunk in _chunk_counts(read_payloads(), self.chunk_rows):
            yield _NgramCounts.total(chunk).parcels(self.onwards)
        yield pa.RecordBatch.from_pylist(stats_rows, _PAYLOAD_SCHEMA)


@dataclass(frozen=True)
class _ShardWriter:
    """Aggregates and writes one shard of order ``n``. Higher-order statistics rows pass through."""

    n: int
    prefix: str
    downwards: _ShuffleStage | None
    chunk_rows: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats_rows, shard_id, merged = [], None, []

        def read_payloads() -> Iterator[_NgramCounts]:
            nonlocal shard_id
            for row in (row for batch in batches for row in batch.to_pylist()):
                if row["parcel"] is None:
                    stats_rows.append(row)
                else:
                    shard_id = row["shard"]
                    yield _NgramCounts.unpack(row["parcel"])

        for chunk in _chunk_counts(read_payloads(), self.chunk_rows):
            merged = [_NgramCounts.total(merged + chunk)]
        for totals in merged:
            write_shard(
                self.prefix, shard_id, hash_columns(totals.grams), totals.counts
            )
            counts = totals.counts[0].astype(np.int64)
            stats = [counts.sum(), *np.bincount(np.minimum(counts, 5), minlength=6)[1:]]
            stats_rows.append({"shard": shard_id, "n": self.n, "tally": stats})
            if self.downwards:
                yield from (
                    part.parcels(self.downwards) for part in totals.for_lower_order()
                )
        yield pa.RecordBatch.from_pylist(stats_rows, _PAYLOAD_SCHEMA)


def _chunk_counts(
    parts: Iterable[_NgramCounts], chunk_rows: int
) -> Iterator[list[_NgramCounts]]:
    buffer, buffered_rows = [], 0
    for part in parts:
        buffer.append(part)
        buffered_rows += len(part)
        if buffered_rows >= chunk_rows:
            yield buffer
            buffer, buffered_rows = [], 0
    if buffer:
        yield buffer
