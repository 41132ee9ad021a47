"""An on-disk hash table from 64-bit keys to a few integers, stored as memory-mapped sorted arrays.

Each task writes one *shard*. Keys are bucketed by their low 16 bits and sorted within each bucket
by a fingerprint of the remaining bits. A bucket directory locates the few keys in each bucket, so
only fingerprints are stored, and a lookup touches about three pages. Value rows are
dictionary-encoded. With 32-bit fingerprints and a million keys per shard, the false positive rate
is about four in a billion.

The shard count grows with the table, so shards are packed into a fixed number of *volumes*. Each
volume has a footer with the offsets of its shards' arrays, and is searched for all its keys in one
batch. Lookup cost is therefore independent of the number of shards.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm import ragged, task_files
from factorloom.llm.corpus import map_batches, stored
from factorloom.llm.words import hash_columns, mix64

VOLUMES = 128

_BUCKETS = 2**16
# Footer fields per shard: the byte offsets of its four arrays, followed by their item sizes.
_LAYOUT_FIELDS = 8
_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64).view(np.int64)


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each key."""
    return ((mix64(keys) >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )


def write_table(entries_df: DataFrame, prefix: str, num_shards: int) -> list[int]:
    """Write a DataFrame as a sharded hash table and return the IDs of the written volumes.

    The first column holds unique keys and the remaining columns hold their values. Keys are stored
    in full, so lookups have no false positives.
    """
    key_col, *value_cols = entries_df.columns

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = get_shard_ids(
                batch[key_col].to_numpy().view(np.uint64), num_shards
            )
            yield batch.append_column("shard", pa.array(shard_ids.astype(np.int32)))

    def write_group(rows: pa.Table) -> pa.Table:
        keys = rows[key_col].to_numpy().view(np.uint64)
        columns = [rows[c].to_numpy() for c in value_cols]
        write_shard(
            prefix, rows["shard"][0].as_py(), keys, np.stack(columns), whole_keys=True
        )
        return rows.select(["shard"]).slice(0, 1)

    schema = ", ".join([*map(" ".join, entries_df.dtypes), "shard int"])
    by_shard = (
        map_batches(entries_df, assign_shards, schema)
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
    )
    return pack_shards(
        stored(by_shard.applyInArrow(write_group, "shard int")), prefix, num_shards
    )


def write_shard(
    prefix: str,
    shard: int,
    keys: np.ndarray,
    values: np.ndarray,
    whole_keys: bool = False,
) -> None:
    """Write unique keys and their non-negative ``values`` columns as a single-shard volume.

    If ``whole_keys`` is true, fingerprints are not truncated to 32 bits.
    """
    fingerprints = (keys >> 16).astype(np.uint64 if whole_keys else np.uint32)
    order = np.argsort(keys << 48 | fingerprints)
    codes, unique_hashes = pd.factorize(hash_columns(values))
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    arrays = [
        ragged.bounds(np.bincount(keys.astype(np.uint16), minlength=_BUCKETS)).astype(
            np.int32
        ),
        fingerprints[order],
        codes.astype(np.min_scalar_type(len(unique_hashes)))[order],
        values[:, unique_indices].T.astype(np.min_scalar_type(values.max())),
    ]
    aligned = [array.tobytes() + bytes(-array.nbytes % 8) for array in arrays]
    layout = [
        *ragged.bounds([*map(len, aligned)])[:-1],
        *(array.itemsize for array in arrays),
    ]
    with task_files.publishing(_shard_path(prefix, shard)) as sink:
        sink.write(b"".join([*aligned, np.array(layout, np.int64).tobytes()]))


def pack_shards(shards_df: DataFrame, prefix: str, num_shards: int) -> list[int]:
    """Pack each ``shard`` listed in a materialised DataFrame into its volume; return volume IDs."""
    volume_size = _shards_per_volume(num_shards)
    volumes_df = shards_df.groupBy(F.expr(f"shard div {volume_size}")).agg(
        F.collect_list("shard")
    )
    volumes_df = volumes_df.toDF("volume", "shards")

    def write_volumes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                write_volume(prefix, row["volume"], volume_size, row["shards"])
            yield batch.select(["volume"])

    def delete_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["shards"].flatten().to_pylist():
                task_files.delete_if_exists(_shard_path(prefix, shard))
            yield batch.select(["volume"])

    # Delete shard files only after all volumes are written, so that any task can be retried.
    for step in (write_volumes, delete_shards) if volume_size > 1 else ():
        partitioned_df = volumes_df.repartitionById(
            VOLUMES, F.col("volume").cast("int")
        )
        map_batches(partitioned_df, step, "volume long").collect()
    return sorted(row.volume for row in volumes_df.select("volume").collect())


def write_volume(
    prefix: str, volume: int, size: int, shard_ids: Collection[int]
) -> None:
    """Concatenate the given shards into a volume with capacity for ``size`` shards."""
    layouts = np.zeros((size, _LAYOUT_FIELDS), np.int64)
    with task_files.publishing(_volume_path(prefix, volume)) as sink:
        for shard in sorted(shard_ids):
            content = task_files.read_bytes(_shard_path(prefix, shard))
            layouts[shard % size] = np.frombuffer(content, np.int64)[-_LAYOUT_FIELDS:]
            layouts[shard % size, : _LAYOUT_FIELDS // 2] += sink.tell()
            sink.write(content)
        sink.write(layouts.T.tobytes())


class ShardedHashTable:
    """Reader for the hash table under a path prefix. Volumes are memory-mapped on first use."""

    def __init__(
        self, prefix: str, num_shards: int, volumes: Collection[int], columns: int
    ) -> None:
        self._shards = num_shards
        self._size = _shards_per_volume(num_shards)
        self._columns = columns
        path_fn = _volume_path if self._size > 1 else _shard_path
        self._files = {volume: path_fn(prefix, volume) for volume in volumes}
        self._mapped: dict[int, _Volume] = {}

    def __getstate__(self) -> dict:
        return {**vars(self), "_mapped": {}}

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the value columns for ``keys``, with zeros for missing keys."""
        volumes, shard_slots = np.divmod(get_shard_ids(keys, self._shards), self._size)
        order = np.argsort(volumes.astype(np.uint16), kind="stable")
        starts = np.flatnonzero(ragged.run_start_mask(volumes[order]))
        result = np.zeros((len(keys), self._columns), np.int64)
        for volume, indices in zip(
            volumes[order[starts]].tolist(), np.split(order, starts[1:])
        ):
            if volume in self._files:
                for hits, values in self._search(
                    volume, shard_slots[indices], keys[indices]
                ):
                    result[indices[hits]] = values
        return result.T

    def _search(
        self, volume: int, shard_slots: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple]:
        if volume not in self._mapped:
            self._mapped[volume] = _Volume(
                self._files[volume], self._size, self._columns
            )
        return self._mapped[volume].search(shard_slots.astype(np.int64), keys)


class _Volume:
    """A memory-mapped volume, exposed as typed array views and each shard's offsets into them."""

    def __init__(self, file: str, num_shards: int, columns: int) -> None:
        data = np.frombuffer(task_files.memory_map(file), np.int64)
        byte_offsets, item_sizes = data[-_LAYOUT_FIELDS * num_shards :].reshape(
            2, -1, num_shards
        )
        self._starts = byte_offsets // np.maximum(item_sizes, 1)
        self._directories = data.view("i4")
        self._fingerprints = data.view(f"u{item_sizes[1].max()}")
        # Code and value item sizes can vary between shards, and are zero for a missing shard.
        formats, self._format_of = np.unique(
            item_sizes[2:].T, axis=0, return_inverse=True
        )
        self._formats = {
            format_id: (
                data.view(f"u{code_size}"),
                sliding_window_view(data.view(f"u{value_size}"), columns),
            )
            for format_id, (code_size, value_size) in enumerate(formats)
            if code_size
        }

    def search(self, shard_slots: np.ndarray, keys: np.ndarray) -> Iterator[tuple]:
        """Binary-search each key's shard, yielding matched key indices and values per format."""
        directory_starts, fingerprint_starts, code_starts, value_starts = self._starts
        fingerprints = self._fingerprints
        fingerprint_starts = fingerprint_starts.take(shard_slots)
        buckets = directory_starts.take(shard_slots) + keys.astype(np.uint16)
        pos = fingerprint_starts + self._directories.take(buckets)
        last = fingerprint_starts + self._directories[1:].take(buckets) - 1
        is_nonempty = pos <= last
        targets = (keys >> 16).astype(fingerprints.dtype)
        for power in reversed(range(int((last - pos).max(initial=0)).bit_length())):
            probe = np.minimum(pos + 2**power, last)
            pos += (probe - pos) * (fingerprints.take(probe) <= targets)
        is_hit = is_nonempty & (fingerprints.take(pos) == targets)
        for format_id, (all_codes, all_rows) in self._formats.items():
            hits = np.flatnonzero(
                is_hit & (self._format_of == format_id).take(shard_slots)
            )
            hit_slots = shard_slots.take(hits)
            codes = all_codes.take(
                code_starts.take(hit_slots) + (pos - fingerprint_starts).take(hits)
            ).astype(np.int64)
            yield hits, all_rows[
                value_starts.take(hit_slots) + codes * all_rows.shape[1]
            ]


def _shards_per_volume(num_shards: int) -> int:
    return math.ceil(num_shards / VOLUMES)


def _shard_path(prefix: str, shard: int) -> str:
    return f"{prefix}-{shard:07d}.shard"


def _volume_path(prefix: str, volume: int) -> str:
    return f"{prefix}-{volume:03d}.volume"
