"""Versioned Parquet tables that incremental jobs append or merge batches into.

Data files are always written to a new folder. A commit record listing the table's folders is then
published atomically. A failure at any point therefore leaves the previous version readable, and
each batch is applied at most once. Concurrent writers are not supported. Superseded files are not
deleted, but :func:`list_superseded_folders` lists them.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.operators.keys import latest_per_key
from factorloom.sources import files

DEFAULT_PARTITION_MONTHS = 12

_MAX_FILES_PER_TASK = 3
_VERSION_COLUMN = "_version"

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


def month_partition_expr(column: str, months: int = DEFAULT_PARTITION_MONTHS) -> str:
    """Return a SQL expression that partitions a date column into ranges of ``months`` months."""
    return f"(year({column}) * 12 + month({column}) - 1) div {months}"


@dataclass(frozen=True)
class _VersionedTable:
    spark: SparkSession
    root: str

    def has_merged(self, batch_id: str) -> bool:
        """Return whether this batch has already been committed to the table."""
        return files.exists(
            self.spark, f"{self.root}/commits/*-{_hash_batch_id(batch_id)}"
        )

    def _commit(
        self, version: int, batch_id: str, schema: StructType, **metadata: object
    ) -> None:
        record = json.dumps(
            {"delivery": batch_id, "schema": schema.jsonValue(), **metadata}
        )
        name = f"{version:010d}-{_hash_batch_id(batch_id)}"
        files.write_text_atomic(self.spark, f"{self.root}/commits/{name}", record)


@dataclass(frozen=True)
class AppendTable(_VersionedTable):
    """A merge-on-read table for keys without a date, where each batch writes only its own rows.

    If ``key`` is set, reads return the latest row per key. Once the table has ``max_folders``
    folders, an append also compacts the newest folders of similar size (size-tiered compaction), so
    a row is rewritten only when its folder doubles in size.
    """

    schema: str
    key: Sequence[str] = ()
    max_folders: int = 32

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to the key columns in ``among``."""
        _, commit = _read_latest_commit(self.spark, self.root)
        df = self._versions(commit["folders"].values() if commit else ())
        if among is not None:
            df = df.join(among, among.columns, "left_semi").select(df.columns)
        return _resolve_latest_rows(df, self.key)

    def append(self, batch_id: str, df: DataFrame) -> None:
        """Append new rows or new row versions. ``df`` must have at most one row per key."""
        self.prepare(batch_id, df)()

    def prepare(self, batch_id: str, df: DataFrame) -> Callable[[], None]:
        """Stage an :meth:`append` and return a callback that commits it, making it visible.

        This lets several tables be written concurrently and still be committed in order.
        """
        if self.has_merged(batch_id):
            return lambda: None
        version, commit = _read_latest_commit(self.spark, self.root)
        folders = commit["folders"] if commit else {}
        staged = df.withColumn(_VERSION_COLUMN, F.lit(version + 1)).to(
            self._stored_schema
        )
        if len(folders) >= self.max_folders:
            staged = staged.union(self._versions(self._take_newest(folders)))
            staged = (
                latest_per_key(staged, self.key, _VERSION_COLUMN)
                if self.key
                else staged
            )
        target = f"{_new_data_path(version + 1)}/part=0"
        staged.hint("rebalance").write.parquet(f"{self.root}/{target}")
        folders[str(version + 1)] = target
        metadata = {"key": list(self.key), "folders": folders}
        return partial(self._commit, version + 1, batch_id, staged.schema, **metadata)

    @property
    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, {_VERSION_COLUMN} long")

    def _versions(self, folders: Collection[str]) -> DataFrame:
        return _read_folders(self.spark, self.root, folders, self._stored_schema)

    def _take_newest(self, folders: dict[str, str]) -> list[str]:
        to_compact, total_size = [], 0
        for version, folder in reversed(list(folders.items())):
            size = files.size_in_bytes(self.spark, f"{self.root}/{folder}")
            if len(to_compact) > 1 and size > total_size:
                break
            to_compact.append(folders.pop(version))
            total_size += size
        return to_compact


@dataclass(frozen=True)
class MergeTable(_VersionedTable):
    """A copy-on-write table for dated rows, where a merge rewrites only the affected partitions.

    ``partition`` is a SQL expression over key columns that must yield a low-cardinality, non-null
    integer.
    """

    partition: str

    def merge(self, batch_id: str, changes: DataFrame, combine: CombineFn) -> None:
        """Overwrite the affected partitions with ``combine(existing, changes)``."""
        if self.has_merged(batch_id):
            return
        version, commit = _read_latest_commit(self.spark, self.root)
        if commit and commit["partition"] != self.partition:
            raise ValueError(f"{self.root} is partitioned by {commit['partition']}")
        folders = commit["folders"] if commit else {}

        affected_parts = {
            str(row[0])
            for row in changes.selectExpr(self.partition).distinct().collect()
        }
        existing = _read_folders(
            self.spark,
            self.root,
            [folders[part] for part in affected_parts & folders.keys()],
            StructType.fromJson(commit["schema"]) if commit else changes.schema,
        )
        merged = combine(existing, changes)

        target = _new_data_path(version + 1)
        partitioned = merged.withColumn("part", F.expr(self.partition))
        if len(affected_parts) > _MAX_FILES_PER_TASK:
            partitioned = partitioned.hint("rebalance", "part")
        partitioned.write.partitionBy("part").parquet(f"{self.root}/{target}")
        folders = {
            part: folder
            for part, folder in folders.items()
            if part not in affected_parts
        }
        for name in files.list_directory(self.spark, f"{self.root}/{target}"):
            if name.startswith("part="):
                folders[name.removeprefix("part=")] = f"{target}/{name}"
        self._commit(
            version + 1,
            batch_id,
            merged.schema,
            partition=self.partition,
            folders=folders,
        )


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read a :class:`MergeTable` or :class:`AppendTable` as of its latest commit."""
    _, commit = _read_latest_commit(spark, root)
    if commit is None:
        raise FileNotFoundError(f"nothing has been merged into {root} yet")
    schema = StructType.fromJson(commit["schema"])
    df = _read_folders(spark, root, commit["folders"].values(), schema)
    return _resolve_latest_rows(df, commit.get("key"))


def list_superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List the partition folders superseded by later commits, for a retention job to delete."""
    version, commit = _read_latest_commit(spark, root)
    active_folders = set(commit["folders"].values()) if commit else set()
    return [
        f"{root}/data/{version_dir}/{part}"
        for version_dir in files.list_directory(spark, f"{root}/data")
        if int(version_dir.partition("-")[0]) <= version
        for part in files.list_directory(spark, f"{root}/data/{version_dir}")
        if part.startswith("part=")
        and f"data/{version_dir}/{part}" not in active_folders
    ]


def _resolve_latest_rows(df: DataFrame, key: Sequence[str] | None) -> DataFrame:
    return (latest_per_key(df, key, _VERSION_COLUMN) if key else df).drop(
        _VERSION_COLUMN
    )


def _new_data_path(version: int) -> str:
    return f"data/{version:010d}-{uuid.uuid4().hex[:8]}"


def _hash_batch_id(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()[:32]


def _read_latest_commit(spark: SparkSession, root: str) -> tuple[int, dict | None]:
    name = files.get_last_numbered_name(spark, f"{root}/commits")
    if name is None:
        return 0, None
    return int(name.partition("-")[0]), json.loads(
        files.read_text(spark, f"{root}/commits/{name}")
    )


def _read_folders(
    spark: SparkSession, root: str, folders: Collection[str], schema: StructType | str
) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(
        *(f"{root}/{folder}" for folder in folders)
    )
