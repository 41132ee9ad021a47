"""Utilities for keeping intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from factorloom.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# By default, Parquet checks page and row group sizes only after at least 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

# Thread ID -> stack of open scopes (innermost last), each listing the directories created in it.
_SCRATCH_SCOPES: dict[int, list[list[str]]] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or current_dir
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="factorloom-")
        filesystem, path = files.resolve(spark, f"file://{checkpoint_dir}")
        filesystem.deleteOnExit(path)
    if current_dir is None or urlsplit(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory in shared storage, deleted when its scope or the application ends."""
    scratch_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    filesystem, path = files.resolve(spark, scratch_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    if scopes := _SCRATCH_SCOPES.get(threading.get_ident()):
        scopes[-1].append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the block.

    Any data needed after the block must be written elsewhere before it exits.
    """
    scopes = _SCRATCH_SCOPES.setdefault(threading.get_ident(), [])
    scopes.append([])
    try:
        yield
    finally:
        for scratch_dir in scopes.pop():
            remove_scratch_dir(spark, scratch_dir)


def remove_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    """Delete a directory created by :func:`create_scratch_dir` early. Other paths are ignored."""
    filesystem, path = files.resolve(spark, scratch_dir)
    if filesystem.cancelDeleteOnExit(path):
        filesystem.delete(path, True)


def materialize_to_parquet(
    df: DataFrame, by: str | None = None, large_rows: bool = False
) -> DataFrame:
    """Materialize ``df`` as Parquet, so that joins are planned using its actual size.

    ``by`` partitions the output by that column, which enables partition pruning. Set ``large_rows``
    for rows of up to several megabytes to write small row groups, since a scan loads a whole group.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'table')}/rows.parquet"
    df.write.options(**(_SMALL_ROW_GROUP_OPTIONS if large_rows else {})).parquet(
        path, partitionBy=by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed from lineage.

    ``eager`` can be disabled if the block's first action scans ``df`` once and no other action
    runs concurrently.
    """
    df.persist()
    try:
        if eager:
            df.count()
        yield df
    finally:
        df.unpersist()
