"""Binary file I/O on shared storage from Spark tasks. Locations are fully qualified URIs."""

from __future__ import annotations

import fcntl
import hashlib
import os
import pickle
import shutil
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import SparkSession

from factorloom.llm import ragged
from factorloom.sources import files

CACHE_SHARE = 0.5


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise ``FileExistsError`` if it is not empty."""
    if files.list_directory(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem, path = files.resolve(spark, folder)
    filesystem.mkdirs(path)
    return files.qualify_path(spark, folder).rstrip("/")


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so a retried task can safely rewrite it."""
    filesystem, path = files.resolve_in_task(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink:
        yield sink
    filesystem.move(temp_path, path)


def read_bytes(uri: str) -> bytes:
    """Read the entire contents of a file."""
    filesystem, path = files.resolve_in_task(uri)
    with filesystem.open_input_file(path) as source:
        return source.read()


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray | pa.Array]) -> None:
    """Write flat arrays of any lengths to one Arrow IPC file, readable with :func:`mmap_arrays`."""
    batch = pa.record_batch(
        {name: ragged.to_lists(a, [len(a)]) for name, a in arrays.items()}
    )
    with publishing(uri) as sink, pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)


def mmap_arrays(uri: str) -> dict[str, pa.Array]:
    """Memory-map the arrays written by :func:`write_arrays`. Pages are read only on access."""
    batch = pa.ipc.open_file(memory_map(uri)).get_batch(0)
    return {name: batch[name].values for name in batch.column_names}


def write_object(uri: str, value: object) -> None:
    """Pickle an object consisting mostly of NumPy arrays, readable with :func:`mmap_object`."""
    buffers: list[pickle.PickleBuffer] = []
    header = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    parts = [header, *(buffer.raw() for buffer in buffers)]
    write_arrays(
        uri, {str(i): np.frombuffer(part, np.uint8) for i, part in enumerate(parts)}
    )


def mmap_object(uri: str) -> Any:
    """Unpickle an object with its arrays memory-mapped, so they use no private worker memory."""
    header, *buffers = (array.to_numpy() for array in mmap_arrays(uri).values())
    return pickle.loads(header, buffers=buffers)


def delete_if_exists(uri: str) -> None:
    """Delete a temporary file written by this job, unless an earlier attempt already deleted it."""
    filesystem, path = files.resolve_in_task(uri)
    with suppress(FileNotFoundError):
        filesystem.delete_file(path)


def memory_map(uri: str) -> pa.Buffer:
    """Memory-map an immutable file so that all workers on a machine share its pages.

    Files on a locally mounted file system are mapped in place. Remote files are first downloaded,
    once, to an executor-local cache. When the cache would exceed ``CACHE_SHARE`` of the disk, the
    least recently mapped files are evicted.
    """
    filesystem, path = files.resolve_in_task(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return _mapped(path)
    cache_dir = Path(SparkFiles.getRootDirectory(), "factorloom-copies").absolute()
    cache_dir.mkdir(exist_ok=True)
    cached_file = cache_dir / f"{hashlib.sha256(uri.encode()).hexdigest()}.copy"
    with open(cache_dir / "lock", "w") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        if not cached_file.exists():
            _evict_cached_files(cache_dir, filesystem.get_file_info(path).size)
            with filesystem.open_input_stream(path) as source, publishing(
                str(cached_file)
            ) as sink:
                sink.upload(source)
        os.utime(cached_file, ns=(time.time_ns(),) * 2)
        return _mapped(str(cached_file))


def _mapped(path: str) -> pa.Buffer:
    with pa.memory_map(path) as source:
        return source.read_buffer()


def _evict_cached_files(cache_dir: Path, size: int) -> None:
    remaining_bytes = CACHE_SHARE * shutil.disk_usage(cache_dir).total - size
    for cached_file in sorted(
        cache_dir.glob("*.copy"), key=lambda path: -path.stat().st_mtime_ns
    ):
        remaining_bytes -= cached_file.stat().st_size
        if remaining_bytes < 0:
            cached_file.unlink()
