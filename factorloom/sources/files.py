"""Hadoop file system helpers for small metadata files (schemas, commit records, stage markers)."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def resolve_in_task(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a :func:`qualify_path` URI in a Python worker."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI that resolves identically on every node."""
    filesystem, path = resolve(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def absolute(spark: SparkSession, location: str) -> str:
    """Like :func:`qualify_path`, but not percent-encoded, as Spark's readers and writers expect."""
    filesystem, path = resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists or, for a glob pattern, matches any path."""
    filesystem, path = resolve(spark, location)
    return filesystem.exists(path) or bool(filesystem.globStatus(path))


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing directory."""
    filesystem, path = resolve(spark, location)
    return filesystem.isDirectory(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing file."""
    filesystem, path = resolve(spark, location)
    return filesystem.isFile(path)


def contains_only_matching(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether the directory exists and all of its entries match the glob pattern."""
    filesystem, path = resolve(spark, folder)
    if not filesystem.isDirectory(path):
        return False
    matches = filesystem.globStatus(resolve(spark, f"{folder}/{pattern}")[1])
    return len(matches or ()) == len(filesystem.listStatus(path))


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file, a directory tree or all paths matching a glob pattern."""
    filesystem, path = resolve(spark, location)
    matches = filesystem.globStatus(path) or ()
    return sum(
        filesystem.getContentSummary(match.getPath()).getLength() for match in matches
    )


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return the location plus a hash of its data files' paths, sizes and mtimes. Opens no files."""
    if not exists(spark, location):
        raise FileNotFoundError(f"nothing at {location}")
    listing = spark.read.load(location, format="binaryFile", recursiveFileLookup=True)
    digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return f"{location}#{listing.agg(digest).first()[0]}"


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding dotfiles, or ``[]`` if it is missing."""
    filesystem, path = resolve(spark, folder)
    if not filesystem.exists(path):
        return []
    names = (status.getPath().getName() for status in filesystem.listStatus(path))
    return sorted(name for name in names if not name.startswith("."))


def get_last_numbered_name(spark: SparkSession, folder: str) -> str | None:
    """Return the last sorted name that starts with a digit, fetching only that one from the JVM."""
    filesystem, pattern = resolve(spark, f"{folder}/[0-9]*")
    sorted_statuses = filesystem.globStatus(pattern)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = resolve(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small new file, so that readers never see a partial write."""
    filesystem, path = resolve(spark, location)
    _, temp_path = resolve(
        spark, f"{location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(f"another writer has already created {location}")
