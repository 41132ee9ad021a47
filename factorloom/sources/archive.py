"""Readers for a download archive with one directory per document kind and one file per fetch."""

from __future__ import annotations

import fnmatch
import os
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, product

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from factorloom.functions.columns import require_columns
from factorloom.sources import files
from factorloom.sources.tables import create_local_df
from factorloom.workspace import materialize_to_parquet

# Maps each document kind to (table name, request key columns, content column).
PAGE_TABLES = {
    "lookup": ("company_pages", ("stock_ticker",), "html"),
    "feed": ("filing_feeds", ("cik", "form_type"), "xml"),
    "filing": ("filing_pages", ("url",), "html"),
}

_FILES_PER_TASK = 20_000
_BYTES_PER_TASK = 128 * 2**20
_BATCH_BYTES = 16 * 2**20
_LISTING_TASKS_PER_CORE = 8


def list_archive(spark: SparkSession, root: str) -> DataFrame:
    """List ``path``, ``kind``, ``fetch_id`` and ``n_bytes`` for :func:`read_archive`'s files."""
    uri, listing = _list_files(spark, root)
    return listing.select(*_file_metadata_columns(uri))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read ``<kind>/<fetch id>[.suffix]`` files, one row per file, content unmodified.

    Returns ``path``, ``kind``, ``fetch_id``, ``n_bytes`` and the UTF-8 ``body``. ``fetch_id`` is
    null for non-numeric file names. Names that start with a dot or an underscore are skipped.
    ``root`` may contain the glob wildcards ``*``, ``?``, ``[ab]`` and ``{a,b}``.

    Directories are listed on the executors, and the listing is materialized and repartitioned for
    reading, so no per-file data is collected to the driver. An object store returns a directory's
    entire listing at once, so split archives with many millions of files across several
    directories, such as ``<day>/<kind>``.
    """
    uri, listing = _list_files(spark, root)
    file_count, total_bytes = listing.agg(F.count("*"), F.sum("n_bytes")).first()
    num_partitions = max(
        file_count // _FILES_PER_TASK, (total_bytes or 0) // _BYTES_PER_TASK
    )
    return _with_file_contents(listing, uri, num_partitions).select(
        *_file_metadata_columns(uri), "body"
    )


def read_fetches(manifest: DataFrame, root: str, kind: str) -> DataFrame:
    """Build the page table for one document kind from a manifest with one row per fetch.

    Each row has ``kind``, ``fetch_id``, ``fetched_at`` and the request key columns. Its document is
    read from ``<root>/<kind>/<fetch id>``, unless a ``file`` column overrides the name. A missing
    file indicates a failed fetch and yields null content; an empty file yields an empty page. Each
    task opens the files for its own rows, so the archive is never listed and no content is shuffled.
    """
    spark, (_, request_columns, content_column) = (
        manifest.sparkSession,
        PAGE_TABLES[kind],
    )
    columns = ["fetch_id", *request_columns, "fetched_at"]
    require_columns(manifest, ["kind", *columns], "the manifest")
    if not files.is_directory(spark, root):
        raise FileNotFoundError(f"no archive at {root}")
    kind_uri = files.qualify_path(spark, f"{root}/{kind}")
    name_columns = [
        F.col(c).cast("string") for c in ("file", "fetch_id") if c in manifest.columns
    ]
    fetches = manifest.filter(F.col("kind") == kind).select(
        *columns, F.coalesce(*name_columns).alias("file")
    )
    pages = _with_file_contents(fetches, kind_uri, fetches.count() // _FILES_PER_TASK)
    return pages.select(*columns, F.col("body").alias(content_column))


def _file_metadata_columns(uri: str) -> list[Column]:
    path = F.concat(F.lit(f"{uri}/"), "file")
    parts = F.split(path, "/")
    return [
        path.alias("path"),
        F.element_at(parts, -2).alias("kind"),
        F.substring_index(F.element_at(parts, -1), ".", 1)
        .try_cast("bigint")
        .alias("fetch_id"),
        F.col("n_bytes"),
    ]


def _list_files(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """Return the URI of the root's non-glob prefix and a listing of ``file`` and ``n_bytes``.

    Traverses breadth-first, one job per level, distributing each level's directories across tasks.
    """
    base, patterns = root.rstrip("/"), []
    while re.search(r"[*?\[{]", base) or files.is_file(spark, base):
        base, _, segment = base.rpartition("/")
        base, patterns = base or ".", [segment, *patterns]
    if not files.is_directory(spark, base):
        raise FileNotFoundError(f"no archive at {root}")
    uri = files.qualify_path(spark, base).rstrip("/")
    max_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    directories = create_local_df(spark, [("",)], "file string")
    level_listings = []
    while directory_count := directories.count():
        list_entries = partial(
            _list_folders, uri=uri, pattern=patterns.pop(0) if patterns else "*"
        )
        repartitioned = directories.repartition(min(directory_count, max_tasks))
        entries = materialize_to_parquet(
            repartitioned.mapInArrow(list_entries, "file string, n_bytes long")
        )
        directories = entries.filter(F.col("n_bytes").isNull())
        level_listings.append(entries.limit(0) if patterns else entries.dropna())
    return uri, reduce(DataFrame.union, level_listings)


def _list_folders(
    batches: Iterator[pa.RecordBatch], uri: str, pattern: str
) -> Iterator[pa.RecordBatch]:
    """Yield each directory's matching entries. Subdirectories have a null size and end in ``/``."""
    filesystem, base = files.resolve_in_task(uri)
    pattern_parts = enumerate(re.split("[{}]", pattern))
    alternatives = (part.split(",") if i % 2 else [part] for i, part in pattern_parts)
    name_regex = re.compile(
        "|".join(fnmatch.translate("".join(parts)) for parts in product(*alternatives))
    )
    entries = (
        (f"{directory}{name}{'/' if size is None else ''}", size)
        for batch in batches
        for directory in batch["file"].to_pylist()
        for name, size in _iter_entries(filesystem, f"{base}/{directory}")
        if name_regex.match(name) and not name.startswith((".", "_"))
    )
    for chunk in batched(entries, _FILES_PER_TASK):
        names, sizes = zip(*chunk)
        yield pa.record_batch(
            {"file": pa.array(names), "n_bytes": pa.array(sizes, pa.int64())}
        )


def _iter_entries(
    filesystem: fs.FileSystem, directory: str
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(name, size)`` pairs. Local directory listings are streamed, regardless of size."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(directory) as entries:
            yield from (
                (e.name, None if e.is_dir() else e.stat().st_size) for e in entries
            )
    else:
        entries = filesystem.get_file_info(fs.FileSelector(directory))
        yield from ((e.base_name, e.size if e.is_file else None) for e in entries)


def _with_file_contents(df: DataFrame, base_uri: str, num_partitions: int) -> DataFrame:
    """Add a ``body`` column with the contents of each row's ``file``, or null if it is missing."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = files.resolve_in_task(base_uri)
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for rows_read, name in enumerate(batch["file"].to_pylist(), start=1):
                try:
                    with filesystem.open_input_file(f"{path}/{name}") as file:
                        bodies.append(file.read())
                    buffered_bytes += len(bodies[-1])
                except FileNotFoundError:
                    bodies.append(None)
                if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                    batch_slice = batch[rows_read - len(bodies) : rows_read]
                    yield batch_slice.append_column(
                        "body", pa.array(bodies, pa.binary())
                    )
                    bodies, buffered_bytes = [], 0

    num_partitions = max(
        num_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    schema = StructType([*df.schema, StructField("body", BinaryType())])
    contents_df = df.repartition(num_partitions, "file").mapInArrow(read_files, schema)
    return contents_df.withColumn("body", F.col("body").cast("string"))
