"""Table I/O. Paths ending in ``.parquet`` are Parquet; all others are CSV with a header."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from factorloom.functions.columns import quoted
from factorloom.session import run_concurrently
from factorloom.sources import files

# Unquoted empty fields are null regardless of nullValue. Setting it to a character that never
# appears in the data only stops Spark from also reading quoted empty strings as null.
# With enforceSchema disabled, each file's header must match the schema's column names and order.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\uffff",
    "enforceSchema": "false",
}

_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Multiline CSV is not splittable (one task reads each file), so keep files small.
    "maxRecordsPerFile": "500000",
}
_SCHEMA_FILE = "_schema.json"
_BUCKETS_FILE = "_buckets.json"
_BUCKET_BYTES = 128 * 2**20
_TABLE_FILES_GLOB = "{part-*,_SUCCESS,_schema.json,_buckets.json,_temporary,.*.crc,.draft-*,.spark-staging-*}"

# Schema inference would read company IDs as numbers, and cannot infer the type of an empty column.
_KNOWN_TYPES = {
    **dict.fromkeys(
        ("date", "stock_ticker", "cik", "form_type", "tone_label"), StringType()
    ),
    **dict.fromkeys(("url", "filing_url", "html", "xml"), StringType()),
    **dict.fromkeys(("model_name", "feature", "token", "kind", "file"), StringType()),
    **dict.fromkeys(
        ("line_id", "bar_id", "event_id", "fetch_id", "year", "month"), LongType()
    ),
}
_KNOWN_NUMERIC_COLUMNS = (
    "stock_exret predicted_return sentiment weight price close rf sp_ret".split()
)

# Other tools write NaN, NA and infinity in forms that Spark's schema inference does not recognize.
_NUMBER_PATTERN = (
    r"(?i)\A\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan|na)\s*\z"
)


class BucketSpec(NamedTuple):
    """A bucketing layout with one file per hash bucket of ``keys``, sorted by those keys.

    A join on exactly these keys avoids shuffling the table. Each bucket is read by a single task,
    so the keys should be nearly unique, and ``count`` should scale with the table size.
    """

    count: int
    keys: tuple[str, ...]


def estimate_bucket_count(spark: SparkSession, source_path: str) -> int:
    """Estimate a bucket count from the source size: one per 128 MB, and at least one per core."""
    num_splits = -(-files.size_in_bytes(spark, source_path) // _BUCKET_BYTES)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(num_splits, spark.sparkContext.defaultParallelism), max_buckets)


def is_parquet(path: str) -> bool:
    """Return whether the path refers to a Parquet table."""
    return path.rstrip("/").endswith(".parquet")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a Parquet or CSV table.

    CSV written by :func:`write_table` has a sidecar file with its schema and a multiline flag, so
    files stay splittable unless a value contains a newline. For other CSV, pass ``schema`` to skip
    schema inference, and ``multiline`` if quoted values contain newlines. The read fails if a
    file's header does not match the table's columns.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    if is_parquet(path):
        if schema is None and (buckets := read_bucket_spec(spark, path)):
            return _read_bucketed_table(spark, path, buckets)
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    reader = spark.read.options(**CSV_READ_OPTIONS, multiLine=multiline)
    if files.is_directory(spark, path) and files.exists(
        spark, f"{path}/{_SCHEMA_FILE}"
    ):
        metadata = json.loads(files.read_text(spark, f"{path}/{_SCHEMA_FILE}"))
        options = {"multiLine": metadata.get("multiline", True), "lineSep": "\n"}
        return reader.csv(path, schema or StructType.fromJson(metadata), **options)
    return reader.csv(path, schema) if schema else _read_untyped_csv(reader, path)


def read_bucket_spec(spark: SparkSession, path: str) -> BucketSpec | None:
    """Return the bucket spec saved by :func:`write_table`, or None if there is none."""
    if not files.is_file(spark, f"{path}/{_BUCKETS_FILE}"):
        return None
    metadata = json.loads(files.read_text(spark, f"{path}/{_BUCKETS_FILE}"))
    return BucketSpec(metadata["count"], tuple(metadata["keys"]))


@contextmanager
def _temp_catalog_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary catalog table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it does not
    delete the data files.
    """
    name = f"factorloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _read_bucketed_table(
    spark: SparkSession, path: str, buckets: BucketSpec
) -> DataFrame:
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{path}/{_SCHEMA_FILE}"))
    )
    keys = ", ".join(map(quoted, buckets.keys))
    location = files.absolute(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet CLUSTERED BY ({keys})"
            f" SORTED BY ({keys}) INTO {buckets.count:d} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


def _write_bucketed_table(df: DataFrame, path: str, buckets: BucketSpec) -> None:
    spark, (count, keys) = df.sparkSession, buckets
    writer = df.repartition(count, *keys).write.bucketBy(count, *keys).sortBy(*keys)
    with _temp_catalog_name(spark) as name:
        writer.saveAsTable(
            name, "parquet", "overwrite", path=files.absolute(spark, path)
        )
    # Save the schema separately because an empty table has no data file to read it from.
    files.write_text_atomic(spark, f"{path}/{_SCHEMA_FILE}", df.schema.json())
    files.write_text_atomic(
        spark, f"{path}/{_BUCKETS_FILE}", json.dumps(buckets._asdict())
    )


def _read_untyped_csv(reader: DataFrameReader, path: str) -> DataFrame:
    inferred = reader.csv(path, inferSchema=True)
    string_cols = [
        name
        for name, dtype in inferred.dtypes
        if dtype == "string" and name not in _KNOWN_TYPES
    ]
    numeric_cols = {
        *_KNOWN_NUMERIC_COLUMNS,
        *_find_numeric_columns(inferred, string_cols),
    }
    types = {**_KNOWN_TYPES, **dict.fromkeys(numeric_cols, StringType())}
    fields = [
        StructField(f.name, types.get(f.name, f.dataType)) for f in inferred.schema
    ]
    casts = {
        n: F.col(quoted(n)).try_cast("double")
        for n in inferred.columns
        if n in numeric_cols
    }
    df = reader.csv(path, StructType(fields))
    return df.withColumns(casts) if casts else df


def _find_numeric_columns(df: DataFrame, texts: Sequence[str]) -> list[str]:
    """Return the string columns in ``texts`` that contain only numeric values or nulls."""
    if not texts:
        return []
    non_numeric_counts = df.agg(
        *(F.count_if(~F.col(quoted(name)).rlike(_NUMBER_PATTERN)) for name in texts)
    ).first()
    return [name for name, count in zip(texts, non_numeric_counts) if count == 0]


def write_table(df: DataFrame, path: str, buckets: BucketSpec | None = None) -> None:
    """Write a table so that all values round-trip, including whitespace and nulls.

    An existing table at the path is overwritten, but the write fails if the path contains anything
    else. Parquet can be bucketed with ``buckets``, and later sessions read it as a bucketed table.
    """
    spark = df.sparkSession
    if buckets and not is_parquet(path):
        raise ValueError(f"only Parquet can be stored in buckets, not {path}")
    if files.exists(spark, path) and not files.contains_only_matching(
        spark, path, _TABLE_FILES_GLOB
    ):
        raise FileExistsError(f"{path} exists and is not just an earlier table")
    if buckets:
        _write_bucketed_table(df, path, buckets)
        return
    if is_parquet(path):
        df.write.mode("overwrite").parquet(path)
        return
    string_cols = [quoted(name) for name, dtype in df.dtypes if dtype == "string"]
    has_newline = F.concat_ws("", *string_cols).rlike(r"[\r\n]")
    observation = Observation()
    observed_df = df.observe(
        observation, F.count_if(has_newline).alias("multiline_rows")
    )
    observed_df.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)
    multiline = (
        observation.get["multiline_rows"] > 0 or not "".join(df.columns).isprintable()
    )
    metadata = {**df.schema.jsonValue(), "multiline": multiline}
    files.write_text_atomic(spark, f"{path}/{_SCHEMA_FILE}", json.dumps(metadata))


def write_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite several tables concurrently. ``tables`` maps each path to its DataFrame."""
    run_concurrently(
        spark, [partial(write_table, df, path) for path, df in tables.items()]
    )


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and read it back, so that downstream steps do not recompute it."""
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, with a known size and no Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], struct).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
