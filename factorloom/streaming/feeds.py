"""File-based streaming sources and the sinks that store streaming results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from factorloom.functions.dates import to_date_column
from factorloom.sources.tables import CSV_READ_OPTIONS, is_parquet, read_table

DEFAULT_BATCH_BYTES = 16 * 2**30


@dataclass(frozen=True)
class Feed:
    """A landing directory: Parquet if its name ends in ``.parquet``, otherwise CSV with headers.

    Files are processed in arrival order, up to ``batch_bytes`` per micro-batch; jobs that depend
    on row order read all available files at once. If ``schema`` is omitted, it is inferred from
    the existing files. A CSV file is split across tasks unless ``multiline`` is set.
    """

    path: str
    schema: StructType | str | None = None
    batch_bytes: int | None = DEFAULT_BATCH_BYTES
    multiline: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        schema = (
            self.schema or read_table(spark, self.path, multiline=self.multiline).schema
        )
        reader = spark.readStream.schema(schema)
        if self.batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        if is_parquet(self.path):
            return reader.parquet(self.path)
        return reader.options(**CSV_READ_OPTIONS).csv(
            self.path, multiLine=self.multiline
        )

    def read_documents(self, spark: SparkSession) -> DataFrame:
        """Read a stream of markup documents in multiline mode, since they contain newlines."""
        return replace(self, multiline=True).read(spark)

    def read_dated(self, spark: SparkSession) -> DataFrame:
        """Read the stream, parse its ``date`` column and drop rows without a valid date."""
        stream_df = self.read(spark)
        return stream_df.withColumn("date", to_date_column(stream_df)).dropna(
            subset=["date"]
        )


def start_append_stream(
    stream_df: DataFrame, table: str, interval: str | None
) -> StreamingQuery:
    """Append each row exactly once to a Parquet table."""
    return _start_query(
        stream_df.writeStream.format("parquet").option("path", table), table, interval
    )


def start_merge_stream(
    stream_df: DataFrame,
    table: str,
    merge_fn: Callable[[str, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``merge_fn(batch_name, batch_df)`` for each micro-batch.

    A batch that is replayed after a restart keeps the same name.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_fn(f"batch-{batch_id}", batch_df)

    return _start_query(
        stream_df.writeStream.foreachBatch(process_batch), table, interval
    )


def _start_query(
    writer: DataStreamWriter, table: str, interval: str | None
) -> StreamingQuery:
    """Start the query. Without an interval, it processes the available files and then stops.

    The checkpoint is stored inside the table directory, so the two cannot be mismatched.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{table}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def pre_deduplicate(
    stream_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate each Arrow batch, keeping the first row per key in ``order_by`` order.

    Spark's stateful operators have no map-side combine. This step prevents the duplicates of a
    hot key from all being shuffled to the task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(order_by)
            indexed_keys = pa.table(sorted_batch.select(keys)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield sorted_batch.take(first_indices["place_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
