"""Readers for study inputs that validate required columns and cast date columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.functions.columns import find_missing_columns, quoted, require_columns
from factorloom.functions.dates import date_from_parts, to_date_column, month_end
from factorloom.functions.numeric import finite_or_null
from factorloom.functions.tone import TONES
from factorloom.sources import files
from factorloom.sources.tables import (
    BucketSpec,
    is_parquet,
    read_table,
    read_bucket_spec,
)
from factorloom.study import STUDY_PERIOD, Period
from factorloom.workspace import materialize_to_parquet

_FACTOR_LIST_HEADER = "variable"
_MAX_FACTORS = 100_000
_MAX_REPORTED_DATES = 20
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 64 * 2**20


def read_panel(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = (),
    reused: bool = False,
    needed: Callable[[DataFrame], Column] | None = None,
) -> DataFrame:
    """Read a raw or cleaned stock panel, generating ``line_id`` in file order if it is missing.

    If ``reused`` is set, a CSV panel is parsed once and materialized to temporary Parquet, so later
    scans benefit from column pruning. ``needed`` takes the panel and returns a predicate that
    filters the rows before they are materialized.
    """
    panel = require_columns(
        read_table(spark, path), ["date", "stock_ticker", *required], path
    )
    if "line_id" not in panel.columns:
        return _with_row_numbers(panel, path, "line_id")
    if not reused or is_parquet(path):
        return panel
    return materialize_to_parquet(panel.filter(needed(panel)) if needed else panel)


def get_panel_bucket_spec(spark: SparkSession, path: str) -> BucketSpec | None:
    """Return the panel's bucket spec if it is bucketed by ticker and date, otherwise None."""
    buckets = read_bucket_spec(spark, path)
    return buckets if buckets and buckets.keys == ("stock_ticker", "date") else None


def read_holdings(spark: SparkSession, path: str) -> DataFrame:
    """Read positions by date. ``portfolio_id`` defaults to 0 if the column is missing."""
    holdings = require_columns(
        read_table(spark, path), ["date", "weight", "stock_exret"], path
    )
    if "portfolio_id" not in holdings.columns:
        holdings = holdings.withColumn("portfolio_id", F.lit(0).cast("bigint"))
    return holdings.withColumn("date", to_date_column(holdings))


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read price bars and their signals. ``bar_id`` defaults to ``line_id``, then to file order."""
    required = ["stock_ticker", "date", "close", "sentiment", "predicted_return"]
    bars = require_columns(read_table(spark, path), required, path)
    if "bar_id" not in bars.columns:
        bars = (
            bars
            if "line_id" in bars.columns
            else _with_row_numbers(bars, path, "line_id")
        )
        bars = bars.withColumnRenamed("line_id", "bar_id")
    return bars.withColumn("date", to_date_column(bars))


def read_sentiment(
    spark: SparkSession, path: str, required: Iterable[str] = ("sentiment",)
) -> DataFrame:
    """Read dated sentiment scores from an event table or a panel that includes sentiment."""
    scores = require_columns(
        read_table(spark, path), ["stock_ticker", "date", *required], path
    )
    return scores.withColumn("date", to_date_column(scores))


def read_market(
    spark: SparkSession, path: str, period: Period | None = STUDY_PERIOD
) -> DataFrame:
    """Read the benchmark as ``date``, ``rf`` and ``sp_ret``, with non-finite values set to null.

    If the file has ``year`` and ``month`` instead of ``date``, month-end dates are used to align
    with the panel. Duplicate dates are kept.
    """
    market = require_columns(read_table(spark, path), ["rf", "sp_ret"], path)
    if "date" in market.columns:
        date = to_date_column(market)
    elif not find_missing_columns(market, ["year", "month"]):
        date = month_end(date_from_parts("year", "month"))
    else:
        raise ValueError(f"{path} has neither a date column nor year and month")
    market = market.select(
        date.alias("date"), *(finite_or_null(c).alias(c) for c in ("rf", "sp_ret"))
    )
    return market.filter(period.contains() if period else F.col("date").isNotNull())


def read_benchmark(
    spark: SparkSession, path: str, period: Period | None = STUDY_PERIOD
) -> DataFrame:
    """Like :func:`read_market`, but raise on duplicate dates, which would fan out a date join."""
    market = read_market(spark, path, period)
    duplicates = (
        market.groupBy("date").count().filter(F.col("count") > 1).orderBy("date")
    )
    if dates := [str(row.date) for row in duplicates.take(_MAX_REPORTED_DATES + 1)]:
        preview = ", ".join(dates[:_MAX_REPORTED_DATES]) + (
            ", ..." if len(dates) > _MAX_REPORTED_DATES else ""
        )
        raise ValueError(f"{path} has several rows for these dates: {preview}")
    return market


def read_factor_list(spark: SparkSession, path: str) -> list[str]:
    """Return trimmed, deduplicated factor names in file order, skipping blanks and the header.

    The source is a text file with one name per line, or a Parquet table with ``line_no`` and
    ``variable`` columns. The names are used to select columns, so they are collected to a list.
    """
    if is_parquet(path):
        lines = read_table(spark, path)
    else:
        lines = spark.read.text(path, wholetext=True).select(
            F.posexplode(F.split("value", r"\r\n|\n|\r")).alias("line_no", "variable")
        )
    name = F.btrim("variable", F.lit(" \t\r\n\N{BYTE ORDER MARK}"))
    factors = lines.filter(~name.isin("", _FACTOR_LIST_HEADER)).select(
        "line_no", name.alias("name")
    )
    rows = factors.take(_MAX_FACTORS + 1)
    if len(rows) > _MAX_FACTORS:
        raise ValueError(
            f"{path} has over {_MAX_FACTORS} names and cannot be a list of columns"
        )
    return list(dict.fromkeys(row.name for row in sorted(rows)))


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a tone lexicon with one row per ``token`` and one weight column per tone."""
    required = ["token", *(f"w_{tone}" for tone in TONES)]
    return require_columns(read_table(spark, path), required, path).select(required)


def read_company_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored ticker lookup responses."""
    pages = read_table(spark, path, multiline=True)
    return require_columns(pages, ["fetch_id", "stock_ticker", "html"], path)


def read_filing_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored pages of each company's filing feed."""
    return _read_documents(spark, path, ["fetch_id", "cik", "form_type", "xml"])


def read_filing_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored filings, one row per fetch."""
    return _read_documents(spark, path, ["fetch_id", "url", "html"])


def _read_documents(spark: SparkSession, path: str, required: list[str]) -> DataFrame:
    """Read documents, repartitioning small tables across all cores because parsing is expensive."""
    documents = require_columns(read_table(spark, path, multiline=True), required, path)
    cores = spark.sparkContext.defaultParallelism
    if files.size_in_bytes(spark, path) < cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE:
        return documents.repartition(cores, "fetch_id")
    return documents


def _with_row_numbers(df: DataFrame, path: str, column: str) -> DataFrame:
    """Add zero-based row numbers, ordered by file path and then by position within the file.

    Spark reads larger files first, so scan order cannot be used. Parquet provides a row index. CSV
    rows are numbered per file split and materialized so that the split boundaries cannot change
    between scans. One offset row per file or split is broadcast.
    """
    metadata = df.metadataColumn("_metadata")
    if is_parquet(path):
        indexed = df.withColumns(
            {"_block": metadata.file_path, "_place": metadata.row_index}
        )
    else:
        block = F.struct(metadata.file_path, metadata.file_block_start)
        indexed = df.withColumns(
            {"_block": block, "_place": F.monotonically_increasing_id()}
        )
        indexed = materialize_to_parquet(indexed)
    blocks = indexed.groupBy("_block").agg(
        F.count("*").alias("n"), F.min("_place").alias("first")
    )
    offset = F.sum("n").over(Window.orderBy("_block")) - F.col("n") - F.col("first")
    joined = indexed.join(
        F.broadcast(blocks.select("_block", offset.alias("_shift"))), "_block"
    )
    return joined.selectExpr(f"_place + _shift AS {column}", *map(quoted, df.columns))
