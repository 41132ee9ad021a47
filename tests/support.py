"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

NAN, INF = float("nan"), float("inf")

LOOKUPS_SCHEMA = "fetch_id long, stock_ticker string, html string"
FEEDS_SCHEMA = "fetch_id long, cik string, form_type string, xml string"
PAGES_SCHEMA = "fetch_id long, url string, html string"
LEXICON_SCHEMA = "token string, w_negative double, w_positive double, w_neutral double"
MARKET_SCHEMA = "date date, rf double, sp_ret double"
HOLDINGS_SCHEMA = "portfolio_id long, date date, stock_ticker string, weight double, stock_exret double"
BARS_SCHEMA = (
    "bar_id long, stock_ticker string, date date, "
    "close double, sentiment double, predicted_return double"
)


def feed(*entries: tuple[str, str]) -> str:
    """Build an XML filing feed from (filing date, URL) pairs."""
    template = (
        "<entry><filing-date>{}</filing-date><filing-href>{}</filing-href></entry>"
    )
    return (
        "<feed>" + "".join(template.format(*fields) for fields in entries) + "</feed>"
    )


def day(iso_date: str) -> dt.date:
    return dt.date.fromisoformat(iso_date)


def month_ends(count: int, first_year: int = 2020) -> list[dt.date]:
    months = [(first_year + index // 12, index % 12 + 1) for index in range(count)]
    return [
        dt.date(year, month, calendar.monthrange(year, month)[1])
        for year, month in months
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by all selected columns with nulls first."""
    records = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str, order_by: str = "date") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList().last().executionId()

    plans, previous_id = [], get_last_execution_id()
    yield plans
    executions = (
        store.execution(i) for i in range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source}')"
        )
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    assert_same_table(df.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal column names, types and rows (in any order), with floats within `tolerance`."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in float_cols:
            assert (
                actual[name].is_null() == expected[name].is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], tolerance, tolerance, err_msg=name
            )
        else:
            assert actual[name] == expected[name], f"values differ in {name}"
