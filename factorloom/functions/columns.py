"""Column name helpers and schema validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote the name as an SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def find_missing_columns(df: DataFrame, wanted: Iterable[str]) -> list[str]:
    """Return the names in ``wanted`` that are missing from ``df`` (case-sensitive)."""
    existing = set(df.columns)
    return [name for name in wanted if name not in existing]


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise ValueError before any job runs if a required column is missing."""
    if missing := find_missing_columns(df, required):
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")
    return df
