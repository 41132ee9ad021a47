"""Non-finite value handling. Spark sorts NaN above every number, so convert it to null before use.

The ``*_sql`` variants return SQL strings. A panel has hundreds of columns, and parsing one string
is far cheaper than building hundreds of Column objects.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.columns import ColumnOrName, as_column, quoted

_MAX_FLOAT = sys.float_info.max


def is_finite(column: ColumnOrName) -> Column:
    """Return true for a finite number, false for NaN and infinities, and null for null."""
    return F.abs(column) <= _MAX_FLOAT


def finite_or_null(column: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(column), as_column(column))


def null_to_zero(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def double_sql(value: float) -> str:
    """Format the value as an SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def is_finite_sql(expression: str) -> str:
    """Return the SQL equivalent of :func:`is_finite`."""
    return f"abs({expression}) <= {double_sql(_MAX_FLOAT)}"


def balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build SQL that sums the terms as a balanced tree, keeping expression depth logarithmic."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({balanced_sum_sql(terms[:middle])} + {balanced_sum_sql(terms[middle:])})"


def count_finite(columns: Sequence[str]) -> Column:
    """Count the finite values in each row across the given columns."""
    return F.expr(
        balanced_sum_sql(
            [f"IF({is_finite_sql(quoted(name))}, 1, 0)" for name in columns]
        )
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"IF({is_finite_sql(name)}, {name}, NULL) AS {name}"
                if dtype in ("double", "float")
                else name
            )
            for name, dtype in ((quoted(name), dtype) for name, dtype in df.dtypes)
        )
    )
