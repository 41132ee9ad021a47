"""Date expressions. Unparseable dates become null unless strict parsing is requested."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType

from factorloom.functions.columns import ColumnOrName, as_column


def month_start(date: ColumnOrName) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def month_end(date: ColumnOrName) -> Column:
    """Return the last calendar day of the date's month."""
    return F.last_day(date)


def is_month_end(date: ColumnOrName) -> Column:
    """Return whether the date is the last calendar day of its month."""
    return F.dayofmonth(F.date_add(date, 1)) == 1


def month_number(date: ColumnOrName) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date)


def date_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: Column | None = None
) -> Column:
    """Build a date from year, month and day (default 1), or null if the date is invalid."""
    day = F.lit(1) if day is None else day
    midnight = [F.lit(0)] * 3
    return F.try_make_timestamp_ntz(year, month, day, *midnight).cast("date")


def compact_date(number: ColumnOrName) -> Column:
    """Convert an eight-digit ``yyyyMMdd`` integer to a date, or null if it is invalid.

    Uses integer arithmetic, which is several times cheaper per row than a date formatter.
    """
    number = as_column(number)
    year, yyyymm = (
        F.call_function("div", number, F.lit(divisor)) for divisor in (10_000, 100)
    )
    return F.when(
        year.between(1000, 9999), date_from_parts(year, yyyymm % 100, number % 100)
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a string in exactly ``yyyy-MM-dd`` format as a date; anything else becomes null."""
    text = as_column(text)
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_date(value: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``yyyyMMdd`` or ``yyyy-MM-dd``. With ``strict``, other non-null values fail the job."""
    text = as_column(value).cast("string")
    date = F.when(F.length(text) == 8, compact_date(text.try_cast("int"))).otherwise(
        parse_iso_date(text)
    )
    if not strict:
        return date
    parse_error = F.raise_error(F.concat(F.lit("unreadable date: "), text))
    return F.when(text.isNotNull(), F.coalesce(date, parse_error))


def to_date_column(df: DataFrame, column: str = "date") -> Column:
    """Convert the column to a date, using the cheapest conversion for its data type."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, NumericType):
        return compact_date(F.col(column).try_cast("int"))
    if isinstance(data_type, StringType):
        return parse_date(column)
    return (
        F.col(column) if isinstance(data_type, DateType) else F.col(column).cast("date")
    )
