"""Calendar month utilities. Each month is represented by its first day."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    lit,
    month,
    sequence,
    transform,
    trunc,
    when,
    year,
)


def as_date(value: date | str) -> date:
    """Parse a ``yyyy-MM-dd`` string as a date. Dates are returned unchanged."""
    return value if isinstance(value, date) else date.fromisoformat(value)


def months_between(start: date | str, end: date | str) -> list[date]:
    """Return the first day of each month from ``start`` through ``end``; empty if ``end`` is in an earlier month."""
    start_index, end_index = (
        day.year * 12 + day.month - 1 for day in (as_date(start), as_date(end))
    )
    return [
        date(index // 12, index % 12 + 1, 1)
        for index in range(start_index, end_index + 1)
    ]


def month_number(date_col: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by 1."""
    return year(date_col) * 12 + month(date_col) - 1


def month_spine(start: Column, end: Column) -> Column:
    """Return :func:`months_between` for two date columns as an array; empty if either is null."""
    span = month_number(end) - month_number(start)
    offsets = when(span >= 0, sequence(lit(0), span)).otherwise(
        array().cast("array<int>")
    )
    return transform(offsets, lambda offset: add_months(trunc(start, "month"), offset))
