"""Schema enforcement and other narrow transformations. None of them causes a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from creditmart.functions.text import parse_as

Rows = TypeVar("Rows")


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoted because names from a header may contain dots or spaces."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(
    source: Rows, columns: Iterable[str], table_name: str = "the table"
) -> Rows:
    """Check that a DataFrame or CSV scan has all the required columns and return it unchanged."""
    present = set(source.columns)
    if missing := [name for name in columns if name not in present]:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )
    return source


def as_text(df: DataFrame) -> DataFrame:
    """Lowercase column names, cast values to strings and replace empty strings with null, as in a CSV read."""
    df = df.toDF(*(name.lower() for name in df.columns))
    non_string_cols = [name for name, dtype in df.dtypes if dtype != "string"]
    return df.withColumns(
        {name: column_named(name).cast("string") for name in non_string_cols}
    ).na.replace("", None)


def conform_types(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast the columns in ``schema`` to their target types and keep the rest. Malformed values become null."""
    dtypes = dict(require_columns(df, schema).dtypes)

    def cast_column(name: str, kind: str) -> Column:
        return (
            parse_as(col(name), kind)
            if dtypes[name] == "string"
            else col(name).try_cast(kind)
        )

    return df.withColumns(
        {
            name: cast_column(name, dtype)
            for name, dtype in schema.items()
            if dtypes[name] != dtype
        }
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.na.drop(subset=list(columns))


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown. The value is unchanged.

    Spark would otherwise push a later filter below the projection and re-evaluate the expression for each
    reference. Filters on a generator's output are not pushed below it. Use one per ``withColumn``.
    """
    return explode(array(value))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)``, without recomputing the columns that the condition references."""
    return (
        df.withColumn("_kept", pushdown_barrier(condition)).where("_kept").drop("_kept")
    )


def within(value: Column, low: float, high: float | None = None) -> Column:
    """Check that a value is within inclusive bounds. As a filter, this drops both outliers and nulls."""
    return value >= low if high is None else value.between(low, high)


def zero_fill(df: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in every numeric column. String and date columns are unchanged."""
    return df.na.fill(0)


def move_columns_first(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move ``columns`` to the front in the given order, followed by all other columns."""
    return df.select(
        *columns, *(column_named(name) for name in df.columns if name not in columns)
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    kind: str | None = None,
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``keep`` columns, ``column_name`` and ``value``.

    Aggregating the result by ``column_name`` keeps the generated code small regardless of the number of columns.
    """
    if kind is not None:
        df = df.withColumns({name: column_named(name).cast(kind) for name in columns})
    return df.unpivot(
        list(keep), [column_named(name) for name in columns], "column_name", "value"
    )
