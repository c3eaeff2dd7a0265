"""Helpers for comparing Spark and DuckDB results by schema and rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet file in ``folder``."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')")
    return connection


def _sort_rows(rows: Iterable[tuple], is_approximate: list[bool]) -> list[tuple]:
    """Sort rows by their exactly compared columns first, so that floating-point error does not reorder them."""
    column_order = sorted(range(len(is_approximate)), key=is_approximate.__getitem__)
    return sorted(
        rows,
        key=lambda row: [
            (row[i] is None, 0 if row[i] is None else row[i]) for i in column_order
        ],
    )


def _values_match(left: object, right: object, is_approximate: bool) -> bool:
    if is_approximate and left is not None and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query.

    Doubles use a tolerance because summation order can vary. Other types, including 32-bit floats, must match exactly.
    """
    duckdb_schema = connection.execute(f"DESCRIBE {query}").fetchall()
    expected_types = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert result_df.dtypes == expected_types

    is_approximate = [dtype == "double" for _, dtype in expected_types]
    actual = _sort_rows(map(tuple, result_df.collect()), is_approximate)
    expected = _sort_rows(connection.execute(query).fetchall(), is_approximate)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row, is_approximate)
        ), f"{actual_row} != {expected_row}"
