"""Parsers for numbers and dates in exported text. Invalid input returns null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    ltrim,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

# Accepted formats. Spark's casts accept additional ones ("NaN", "5f", "2024") but reject "3.7" as an int.
EXPONENT = r"(?:[eE][+-]?[0-9]++)?"
DECIMAL = rf"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++){EXPONENT}"
_INT = r"^\s*+[+-]?[0-9]++(?:\.[0-9]*+)?\s*+\z"
_FLOAT = rf"^\s*+{DECIMAL}\s*+\z"
# Fast path for the common format, which cannot overflow and so needs no finiteness check.
_SHORT_FLOAT = r"^-?[0-9]{1,38}+(?:\.[0-9]*+)?+\z"
_DATE = r"(?s)^\s*+((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T]|\s*+\z)"


def extract_or_null(text: Column, pattern: str) -> Column:
    """Extract the pattern's first capture group, or return null if it is unmatched or empty.

    A failed ``try_cast`` returns null by catching an exception, which costs as much as a hundred parses.
    Casting only values that match a pattern keeps dirty columns as fast to parse as clean ones.
    """
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def read_int(text: Column) -> Column:
    """Parse a 32-bit int, truncating any fractional part, so ``-6.7`` becomes -6."""
    # Fast path: most values contain only digits and minus signs, which the cast handles correctly without a regex.
    is_plain_int = ltrim(text, lit("0123456789-")) == ""
    return (
        when(is_plain_int, text)
        .when(text.rlike(_INT), substring_index(text, ".", 1))
        .try_cast("int")
    )


def read_float(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as the nearest 32-bit float; null on overflow."""
    number = text.try_cast("float")
    return when(text.rlike(_SHORT_FLOAT), number).when(
        text.rlike(_FLOAT) & is_finite(number), number
    )


def read_date(text: Column) -> Column:
    """Parse a valid ``yyyy-m-d`` date, ignoring any suffix that starts with a space or ``T``."""
    return extract_or_null(text, _DATE).try_cast("date")


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as the given Spark type, falling back to ``try_cast`` for types the exports do not use."""
    parsers = {"int": read_int, "float": read_float, "date": read_date}
    return (
        parsers[data_type](text) if data_type in parsers else text.try_cast(data_type)
    )


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite."""
    return F.abs(number) < math.inf
