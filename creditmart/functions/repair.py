"""Cleaning functions for dirty customer profile values. Unrecoverable values become null unless noted otherwise."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    nullif,
    regexp_replace,
    rint,
    when,
)

from creditmart.functions.text import DECIMAL, EXPONENT, extract_or_null, is_finite

UNKNOWN = "Unknown"
DAYS_PER_UNIT = {"year": 365, "month": 30}

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_ROUNDING_CORRECTION = 1 + 2**-40
_NUMBER_THEN_JUNK = rf"^\s*+({DECIMAL})[^0-9]*+\z"
_NUMBER_INSIDE_JUNK = rf"^[^0-9]*+([0-9]++(?:\.[0-9]*+)?{EXPONENT})[^0-9]*+\z"


def saturated_int(number: Column) -> Column:
    """Truncate a non-null number to an int, clamping it to the 32-bit range."""
    return greatest(least(number.cast("double"), lit(_INT_MAX)), lit(_INT_MIN)).cast(
        "int"
    )


def round_half_up(number: Column, scale: int = 0) -> Column:
    """Round a 32-bit float half away from zero to at most six decimal places, returning a double.

    Matches ``round`` but avoids its conversion to a decimal string. The scaled float is exact in a double, and
    the correction factor is small enough to affect only exact ties.
    """
    if not 0 <= scale <= 6:
        raise ValueError("scale must be from 0 to 6")
    return rint(number.cast("double") * (10**scale * _ROUNDING_CORRECTION)) / 10**scale


def _keep_characters(text: Column, allowed_chars: str) -> Column:
    return nullif(regexp_replace(text, f"[^{allowed_chars}]+", ""), lit(""))


def whole_amount(text: Column) -> Column:
    """Parse a signed amount, such as income, as a float rounded to a whole number, ignoring trailing non-digits."""
    number = extract_or_null(text, _NUMBER_THEN_JUNK).try_cast("float")
    return when(is_finite(number), saturated_int(round_half_up(number)).cast("float"))


def unsigned_count(text: Column) -> Column:
    """Parse a count from digits and decimal points only, so ``-1`` and ``1_`` both become 1. Fractions are rounded."""
    return round_half_up(_keep_characters(text, "0-9.").try_cast("float")).try_cast(
        "int"
    )


def unsigned_amount(text: Column, scale: int = 2) -> Column:
    """Parse an amount, ignoring leading and trailing non-digits, and round it to ``scale`` decimal places."""
    number = extract_or_null(text, _NUMBER_INSIDE_JUNK).try_cast("float")
    return nullif(round_half_up(number, scale), lit(math.inf)).cast("float")


def digits_only(text: Column) -> Column:
    """Remove all non-digits and cast to int, so ``34_`` becomes 34 and ``2.5`` becomes 25."""
    return _keep_characters(text, "0-9").try_cast("int")


def duration_days(text: Column) -> Column:
    """Days in a text such as ``10 Years and 9 Months``. A missing part counts as 0, and so does null."""

    def extract_days(unit: str) -> Column:
        digits = extract_or_null(text, rf"(?i)(?<![0-9])([0-9]++)\s*+{unit}")
        return coalesce(digits, lit("0")).cast("double") * DAYS_PER_UNIT[unit]

    return saturated_int(extract_days("year") + extract_days("month"))


def category(text: Column, default: str = UNKNOWN) -> Column:
    """Keep values that start with an ASCII letter; replace others, such as nulls and placeholders, with ``default``."""
    return when(text.rlike("^[A-Za-z]"), text).otherwise(default)


def present_category(text: Column, default: str = UNKNOWN) -> Column:
    """Apply :func:`category`, preserving nulls."""
    return when(text.isNotNull(), category(text, default))
