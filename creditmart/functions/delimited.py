"""Column expressions for parsing CSV text.

Spark's CSV reader applies one header to every file in a folder and does not expose a record's field
count. Each delivered file has its own header, so these functions are used to parse them instead.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)

# A field is quoted only if its first character is a quote. Inside it, quotes are escaped by doubling.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_THEN_COMMA = rf'("{_QUOTED_TEXT}"|[^,]*+),'
_CLOSED_FIELDS = rf'\A(?:(?:"{_QUOTED_TEXT}"|[^",][^,]*+)?+,)*+\z'
# Text after the closing quote makes a field malformed, but the next comma or line ending still terminates it.
_COMPLETE_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\n]*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:{_COMPLETE_FIELD},)*+"{_QUOTED_TEXT}\z'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing CR left by splitting CRLF text on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def ends_inside_quotes(line: Column, starts_inside: bool = False) -> Column:
    """Return whether a line ends inside a quoted field, given whether it starts inside one."""
    prefixed_line = concat(lit('"'), line) if starts_inside else line
    return when(line.contains('"'), prefixed_line.rlike(_ENDS_INSIDE_QUOTES)).otherwise(
        starts_inside
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Commas inside quoted fields are not delimiters."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_THEN_COMMA), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def has_closed_quotes(line: Column) -> Column:
    """Return whether every field that starts with a quote ends with one. Quotes in unquoted fields are literal."""
    return ~line.contains('"') | concat(line, lit(",")).rlike(_CLOSED_FIELDS)


def field_value(field: Column) -> Column:
    """Unquote and unescape a field without trimming whitespace. Empty fields become null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_header_names(line: Column) -> Column:
    """Parse a header line into ASCII-lowercased column names, in order. Empty names become null."""
    return transform(split_fields(ascii_lower(line)), field_value)
