"""DuckDB SQL equivalents of :mod:`creditmart.queries.deliveries`."""

import string

from creditmart import schemas
from creditmart.queries import inputs_sql as sql
from creditmart.queries.inputs_sql import expand_template, select, union
from creditmart.queries.layers_sql import STORED_ROWS


def _split_fields(line: str) -> str:
    raw_fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    unquoted_field = """CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END"""
    return f"list_transform({raw_fields}, lambda f: nullif({unquoted_field}, ''))"


_HEADER = _split_fields(
    f"translate(lines[1], '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

FILES = select(
    f"""SELECT *, list_distinct(header) AS names
        FROM (SELECT file_path, table_name, coalesce({_HEADER}, []) AS header, lines[2:] AS records FROM split)""",
    split=rf"""SELECT file_path, regexp_extract(file_path, '/([^/]*)\.csv$', 1) AS table_name,
                 list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line <> '') AS lines
               FROM {schemas.DELIVERIES} WHERE regexp_full_match(file_path, '[^/]*/[^/]*\.csv')""",
)

RECORDS = f"""
    SELECT *, len(fields) <> len(header) AS malformed
    FROM (SELECT file_path, table_name, header, {_split_fields("record")} AS fields
          FROM (SELECT file_path, table_name, header, unnest(records) AS record FROM ({FILES})))"""

_BOUND_FIELD = "fields[list_position(header, '@')] AS @"


def loadable_records(table: str, keep: str = "file_path, ") -> str:
    """Return SQL selecting a main export's well-formed records from the delivered files that have all its columns."""
    columns = schemas.SOURCE_COLUMNS[table]
    return f"""SELECT {keep}{expand_template(_BOUND_FIELD, columns)} FROM ({RECORDS})
               WHERE table_name = '{table}' AND NOT malformed AND list_has_all(header, [{expand_template("'@'", columns)}])"""


LANDING_BACKFILL = select(
    STORED_ROWS,
    **{table: loadable_records(table, keep="") for table in schemas.SOURCE_COLUMNS},
)

FOLDER_SCAN = f"""
    SELECT table_name, count(*) AS file_count, CAST(sum(len(records)) AS BIGINT) AS record_count,
           CAST(len(list_distinct(flatten(list(names)))) AS INTEGER) AS column_count
    FROM ({FILES}) WHERE table_name <> '{schemas.LOANS}' GROUP BY table_name"""

CSV_SCAN = f"""
    SELECT file_path, {expand_template(_BOUND_FIELD, schemas.ATTRIBUTE_COLUMNS)}, malformed
    FROM ({RECORDS}) WHERE table_name = '{schemas.ATTRIBUTES}'"""

_WHOLE = "regexp_full_match(value, '[+-]?[0-9]+')"
CSV_SCHEMA_INFERENCE = select(
    f"""SELECT file_path, column_name,
          CASE WHEN count(value) = 0 THEN 'string'
               WHEN count(value) = count_if({_WHOLE} AND TRY_CAST(value AS INTEGER) IS NOT NULL) THEN 'int'
               WHEN count(value) = count_if({_WHOLE} AND TRY_CAST(value AS BIGINT) IS NOT NULL) THEN 'bigint'
               WHEN count(value) = count_if(regexp_full_match(value, '{sql.DECIMAL_PATTERN}')) THEN 'double'
               WHEN count(value) = count_if(CAST({sql.as_date("value")} AS VARCHAR) = value) THEN 'date'
               ELSE 'string' END AS inferred_type,
          count(value) AS value_count
        FROM cells GROUP BY file_path, column_name""",
    named=f"SELECT file_path, unnest(names) AS column_name FROM ({FILES})",
    cells=f"""SELECT file_path, column_name, fields[list_position(header, column_name)] AS value
              FROM named LEFT JOIN ({RECORDS}) USING (file_path)""",
)

CSV_HEADER_CHECK = select(
    """SELECT file_path, table_name,
         nullif(array_to_string(list_sort(missing), ','), '') AS missing_columns,
         nullif(array_to_string(list_sort(extra), ','), '') AS extra_columns,
         len(records) AS record_count, coalesce(malformed_count, 0) AS malformed_count, len(missing) = 0 AS accepted
       FROM compared LEFT JOIN broken USING (file_path)""",
    expected=union(
        f"""SELECT '{table}' AS table_name, [{expand_template("'@'", columns)}] AS wanted"""
        for table, columns in schemas.SOURCE_COLUMNS.items()
    ),
    compared=f"""SELECT *, list_filter(wanted, lambda name: NOT list_contains(names, name)) AS missing,
                   list_filter(names, lambda name: NOT list_contains(wanted, name)) AS extra
                 FROM ({FILES}) JOIN expected USING (table_name)""",
    broken=f"SELECT file_path, count(*) AS malformed_count FROM ({RECORDS}) WHERE malformed GROUP BY file_path",
)
