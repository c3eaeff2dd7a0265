"""Parse the CSV files delivered by branches, mapping each file's records to columns using its own header.

Input is either whole files, as rows of ``file_path`` and ``file_text``, which need no shuffle, or lines from
:func:`creditmart.sources.exports.read_delivered_files`, in which case no task holds an entire large file.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    get,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
)

from creditmart.functions.delimited import (
    field_value,
    parse_header_names,
    split_fields,
    split_lines,
    strip_carriage_return,
)
from creditmart.operators.columns import pushdown_barrier
from creditmart.operators.joins import materialize_with_join_hint
from creditmart.scratch import materialize

LINES_PER_PIECE = 4096

_SOURCE_FILE = r"^[^/]*/([^/]*)\.csv\z"


def parse_source_files(
    files_df: DataFrame, tables: Iterable[str] | None = None
) -> DataFrame:
    """Parse the files matching ``FOLDER/NAME.csv``, optionally restricted to ``tables``.

    Returns ``file_path``, ``table_name``, the ``header`` as an array of names and the ``records`` as
    an array of lines. Both arrays are empty for an empty file. Line-based input produces one row per
    chunk of records, with the chunk's record offset in ``records_before``.
    """
    csv_df = files_df.where(col("file_path").rlike(_SOURCE_FILE))
    csv_df = csv_df.withColumn(
        "table_name", regexp_extract("file_path", _SOURCE_FILE, 1)
    )
    if tables is not None:
        csv_df = csv_df.where(col("table_name").isin(list(tables)))
    if "file_text" not in files_df.columns:
        return _chunk_lines(csv_df)
    lines_df = csv_df.withColumn(
        "lines", pushdown_barrier(split_lines(coalesce("file_text", lit(""))))
    )
    lines = col("lines")
    return lines_df.select(
        "file_path",
        "table_name",
        coalesce(parse_header_names(get(lines, 0)), array()).alias("header"),
        F.slice(lines, 2, size(lines)).alias("records"),
    )


def _chunk_lines(lines_df: DataFrame) -> DataFrame:
    """Group consecutive lines into chunks. The per-file offset window shuffles only chunk sizes and first lines."""
    chunk_key = ["file_path", "split", "piece"]
    indexed_df = lines_df.withColumns(
        {
            "place": monotonically_increasing_id(),
            "line": strip_carriage_return(col("line")),
        }
    )
    indexed_df = indexed_df.withColumn("piece", expr(f"place div {LINES_PER_PIECE}"))
    sorted_lines = sort_array(collect_list(struct("place", "line")))["line"]
    chunks_df, _ = materialize(
        indexed_df.groupBy(*chunk_key, "table_name").agg(
            array_remove(sorted_lines, "").alias("lines")
        )
    )

    file_window = Window.partitionBy("file_path").orderBy("split", "piece")
    sizes_df = chunks_df.select(
        *chunk_key, size("lines").alias("size"), get("lines", 0).alias("first")
    )
    offsets_df = sizes_df.select(
        *chunk_key,
        (F.sum("size").over(file_window) - col("size")).alias("lines_before"),
        first("first", ignorenulls=True).over(file_window).alias("header"),
        lead("size").over(file_window).isNull().alias("is_last"),
    )
    line_offset = col("lines_before")
    chunk_lines = col("lines")
    numbered_df = chunks_df.join(
        materialize_with_join_hint(offsets_df), chunk_key
    ).select(
        "file_path",
        "table_name",
        coalesce(parse_header_names(col("header")), array()).alias("header"),
        when(line_offset == 0, F.slice(chunk_lines, 2, size(chunk_lines)))
        .otherwise(chunk_lines)
        .alias("records"),
        greatest(line_offset - 1, lit(0)).alias("records_before"),
        "is_last",
    )
    is_empty_file_placeholder = col("is_last") & (col("records_before") == 0)
    return numbered_df.where((size("records") > 0) | is_empty_file_placeholder).drop(
        "is_last"
    )


def is_chunked(sources_df: DataFrame) -> bool:
    """Return whether a file may span multiple rows of this :func:`parse_source_files` output."""
    return "records_before" in sources_df.columns


def records_before(sources_df: DataFrame) -> Column:
    """Return the record offset of a :func:`parse_source_files` row in its file. It is 0 for exactly one row per file."""
    return col("records_before") if is_chunked(sources_df) else lit(0).cast("bigint")


def column_names(header: Column) -> Column:
    """Return the distinct non-empty column names in a header."""
    return array_distinct(array_compact(header))


def missing_columns(header: Column, expected: Column) -> Column:
    """Return a sorted array of the expected columns that are missing from a header."""
    return array_sort(array_except(expected, header))


def header_index(header: Column, name: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in a header, or -1 if it is absent."""
    return (array_position(header, name) - 1).cast("int")


def split_records(
    sources_df: DataFrame, *keep: Column | str, mark_empty: bool = False
) -> DataFrame:
    """Explode :func:`parse_source_files` output into one row per record, retaining the ``keep`` columns.

    Adds ``record_no``, the ``record`` text, its ``fields``, and a ``malformed`` flag set when the field count
    differs from the header's. With ``mark_empty``, a file with no records produces a row of nulls.
    """
    first_record_no = (records_before(sources_df) + 1).alias("_first")
    files_df = sources_df.select(
        *keep, size("header").alias("_width"), first_record_no, "records"
    )
    explode = posexplode_outer if mark_empty else posexplode
    records_df = files_df.select(
        "*", explode("records").alias("record_no", "record")
    ).drop("records")
    record_no = col("record_no") + col("_first")
    parsed_df = records_df.withColumns(
        {"record_no": record_no, "fields": split_fields(col("record"))}
    )
    return parsed_df.withColumn("malformed", size("fields") != col("_width")).drop(
        "_width", "_first"
    )


def map_records_to_columns(sources_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert :func:`parse_source_files` records to rows of ``file_path``, the given string columns and ``malformed``.

    Columns missing from the header or from a short record are null, and extra fields are dropped.
    """
    positions = array(*(header_index(col("header"), name) for name in columns)).alias(
        "_positions"
    )
    records_df = split_records(sources_df, "file_path", positions)
    fields = (
        get("fields", col("_positions")[i]).alias(name)
        for i, name in enumerate(columns)
    )
    raw_fields_df = records_df.select("file_path", *fields, "malformed")
    return raw_fields_df.withColumns({name: field_value(col(name)) for name in columns})


def get_valid_records(sources_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`map_records_to_columns` to the files that have all ``columns``, dropping malformed records."""
    valid_files_df = sources_df.where(
        size(missing_columns(col("header"), lit(list(columns)))) == 0
    )
    return (
        map_records_to_columns(valid_files_df, columns)
        .where(~col("malformed"))
        .drop("malformed")
    )
