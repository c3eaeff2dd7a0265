"""Restore record order across the input splits of text files, without loading a whole file into one task.

A task sees only its own split, so it cannot know how many records precede it or whether it starts inside a quoted
field. Both are derived from one summary row per split, using a running total over the splits of each file.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from creditmart.functions.delimited import ends_inside_quotes, strip_carriage_return
from creditmart.operators.joins import materialize_with_join_hint
from creditmart.scratch import materialize

_SPLIT = ["file_path", "split"]


class UnclosedQuoteError(ValueError):
    """Raised when a file ends inside a quoted field, for example because it was truncated."""


class CsvRecords(NamedTuple):
    """The header and data records of each file, both with file_path, record_no and the raw ``record`` text."""

    headers: DataFrame
    records: DataFrame


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each LF-delimited ``line`` with its file_path, file_size and the byte offset of its input ``split``."""
    text_df = reader.text(path, lineSep="\n")
    split_offset = col("_metadata.file_block_start").alias("split")
    return text_df.select(
        "_metadata.file_path",
        "_metadata.file_size",
        split_offset,
        col("value").alias("line"),
    )


def _file_order_window() -> WindowSpec:
    return Window.partitionBy("file_path").orderBy("split")


def _is_blank() -> Column:
    return col("line").isin("", "\r")


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over ``window``.

    ``from_outside`` and ``from_inside`` indicate whether a quote is open after the row, for each initial state. Most
    transitions keep or toggle the state, so the parity of the toggles determines the result. A transition that gives
    the same result from both states resets the count.
    """
    outside = col("from_outside")
    inside = col("from_inside")
    is_odd = col("odd")
    df = df.withColumn("odd", count_if(outside & ~inside).over(window) % 2 == 1)
    df = df.withColumn(
        "settled",
        last(when(outside == inside, outside != is_odd), ignorenulls=True).over(window),
    )
    initial_states = {"from_outside": False, "from_inside": True}
    return df.withColumns(
        {
            name: coalesce("settled", lit(state)) != is_odd
            for name, state in initial_states.items()
        }
    )


def _add_candidate_quote_states(lines_df: DataFrame) -> DataFrame:
    """Compute each line's quote state for both cases: its split starting outside quotes and inside them."""
    line = col("line")
    window = Window.partitionBy(*_SPLIT).orderBy("place")
    transitions = {
        "from_outside": ends_inside_quotes(line),
        "from_inside": ends_inside_quotes(line, starts_inside=True),
    }
    states_df = _accumulate_quote_state(
        lines_df.withColumns({"place": monotonically_increasing_id(), **transitions}),
        window,
    )

    def build_line_state(is_open: Column, starts_inside: bool) -> Column:
        return struct(
            lag(is_open, default=starts_inside).over(window).alias("was_open"),
            is_open.alias("is_open"),
            count_if(~is_open & ~_is_blank()).over(window).alias("ended"),
        )

    return states_df.select(
        *_SPLIT,
        "place",
        "line",
        build_line_state(col("from_outside"), False).alias("if_outside"),
        build_line_state(col("from_inside"), True).alias("if_inside"),
        lead("place").over(window).isNull().alias("ends_split"),
    )


def _resolve_quote_state() -> Column:
    return when(col("starts_inside"), col("if_inside")).otherwise(col("if_outside"))


def _compute_split_states(lines_df: DataFrame) -> DataFrame:
    """Return each split's initial quote state, preceding record count and any record left unclosed at end of file."""
    window = _file_order_window()
    transitions = {
        "from_outside": col("if_outside.is_open"),
        "from_inside": col("if_inside.is_open"),
    }
    splits_df = _accumulate_quote_state(
        lines_df.where("ends_split").withColumns(transitions), window
    )
    splits_df = splits_df.withColumn(
        "starts_inside", lag("from_outside", default=False).over(window)
    )
    record_count = _resolve_quote_state()["ended"]
    is_open_at_eof = col("from_outside") & lead("split").over(window).isNull()
    return splits_df.select(
        *_SPLIT,
        "starts_inside",
        (F.sum(record_count).over(window) - record_count).alias("ended_before"),
        when(is_open_at_eof, F.sum(record_count).over(window)).alias("unclosed_record"),
    )


def _assemble_records(lines_df: DataFrame, split_states_df: DataFrame) -> DataFrame:
    """Assemble lines into numbered records. Only the lines of multi-line records are shuffled."""
    df = (
        lines_df.join(split_states_df, _SPLIT)
        .withColumn("reading", _resolve_quote_state())
        .select("*", "reading.*")
    )
    is_open = col("is_open")
    key_cols = ("file_path", "record_no")
    df = df.withColumn(
        "record_no", col("ended_before") + col("ended") - (~is_open).cast("int")
    )
    is_multi_line = col("was_open") | is_open
    sorted_lines = sort_array(collect_list(struct("split", "place", "line")))["line"]
    multi_line_df = (
        df.where(is_multi_line).groupBy(*key_cols).agg(array_join(sorted_lines, "\n"))
    )
    records_df = (
        df.where(~is_multi_line & ~_is_blank())
        .select(*key_cols, "line")
        .union(multi_line_df)
    )
    return records_df.select(
        *key_cols, strip_carriage_return(col("line")).alias("record")
    )


def lines_to_records(lines_df: DataFrame) -> CsvRecords:
    """Assemble :func:`read_lines` output into CSV records, numbered from 0 per file regardless of split size.

    A record ends at an LF or CRLF outside quotes, and empty lines between records are skipped. Runs eagerly and
    raises :class:`UnclosedQuoteError` before returning any records. The files are read only once, since a second read
    could produce different split boundaries.
    """
    lines_df, _ = materialize(_add_candidate_quote_states(lines_df))
    splits_df = materialize_with_join_hint(_compute_split_states(lines_df))
    unclosed_record, last_header_split = splits_df.agg(
        F.min(
            when(
                col("unclosed_record").isNotNull(),
                struct("file_path", "unclosed_record"),
            )
        ),
        F.max(when(col("ended_before") == 0, col("split"))),
    ).first()
    if unclosed_record:
        raise UnclosedQuoteError(
            "{} ends inside a quoted field of record {}".format(*unclosed_record)
        )
    leading_df = _assemble_records(
        lines_df.where(col("split") <= last_header_split), splits_df
    )
    return CsvRecords(
        leading_df.where(col("record_no") == 0),
        _assemble_records(lines_df, splits_df).where(col("record_no") > 0),
    )


def number_flagged_records(records_df: DataFrame, is_flagged: Column) -> DataFrame:
    """Return the file_path, 1-based record_no and ``record`` of each row where ``is_flagged`` is true.

    ``records_df`` must have file_path, split and record columns. A single pass finds the flagged rows and counts the
    rest without shuffling them.
    """
    indexed_df = records_df.withColumn("place", monotonically_increasing_id())
    flagged = when(is_flagged, struct("place", "record")).alias("found")
    groups_df, _ = materialize(
        indexed_df.groupBy(*_SPLIT, flagged).agg(
            count("*").alias("n"), F.min("place").alias("first")
        )
    )
    splits_df = groups_df.groupBy(*_SPLIT).agg(
        F.sum("n").alias("n"), F.min("first").alias("first")
    )
    offset = F.sum("n").over(_file_order_window()) - col("n") - col("first") + 1
    offsets_df = materialize_with_join_hint(
        splits_df.select(*_SPLIT, offset.alias("shift"))
    )
    flagged_df = groups_df.where(col("found").isNotNull()).join(offsets_df, _SPLIT)
    return flagged_df.select(
        "file_path",
        (col("found.place") + col("shift")).alias("record_no"),
        "found.record",
    )
