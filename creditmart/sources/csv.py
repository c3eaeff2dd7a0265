"""Read and write CSV files with a header, without altering values or dropping records.

Each source declares whether its quoted values may contain line breaks. In both modes, files of any size are split
across tasks, and the records read do not depend on the file size or the number of cores.
"""

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    format_string,
    get,
    lit,
    ltrim,
    raise_error,
    size,
    transform,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from creditmart.functions.delimited import (
    has_closed_quotes,
    ends_inside_quotes,
    field_value,
    parse_header_names,
    split_fields,
)
from creditmart.operators.columns import column_named, pushdown_barrier
from creditmart.session import create_local_df
from creditmart.sources.lines import (
    lines_to_records,
    number_flagged_records,
    read_lines,
)

# Escape quotes by doubling them rather than with a backslash, and preserve whitespace in values.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A line never contains an LF, so using LF for every special character makes Spark's reader return whole lines
# unparsed, while still validating and skipping each file's header.
_WHOLE_LINE_OPTIONS = {
    **CSV_OPTIONS,
    "sep": "\n",
    "quote": "\n",
    "escape": "\n",
    "mode": "FAILFAST",
}
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class CsvScan:
    """A CSV table's column names and raw ``records``, which can be parsed into valid rows and rejects.

    Records read ``by_line`` are not numbered yet and may be fragments of a multi-line record. ``max_malformed`` is
    the maximum fraction of rejected records allowed when loading the table.
    """

    columns: list[str]
    records: DataFrame
    by_line: bool = False
    max_malformed: float = 1.0

    def rows(
        self, *passthrough_cols: str, tally: Observation | None = None
    ) -> DataFrame:
        """Return well-formed records as string columns, preceded by ``passthrough_cols``. Empty fields become null.

        ``tally`` collects the total ``records`` and ``rejected`` counts during the first job that reads the rows.
        """
        validated_df = self._checked()
        if tally is not None:
            metrics = count("*").alias("records"), count("problem").alias("rejected")
            validated_df = validated_df.select(
                *passthrough_cols, "fields", "problem"
            ).observe(tally, *metrics)
        return self._as_columns(
            validated_df.where(col("problem").isNull()), passthrough_cols
        )

    def all_rows(self) -> DataFrame:
        """Return every record as a row. Missing trailing fields become null; any other parse error fails the job."""
        is_usable = col("problem").isNull() | (col("problem") == "field_count") & (
            size("fields") < len(self.columns)
        )
        error_msg = format_string(
            "%s has a malformed record (%s)", "file_path", "problem"
        )
        return self._as_columns(
            self._checked().where(assert_true(is_usable, error_msg).isNull()), ()
        )

    def rejects(self) -> DataFrame:
        """Return malformed records with their file_path, 1-based record_no, ``problem`` and all ``fields``.

        ``problem`` is "stray_quote" if text follows a closing quote, and "field_count" otherwise.
        """
        fields = split_fields(col("record"))
        problem = self._problem(fields)
        is_reject = problem.isNotNull()
        rejects_df = (
            number_flagged_records(self.records, is_reject)
            if self.by_line
            else self.records.where(is_reject)
        )
        values = transform(
            fields,
            lambda field: when(has_closed_quotes(field), field_value(field)).otherwise(
                field
            ),
        )
        return rejects_df.select(
            "file_path", "record_no", problem.alias("problem"), values.alias("fields")
        )

    def _problem(self, fields: Column) -> Column:
        """Return the reject reason. An unclosed quote raises instead, as later lines could be mistaken for records."""
        record = col("record")
        error_msg = format_string(
            "%s leaves a quote open; values with line breaks need multi_line",
            "file_path",
        )
        quote_error = when(
            ends_inside_quotes(record) & self.by_line, raise_error(error_msg)
        ).otherwise("stray_quote")
        return when(~has_closed_quotes(record), quote_error).when(
            size(fields) != len(self.columns), "field_count"
        )

    def _checked(self) -> DataFrame:
        fields_df = self.records.withColumn(
            "fields", pushdown_barrier(split_fields(col("record")))
        )
        return fields_df.withColumn("problem", self._problem(col("fields")))

    def _as_columns(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        quoted_df = df.select(
            *passthrough_cols,
            *(get("fields", i).alias(name) for i, name in enumerate(self.columns)),
        )
        return quoted_df.withColumns(
            {name: field_value(column_named(name)) for name in self.columns}
        )


def _normalize_header(header: str) -> list[str]:
    """Return lowercase column names, suffixing empty or duplicate names with their index as Spark does."""
    names = [name.lower() for name in next(csv.reader([header]))]
    return [
        f"{name or '_c'}{i}" if not name or names.count(name) > 1 else name
        for i, name in enumerate(names)
    ]


def _strip_bom(text: Column) -> Column:
    return when(
        text.startswith(_BYTE_ORDER_MARK), ltrim(text, lit(_BYTE_ORDER_MARK))
    ).otherwise(text)


def _scan_lines(
    reader: DataFrameReader | DataStreamReader, path: str, header: str
) -> CsvScan:
    lines_df = (
        reader.options(**_WHOLE_LINE_OPTIONS, enforceSchema="false")
        .schema(StructType().add(header, "string"))
        .csv(path)
    )
    split_offset = col("_metadata.file_block_start").alias("split")
    # The reader strips a byte order mark from the first line of each split, so strip it from all lines for consistency.
    records_df = lines_df.select(
        "_metadata.file_path",
        split_offset,
        _strip_bom(column_named(header)).alias("record"),
    )
    return CsvScan(_normalize_header(header), records_df, by_line=True)


def _can_scan_by_line(spark: SparkSession, path: str) -> bool:
    """Whether no line leaves a quote open, and none would be cut at a CR, taken for blank or lose a mark."""
    line = col("line")
    has_embedded_cr = line.contains("\r") & line.rlike(r"\r(?!\z)")
    looks_blank = (line < "!") & line.rlike(r"\A(?!\r\z)[\x00-\x20]+\z")
    is_unsafe = (
        ends_inside_quotes(line)
        | has_embedded_cr
        | looks_blank
        | line.startswith(_BYTE_ORDER_MARK)
    )
    return read_lines(spark.read, path).where(is_unsafe).isEmpty()


def scan_numbered_csv(spark: SparkSession, path: str) -> CsvScan:
    """Scan like :func:`scan_csv` with ``multi_line``, giving each record a ``file_path`` and per-file ``record_no``."""
    headers_df, records_df = lines_to_records(read_lines(spark.read, path))
    unique_headers = (
        headers_df.groupBy(parse_header_names(col("record")))
        .agg(F.min("record"), F.min("file_path"))
        .take(2)
    )
    if len(unique_headers) > 1:
        raise ValueError(
            f"in {unique_headers[1][2]} the header does not conform to that of {unique_headers[0][2]}"
        )
    return CsvScan(
        _normalize_header(unique_headers[0][1]) if unique_headers else [], records_df
    )


def scan_csv(spark: SparkSession, path: str, *, multi_line: bool = False) -> CsvScan:
    """Scan a CSV file or a folder of part files. A header mismatch fails rather than mapping columns by position.

    By default each line is a record and the files are read in one pass. Line endings may be mixed, whitespace-only
    lines are skipped, leading byte order marks are stripped, and an unclosed quote fails the job that reads it.

    With ``multi_line``, a record ends at the first LF or CRLF outside quotes. A quick pass checks for quoted line
    breaks, and lines are shuffled and joined only if it finds one. A file that ends inside quotes fails immediately.
    """
    if multi_line and not _can_scan_by_line(spark, path):
        return scan_numbered_csv(spark, path)
    if first_line := spark.read.options(**_WHOLE_LINE_OPTIONS).csv(path).columns:
        return _scan_lines(spark.read, path, first_line[0])
    return CsvScan(
        [],
        create_local_df(spark, [], "file_path string, record_no bigint, record string"),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Return all rows from :func:`scan_csv` with lowercase column names. A record that would lose data fails the job.

    Values remain strings unless ``infer_types`` is set, which takes an extra pass and turns an ID like ``007`` into 7.
    """
    df = scan_csv(spark, path, multi_line=multi_line).all_rows()
    if not infer_types:
        return df
    inferred_dtypes = (
        spark.read.options(**CSV_OPTIONS)
        .csv(path, inferSchema=True, multiLine=multi_line)
        .dtypes
    )
    column_types = zip(df.columns, (dtype for _, dtype in inferred_dtypes))
    return df.withColumns(
        {name: column_named(name).try_cast(dtype) for name, dtype in column_types}
    )


@dataclass(frozen=True)
class CsvStream:
    """A stream of CSV ``lines``. Each micro-batch contains whole files, so its records can be reassembled."""

    columns: list[str]
    lines: DataFrame
    multi_line: bool

    def scan(self, batch_df: DataFrame) -> CsvScan:
        """Return the records in one micro-batch of lines."""
        if not self.multi_line:
            return CsvScan(self.columns, batch_df, by_line=True)
        headers_df, records_df = lines_to_records(batch_df)
        is_mismatch = ~parse_header_names(col("record")).eqNullSafe(lit(self.columns))
        if (
            file_path := headers_df.where(is_mismatch)
            .agg(F.min("file_path"))
            .first()[0]
        ):
            raise ValueError(
                f"in {file_path} the header does not conform to the declared one"
            )
        return CsvScan(self.columns, records_df)


def stream_csv(
    reader: DataStreamReader,
    folder: str,
    columns: Sequence[str],
    multi_line: bool = False,
) -> CsvStream:
    """Scan incoming files like :func:`scan_csv`. The stream fails if a header does not match ``columns`` exactly."""
    lines_df = (
        read_lines(reader, folder)
        if multi_line
        else _scan_lines(reader, folder, ",".join(columns)).records
    )
    return CsvStream(list(columns), lines_df, multi_line)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of CSV part files, each with a header. ``mode="overwrite"`` replaces existing output.

    Single-column output is always quoted, since an empty value would otherwise be a blank line. A first field that
    starts with a byte order mark is also quoted, which is forced by setting the BOM as the writer's comment character.
    """
    df.write.mode(mode).options(**CSV_OPTIONS, comment=_BYTE_ORDER_MARK).csv(
        path, quoteAll=len(df.columns) == 1
    )
