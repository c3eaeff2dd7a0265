"""Read a folder of exports, where each ``NAME.csv`` or ``NAME.parquet`` holds the table NAME."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    sequence,
    shiftright,
    size,
    url_decode,
)

from creditmart.filesystem import (
    list_names,
    qualify_path,
    size_in_bytes,
    without_wildcards,
)
from creditmart.functions.delimited import (
    ascii_lower,
    field_value,
    parse_header_names,
    split_fields,
    strip_carriage_return,
)
from creditmart.operators.columns import as_text, require_columns
from creditmart.operators.deliveries import header_index
from creditmart.operators.joins import materialize_with_join_hint
from creditmart.schemas import SOURCE_COLUMNS
from creditmart.sources.csv import CsvScan, scan_csv
from creditmart.sources.lines import read_lines

FORMATS = ("csv", "parquet")

# A DataFrame of string columns, or raw CSV records that may include malformed ones.
Export = DataFrame | CsvScan

# Below this size, parsing the input in place is faster than shuffling it to another task.
_MIN_TASK_BYTES = 256 * 2**10
_PART_BITS = 27


@dataclass(frozen=True)
class ExportFolder:
    """The tables directly under ``path``. Each table is a single file or a folder of part files.

    ``multi_line`` declares that quoted CSV values may contain line breaks; see :func:`creditmart.sources.csv.read_csv`.
    ``max_malformed`` is the maximum fraction of malformed records allowed when loading a CSV table.
    """

    spark: SparkSession
    path: str
    format: str = "csv"
    multi_line: bool = False
    max_malformed: float = 1.0

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"format must be one of {', '.join(FORMATS)}, not {self.format!r}"
            )
        if not 0 <= self.max_malformed <= 1:
            raise ValueError(
                f"max_malformed must be a share from 0 to 1, not {self.max_malformed}"
            )

    def names(self, exclude: Iterable[str] = ()) -> list[str]:
        """List the tables in the folder, ignoring subfolders and other extensions (including ``.CSV``)."""
        suffix = f".{self.format}"
        stems = (
            name.removesuffix(suffix)
            for name in list_names(self.spark, self.path)
            if name.endswith(suffix)
        )
        return sorted(set(stems) - set(exclude))

    def open(self, name: str, like: str | None = None) -> Export:
        """Open a table for ingestion. Fails if it lacks a required column of source ``like`` (default: ``name``)."""
        path = f"{self.path}/{name}.{self.format}"
        if self.format == "csv":
            scan = scan_csv(
                self.spark, without_wildcards(path), multi_line=self.multi_line
            )
            export = replace(scan, max_malformed=self.max_malformed)
        else:
            export = as_text(
                self._spread(self.spark.read.parquet(without_wildcards(path)), path)
            )
        return require_columns(export, SOURCE_COLUMNS.get(like or name, ()), name)

    def read(self, name: str, like: str | None = None) -> DataFrame:
        """Return the rows ingestion would keep, as strings with lowercase column names. Empty strings become null."""
        export = self.open(name, like)
        return export.rows() if isinstance(export, CsvScan) else export

    def _spread(self, df: DataFrame, path: str) -> DataFrame:
        """Repartition an export that would use only a few cores, since parsing costs far more than reading.

        Exports that already have enough files or splits, as all large ones do, are not shuffled.
        """
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism,
            size_in_bytes(self.spark, path) // _MIN_TASK_BYTES,
        )
        return (
            df.repartition(num_tasks)
            if num_tasks > 2 and num_tasks > 2 * df.rdd.getNumPartitions()
            else df
        )


def read_appended(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read CSV files that have been appended to, returning ``columns`` as strings plus a ``malformed`` flag.

    Each file is parsed against its own header and split across tasks, however large it is. Lines end in LF or CRLF.
    Empty lines and repeated headers (ignoring ASCII case) are skipped. A record is malformed if its field count
    differs from the header's. Columns missing from the record or the header are null.
    """
    lines_df = read_lines(
        spark.read.option("recursiveFileLookup", True), without_wildcards(folder)
    )
    lines_df = lines_df.withColumn("line", strip_carriage_return(col("line")))

    # Row IDs increase in read order, so the lowest ID in a file's first split identifies its first line.
    first_split_df = lines_df.where((col("split") == 0) & (col("line") != ""))
    first_split_df = first_split_df.withColumn("number", monotonically_increasing_id())
    headers_df = first_split_df.groupBy("file_path", "file_size").agg(
        ascii_lower(min_by("line", "number")).alias("header")
    )
    names = parse_header_names(col("header"))
    positions = array(*(header_index(names, name) for name in columns))
    # Add the file part to the join key, so a large file still spans many tasks if the headers are too big to broadcast.
    parts = explode(sequence(lit(0), shiftright("file_size", _PART_BITS))).alias("part")
    headers_df = headers_df.select(
        "file_path",
        parts,
        "header",
        size(names).alias("width"),
        positions.alias("positions"),
    )

    header = coalesce(
        "header", raise_error(concat(lit("no header near the start of "), "file_path"))
    )
    is_header = (octet_length("line") == octet_length(header)) & (
        ascii_lower(col("line")) == header
    )
    lines_df = lines_df.where(col("line") != "").withColumn(
        "part", shiftright("split", _PART_BITS)
    )
    records_df = lines_df.join(
        materialize_with_join_hint(headers_df), ["file_path", "part"], "left"
    ).where(~is_header)
    records_df = records_df.select(
        "width", "positions", split_fields(col("line")).alias("fields")
    )
    fields = (
        get("fields", col("positions")[i]).alias(name) for i, name in enumerate(columns)
    )
    quoted_df = records_df.select(
        *fields, (size("fields") != col("width")).alias("malformed")
    )
    return quoted_df.withColumns({name: field_value(col(name)) for name in columns})


def read_delivered_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read all CSV files under a folder using :func:`creditmart.sources.lines.read_lines`, with paths relative to it.

    If ``files_per_batch`` is set, return a streaming DataFrame that reads each file once, as it arrives.
    """
    reader = (
        spark.read
        if files_per_batch is None
        else spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    )
    lines_df = read_lines(
        reader.options(recursiveFileLookup=True, pathGlobFilter="*.csv"),
        without_wildcards(folder),
    )
    # Batch and streaming reads format the URL scheme differently, so strip the prefix by counting path segments.
    depth = len(
        [segment for segment in qualify_path(spark, folder).split("/") if segment]
    )
    relative_path = regexp_replace("file_path", rf"\A(?:[^/]+/+){{{depth}}}", "")
    return lines_df.withColumn(
        "file_path", url_decode(F.replace(relative_path, lit("+"), lit("%2B")))
    )
