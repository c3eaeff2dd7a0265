"""Receipts record what was written, to distinguish missing, truncated or modified files from an empty or intact snapshot."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    md5,
    shiftright,
    struct,
    substring,
    substring_index,
    to_json,
    xxhash64,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.types import StructType

from creditmart import filesystem
from creditmart.operators.columns import column_named

# Keep only 28 bits of each row hash, so the sum over 68 billion identical rows still fits in a long.
_DROPPED_BITS = 36


class CorruptSnapshotError(RuntimeError):
    """Raised when a folder does not contain the files that were written to it."""


class RowMismatchError(RuntimeError):
    """Raised when the rows meant to replace corrupt data do not match those originally written."""


class Receipt(NamedTuple):
    """The row count, sum of row hashes, and file sizes by name recorded for a write."""

    rows: int
    digest: int
    files: dict[str, int]

    def has_rows_of(self, other: "Receipt") -> bool:
        """Return whether both receipts describe the same rows, regardless of row order or file layout."""
        return (self.rows, self.digest) == (other.rows, other.digest)


def row_hash(df: DataFrame, but: str | None = None) -> Column:
    """Return the per-row hash summed into a digest, excluding the partition column named by ``but``."""
    column_types = [
        (column_named(name), dtype) for name, dtype in df.dtypes if name != but
    ]
    values = (
        to_json(column) if "map<" in dtype else column for column, dtype in column_types
    )
    return shiftright(xxhash64(*values), _DROPPED_BITS)


def delivery_digest(columns: Iterable[str]) -> Column:
    """Aggregate rows into an order-independent checksum of 16 hex digits, used to detect duplicate deliveries."""
    hash_sum = F.sum(xxhash64(to_json(struct(*columns))).cast("decimal(38,0)"))
    return substring(md5(coalesce(hash_sum, lit(0)).cast("string")), 1, 16)


def folder_name() -> Column:
    """Return the URL-encoded name of the folder containing each row's source file."""
    return substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def read_verified(
    reader: DataFrameReader, receipts: Mapping[str, Receipt]
) -> DataFrame:
    """Read the folders, verifying that Spark lists exactly the files in their receipts. Does not scan the data."""
    try:
        df = reader.parquet(*map(filesystem.without_wildcards, receipts))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise CorruptSnapshotError(
            f"{error.getMessageParameters()['path']} is lost"
        ) from error
    actual_files = {_basename(folder): set() for folder in receipts}
    for *_, folder, name in (file.split("/") for file in df.inputFiles()):
        actual_files.setdefault(folder, set()).add(name)
    if changed := [
        folder
        for folder, receipt in receipts.items()
        if actual_files[_basename(folder)] != receipt.files.keys()
    ]:
        raise CorruptSnapshotError(
            f"the files in {', '.join(changed)} are not those that were written"
        )
    return df


def find_corrupt_folders(
    spark: SparkSession, receipts: Mapping[str, Receipt], schema: str | StructType
) -> set[str]:
    """Return the folders of a table whose files or rows do not match their receipts, using a single scan."""
    corrupt = {
        folder
        for folder, receipt in receipts.items()
        if filesystem.file_sizes(spark, folder) != receipt.files
    }
    if to_scan := [
        folder
        for folder, receipt in receipts.items()
        if receipt.files and folder not in corrupt
    ]:
        # An unreadable file lowers the row count, so it is detected like any other change.
        reader = spark.read.schema(schema).options(
            ignoreCorruptFiles=True, recursiveFileLookup=True
        )
        df = reader.parquet(*map(filesystem.without_wildcards, to_scan))
        by_folder = df.groupBy(folder_name())
        actual_stats = {
            name: tuple(stats)
            for name, *stats in by_folder.agg(count("*"), F.sum(row_hash(df))).collect()
        }
        corrupt |= {
            folder
            for folder in to_scan
            if actual_stats.get(_basename(folder), (0, 0)) != receipts[folder][:2]
        }
    return corrupt
