"""Parquet tables that support full overwrites, appends, monthly partition overwrites or upserts by key.

Once a job finishes, a table's regular data folders contain its current rows. For tables that must be updated together
and retain their history, see :mod:`creditmart.sources.store` and :mod:`creditmart.sources.whole`.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from pyspark.sql.types import StructType

from creditmart import filesystem
from creditmart.schemas import to_ddl
from creditmart.session import input_bytes, create_local_df
from creditmart.sources.buckets import BucketSpec
from creditmart.sources.receipts import (
    Receipt,
    find_corrupt_folders,
    read_verified,
    row_hash,
)
from creditmart.sources.versions import VersionStore

log = logging.getLogger(__name__)

PLAIN_FOLDER = "table_version=current"
DRAFTS = "_drafts"

_INPUT_BYTES_PER_SALT = 8 * 2**20
_MAX_SALTS = 32
_RUNS_PER_MERGE = 8


def _overwrite_partitions(rows: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``rows``."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_cols).parquet(path)


def _read_parquet(
    spark: SparkSession, path: str, types: Mapping[str, str] | None
) -> DataFrame:
    path = filesystem.without_wildcards(path)
    return (
        spark.read.parquet(path)
        if types is None
        else spark.read.schema(to_ddl(types)).parquet(path).select(*types)
    )


def replace_folder(
    rows: DataFrame, folder: str, buckets: BucketSpec | None = None
) -> Receipt:
    """Overwrite a ``column=value`` partition folder with ``rows``.

    Existing data is kept until the write completes, unless ``buckets`` is given.
    """
    spark = rows.sparkSession
    observation = Observation()
    rows = buckets.gather(rows) if buckets else rows
    observed_df = rows.observe(
        observation, F.count("*").alias("rows"), F.sum(row_hash(rows)).alias("digest")
    )
    parent, _, name = folder.rpartition("/")
    column, _, value = name.partition("=")
    if buckets:
        buckets.write(observed_df, folder)
    elif not filesystem.exists(spark, folder):
        observed_df.write.parquet(folder)
    else:
        _overwrite_partitions(
            observed_df.select("*", lit(unquote(value)).alias(column)), parent, column
        )
        if not observation.get["rows"]:
            rows.limit(0).write.mode("overwrite").parquet(folder)
    log.info("stored %d rows in %s", observation.get["rows"], folder)
    return Receipt(
        observation.get["rows"],
        observation.get["digest"] or 0,
        filesystem.file_sizes(spark, folder),
    )


@dataclass(frozen=True)
class Dataset:
    """A folder of Parquet files. If ``types`` declares its schema, it can be read even when it has no files."""

    spark: SparkSession
    path: str
    types: Mapping[str, str] | None = None

    def exists(self) -> bool:
        """Return whether the dataset's path exists."""
        return filesystem.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows."""
        return _read_parquet(self.spark, self.path, self.types)


class Table(Dataset):
    """A table that is fully overwritten on each write, stored in ``table_version=current`` alongside a receipt."""

    @property
    def versions(self) -> VersionStore:
        """The version history: one manifest per write, with the data's ``folder``, ``schema`` and ``receipt``."""
        return VersionStore(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows. Fails if a file is missing."""
        if not (manifest := self.versions.manifest()):
            return _read_parquet(self.spark, f"{self.path}/{PLAIN_FOLDER}", self.types)
        schema = (
            to_ddl(self.types)
            if self.types
            else StructType.fromJson(manifest["schema"])
        )
        return read_verified(self.spark.read.schema(schema), self._written(manifest))

    def is_damaged(self) -> bool:
        """Return whether the table's files or rows differ from its receipt."""
        if not (manifest := self.versions.manifest()):
            raise LookupError(f"no write to {self.path} has ever ended")
        return bool(
            find_corrupt_folders(
                self.spark,
                self._written(manifest),
                StructType.fromJson(manifest["schema"]),
            )
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with rows from another source and return the row count."""
        receipt = replace_folder(rows, f"{self.path}/{PLAIN_FOLDER}")
        self._publish(PLAIN_FOLDER, rows, receipt)
        return receipt.rows

    def rewrite(self, rows: DataFrame) -> int:
        """Overwrite the table like :meth:`replace`, but atomically, for data that has no other copy.

        Rows are published in a staging folder first, so an interrupted job leaves either the old or the new table.
        """
        staging_name = f"{DRAFTS}/{uuid.uuid4().hex}"
        staging_path = filesystem.make_owned_folder(
            self.spark, f"{self.path}/{staging_name}"
        )
        receipt = replace_folder(rows, f"{staging_path}/{PLAIN_FOLDER}")
        self._publish(f"{staging_name}/{PLAIN_FOLDER}", rows, receipt)
        self.settle()
        filesystem.remove_owned_folder(self.spark, staging_path)
        return receipt.rows

    def settle(self) -> None:
        """Complete any unfinished rewrite by copying its staged rows to ``table_version=current``."""
        if self.versions.manifest().get("folder", PLAIN_FOLDER) != PLAIN_FOLDER:
            self.replace(self.read())

    def _written(self, manifest: dict) -> dict[str, Receipt]:
        return {f"{self.path}/{manifest['folder']}": Receipt(*manifest["receipt"])}

    def _publish(self, folder: str, rows: DataFrame, receipt: Receipt) -> None:
        self.versions.publish(
            {"folder": folder, "schema": rows.schema.jsonValue(), "receipt": receipt}
        )


class AppendOnlyTable(Dataset):
    """A table that only supports appending rows."""

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        rows.write.mode("append").parquet(self.path)

    def put_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently: a replay overwrites its rows instead of duplicating them."""
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch without listing the files of other batches."""
        return _read_parquet(self.spark, f"{self.path}/batch_id={batch_id}", self.types)


class PartitionedTable(Dataset):
    """A table partitioned by a single column."""

    def replace_present(self, rows: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions present in ``rows``."""
        _overwrite_partitions(rows, self.path, partition_col)


@dataclass(frozen=True)
class MonthlyTable:
    """A table with one partition per monthly snapshot. A stored month may be empty."""

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    month_column: str = "snapshot_date"

    def months(self) -> list[date]:
        """Return the stored months in ascending order."""
        prefix = f"{self.month_column}="
        names = filesystem.list_names(self.spark, self.path)
        return sorted(
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )

    def read(self, months: Iterable[date] | None = None) -> DataFrame:
        """Read the given months with partition pruning, or all months by default. Fails if a month was never stored."""
        df = _read_parquet(self.spark, self.path, self.types)
        return (
            df
            if months is None
            else df.where(self._in(self._among(months, self.months())))
        )

    def replace(self, rows: DataFrame, months: Iterable[date]) -> dict[date, int]:
        """Overwrite the given months with ``rows`` in a single write and return the row count per month.

        A month with no rows is truncated. Rows for other months are ignored, and those snapshots are left unchanged.
        """
        filesystem.make_folder(self.spark, self.path)
        existing_months = set(self.months())
        stats = self._write(
            rows,
            months,
            lambda df: _overwrite_partitions(df, self.path, self.month_column),
        )
        for month, (count, _) in stats.items():
            if count == 0:
                self._store_empty(month, existing_months)
        return {month: count for month, (count, _) in stats.items()}

    def _write(
        self,
        rows: DataFrame,
        months: Iterable[date],
        write_fn: Callable[[DataFrame], None],
    ) -> dict[date, tuple[int, int]]:
        """Write the rows for the given months, collecting each month's row count and digest in the same pass."""
        if not (months := sorted(set(months))):
            return {}
        rows = rows.select(*self.types).where(self._in(months))
        conditions = [f"{self.month_column} = DATE'{month}'" for month in months]
        counts = expr(
            f"array({', '.join(f'count_if({condition})' for condition in conditions)})"
        )
        digests = expr(
            f"array({', '.join(f'sum(if({condition}, _hash, 0))' for condition in conditions)})"
        )
        hashed_df = rows.withColumn("_hash", row_hash(rows, but=self.month_column))
        observation = Observation()
        write_fn(
            hashed_df.observe(
                observation, counts.alias("counts"), digests.alias("digests")
            ).drop("_hash")
        )
        stats = zip(
            months, observation.get["counts"], observation.get["digests"], strict=True
        )
        log.info(
            "stored %d rows for %d months in %s",
            sum(observation.get["counts"]),
            len(months),
            self.path,
        )
        return {month: (count, digest or 0) for month, count, digest in stats}

    def _among(
        self, months: Iterable[date], existing_months: Iterable[date]
    ) -> set[date]:
        months = set(months)
        if missing_months := sorted(months.difference(existing_months)):
            raise LookupError(
                f"{self.path} holds no snapshot for {', '.join(map(str, missing_months))}"
            )
        return months

    def put_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its monthly partitions. A replay overwrites its rows instead of duplicating them."""
        batch_df = rows.select(*self.types).withColumn("batch_id", lit(batch_id))
        _overwrite_partitions(batch_df, self.path, self.month_column, "batch_id")

    def _in(self, months: Iterable[date]) -> Column:
        return col(self.month_column).isin(sorted(months))

    def _store_empty(self, month: date, existing_months: set[date]) -> None:
        folder = f"{self.path}/{self.month_column}={month}"
        if month in existing_months:
            create_local_df(self.spark, [], to_ddl(self.types)).drop(
                self.month_column
            ).write.mode("overwrite").parquet(folder)
        else:
            filesystem.make_folder(self.spark, folder)


def grouped_by_month(rows: DataFrame, month_column: str = "snapshot_date") -> DataFrame:
    """Repartition by month, so that each task writes a few files rather than one per month.

    Small inputs produce one file per month, written in parallel. For large inputs, Spark splits large partitions and
    coalesces small ones. It uses their compressed size, which underestimates a month with many duplicates, so the rows
    are also salted. The salt is derived from the input partition ID, which is stable across retries.
    """
    num_tasks = min(rows.sparkSession.sparkContext.defaultParallelism, _MAX_SALTS)
    num_salts = input_bytes(rows) // _INPUT_BYTES_PER_SALT
    if num_salts < 2:
        return rows.repartition(num_tasks, month_column)
    salted_df = rows.withColumn(
        "_salt", spark_partition_id() % min(num_salts, num_tasks)
    )
    return salted_df.hint("rebalance", month_column, "_salt").drop("_salt")


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key that supports streaming upserts at a cost proportional to the batch size.

    ``combine`` reduces rows to one per key and must be associative and commutative. Each batch is reduced and stored
    as a separate run, and runs are merged on read. Eight runs spanning the same number of batches are compacted into
    one, so write and read amplification are logarithmic in the number of batches. Superseded runs are retained for
    active readers until the next batch arrives.
    """

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._combined(self._runs())

    def upsert(self, incoming: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Replaying the latest batch is a no-op."""
        runs = self._runs()
        if runs and batch_id == runs[-1][1]:
            return
        if runs and batch_id < runs[-1][1]:
            raise ValueError(
                f"{self.path} already holds batch {runs[-1][1]}; was the stream's checkpoint lost?"
            )
        for folder in self.superseded():
            filesystem.remove_owned_folder(self.spark, folder)
        runs = self._publish(
            runs, (batch_id, batch_id), self.combine(incoming.select(*self.types))
        )
        while (
            len(latest_runs := runs[-_RUNS_PER_MERGE:]) == _RUNS_PER_MERGE
            and len({end - start for start, end in latest_runs}) == 1
        ):
            runs = self._publish(
                runs[:-_RUNS_PER_MERGE],
                (latest_runs[0][0], batch_id),
                self._combined(latest_runs),
            )

    def superseded(self) -> list[str]:
        """List the folders the table no longer references. A stream deletes those it wrote since its last start."""
        folders = {
            f"{self.path}/{name}"
            for name in filesystem.list_names(self.spark, self.path)
        }
        return sorted(folders.difference(map(self._folder, self._runs())))

    def _runs(self) -> list[tuple[int, int]]:
        """Return the first and last batch ID of each current run."""
        return list(
            map(tuple, VersionStore(self.spark, self.path).manifest().get("runs", []))
        )

    def _folder(self, run: tuple[int, int]) -> str:
        return f"{self.path}/batches={run[0]}-{run[1]}"

    def _combined(self, runs: list[tuple[int, int]]) -> DataFrame:
        folders = [filesystem.without_wildcards(self._folder(run)) for run in runs]
        return self.combine(
            self.spark.read.schema(to_ddl(self.types)).parquet(*folders)
        ).select(*self.types)

    def _publish(
        self, before: list[tuple[int, int]], run: tuple[int, int], rows: DataFrame
    ) -> list[tuple[int, int]]:
        rows.write.mode("overwrite").parquet(
            filesystem.make_owned_folder(self.spark, self._folder(run))
        )
        VersionStore(self.spark, self.path).publish({"runs": [*before, run]})
        return [*before, run]
