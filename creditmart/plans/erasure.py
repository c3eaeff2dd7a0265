"""Erase long-inactive customers from every Parquet file under a datamart's root, across all versions."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count_distinct,
    explode,
    flatten,
    lit,
    map_values,
    transform,
    when,
)

from creditmart import filesystem
from creditmart.functions.delimited import field_value, split_fields
from creditmart.functions.delinquency import LabelDefinition
from creditmart.functions.text import read_date
from creditmart.operators.columns import column_named, drop_null_rows
from creditmart.operators.joins import can_broadcast, salted_anti_join
from creditmart.plans import gold
from creditmart.plans.datamart import Datamart
from creditmart.scratch import materialize
from creditmart.session import create_local_df, run_concurrently
from creditmart.sources.receipts import folder_name
from creditmart.sources.store import VersionedTable
from creditmart.sources.tables import (
    DRAFTS,
    PLAIN_FOLDER,
    Table,
    grouped_by_month,
    replace_folder,
)
from creditmart.sources.whole import UnpartitionedTable

_REPORT_SCHEMA = "layer string, table_name string, snapshot string, rows_erased long, rows_kept long, customers_erased long"
_WHOLE_TABLE_SNAPSHOT = "all"


class IncompleteErasureError(RuntimeError):
    """Raised when a folder still contains an expired customer, or its erasure cannot be verified."""


class _ErasureCounts(NamedTuple):
    expired_rows: int = 0
    other_rows: int = 0
    customers: int = 0


def find_expired_customers(sources: Iterable[DataFrame], cutoff: date) -> DataFrame:
    """Return the customer IDs whose latest parseable date across all raw sources is before ``cutoff``.

    IDs are matched exactly.
    """
    activity_dfs = (
        df.select("customer_id", read_date(col("snapshot_date")).alias("day"))
        for df in sources
    )
    activity_df = drop_null_rows(reduce(DataFrame.union, activity_dfs), "customer_id")
    latest_df = activity_df.groupBy("customer_id").agg(F.max("day").alias("day"))
    return latest_df.where(col("day") < cutoff).select("customer_id")


def _candidate_customer_ids(df: DataFrame) -> Column:
    """Return an array of each row's possible customer IDs.

    Without a customer_id column, as in audit tables and raw records, every string value is a candidate.
    """
    if "customer_id" in df.columns:
        return array("customer_id")
    extractors = {
        "string": array,
        "array<string>": array_compact,
        "map<string,string>": map_values,
    }
    arrays = [
        extractors[dtype](column_named(name))
        for name, dtype in df.dtypes
        if dtype in extractors
    ]
    if ("record", "string") in df.dtypes:
        arrays.append(transform(split_fields(col("record")), field_value))
    return flatten(array_compact(array(*arrays).cast("array<array<string>>")))


class ExpiredIds:
    """The customer IDs to erase.

    Small sets are broadcast. Large sets use a salted join to handle skewed keys, such as a house account.
    """

    def __init__(self, ids: DataFrame) -> None:
        ids, count = materialize(ids.select("customer_id").distinct())
        self._are_few = can_broadcast(ids, count)
        self._ids = broadcast(ids) if self._are_few else ids

    def _hits(self, candidates_df: DataFrame) -> DataFrame:
        """Return the distinct ``_ids`` arrays that contain an expired ID."""
        exploded_df = candidates_df.select("_ids", explode("_ids").alias("customer_id"))
        return (
            exploded_df.join(self._ids, "customer_id", "semi")
            .groupBy("_ids")
            .agg(F.min("customer_id").alias("_hit"))
        )

    def tally(self, df: DataFrame, partition_col: Column) -> dict[str, _ErasureCounts]:
        """Count the expired rows, other rows and distinct expired customers in each partition."""
        grouped_df = df.groupBy(
            partition_col.alias("_part"), _candidate_customer_ids(df).alias("_ids")
        ).count()
        lookup_df = self._ids.select(
            array("customer_id").alias("_ids"), col("customer_id").alias("_hit")
        )
        joined_df = grouped_df.join(
            lookup_df if "customer_id" in df.columns else self._hits(grouped_df),
            "_ids",
            "left",
        )
        is_expired = col("_hit").isNotNull()
        sums = (
            F.sum(when(condition, col("count")).otherwise(0))
            for condition in (is_expired, ~is_expired)
        )
        partition_counts = (
            joined_df.groupBy("_part").agg(*sums, count_distinct("_hit")).collect()
        )
        return {
            partition: _ErasureCounts(*counts)
            for partition, *counts in partition_counts
        }

    def removed_from(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not reference an expired customer."""
        if "customer_id" not in df.columns:
            candidates_df = df.withColumn("_ids", _candidate_customer_ids(df))
            return salted_anti_join(
                candidates_df, self._hits(candidates_df), ["_ids"]
            ).drop("_ids")
        if self._are_few:
            return df.join(self._ids, "customer_id", "anti").select(
                *map(column_named, df.columns)
            )
        return salted_anti_join(df, self._ids, ["customer_id"])


def _verify_erasure(
    path: str, before: dict[str, _ErasureCounts], after: dict[str, _ErasureCounts]
) -> None:
    if any(
        after.get(key, _ErasureCounts()) != _ErasureCounts(other_rows=counts.other_rows)
        for key, counts in before.items()
    ):
        raise IncompleteErasureError(
            f"{path} does not hold exactly the rows of the other customers"
        )


def _filter_affected_partitions(
    partition_counts: dict[str, _ErasureCounts],
) -> dict[str, _ErasureCounts]:
    return {
        partition: counts
        for partition, counts in partition_counts.items()
        if counts.expired_rows
    }


def _erase_from_months(
    table: VersionedTable, months: list[date], expired: ExpiredIds
) -> dict[str, _ErasureCounts]:
    month_col = col(table.month_column).cast("string")
    before = expired.tally(table.read(months), month_col)
    if affected := _filter_affected_partitions(before):
        months = list(map(date.fromisoformat, affected))
        table.substitute(
            grouped_by_month(
                expired.removed_from(table.read(months)), table.month_column
            ),
            months,
        )
        _verify_erasure(
            table.path, affected, expired.tally(table.renewed().read(months), month_col)
        )
    return before


def _erase_from_versions(
    table: VersionedTable, expired: ExpiredIds
) -> dict[str, _ErasureCounts]:
    """Erase from all retained versions, processing shared partitions once. Return the current version's counts."""
    processed, version_counts = set(), []
    for version in reversed(table.store.kept()):
        table = table.renewed(version.number)
        months = [
            month
            for month, snapshot in table.snapshots().items()
            if (month, snapshot.write) not in processed
        ]
        counts = _erase_from_months(table, months, expired) if months else {}
        version_counts.append(
            {str(month): counts.get(str(month), _ErasureCounts()) for month in months}
        )
        processed.update(
            (month, snapshot.write)
            for month, snapshot in table.renewed().snapshots().items()
        )
    return version_counts[0]


def _erase_from_unpartitioned_versions(
    table: UnpartitionedTable, expired: ExpiredIds
) -> dict[str, _ErasureCounts]:
    """Like :func:`_erase_from_versions`. The counts are empty if the table is not in the current version."""
    processed, version_counts = set(), []
    for version in reversed(table.store.kept()):
        table, before = table.renewed(version.number), {}
        if table.exists() and table.snapshot().write not in processed:
            before = expired.tally(table.read(), lit(_WHOLE_TABLE_SNAPSHOT)) or {
                _WHOLE_TABLE_SNAPSHOT: _ErasureCounts()
            }
            if _filter_affected_partitions(before):
                table.substitute(expired.removed_from(table.read()))
                table = table.renewed()
                _verify_erasure(
                    table.path,
                    before,
                    expired.tally(table.read(), lit(_WHOLE_TABLE_SNAPSHOT)),
                )
            processed.add(table.snapshot().write)
        version_counts.append(before)
    return version_counts[0]


def _erase_from_table(table: Table, expired: ExpiredIds) -> dict[str, _ErasureCounts]:
    before = expired.tally(table.read(), lit(_WHOLE_TABLE_SNAPSHOT))
    if _filter_affected_partitions(before):
        table.rewrite(expired.removed_from(table.read()))
        _verify_erasure(
            table.path, before, expired.tally(table.read(), lit(_WHOLE_TABLE_SNAPSHOT))
        )
    return _filter_affected_partitions(before)


def _erase_from_folders(
    mart: Datamart, parent: str, names: list[str], expired: ExpiredIds
) -> dict[str, _ErasureCounts]:
    """Erase from sibling folders with no write receipt: micro-batches, deliveries or an aborted run's orphan files."""

    def read_folders(*folder_names: str) -> DataFrame:
        paths = (
            filesystem.without_wildcards(f"{parent}/{name}") for name in folder_names
        )
        return mart.spark.read.parquet(*paths, recursiveFileLookup=True)

    def count_by_folder(*folder_names: str) -> dict[str, _ErasureCounts]:
        return {
            unquote(name): counts
            for name, counts in expired.tally(
                read_folders(*folder_names), folder_name()
            ).items()
        }

    try:
        affected = _filter_affected_partitions(count_by_folder(*names))
    except (PySparkException, Py4JJavaError) as error:
        raise IncompleteErasureError(
            f"{parent} cannot be read; delete it if nothing needs it, and erase again"
        ) from error
    for name in affected:
        if "=" not in name:
            raise IncompleteErasureError(
                f"{parent}/{name} names expired customers, but is no table of the datamart"
            )
        replace_folder(expired.removed_from(read_folders(name)), f"{parent}/{name}")
    if affected:
        _verify_erasure(parent, affected, count_by_folder(*affected))
    return affected


def _find_unversioned_folders(mart: Datamart) -> dict[str, list[str]]:
    """Return Parquet folders grouped by parent, excluding retained snapshots, models and the vocabulary."""
    stores = mart.loan_versions, mart.feature_versions
    tables = (
        store.snapshots(version, table)
        for store in stores
        for version in store.kept()
        for table in version.tables
    )
    versioned_folders = {
        snapshot.folder for snapshots in tables for snapshot in snapshots.values()
    }
    folders_by_parent = defaultdict(list)
    for folder in filesystem.parquet_folders(mart.spark, mart.path()):
        if folder not in versioned_folders and not folder.startswith(
            (mart.path("models"), mart.vocabulary.path)
        ):
            parent, _, name = folder.rpartition("/")
            folders_by_parent[parent].append(name)
    return folders_by_parent


def erase_customers(
    mart: Datamart, expired: DataFrame, definition: LabelDefinition = LabelDefinition()
) -> DataFrame:
    """Delete rows for the ``expired`` customer IDs from every table, every retained version and the CSV export.

    Returns rows_erased, rows_kept and customers_erased per layer, table_name and snapshot. The report covers all
    snapshots in the three layers, plus any others that had rows deleted. Remaining rows and category codes are
    unchanged, no version is created, and unaffected folders are not rewritten. An interrupted run is safe to retry.
    """
    ids, jobs = ExpiredIds(expired), {}
    for version in mart.loan_versions.kept():
        for key, table in (
            mart.at_version(version.number).loan_tables(definition).items()
        ):
            jobs[key] = partial(_erase_from_versions, table, ids)
    for version in mart.feature_versions.kept():
        for key, table in (
            mart.at_feature_version(version.number).customer_tables().items()
        ):
            if table.path != mart.vocabulary.path:
                jobs[key] = partial(_erase_from_unpartitioned_versions, table, ids)
    report = dict(zip(jobs, run_concurrently(mart.spark, jobs.values())))
    for store in (mart.loan_versions, mart.feature_versions):
        store.free()

    for path in {
        parent.partition(f"/{DRAFTS}/")[0]
        for parent in _find_unversioned_folders(mart)
        if f"/{DRAFTS}/" in parent
    }:
        Table(mart.spark, path).settle()

    def erase_unversioned(parent: str, names: list[str]) -> None:
        table = Table(mart.spark, parent)
        is_table = names == [PLAIN_FOLDER] and table.versions.latest()
        table_counts = (
            _erase_from_table(table, ids)
            if is_table
            else _erase_from_folders(mart, parent, names, ids)
        )
        layer, _, name = parent.removeprefix(mart.path()).strip("/").partition("/")
        report[layer, name] = table_counts

    run_concurrently(
        mart.spark,
        (
            partial(erase_unversioned, *folders)
            for folders in _find_unversioned_folders(mart).items()
        ),
    )
    if mart.feature_store.exists():
        gold.export_feature_store_csv(mart)
    rows = [
        (*key, snapshot, *counts)
        for key, table_counts in report.items()
        for snapshot, counts in table_counts.items()
    ]
    return create_local_df(mart.spark, rows, _REPORT_SCHEMA)
