"""Inspect stored tables, both by version and as plain Parquet as seen by engines without version support."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    size,
)

from creditmart import schemas
from creditmart.functions.delinquency import LabelDefinition
from creditmart.operators.columns import column_named
from creditmart.plans import gold
from creditmart.plans.datamart import Datamart
from creditmart.reports.changes import find_changed_keys
from creditmart.session import create_local_df
from creditmart.sources.store import VersionedStore
from creditmart.sources.tables import Dataset


class StaleFoldersError(RuntimeError):
    """Raised when the plain Parquet folders do not match the current version."""


def list_retained_versions(store: VersionedStore) -> DataFrame:
    """List each retained version with its notes and per-table snapshot and row counts. Reads metadata only."""
    rows = []
    for version in store.kept():
        for table in version.tables:
            receipts = [
                snapshot.receipt
                for snapshot in store.snapshots(version, table).values()
            ]
            notes = ", ".join(f"{name}: {note}" for name, note in version.notes.items())
            rows.append(
                (
                    version.number,
                    table,
                    len(receipts),
                    sum(receipt.rows for receipt in receipts),
                    notes,
                )
            )
    return create_local_df(
        store.spark,
        rows,
        "version int, table_path string, snapshots int, row_count long, notes string",
    )


def customer_table_sizes(tables: Mapping[tuple[str, str], Dataset]) -> DataFrame:
    """Return the row, column and distinct customer counts per layer and table_name."""
    size_dfs = []
    for (layer, name), table in tables.items():
        df = table.read()
        customer_count = (
            count_distinct("customer_id")
            if "customer_id" in df.columns
            else lit(0).cast("bigint")
        )
        column_count = lit(len(df.columns)).alias("column_count")
        metrics = (
            count("*").alias("row_count"),
            column_count,
            customer_count.alias("customers"),
        )
        size_dfs.append(
            df.agg(*metrics).select(
                lit(layer).alias("layer"), lit(name).alias("table_name"), "*"
            )
        )
    return reduce(DataFrame.union, size_dfs)


def feature_version_sizes(mart: Datamart) -> DataFrame:
    """Return :func:`customer_table_sizes` per retained ``version``. Excludes the vocabulary, which has no customers."""
    size_dfs = []
    for version in mart.feature_versions.kept():
        tables = mart.at_feature_version(version.number).customer_tables()
        tables = {
            key: table
            for key, table in tables.items()
            if table.path != mart.vocabulary.path
        }
        size_dfs.append(
            customer_table_sizes(tables).select(
                lit(version.number).alias("version"), "*"
            )
        )
    return reduce(DataFrame.union, size_dfs)


def feature_store_changes(
    mart: Datamart, from_version: int, to_version: int | None = None
) -> DataFrame:
    """Compare two retained feature store versions by customer, using :func:`find_changed_keys`.

    ``to_version`` defaults to the current version.
    """
    feature_dfs = (
        mart.at_feature_version(version).feature_store.read()
        for version in (from_version, to_version)
    )
    return find_changed_keys(*feature_dfs, "customer_id")


def layer_sizes(
    mart: Datamart,
    months: Sequence[date],
    definition: LabelDefinition = LabelDefinition(),
) -> DataFrame:
    """Return the row and distinct loan counts per layer and snapshot_date, with 0 for empty or missing months."""
    tables = {
        "bronze": mart.bronze_loans,
        "silver": mart.silver_loans,
        "gold": mart.labels(definition),
    }
    loan_id_dfs = (
        table.read().select(
            lit(layer).alias("layer"),
            col(table.month_column).alias("snapshot_date"),
            "loan_id",
        )
        for layer, table in tables.items()
    )
    keys = ["layer", "snapshot_date"]
    sizes = reduce(DataFrame.union, loan_id_dfs).groupBy(keys)
    sizes = sizes.agg(
        count("*").alias("row_count"), count_distinct("loan_id").alias("loans")
    )
    spine = ((layer, month) for layer in tables for month in months)
    return (
        create_local_df(mart.spark, spine, "layer string, snapshot_date date")
        .join(sizes, keys, "left")
        .na.fill(0)
    )


def summarize_stores(mart: Datamart) -> DataFrame:
    """Summarize a consistent snapshot of both stores in one row.

    Includes their version numbers and the counts of labels, defaults, feature rows and customers.
    """
    mart = mart.as_published()
    labels_df = mart.label_store.read().select(
        "label", lit(None).cast("string").alias("customer_id")
    )
    features_df = mart.feature_store.read().select(
        lit(None).cast("int").alias("label"), "customer_id"
    )
    return labels_df.union(features_df).agg(
        lit(mart.version.number).alias("loan_version"),
        lit(mart.feature_version.number).alias("feature_version"),
        count("label").alias("labels"),
        count_if(col("label") == 1).alias("defaults"),
        count_if(col("label").isNull()).alias("feature_rows"),
        count_distinct("customer_id").alias("customers"),
    )


def summarize_landing(mart: Datamart) -> DataFrame:
    """Summarize ingested records by table_name, ``stored_in`` ("bronze" or "quarantine") and ``problem``.

    Returns record_count, field_count and char_count as control totals for reconciliation with the source. Quarantine
    totals cover all deliveries to date.
    """
    mart = mart.as_published()
    bronze_dfs = {
        name: mart.features("bronze", name).read()
        for name in mart.feature_names("bronze")
    }
    bronze_dfs[schemas.LOANS] = mart.bronze_loans.read().select(*schemas.LOAN_TYPES)
    keys = ("table_name", "stored_in", "problem")
    record_dfs = []
    quarantine_table = mart.malformed_records
    for name, df in bronze_dfs.items():
        key_values = lit(name), lit("bronze"), lit(None).cast("string")
        record_dfs.append(
            df.select(*key_values, array(*map(column_named, df.columns))).toDF(
                *keys, "fields"
            )
        )
    if quarantine_table.exists():
        record_dfs.append(
            quarantine_table.read()
            .withColumn("stored_in", lit("quarantine"))
            .select(*keys, "fields")
        )
    return (
        reduce(DataFrame.union, record_dfs)
        .groupBy(*keys)
        .agg(
            count("*").alias("record_count"),
            F.sum(size("fields")).alias("field_count"),
            F.sum(length(array_join("fields", ""))).alias("char_count"),
        )
    )


def _read_parquet_labels(mart: Datamart) -> DataFrame:
    return Dataset(mart.spark, mart.label_store.path, schemas.LABEL_TYPES).read()


def validate_parquet_labels(mart: Datamart) -> None:
    """Raise unless the label store's folders, read as plain Parquet, exactly match the current version."""
    signed_dfs = (
        _read_parquet_labels(mart).withColumn("side", lit(1)),
        mart.label_store.read().withColumn("side", lit(-1)),
    )
    diff_df = (
        DataFrame.union(*signed_dfs)
        .groupBy(*schemas.LABEL_TYPES)
        .agg(F.sum("side").alias("surplus"))
    )
    if not diff_df.where(col("surplus") != 0).isEmpty():
        raise StaleFoldersError(
            f"{mart.label_store.path} differs from the current version"
        )


def summarize_parquet_folders(
    mart: Datamart, definition: LabelDefinition = LabelDefinition()
) -> DataFrame:
    """Return counts and totals per stored month for the plain Parquet silver loans and labels, and the model input."""
    loans_df = Dataset(
        mart.spark, mart.silver_loans.path, schemas.SILVER_LOAN_TYPES
    ).read()
    labels_df = _read_parquet_labels(mart).where(col("label_def") == definition.name)
    summary_df = create_local_df(
        mart.spark,
        ([month] for month in mart.silver_loans.months()),
        "snapshot_date date",
    )
    for df, count_alias, sum_column, sum_alias in (
        (loans_df, "silver_rows", "dpd", "dpd_total"),
        (labels_df, "labels", "label", "defaults"),
        (
            gold.read_labelled_features(mart, definition),
            "labelled_rows",
            "label",
            "labelled_defaults",
        ),
    ):
        monthly_df = df.groupBy("snapshot_date").agg(
            count("*").alias(count_alias), F.sum(sum_column).alias(sum_alias)
        )
        summary_df = summary_df.join(monthly_df, "snapshot_date", "left")
    return summary_df.na.fill(0)
