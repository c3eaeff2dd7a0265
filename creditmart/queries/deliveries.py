"""Ingest and validate the CSV files delivered by branches."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditmart import schemas
from creditmart.operators.deliveries import map_records_to_columns, parse_source_files
from creditmart.plans import bronze
from creditmart.plans.backfill import backfill_deliveries
from creditmart.plans.datamart import Datamart
from creditmart.queries import inputs
from creditmart.reports import deliveries
from creditmart.scratch import materialize


def _read_source_files(
    spark: SparkSession, source: str, tables: Iterable[str] | None = None
) -> DataFrame:
    files = inputs.read_raw(spark, source, schemas.DELIVERIES)
    return parse_source_files(files, tables)


def folder_scan(spark: SparkSession, source: str) -> DataFrame:
    """Land every delivered table except loans in bronze, and count each table's files, records and columns."""
    source_files = _read_source_files(spark, source).where(
        col("table_name") != schemas.LOANS
    )
    source_files, _ = materialize(source_files)
    bronze.land_deliveries(Datamart.temporary(spark), source_files)
    return deliveries.table_inventory(source_files)


def landing_backfill(spark: SparkSession, source: str) -> DataFrame:
    """Backfill a full datamart from the delivered files alone, and return row counts per table and month."""
    files = inputs.read_raw(spark, source, schemas.DELIVERIES)
    return backfill_deliveries(
        Datamart.temporary(spark), files, inputs.MONTHS
    ).row_counts


def csv_scan(spark: SparkSession, source: str) -> DataFrame:
    """Read all delivered attribute files, mapping fields to columns by header name and flagging malformed records."""
    return map_records_to_columns(
        _read_source_files(spark, source, [schemas.ATTRIBUTES]),
        schemas.ATTRIBUTE_COLUMNS,
    )


def csv_schema_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer the data type of each column in each delivered file."""
    return deliveries.inferred_types(_read_source_files(spark, source))


def csv_header_check(spark: SparkSession, source: str) -> DataFrame:
    """Report missing columns, extra columns and malformed records for each delivered file of the four main exports."""
    return deliveries.header_check(_read_source_files(spark, source))
