"""Bronze layer: ingest raw source data with all values as strings and quarantine malformed records."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, get, lit, map_from_arrays, size, transform

from creditmart.functions.delimited import field_value
from creditmart.operators import deliveries
from creditmart.operators.columns import move_columns_first, require_columns
from creditmart.operators.loans import filter_to_months
from creditmart.plans.datamart import Datamart
from creditmart.schemas import LOAN_TYPES, LOANS, SOURCE_COLUMNS
from creditmart.scratch import materialize
from creditmart.session import run_concurrently
from creditmart.sources.csv import CsvScan, scan_numbered_csv
from creditmart.sources.exports import Export, ExportFolder, read_appended
from creditmart.sources.receipts import delivery_digest
from creditmart.sources.tables import grouped_by_month

log = logging.getLogger(__name__)


class MalformedLimitError(ValueError):
    """Raised when an export has too many malformed records to safely overwrite the stored data."""


def quarantine_malformed(
    mart: Datamart, name: str, scan: CsvScan, n_records: int | None = None
) -> DataFrame:
    """Add an export's malformed records to the quarantine table and return them as stored.

    Idempotent for the same export. If the scan's malformed limit is exceeded, the records are still stored for
    inspection and :class:`MalformedLimitError` is raised. Pass the export's ``n_records`` to avoid an extra count.
    """
    observation = Observation()
    rejected_df = scan.rejects().withColumn("table_name", lit(name))
    rejected_df, count = materialize(
        rejected_df.observe(
            observation, delivery_digest(rejected_df.columns).alias("delivery")
        )
    )
    delivery = lit(observation.get["delivery"])
    table = mart.malformed_records
    rejected_df = rejected_df.withColumn("delivery", delivery).select(*table.types)
    if not count:
        return rejected_df
    log.warning("set aside %d malformed records of %s in %s", count, name, table.path)
    table.replace_present(rejected_df, "delivery")
    if (
        scan.max_malformed < 1
        and count / (total := n_records or scan.records.count()) > scan.max_malformed
    ):
        partition_path = f"{table.path}/delivery={observation.get['delivery']}"
        raise MalformedLimitError(
            f"{count} of the {total} records of {name} are malformed; see {partition_path}"
        )
    return table.read().where(col("delivery") == delivery)


class _LandingBatch:
    """An export's ``rows`` for a single write. Malformed records are counted during the write, with no extra pass."""

    def __init__(self, mart: Datamart, name: str, export: Export) -> None:
        self._mart = mart
        self._name = name
        self._export = export
        self._tally = Observation()
        self.rows = (
            export.rows(tally=self._tally) if isinstance(export, CsvScan) else export
        )

    def finish(self, n_written: int) -> None:
        """Quarantine malformed records. Rescans if nothing was written, as Spark drops an empty branch's metrics."""
        if isinstance(self._export, CsvScan) and (
            not n_written or self._tally.get["rejected"]
        ):
            n_records = self._tally.get["records"] if n_written else None
            quarantine_malformed(self._mart, self._name, self._export, n_records)


def land_loans(
    mart: Datamart, raw_loans: Export, months: Sequence[date]
) -> dict[date, int]:
    """Overwrite the given monthly snapshots in a single pass over the loan source and return their row counts.

    Malformed records have no reliable date, so all of them are quarantined regardless of ``months``.
    """
    batch = _LandingBatch(mart, LOANS, raw_loans)
    with mart.loan_run("landing") as run:
        counts = run.bronze_loans.replace(
            grouped_by_month(filter_to_months(batch.rows, months), "snapshot_month"),
            months,
        )
        batch.finish(sum(counts.values()))
    return counts


def read_feature_exports(
    source: ExportFolder, exclude: Iterable[str] = (LOANS,)
) -> dict[str, Export]:
    """Return the source folder's tables by name, excluding loans by default. Empty files with no header are skipped."""
    names = source.names(exclude)
    tables = dict(
        zip(
            names,
            run_concurrently(
                source.spark, (partial(source.open, name) for name in names)
            ),
        )
    )
    for name in names:
        if not tables[name].columns:
            log.warning("skipped the empty export %s", name)
            del tables[name]
    return tables


def land_features(mart: Datamart, tables: dict[str, Export]) -> dict[str, int]:
    """Fully overwrite each named bronze table and return the row counts."""

    def land_table(run: Datamart, name: str) -> int:
        batch = _LandingBatch(run, name, tables[name])
        count = run.features("bronze", name).replace(batch.rows)
        batch.finish(count)
        return count

    with mart.feature_run("landing") as run:
        return dict(
            zip(
                tables,
                run_concurrently(
                    mart.spark, (partial(land_table, run, name) for name in tables)
                ),
            )
        )


def quarantine_malformed_records(
    mart: Datamart, source: ExportFolder, name: str, like: str
) -> DataFrame:
    """Quarantine a later export's malformed records and return its valid rows without landing them in bronze."""
    export = source.open(name, like)
    if isinstance(export, DataFrame):
        return export
    quarantine_malformed(mart, name, export)
    return export.rows()


def land_numbered_export(mart: Datamart, name: str, path: str) -> DataFrame:
    """Land a CSV export that may contain multiline values, tracking each record's source file and position.

    Well-formed records overwrite ``bronze/numbered/NAME`` and the rest are quarantined. A file with an unclosed quote
    or a missing column fails before anything is written. Returns all records as stored, with file_path, record_no,
    ``stored_in`` ("bronze" or "quarantine"), field_count and one column per header field.
    """
    scan = require_columns(
        scan_numbered_csv(mart.spark, path), SOURCE_COLUMNS.get(name, ()), name
    )
    table = mart.table("bronze", "numbered", name)
    lineage_cols = ("file_path", "record_no")
    jobs = partial(table.replace, scan.rows(*lineage_cols)), partial(
        quarantine_malformed, mart, name, scan
    )
    _, rejected_df = run_concurrently(mart.spark, jobs)

    bronze_df = table.read().withColumns(
        {"stored_in": lit("bronze"), "field_count": lit(len(scan.columns))}
    )
    values = (get("fields", index) for index in range(len(scan.columns)))
    quarantined_df = rejected_df.select(
        *lineage_cols, lit("quarantine"), size("fields"), *values
    )
    return move_columns_first(
        bronze_df, [*lineage_cols, "stored_in", "field_count"]
    ).union(quarantined_df)


def materialize_source_files(
    files: DataFrame, tables: Iterable[str] | None = None
) -> DataFrame:
    """Materialize the output of :func:`creditmart.operators.deliveries.parse_source_files` in scratch space.

    Several jobs reuse the result, so each file is read and split into lines only once.
    """
    return materialize(deliveries.parse_source_files(files, tables))[0]


def land_deliveries(mart: Datamart, sources_df: DataFrame) -> None:
    """Overwrite all delivered tables with the records from their files in a single pass.

    ``sources_df`` is the output of :func:`creditmart.operators.deliveries.parse_source_files`. Files of one table
    may have different columns, so each record is a map from header name to value. A file with no records is landed
    as one row with a null ``record_no``, so an empty delivery also overwrites the table's previous data.
    """
    names = deliveries.column_names(col("header"))
    positions = transform(
        names, lambda name: deliveries.header_index(col("header"), name)
    )
    file_cols = "file_path", "table_name", names.alias("names"), positions.alias("at")
    records_df = deliveries.split_records(sources_df, *file_cols, mark_empty=True)
    values = transform(
        transform("at", lambda position: get("fields", position)), field_value
    )
    table = mart.delivered_records
    bronze_df = records_df.withColumn(
        "record", map_from_arrays("names", values)
    ).select(*table.types)
    table.replace_present(bronze_df, "table_name")


def land_appended_loans(mart: Datamart, folder: str) -> DataFrame:
    """Overwrite the bronze copy of the loan exports in a folder that other tools append to, and return it as stored."""
    table = mart.table("bronze", "appended_loans")
    table.replace(read_appended(mart.spark, folder, list(LOAN_TYPES)))
    return table.read()


def read_delivered_table(
    mart: Datamart, name: str, columns: Sequence[str]
) -> DataFrame:
    """Read one table's well-formed landed records as string columns, ready for cleaning."""
    is_record = col("record_no").isNotNull()
    records_df = mart.delivered_records.read().where(
        (col("table_name") == name) & ~col("malformed") & is_record
    )
    return records_df.select(
        *(col("record")[column].alias(column) for column in columns)
    )
