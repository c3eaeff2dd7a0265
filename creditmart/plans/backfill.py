"""Backfill the bronze, silver and gold layers of the label and feature stores for a range of months."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditmart import filesystem, schemas
from creditmart.functions.delinquency import DEFAULT_DPD, DEFAULT_MOB, LabelDefinition
from creditmart.functions.months import months_between
from creditmart.operators.deliveries import get_valid_records
from creditmart.plans import bronze, gold, inspection, silver
from creditmart.plans.datamart import Datamart
from creditmart.reports.deliveries import header_check
from creditmart.reports.labels import preview_labels
from creditmart.reports.quality import row_counts
from creditmart.session import create_local_df, run_concurrently
from creditmart.sources.exports import Export, ExportFolder
from creditmart.sources.store import VersionedTable

log = logging.getLogger(__name__)

# Default backfill range.
FIRST_MONTH = date(2023, 1, 1)
LAST_MONTH = date(2024, 12, 1)


@dataclass(frozen=True)
class BackfillReport:
    """Backfill output summary. See :func:`stored_rows` and :func:`creditmart.reports.labels.preview_labels`."""

    row_counts: DataFrame
    label_preview: DataFrame


def run_backfill(
    spark: SparkSession,
    source: str,
    root: str,
    start: date | str = FIRST_MONTH,
    end: date | str = LAST_MONTH,
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
    *,
    source_format: str = "csv",
    multi_line: bool = False,
    max_malformed: float = 1.0,
    resume: bool = False,
    months_per_step: int | None = None,
    buckets: int | None = None,
) -> BackfillReport:
    """Build the label store and the feature store under ``root`` from the exports in the folder ``source``.

    The date range applies to loans only: months in the range are overwritten and others are untouched. Customer
    tables are fully rebuilt. Nothing is written if a required export or column is missing. Malformed CSV records
    are quarantined in :attr:`Datamart.malformed_records`, and the run fails if their fraction of an export
    exceeds ``max_malformed``. See :func:`backfill_stores` for the state after a failed run.
    """
    mart = Datamart(spark, root)
    exports = ExportFolder(spark, source, source_format, multi_line, max_malformed)
    months = months_between(start, end)
    definition = LabelDefinition(dpd, mob)

    if missing := sorted(set(schemas.SOURCE_COLUMNS) - set(exports.names())):
        raise FileNotFoundError(
            f"{source} has no {source_format} export of {', '.join(missing)}"
        )
    loans, customers = run_concurrently(
        spark,
        [
            lambda: exports.open(schemas.LOANS),
            lambda: bronze.read_feature_exports(exports),
        ],
    )
    options = {"resume": resume, "months_per_step": months_per_step, "buckets": buckets}
    backfill_stores(mart, loans, customers, months, definition, **options)
    return _build_report(mart, months, definition)


def backfill_deliveries(
    mart: Datamart,
    files: DataFrame,
    months: Sequence[date],
    definition: LabelDefinition = LabelDefinition(),
) -> BackfillReport:
    """Like :func:`run_backfill`, but read files delivered by branches (see :mod:`creditmart.operators.deliveries`).

    Malformed records and files with missing columns are skipped. The table ``reports/delivered_headers``
    identifies the affected files.
    """
    sources_df = bronze.materialize_source_files(files, schemas.SOURCE_COLUMNS)
    tables = {
        name: get_valid_records(
            sources_df.where(col("table_name") == name), columns
        ).drop("file_path")
        for name, columns in schemas.SOURCE_COLUMNS.items()
    }
    build_stores = partial(
        backfill_stores, mart, tables.pop(schemas.LOANS), tables, months, definition
    )
    write_header_report = partial(
        mart.table("reports", "delivered_headers").replace, header_check(sources_df)
    )
    run_concurrently(mart.spark, [build_stores, write_header_report])
    return _build_report(mart, months, definition)


def _build_report(
    mart: Datamart, months: Sequence[date], definition: LabelDefinition
) -> BackfillReport:
    mart = mart.as_published()
    return BackfillReport(
        stored_rows(mart, months, definition), preview_labels(mart.label_store.read())
    )


def backfill_stores(
    mart: Datamart,
    loans: Export,
    customers: dict[str, Export],
    months: Sequence[date],
    definition: LabelDefinition = LabelDefinition(),
    *,
    resume: bool = False,
    months_per_step: int | None = None,
    buckets: int | None = None,
) -> None:
    """Run :func:`backfill_labels` and :func:`rebuild_features` concurrently and publish both atomically.

    If either fails, neither store changes, so new labels are never paired with stale features. The exception is
    ``months_per_step``, which publishes earlier steps as they finish and the customer tables with the last step.
    """
    steps = _start_steps(mart, months, definition, resume, months_per_step)
    if not steps:
        rebuild_features(mart, customers, buckets)
        return
    for step in steps[:-1]:
        _build_months(mart, loans, step, definition)
    with mart.whole_run(
        "backfill", months=_format_month_range(steps[-1]), tables=", ".join(customers)
    ) as run:
        build_labels = partial(_build_months, run, loans, steps[-1], definition)
        run_concurrently(
            mart.spark,
            [build_labels, partial(_build_features, run, customers, buckets)],
        )
    gold.export_feature_store_csv(mart)


def backfill_labels(
    mart: Datamart,
    raw_loans: Export,
    months: Sequence[date],
    definition: LabelDefinition = LabelDefinition(),
    *,
    resume: bool = False,
    months_per_step: int | None = None,
) -> list[date]:
    """Overwrite the given months of the bronze loans, silver loans and labels, and return the months built.

    All layers are published as one version, along with the labels of any other definition that covers those months.
    An interrupted run publishes nothing. ``resume`` skips months completed by an earlier run.
    ``months_per_step`` publishes one version per batch of months, so an interruption loses less work, but each step
    rereads the source.
    """
    steps = _start_steps(mart, months, definition, resume, months_per_step)
    for step in steps:
        _build_months(mart, raw_loans, step, definition)
    return [month for step in steps for month in step]


def _start_steps(
    mart: Datamart,
    months: Sequence[date],
    definition: LabelDefinition,
    resume: bool,
    months_per_step: int | None,
) -> list[tuple[date, ...]]:
    """Mark the pending months as unfinished and return them in batches, each to be published as one version."""
    if months_per_step is not None and months_per_step < 1:
        raise ValueError("months_per_step must be at least 1")
    mart.require_sole_loan_feed("ledger")
    filesystem.make_folder(mart.spark, mart.label_store.path)

    pending = sorted(
        set(months) - (get_completed_months(mart, definition) if resume else set())
    )
    if not pending:
        return []
    mart.loan_versions.note_started(map(str, pending))
    return list(batched(pending, months_per_step or len(pending)))


def _format_month_range(months: Sequence[date]) -> str:
    return f"{months[0]} to {months[-1]}"


def _build_months(
    mart: Datamart,
    raw_loans: Export,
    months: Sequence[date],
    definition: LabelDefinition,
) -> None:
    with mart.loan_run("backfill", months=_format_month_range(months)) as run:
        bronze.land_loans(run, raw_loans, months)
        silver.build_loans(run, months)
        gold.build_labels(run, months, definition)
        gold.rebuild_stored_labels(run, months, but=definition)
        run.version.finishes.update(map(str, months))
    log.info("built %s", _format_month_range(months))


def _get_loan_layers(
    mart: Datamart, definition: LabelDefinition
) -> dict[tuple[str, str], VersionedTable]:
    return {
        ("bronze", "loan_daily"): mart.bronze_loans,
        ("silver", "loan_daily"): mart.silver_loans,
        ("gold", "label_store"): mart.labels(definition),
    }


def get_completed_months(
    mart: Datamart, definition: LabelDefinition = LabelDefinition()
) -> set[date]:
    """Return the months published in every layer, including empty ones but excluding any with an unfinished rerun."""
    mart.loan_versions.settle()
    published = (
        set(table.months())
        for table in _get_loan_layers(mart.at_version(), definition).values()
    )
    return set.intersection(*published) - set(
        map(date.fromisoformat, mart.loan_versions.unfinished())
    )


def rebuild_features(
    mart: Datamart, tables: dict[str, Export], buckets: int | None = None
) -> None:
    """Rebuild all feature store layers from the raw customer tables as one version, then refresh the CSV export.

    An interrupted run publishes nothing.
    """
    _build_features(mart, tables, buckets)
    gold.export_feature_store_csv(mart)


def _build_features(
    mart: Datamart, tables: dict[str, Export], buckets: int | None
) -> None:
    with mart.feature_run("rebuild", tables=", ".join(tables)) as run:
        bronze.land_features(run, tables)
        silver.build_features(run, buckets)
        gold.build_feature_store(run)


def redeliver_features(mart: Datamart, exports: ExportFolder) -> DataFrame:
    """Rebuild the feature layers from a newer export folder, replacing the tables it contains and keeping the rest.

    Returns rows_before, rows_after, column_count and the distinct customer count for each stored layer and table_name.
    """
    counts = [
        (*key, table.snapshot().receipt.rows)
        for key, table in mart.customer_tables().items()
    ]
    before_df = create_local_df(
        mart.spark, counts, "layer string, table_name string, rows_before bigint"
    )
    rebuild_features(mart, bronze.read_feature_exports(exports))
    after_df = inspection.customer_table_sizes(mart.feature_tables()).withColumnRenamed(
        "row_count", "rows_after"
    )
    return after_df.join(before_df, ["layer", "table_name"], "left").select(
        *before_df.columns, *after_df.columns[2:]
    )


def stored_rows(
    mart: Datamart,
    months: Sequence[date],
    definition: LabelDefinition = LabelDefinition(),
) -> DataFrame:
    """Return the ``row_count`` per ``layer``, ``table_name`` and ``snapshot``, read from the stored files' footers.

    Every requested month gets a row, even if it is empty. Tables without monthly snapshots use the snapshot "all".
    """
    mart = mart.as_published()
    feature_tables = mart.feature_tables()
    monthly_tables = _get_loan_layers(mart, definition)
    snapshots = {
        key: table.read().select(lit("all").alias("snapshot"))
        for key, table in feature_tables.items()
    }
    expected_keys = [(*key, "all") for key in feature_tables]
    for key, table in monthly_tables.items() if months else ():
        snapshots[key] = table.read(months).select(
            col(table.month_column).cast("string").alias("snapshot")
        )
        expected_keys += [(*key, str(month)) for month in months]

    counts_df = row_counts(snapshots, ["layer", "table_name"], by=["snapshot"])
    expected_df = create_local_df(
        mart.spark, expected_keys, "layer string, table_name string, snapshot string"
    )
    return expected_df.join(counts_df, expected_df.columns, "left").na.fill(0)
