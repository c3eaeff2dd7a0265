"""Detect snapshots with missing, truncated or modified files and rebuild only those.

A repair never changes row contents. A rebuilt snapshot is accepted only if its row count and digest match the original
write. Otherwise :class:`creditmart.sources.receipts.RowMismatchError` is raised, so a repair cannot load a source that
has since changed or restore an erased customer. If erased customer IDs are given, they are filtered out of the source.
"""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditmart import schemas
from creditmart.functions.delinquency import LabelDefinition
from creditmart.operators.features import assemble_features, fit_feature_vocabulary
from creditmart.operators.history import add_validity_periods
from creditmart.operators.loans import filter_to_months, label_loans, clean_loans
from creditmart.operators.ranking import latest_row
from creditmart.plans import silver, updates
from creditmart.plans.datamart import Datamart
from creditmart.plans.erasure import ExpiredIds
from creditmart.scratch import materialize
from creditmart.session import create_local_df, run_concurrently
from creditmart.sources.exports import ExportFolder
from creditmart.sources.receipts import CorruptSnapshotError
from creditmart.sources.store import VersionedTable
from creditmart.sources.tables import grouped_by_month
from creditmart.sources.whole import UnpartitionedTable

# Maps each affected table's path to its corrupt snapshots: months, or None for an unpartitioned table.
CorruptSnapshots = dict[str, list[date | None]]
# Reads an export, taking the same arguments as ExportFolder.read.
SourceReader = Callable[..., DataFrame]

_VOCABULARY_TABLE = ("gold", "vocabulary")


def _get_tables(
    mart: Datamart, definition: LabelDefinition
) -> dict[tuple[str, str], VersionedTable | UnpartitionedTable]:
    if not mart.feature_versions.version().number and mart.feature_store.exists():
        raise LookupError(
            f"the customer tables under {mart.root} have no versions to be checked against"
        )
    return mart.loan_tables(definition) | mart.customer_tables()


def _find_corrupt_snapshots(mart: Datamart) -> CorruptSnapshots:
    def check_table(table: VersionedTable | UnpartitionedTable) -> list[date | None]:
        if isinstance(table, VersionedTable):
            return table.damaged_months()
        return [None] if table.is_damaged() else []

    tables = list(_get_tables(mart, LabelDefinition()).values())
    results = run_concurrently(
        mart.spark, (partial(check_table, table) for table in tables)
    )
    return {
        table.path: snapshots for table, snapshots in zip(tables, results) if snapshots
    }


def _build_integrity_report(
    mart: Datamart, damage: CorruptSnapshots, definition: LabelDefinition
) -> DataFrame:
    rows = [
        (*key, str(snapshot or "all"), snapshot in damage.get(table.path, ()))
        for key, table in _get_tables(mart, definition).items()
        if key != _VOCABULARY_TABLE or table.path in damage
        for snapshot in (
            table.snapshots() if isinstance(table, VersionedTable) else [None]
        )
    ]
    return create_local_df(
        mart.spark,
        rows,
        "layer string, table_name string, snapshot string, damaged boolean",
    )


def verify_integrity(
    mart: Datamart, definition: LabelDefinition = LabelDefinition()
) -> DataFrame:
    """Return a ``damaged`` flag per layer, table_name and snapshot. The vocabulary is listed only if corrupt.

    Each table is scanned once, and its files and rows are validated against their write receipts.
    """
    return _build_integrity_report(mart, _find_corrupt_snapshots(mart), definition)


def _recompute_silver_loans(mart: Datamart, months: list[date]) -> DataFrame:
    """Recompute the silver loans from bronze, reapplying any corrections merged into those months."""
    corrected_months = set(months) & set(mart.loan_corrections.months())
    cleaned_df = clean_loans(mart.bronze_loans.read(corrected_months))
    merged_df = updates.apply_corrections(
        cleaned_df, mart.loan_corrections.read(corrected_months)
    )
    return merged_df.unionByName(
        clean_loans(mart.bronze_loans.read(set(months) - corrected_months)),
        allowMissingColumns=True,
    )


def _make_source_reader(
    exports: ExportFolder, erased: DataFrame | None
) -> SourceReader:
    if erased is None:
        return exports.read
    erased_ids = ExpiredIds(erased)
    return lambda *args: erased_ids.removed_from(exports.read(*args))


def _repair_loans(
    mart: Datamart, source: SourceReader, damage: CorruptSnapshots
) -> None:
    def restore(
        table: VersionedTable, build_fn: Callable[[list[date]], DataFrame]
    ) -> None:
        if months := damage.get(table.path):
            table.substitute(
                grouped_by_month(build_fn(months), table.month_column),
                months,
                identical=True,
            )

    loans = mart.silver_loans_with(origin="string")
    restore(
        mart.bronze_loans,
        lambda months: filter_to_months(source(schemas.LOANS), months),
    )
    restore(loans, partial(_recompute_silver_loans, mart))
    restore(
        mart.loan_corrections,
        lambda months: loans.read(months).where(col("origin") == "redelivery"),
    )
    for definition in mart.label_definitions():
        restore(
            mart.labels(definition),
            lambda months, defn=definition: label_loans(loans.read(months), defn),
        )


def _repair_features(
    mart: Datamart, source: SourceReader, damage: CorruptSnapshots
) -> None:
    """Rebuild corrupt customer tables, replaying any merged financials updates on top of the initial export."""

    def restore(
        table: UnpartitionedTable, build_fn: Callable[..., DataFrame], *args: str
    ) -> None:
        if table.path in damage:
            table.substitute(build_fn(*args), identical=True)

    def clean_bronze(name: str) -> DataFrame:
        return silver.clean_feature_table(name, mart.features("bronze", name).read())

    def replay_updates(
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame], initial_df: DataFrame
    ) -> DataFrame:
        return reduce(
            lambda acc, update: merge_fn(materialize(acc)[0], update.read()),
            mart.merged_exports(),
            initial_df,
        )

    def rebuild_silver(name: str) -> DataFrame:
        return (
            replay_updates(updates.with_later_profiles, clean_bronze(name))
            if name == schemas.FINANCIALS
            else clean_bronze(name)
        )

    def get_initial_financials() -> DataFrame:
        return (
            clean_bronze(schemas.FINANCIALS)
            if mart.merged_exports()
            else financials.read().drop("origin")
        )

    def rebuild_feature_store() -> DataFrame:
        initial_df = assemble_features(
            mart.encoder(),
            get_initial_financials(),
            attributes.read(),
            latest_clicks.read(),
        )
        return replay_updates(
            lambda df, update_df: updates.refresh_features(mart, df, update_df).rows,
            initial_df,
        )

    financials, attributes, latest_clicks = (
        mart.features("silver", name) for name in schemas.CUSTOMER_JOIN_TABLES
    )
    for name in mart.feature_names("bronze"):
        restore(mart.features("bronze", name), source, name)
    for update in mart.merged_exports():
        restore(update, source, schemas.FINANCIALS_UPDATE, schemas.FINANCIALS)
    for name in mart.feature_names("bronze"):
        restore(mart.features("silver", name), rebuild_silver, name)
    restore(
        latest_clicks,
        lambda: latest_row(mart.features("silver", schemas.CLICKSTREAM).read()),
    )
    restore(
        mart.vocabulary,
        lambda: fit_feature_vocabulary(get_initial_financials(), attributes.read()),
    )
    restore(mart.feature_store, rebuild_feature_store)
    restore(
        mart.financials_history,
        lambda: replay_updates(
            updates.extended_history, add_validity_periods(get_initial_financials())
        ),
    )


def repair(
    mart: Datamart,
    exports: ExportFolder,
    definition: LabelDefinition = LabelDefinition(),
    erased: DataFrame | None = None,
) -> DataFrame:
    """Rebuild and revalidate corrupt snapshots: bronze from ``exports``, the others from their upstream layer.

    Returns the pre-repair :func:`verify_integrity` report. Intact snapshots are not rewritten and no version is
    created: repairing a month fixes every retained version that shares it. ``erased`` holds the customer_ids that were
    erased from the datamart but remain in the exports. The datamart does not track them, so they must be supplied
    to restore bronze.
    """
    damage = _find_corrupt_snapshots(mart)
    source = _make_source_reader(exports, erased)
    run_concurrently(
        mart.spark,
        (
            partial(job, mart, source, damage)
            for job in (_repair_loans, _repair_features)
        ),
    )
    if damage and (remaining := _find_corrupt_snapshots(mart)):
        raise CorruptSnapshotError(f"could not repair {', '.join(remaining)}")
    return _build_integrity_report(mart, damage, definition)
