"""Merge incremental exports into stored tables. All operations are idempotent."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, when

from creditmart import schemas
from creditmart.operators.cleaning import clean_financials
from creditmart.operators.columns import drop_null_rows
from creditmart.operators.features import assemble_features
from creditmart.operators.history import get_validity_periods, add_validity_periods
from creditmart.operators.joins import salted_anti_join
from creditmart.operators.loans import PANEL_KEY, filter_to_months, clean_loans
from creditmart.operators.ranking import max_row_per_group, latest_row
from creditmart.plans import gold
from creditmart.plans.datamart import Datamart
from creditmart.scratch import materialize
from creditmart.session import run_concurrently
from creditmart.sources.receipts import delivery_digest
from creditmart.sources.tables import PartitionedTable, grouped_by_month

log = logging.getLogger(__name__)


def _with_origin(df: DataFrame) -> DataFrame:
    """Default ``origin`` to "original" where it is missing or null, i.e. for rows not written by a merge."""
    origin = (
        coalesce("origin", lit("original"))
        if "origin" in df.columns
        else lit("original")
    )
    return df.withColumn("origin", origin)


def read_corrected_loans(
    mart: Datamart, months: Sequence[date] | None = None
) -> DataFrame:
    """Read the silver loans with ``origin`` set to "redelivery" for merged rows and "original" otherwise."""
    return _with_origin(mart.silver_loans_with(origin="string").read(months))


class CorrectionResult(NamedTuple):
    """Result of merging a redelivery: its digest, the changed months, and the count of rows in no requested month."""

    delivery: str
    months: list[date]
    unplaced_rows: int


def get_unmatched_corrections_table(mart: Datamart) -> PartitionedTable:
    """Return the quarantine table of redelivered rows with no loan id, each tagged with its ``delivery`` digest."""
    column_types = schemas.SILVER_LOAN_TYPES | {"delivery": "string"}
    return PartitionedTable(
        mart.spark, mart.path("quarantine", "loan_corrections"), column_types
    )


def apply_corrections(loans: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert ``corrections`` into silver loans, replacing all existing rows with the same loan id and date."""
    # Spark broadcasts the join keys if they are few enough; otherwise it splits skewed partitions on the loans side.
    unchanged_rows = _with_origin(loans).join(
        corrections.select(*PANEL_KEY).distinct(), list(PANEL_KEY), "anti"
    )
    return unchanged_rows.unionByName(corrections)


def merge_loan_corrections(
    mart: Datamart, redelivery: DataFrame, months: Sequence[date]
) -> CorrectionResult:
    """Upsert raw loans for the given stored months into silver and rebuild all stored labels, as a single version.

    Incoming rows replace all stored rows with the same loan id and date. Rows with no loan id cannot be matched and
    are quarantined in :func:`get_unmatched_corrections_table`, alongside those of earlier redeliveries. A failed run
    publishes nothing, and replaying the redelivery that produced the current version creates no new version.
    """
    raw_metrics = Observation()
    cleaned_metrics = Observation()
    has_id = col("loan_id").isNotNull()
    incoming = clean_loans(
        filter_to_months(
            redelivery.observe(raw_metrics, count("*").alias("rows")), months
        )
    ).observe(
        cleaned_metrics,
        delivery_digest(schemas.LOAN_TYPES).alias("delivery"),
        collect_set(when(has_id, col("snapshot_date"))).alias("months"),
    )
    incoming, incoming_count = materialize(incoming)
    result = CorrectionResult(
        cleaned_metrics.get["delivery"],
        sorted(cleaned_metrics.get["months"]),
        raw_metrics.get["rows"] - incoming_count,
    )
    if result.unplaced_rows:
        log.warning(
            "%d redelivered rows are dated on none of the months", result.unplaced_rows
        )
    if mart.loan_versions.version().notes.get("delivery") == result.delivery:
        mart.loan_versions.settle()
        return result

    unmatched = incoming.where(~has_id).withColumn("delivery", lit(result.delivery))
    corrections = incoming.where(has_id).withColumn("origin", lit("redelivery"))
    with mart.loan_run("corrections", delivery=result.delivery) as run:
        jobs = [
            partial(job, run, corrections, result.months)
            for job in (_restate_months, _record_corrections)
            if result.months
        ]
        run_concurrently(
            mart.spark,
            [
                *jobs,
                partial(
                    get_unmatched_corrections_table(mart).replace_present,
                    unmatched,
                    "delivery",
                ),
            ],
        )
    return result


def _restate_months(run: Datamart, corrections: DataFrame, months: list[date]) -> None:
    silver = run.silver_loans_with(origin="string")
    silver.replace(
        grouped_by_month(apply_corrections(silver.read(months), corrections)), months
    )
    gold.rebuild_stored_labels(run, months)


def _record_corrections(
    run: Datamart, corrections: DataFrame, months: list[date]
) -> None:
    table = run.loan_corrections
    active_corrections = apply_corrections(
        table.read(set(months) & set(table.months())), corrections
    )
    table.replace(active_corrections.hint("rebalance", table.month_column), months)


def with_later_profiles(financials: DataFrame, update: DataFrame) -> DataFrame:
    """Merge a raw update into silver financials, keeping the latest profile for each customer.

    Ties on date are broken in favour of the incoming profile, then by the greatest values in the remaining columns.
    ``origin`` is "update" for profiles that came from a merge and "original" otherwise.
    """
    existing = _with_origin(financials).withColumn("_incoming", lit(False))
    incoming = clean_financials(update).withColumns(
        {"origin": lit("update"), "_incoming": lit(True)}
    )
    combined = drop_null_rows(
        existing.unionByName(incoming, allowMissingColumns=True), "customer_id"
    )
    priority_columns = ["snapshot_date", "_incoming"]
    order_by = [
        *priority_columns,
        *(
            name
            for name in combined.columns
            if name not in ("customer_id", *priority_columns)
        ),
    ]
    return max_row_per_group(combined, ["customer_id"], order_by).drop("_incoming")


def merge_financials(mart: Datamart, update: DataFrame) -> DataFrame:
    """Upsert a raw financials export into silver using :func:`with_later_profiles` and return the stored table."""
    with mart.feature_run("financials merge") as run:
        table = run.features("silver", schemas.FINANCIALS)
        table.replace(with_later_profiles(table.read(), update))
    return mart.features("silver", schemas.FINANCIALS).read()


def _is_on_or_after(day: Column, reference_day: Column) -> Column:
    """Check whether ``day >= reference_day``, treating a null date as older than any other."""
    return reference_day.isNull() | (day >= reference_day)


class RefreshResult(NamedTuple):
    """The feature store rows after a refresh, and the number of customers whose financials were replaced."""

    rows: DataFrame
    customers: int


def refresh_features(
    mart: Datamart, store: DataFrame, update: DataFrame
) -> RefreshResult:
    """Rebuild each customer's feature rows from their latest incoming profile, unless a stored one is newer.

    The datamart's vocabulary is not refitted, so the category codes that models were trained on stay stable.
    """
    latest_profiles = latest_row(
        drop_null_rows(clean_financials(update), "customer_id")
    )
    stored_dates = store.groupBy("customer_id").agg(
        F.max("snapshot_date").alias("_stored_date")
    )
    candidates = latest_profiles.join(stored_dates, "customer_id", "left")
    upserts, affected_count = materialize(
        candidates.where(
            _is_on_or_after(col("snapshot_date"), col("_stored_date"))
        ).drop("_stored_date")
    )
    if not affected_count:
        return RefreshResult(store, 0)
    attributes, clicks = (
        mart.features("silver", name).read()
        for name in (schemas.ATTRIBUTES, schemas.LATEST_CLICKS)
    )
    refreshed_rows = assemble_features(
        mart.encoder(), upserts, attributes, clicks, how="left"
    )
    unchanged_rows = salted_anti_join(store, upserts, ["customer_id"])
    return RefreshResult(
        unchanged_rows.unionByName(refreshed_rows, allowMissingColumns=True).select(
            *store.columns
        ),
        affected_count,
    )


def refresh_feature_store(mart: Datamart, update: DataFrame) -> int:
    """Run :func:`refresh_features` on a raw financials export, store the rows, and return the affected customer count."""
    with mart.feature_run("refresh") as run:
        feature_rows, affected_count = refresh_features(
            run, run.feature_store.read(), update
        )
        if affected_count:
            run.feature_store.replace(feature_rows)
    log.info("refreshed the features of %d customers", affected_count)
    return affected_count


def financials_history(mart: Datamart) -> DataFrame:
    """Return each customer's financial profile history, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
    return get_validity_periods(mart.financials_history.read())


def build_financials_history(mart: Datamart) -> int:
    """Rebuild the history from the stored silver financials and return the number of dated profiles."""
    return mart.financials_history.replace(_build_initial_history(mart))


def _build_initial_history(mart: Datamart) -> DataFrame:
    return add_validity_periods(
        mart.features("silver", schemas.FINANCIALS).read().drop("origin")
    )


def extended_history(history: DataFrame, update: DataFrame) -> DataFrame:
    """Return the history with a raw financials export merged in.

    An incoming profile replaces the stored one with the same date, and a backdated one may precede or split a
    validity period. Periods are recomputed only for the customers in the export.
    """
    incoming, _ = materialize(
        drop_null_rows(clean_financials(update), "customer_id", "snapshot_date")
    )
    affected_ids = incoming.select("customer_id").distinct()
    affected_history = history.join(affected_ids, "customer_id", "semi").drop(
        "starts_period", "valid_to"
    )
    return history.join(affected_ids, "customer_id", "anti").unionByName(
        add_validity_periods(affected_history, incoming)
    )


def merge_into_financials_history(mart: Datamart, update: DataFrame) -> int:
    """Store the result of :func:`extended_history`, seeding a missing history from silver, and return the row count."""
    with mart.feature_run("history merge") as run:
        table = run.financials_history
        history = (
            table.read()
            if table.exists()
            else materialize(_build_initial_history(run))[0]
        )
        return table.replace(extended_history(history, update))


def apply_financials_update(mart: Datamart, update: DataFrame) -> int:
    """Merge a raw financials export into the history, silver and the feature store, as a single version.

    The export is first landed in bronze, so it is parsed only once and can be replayed during a repair. A failed run
    publishes nothing. Returns the number of customers whose features were replaced.
    """
    with mart.feature_run("financials update") as run:
        bronze_table = run.merged_export(len(run.merged_exports()))
        bronze_table.replace(update)
        update = bronze_table.read()
        merge_into_financials_history(run, update)
        merge_jobs = (
            partial(merge, run, update)
            for merge in (merge_financials, refresh_feature_store)
        )
        _, affected_count = run_concurrently(mart.spark, merge_jobs)
    gold.export_feature_store_csv(mart)
    return affected_count
