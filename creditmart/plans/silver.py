"""Silver layer: typed and cleaned tables with PII removed."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from creditmart import schemas
from creditmart.operators import cleaning
from creditmart.operators.loans import filter_to_months, clean_loans
from creditmart.operators.ranking import latest_row
from creditmart.plans.datamart import Datamart
from creditmart.session import run_concurrently
from creditmart.sources.buckets import BucketSpec
from creditmart.sources.tables import grouped_by_month

REJECTING_RULES = {
    schemas.ATTRIBUTES: cleaning.ATTRIBUTE_RULES,
    schemas.FINANCIALS: cleaning.FINANCIAL_RULES,
}


def build_loans(mart: Datamart, months: Sequence[date]) -> dict[date, int]:
    """Overwrite the given silver month partitions from bronze and return their row counts.

    Each bronze file holds a single month, so no shuffle is needed. Earlier corrections to these months are discarded.
    """
    with mart.loan_run("refining") as run:
        return _replace_loans(run, run.bronze_loans.read(months), months)


def store_loans(
    mart: Datamart, raw_df: DataFrame, months: Sequence[date]
) -> dict[date, int]:
    """Write silver loans like :func:`build_loans`, but directly from a source that needs no bronze copy."""
    with mart.loan_run("refining") as run:
        return _replace_loans(
            run,
            grouped_by_month(filter_to_months(raw_df, months), "snapshot_month"),
            months,
        )


def _replace_loans(
    run: Datamart, snapshots: DataFrame, months: Sequence[date]
) -> dict[date, int]:
    run.loan_corrections.drop(months)
    return run.silver_loans.replace(clean_loans(snapshots), months)


def clean_feature_table(name: str, raw_df: DataFrame) -> DataFrame:
    """Apply the customer table's registered cleaner, if any, and drop the PII columns (name and SSN)."""
    cleaner = cleaning.CLEANERS.get(name)
    return (cleaner(raw_df) if cleaner else raw_df).drop(*schemas.PII_COLUMNS)


def _write_silver_table(
    mart: Datamart, name: str, df: DataFrame, buckets: int | None
) -> int:
    is_bucketed = buckets and name in schemas.CUSTOMER_JOIN_TABLES
    return mart.features("silver", name).replace(
        df, BucketSpec("customer_id", buckets) if is_bucketed else None
    )


def store_feature(
    mart: Datamart, name: str, raw_df: DataFrame, buckets: int | None = None
) -> int:
    """Clean a customer table with :func:`clean_feature_table`, write it to silver, and return its row count."""
    return _write_silver_table(mart, name, clean_feature_table(name, raw_df), buckets)


def store_latest_clicks(
    mart: Datamart, clicks: DataFrame, buckets: int | None = None
) -> int:
    """Write each customer's latest cleaned clickstream row to silver and return the row count."""
    return _write_silver_table(mart, schemas.LATEST_CLICKS, latest_row(clicks), buckets)


def build_features(mart: Datamart, buckets: int | None = None) -> dict[str, int]:
    """Rebuild the silver customer tables and the latest clicks table from bronze, and return their row counts.

    If ``buckets`` is set, the feature store's three input tables are bucketed by customer, so they are shuffled once
    here instead of on every feature store build. Financials updates previously merged into silver are discarded.
    """

    def build_table(run: Datamart, name: str) -> dict[str, int]:
        row_counts = {
            name: store_feature(run, name, run.features("bronze", name).read(), buckets)
        }
        if name == schemas.CLICKSTREAM:
            row_counts[schemas.LATEST_CLICKS] = store_latest_clicks(
                run, run.features("silver", name).read(), buckets
            )
        return row_counts

    table_names = mart.feature_names("bronze")
    if schemas.CLICKSTREAM in table_names and schemas.LATEST_CLICKS in table_names:
        raise ValueError(
            f"the export {schemas.LATEST_CLICKS} has the name of a table that silver derives"
        )
    with mart.feature_run("cleaning") as run:
        for stale_export in run.merged_exports():
            stale_export.drop()
        results = run_concurrently(
            mart.spark, (partial(build_table, run, name) for name in table_names)
        )
    return {name: count for row_counts in results for name, count in row_counts.items()}


def quarantine_rejects(mart: Datamart, name: str, raw_df: DataFrame) -> DataFrame:
    """Quarantine the attribute or financial rows that fail cleaning, with their raw values and rejection reasons.

    Returns the stored quarantine table.
    """
    quarantine = mart.quarantine(name)
    quarantine.replace(cleaning.get_rejected_rows(raw_df, REJECTING_RULES[name]))
    return quarantine.read()
