"""Read the source exports and build the stores that the queries use as inputs."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditmart import schemas
from creditmart.functions.delinquency import LabelDefinition
from creditmart.functions.months import months_between
from creditmart.operators.cleaning import CLEANERS
from creditmart.operators.encoding import fit_vocabulary
from creditmart.operators.loans import filter_to_months, label_loans, clean_loans
from creditmart.plans import gold, silver
from creditmart.plans.auditing import Audit
from creditmart.plans.backfill import FIRST_MONTH, LAST_MONTH, backfill_stores
from creditmart.plans.datamart import Datamart
from creditmart.session import run_concurrently
from creditmart.sources.exports import ExportFolder
from creditmart.sources.tables import grouped_by_month

MONTHS = tuple(months_between(FIRST_MONTH, LAST_MONTH))

# Maps each follow-up export to the base table whose schema and cleaning rules it shares.
_BASE_TABLE_BY_EXPORT = {
    schemas.LOAN_REDELIVERY: schemas.LOANS,
    schemas.FINANCIALS_UPDATE: schemas.FINANCIALS,
}


def read_raw(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an export with all columns as strings."""
    return ExportFolder(spark, source, "parquet").read(
        name, like=_BASE_TABLE_BY_EXPORT.get(name)
    )


def create_audit(
    spark: SparkSession, source: str, months: Sequence[date] = MONTHS
) -> Audit:
    """Create an ``Audit`` of the source exports for the given months."""
    return Audit(ExportFolder(spark, source, "parquet"), months)


def read_cleaned(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a customer export and apply its cleaning rules."""
    return CLEANERS[_BASE_TABLE_BY_EXPORT.get(name, name)](
        read_raw(spark, source, name)
    )


def loans(
    spark: SparkSession,
    source: str,
    name: str = schemas.LOANS,
    months: Sequence[date] = MONTHS,
) -> DataFrame:
    """Read a loan export and return its cleaned silver rows for the given months."""
    return clean_loans(filter_to_months(read_raw(spark, source, name), months))


def labels(
    spark: SparkSession, source: str, months: Sequence[date] = MONTHS
) -> DataFrame:
    """Compute loan labels using the standard label definition."""
    return label_loans(loans(spark, source, months=months))


def store_silver_loans(mart: Datamart, source: str) -> Datamart:
    """Write the silver loans table."""
    silver.store_loans(mart, read_raw(mart.spark, source, schemas.LOANS), MONTHS)
    return mart


def store_labels(
    mart: Datamart, source: str, months: Sequence[date] = MONTHS
) -> Datamart:
    """Write the label store without persisting the upstream layers."""
    mart.labels(LabelDefinition()).replace(
        grouped_by_month(labels(mart.spark, source, months)), months
    )
    return mart


def store_silver_features(
    mart: Datamart, source: str, *names: str, buckets: int | None = None
) -> Datamart:
    """Write the named silver customer tables concurrently."""

    def store_table(run_mart: Datamart, name: str) -> None:
        if name == schemas.LATEST_CLICKS:
            silver.store_latest_clicks(
                run_mart, read_cleaned(mart.spark, source, schemas.CLICKSTREAM), buckets
            )
        else:
            silver.store_feature(
                run_mart, name, read_raw(mart.spark, source, name), buckets
            )

    with mart.feature_run("cleaning") as run_mart:
        run_concurrently(
            mart.spark, (partial(store_table, run_mart, name) for name in names)
        )
    return mart


def store_financial_vocabulary(mart: Datamart, source: str) -> Datamart:
    """Fit and store the vocabulary for the three categorical financial columns."""
    financials = read_cleaned(mart.spark, source, schemas.FINANCIALS)
    mart.vocabulary.replace(fit_vocabulary(financials, schemas.FINANCIAL_CATEGORIES))
    return mart


def store_features(mart: Datamart, source: str) -> Datamart:
    """Write the feature store and its upstream silver tables."""
    store_silver_features(
        mart, source, schemas.FINANCIALS, schemas.ATTRIBUTES, schemas.LATEST_CLICKS
    )
    gold.build_feature_store(mart)
    return mart


def build_both_stores(spark: SparkSession, source: str) -> Datamart:
    """Build the label store and feature store in a temporary datamart."""
    mart = Datamart.temporary(spark)
    run_concurrently(
        spark,
        [partial(store_labels, mart, source), partial(store_features, mart, source)],
    )
    return mart


def build_all_layers(spark: SparkSession, source: str) -> Datamart:
    """Backfill bronze, silver and gold for both stores into a temporary datamart from the four main exports."""
    mart = Datamart.temporary(spark)
    tables = {name: read_raw(spark, source, name) for name in schemas.SOURCE_COLUMNS}
    backfill_stores(mart, tables.pop(schemas.LOANS), tables, MONTHS)
    return mart
