"""Updates to existing stores: incremental loads, reruns, additional label definitions and later exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditmart import schemas
from creditmart.functions.delinquency import LabelDefinition
from creditmart.plans import erasure, gold, inspection, updates
from creditmart.plans.backfill import backfill_labels
from creditmart.plans.datamart import Datamart
from creditmart.queries import inputs
from creditmart.scratch import materialize

ERASURE_CUTOFF = date(2024, 1, 1)
NEW_MONTH = date(2025, 1, 1)
RERUN_MONTHS = (date(2024, 3, 1), date(2024, 6, 1), date(2024, 9, 1))
RESENT_MONTHS = (date(2024, 3, 1), date(2024, 9, 1))
DEFINITIONS = (LabelDefinition(30, 6), LabelDefinition(60, 6), LabelDefinition(90, 12))


def _build_backfilled_mart(spark: SparkSession, source: str) -> Datamart:
    mart = Datamart.temporary(spark)
    backfill_labels(mart, inputs.read_raw(spark, source, schemas.LOANS), inputs.MONTHS)
    return mart


def backfill(spark: SparkSession, source: str) -> DataFrame:
    """Backfill the standard month range through bronze, silver and gold, and return the label store."""
    return _build_backfilled_mart(spark, source).label_store.read()


def monthly_increment(spark: SparkSession, source: str) -> DataFrame:
    """Return the label store after incrementally loading January 2025 into all three layers."""
    mart = _build_backfilled_mart(spark, source)
    backfill_labels(mart, inputs.read_raw(spark, source, schemas.LOANS), [NEW_MONTH])
    return mart.label_store.read()


def snapshot_rerun(spark: SparkSession, source: str) -> DataFrame:
    """Return the label store after reprocessing three months from the redelivery, which leaves one month empty."""
    mart = _build_backfilled_mart(spark, source)
    backfill_labels(
        mart, inputs.read_raw(spark, source, schemas.LOAN_REDELIVERY), RERUN_MONTHS
    )
    return mart.label_store.read()


def label_store_definitions(spark: SparkSession, source: str) -> DataFrame:
    """Return the label store after building labels for three definitions and rerunning the first."""
    mart = inputs.store_silver_loans(Datamart.temporary(spark), source)
    for definition in (*DEFINITIONS, DEFINITIONS[0]):
        gold.build_labels(mart, inputs.MONTHS, definition)
    return mart.label_store.read()


def loan_corrections_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the redelivery into the stored silver loans by loan and date, and return the result."""
    mart = inputs.store_silver_loans(Datamart.temporary(spark), source)
    updates.merge_loan_corrections(
        mart, inputs.read_raw(spark, source, schemas.LOAN_REDELIVERY), inputs.MONTHS
    )
    return updates.read_corrected_loans(mart)


def financials_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the financials update into the stored silver table and return one current profile per customer."""
    mart = inputs.store_silver_features(
        Datamart.temporary(spark), source, schemas.FINANCIALS
    )
    return updates.merge_financials(
        mart, inputs.read_raw(spark, source, schemas.FINANCIALS_UPDATE)
    )


def feature_store_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Return the feature store after applying the financials update with the existing category codes."""
    mart = inputs.store_features(Datamart.temporary(spark), source)
    updates.refresh_feature_store(
        mart, inputs.read_raw(spark, source, schemas.FINANCIALS_UPDATE)
    )
    return mart.feature_store.read()


def _build_mart_with_financials_update(spark: SparkSession, source: str) -> Datamart:
    """Build a datamart where feature version 1 uses the initial exports and version 2 adds the financials update."""
    mart = Datamart.temporary(spark)
    with mart.feature_run("rebuild") as run:
        inputs.store_features(run, source)
    updates.apply_financials_update(
        mart, inputs.read_raw(spark, source, schemas.FINANCIALS_UPDATE)
    )
    return mart


def feature_rollback(spark: SparkSession, source: str) -> DataFrame:
    """Return the size of each customer table after the initial build, the financials update and its rollback."""
    mart = _build_mart_with_financials_update(spark, source)
    gold.roll_back_features(mart, 1)
    return inspection.feature_version_sizes(mart)


def feature_store_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the customers whose features the financials update adds or changes, with the changed columns."""
    return inspection.feature_store_changes(
        _build_mart_with_financials_update(spark, source), 1, 2
    )


def redelivery_diff(spark: SparkSession, source: str) -> DataFrame:
    """Report the records the redelivery would add, remove or change in the two months it resends in full."""
    return inputs.create_audit(spark, source, RESENT_MONTHS).redelivery_diff()


def customer_erasure(spark: SparkSession, source: str) -> DataFrame:
    """Erase customers last seen before 2024 from a datamart and report the counts per table and month."""
    source_dfs = (
        inputs.read_raw(spark, source, name) for name in schemas.SOURCE_COLUMNS
    )
    return erasure.erase_customers(
        inputs.build_all_layers(spark, source),
        erasure.find_expired_customers(source_dfs, ERASURE_CUTOFF),
    )


def label_store_sync(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the Parquet folders and labelled features after each of three runs: backfill, correction and rerun."""
    mart = inputs.build_all_layers(spark, source)
    redelivery_df = inputs.read_raw(spark, source, schemas.LOAN_REDELIVERY)

    def summarize_run(run_no: int) -> DataFrame:
        summary_df = inspection.summarize_parquet_folders(mart).select(
            lit(run_no).alias("run_no"), "*"
        )
        inspection.validate_parquet_labels(mart)
        return materialize(summary_df)[0]

    backfill_summary_df = summarize_run(1)
    updates.merge_loan_corrections(mart, redelivery_df, inputs.MONTHS)
    correction_summary_df = summarize_run(2)
    backfill_labels(mart, redelivery_df, RERUN_MONTHS)
    return backfill_summary_df.union(correction_summary_df).union(summarize_run(3))


def financials_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's financial profiles with validity periods (SCD Type 2) after merging the update."""
    mart = inputs.store_silver_features(
        Datamart.temporary(spark), source, schemas.FINANCIALS
    )
    updates.build_financials_history(mart)
    updates.merge_into_financials_history(
        mart, inputs.read_raw(spark, source, schemas.FINANCIALS_UPDATE)
    )
    return updates.financials_history(mart)
