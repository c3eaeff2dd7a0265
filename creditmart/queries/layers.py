"""Queries that build, write and read back the silver and gold tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from creditmart import schemas
from creditmart.operators import features
from creditmart.operators.cleaning import clean_financials
from creditmart.plans import bronze, gold, silver
from creditmart.plans.datamart import Datamart
from creditmart.queries import inputs
from creditmart.reports import labels, quality
from creditmart.session import create_local_df, run_concurrently

SCANNED_MONTHS = (date(2024, 2, 1), date(2024, 3, 1))
CUTOFF = date(2023, 12, 1)

_CUSTOMER_TABLES = (schemas.ATTRIBUTES, schemas.FINANCIALS, schemas.CLICKSTREAM)


def _build_silver_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return (
        inputs.store_silver_features(Datamart.temporary(spark), source, name)
        .features("silver", name)
        .read()
    )


def silver_loans(spark: SparkSession, source: str) -> DataFrame:
    """Build typed monthly loan snapshots from the bronze table, adding month on book and days past due."""
    mart = Datamart.temporary(spark)
    bronze.land_loans(
        mart, inputs.read_raw(spark, source, schemas.LOANS), inputs.MONTHS
    )
    silver.build_loans(mart, inputs.MONTHS)
    return mart.silver_loans.read()


def silver_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Return customer attributes with valid ages, missing occupations defaulted and PII removed."""
    return _build_silver_table(spark, source, schemas.ATTRIBUTES)


def silver_financials(spark: SparkSession, source: str) -> DataFrame:
    """Return customer financials with numeric columns cleaned and outliers dropped."""
    return _build_silver_table(spark, source, schemas.FINANCIALS)


def silver_clickstream(spark: SparkSession, source: str) -> DataFrame:
    """Return all clickstream rows cast to the silver schema."""
    return _build_silver_table(spark, source, schemas.CLICKSTREAM)


def silver_clickstream_latest(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest clickstream row for each customer, with all its columns."""
    return _build_silver_table(spark, source, schemas.LATEST_CLICKS)


def silver_features(spark: SparkSession, source: str) -> DataFrame:
    """Count input rows, output rows, columns and customers per silver table; one of the four inputs has no cleaner."""
    mart = Datamart.temporary(spark)
    table_names = (*_CUSTOMER_TABLES, schemas.FINANCIALS_UPDATE)
    bronze_counts = bronze.land_features(
        mart, {name: inputs.read_raw(spark, source, name) for name in table_names}
    )
    silver_tables = silver.build_features(mart)
    input_counts = bronze_counts | {
        schemas.LATEST_CLICKS: bronze_counts[schemas.CLICKSTREAM]
    }
    summaries = quality.union_table_reports(
        {
            name: quality.summarize_table(mart.features("silver", name).read())
            for name in silver_tables
        }
    )
    return create_local_df(
        spark, input_counts.items(), "table_name string, rows_in bigint"
    ).join(summaries, "table_name")


def gold_label_store(spark: SparkSession, source: str) -> DataFrame:
    """Label each loan in the silver table by whether it was 30 or more days past due at month on book 6."""
    mart = inputs.store_silver_loans(Datamart.temporary(spark), source)
    gold.build_labels(mart, inputs.MONTHS)
    return mart.label_store.read()


def gold_feature_store(spark: SparkSession, source: str) -> DataFrame:
    """Join financials, attributes and latest clicks into one encoded row per customer, and export a CSV copy."""
    mart = inputs.store_features(Datamart.temporary(spark), source)
    gold.export_feature_store_csv(mart)
    return mart.feature_store.read()


def bucketed_feature_store(spark: SparkSession, source: str) -> DataFrame:
    """Build the feature store from silver tables bucketed by customer to avoid a shuffle in the join."""
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mart = inputs.store_silver_features(
        Datamart.temporary(spark),
        source,
        *schemas.CUSTOMER_JOIN_TABLES,
        buckets=num_buckets
    )
    gold.build_feature_store(mart)
    return mart.feature_store.read()


def feature_store_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Build the feature store from the data available as of 1 December 2023."""
    mart = inputs.store_silver_features(
        Datamart.temporary(spark), source, *_CUSTOMER_TABLES
    )
    return gold.build_feature_store_as_of(mart, CUTOFF)


def labelled_features(spark: SparkSession, source: str) -> DataFrame:
    """Left join the label store to the feature store on customer ID."""
    return gold.read_labelled_features(inputs.build_both_stores(spark, source))


def snapshot_scan(spark: SparkSession, source: str) -> DataFrame:
    """Read February and March 2024 from the silver loans table, pruning all other partitions."""
    return inputs.store_silver_loans(
        Datamart.temporary(spark), source
    ).silver_loans.read(SCANNED_MONTHS)


def label_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return the first 20 rows of the label store with its total row count."""
    return labels.preview_labels(
        inputs.store_labels(Datamart.temporary(spark), source).label_store.read()
    )


def category_vocabulary(spark: SparkSession, source: str) -> DataFrame:
    """Fit, store and return the vocabulary for the four categorical columns."""
    vocabulary = Datamart.temporary(spark).vocabulary
    financials, attributes = (
        inputs.read_cleaned(spark, source, name)
        for name in (schemas.FINANCIALS, schemas.ATTRIBUTES)
    )
    vocabulary.replace(features.fit_feature_vocabulary(financials, attributes))
    return vocabulary.read()


def category_encode(spark: SparkSession, source: str) -> DataFrame:
    """Encode the financials update's categories with the stored vocabulary and count unseen values per row."""
    encoder = inputs.store_financial_vocabulary(
        Datamart.temporary(spark), source
    ).encoder()
    financials_update = clean_financials(
        inputs.read_raw(spark, source, schemas.FINANCIALS_UPDATE)
    )
    categories = financials_update.select(
        "customer_id", "snapshot_date", *schemas.FINANCIAL_CATEGORIES
    )
    return encoder.encode(
        categories, schemas.FINANCIAL_CATEGORIES, unseen_count="unseen_count"
    )


def clickstream_sum(spark: SparkSession, source: str) -> DataFrame:
    """Sum each customer's clickstream measures over their full history."""
    return features.sum_measures(
        inputs.read_cleaned(spark, source, schemas.CLICKSTREAM)
    )


def clickstream_trailing_sums(spark: SparkSession, source: str) -> DataFrame:
    """Sum clickstream measures per customer and month over a trailing window of three calendar months."""
    return features.trailing_sums(
        inputs.read_cleaned(spark, source, schemas.CLICKSTREAM)
    )


def feature_row_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine the attribute and financial rows rejected by cleaning and report their failed columns."""
    mart = Datamart.temporary(spark)

    def build_quarantine_report(name: str) -> DataFrame:
        return silver.quarantine_rejects(
            mart, name, inputs.read_raw(spark, source, name)
        ).select(
            "customer_id",
            "snapshot_date",
            array_join("failed_columns", ",").alias("failed_columns"),
            size("failed_columns").alias("failure_count"),
        )

    table_names = list(silver.REJECTING_RULES)
    return quality.union_table_reports(
        dict(
            zip(
                table_names,
                run_concurrently(
                    spark,
                    (partial(build_quarantine_report, name) for name in table_names),
                ),
            )
        )
    )


def point_in_time_features(spark: SparkSession, source: str) -> DataFrame:
    """Join each label to the features known as of its loan start date to prevent data leakage."""
    mart = Datamart.temporary(spark)
    store_customer_tables = partial(
        inputs.store_silver_features, mart, source, *_CUSTOMER_TABLES
    )
    run_concurrently(
        spark, [partial(inputs.store_silver_loans, mart, source), store_customer_tables]
    )
    return gold.build_point_in_time_features(mart)
