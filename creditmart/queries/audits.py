"""Data quality audits and approximate statistics over the exports."""

from pyspark.sql import DataFrame, SparkSession

from creditmart import schemas
from creditmart.plans.datamart import Datamart
from creditmart.queries import inputs
from creditmart.reports import estimates, features, labels, quality

BASE_YEAR, CURRENT_YEAR = 2023, 2024


def snapshot_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Count the snapshot rows and off-cycle rows in each month that the loan source spans."""
    return inputs.create_audit(spark, source).snapshot_calendar()


def cleaning_repair_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the values in each numeric financial column that are clean, repaired, stripped of a sign or unusable."""
    return inputs.create_audit(spark, source).financial_repairs()


def cast_failure_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report the loan and clickstream values that become null when cast to their target type."""
    return inputs.create_audit(spark, source).cast_failures()


def duplicate_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys in the four silver tables, which cause duplicate labels or fan out feature rows."""
    clicks, attributes, financials = (
        inputs.read_cleaned(spark, source, name)
        for name in (schemas.CLICKSTREAM, schemas.ATTRIBUTES, schemas.FINANCIALS)
    )
    return quality.union_table_reports(
        {
            "silver_loans": quality.find_duplicate_keys(
                inputs.loans(spark, source), "loan_id", "snapshot_date"
            ),
            "silver_clickstream": quality.find_duplicate_keys(
                clicks, "customer_id", "snapshot_date"
            ),
            "silver_attributes": quality.find_duplicate_keys(attributes, "customer_id"),
            "silver_financials": quality.find_duplicate_keys(financials, "customer_id"),
        }
    )


def id_variant_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find loan and customer ids that differ from a more frequent id only by case or surrounding whitespace."""
    return inputs.create_audit(spark, source).id_variants()


def loan_term_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find loans whose rows have conflicting customer ids, start dates or tenures."""
    return inputs.create_audit(spark, source).term_conflicts()


def unlabelled_loans(spark: SparkSession, source: str) -> DataFrame:
    """Return the loans that have no label, with the reason for each."""
    return inputs.create_audit(spark, source).unlabelled_loans()


def feature_source_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count customers by which cleaned tables they appear in and whether they have a label."""
    table_names = (schemas.FINANCIALS, schemas.ATTRIBUTES, schemas.CLICKSTREAM)
    tables = (inputs.read_cleaned(spark, source, name) for name in table_names)
    return features.source_coverage(*tables, inputs.labels(spark, source))


def feature_timing_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check for leakage by counting, per month, the labels whose features postdate the loan start or label date."""
    financials, clicks = (
        inputs.read_cleaned(spark, source, name)
        for name in (schemas.FINANCIALS, schemas.CLICKSTREAM)
    )
    return labels.feature_leakage_by_month(
        inputs.loans(spark, source), financials, clicks
    )


def financials_stability(spark: SparkSession, source: str) -> DataFrame:
    """Compute the population stability index (PSI) of each numeric financial feature between 2023 and 2024."""
    return features.population_stability_index(
        inputs.read_cleaned(spark, source, schemas.FINANCIALS), BASE_YEAR, CURRENT_YEAR
    )


def vocabulary_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report which financial category codes would change if the vocabulary were refitted with the update included."""
    vocabulary = inputs.store_financial_vocabulary(
        Datamart.temporary(spark), source
    ).vocabulary.read()
    update = inputs.read_cleaned(spark, source, schemas.FINANCIALS_UPDATE)
    return features.vocabulary_drift(vocabulary, update, schemas.FINANCIAL_CATEGORIES)


def approx_distinct_borrowers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct counts of borrowers and of borrowers in default, per month, per year and overall."""
    return estimates.distinct_borrowers(inputs.loans(spark, source))


def approx_financial_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the percentiles of each numeric financial feature."""
    return estimates.estimate_quantiles(
        inputs.read_cleaned(spark, source, schemas.FINANCIALS)
    )


def approx_heavy_customers(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy hitters: customer ids that account for at least 1% of the raw loan or clickstream rows."""
    return inputs.create_audit(spark, source).heavy_customers()
