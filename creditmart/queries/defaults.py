"""Default rates and their relationship to the features."""

from pyspark.sql import DataFrame, SparkSession

from creditmart.plans import gold
from creditmart.plans.datamart import Datamart
from creditmart.queries import inputs
from creditmart.reports import features, labels


def default_rate_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute the label count, default rate and cumulative default rate for each month."""
    return labels.default_rate_by_month(inputs.labels(spark, source), inputs.MONTHS)


def label_threshold_grid(spark: SparkSession, source: str) -> DataFrame:
    """Compare twelve candidate label definitions by their label and default counts."""
    return labels.compare_definitions(inputs.loans(spark, source))


def feature_store_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the null count, range, mean and standard deviation of every feature."""
    return features.profile_features(
        inputs.store_features(Datamart.temporary(spark), source).feature_store.read()
    )


def default_rate_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Compute the default rate for each value of each categorical feature."""
    mart = inputs.build_both_stores(spark, source)
    return labels.default_rate_by_category(
        gold.read_labelled_features(mart), mart.vocabulary.read()
    )


def default_rate_by_income_decile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the default rate for each annual income decile of the labelled rows."""
    mart = inputs.build_both_stores(spark, source)
    return labels.default_rate_by_income_decile(gold.read_labelled_features(mart))


def feature_label_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation between each numeric feature and the label."""
    return labels.feature_correlation(
        gold.read_labelled_features(inputs.build_both_stores(spark, source))
    )


def feature_information_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute each numeric feature's information value and its weight of evidence per decile."""
    return labels.information_value(
        gold.read_labelled_features(inputs.build_both_stores(spark, source))
    )
