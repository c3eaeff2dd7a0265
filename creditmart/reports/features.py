"""Coverage, distribution and drift of the customer features."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    log,
    stddev_samp,
    when,
    zip_with,
)

from creditmart import schemas
from creditmart.operators.columns import drop_null_rows, unpivot_columns
from creditmart.operators.encoding import assign_codes, value_counts
from creditmart.reports.shapes import (
    SMOOTHING,
    fill_missing_column_stats,
    with_weighted_decile,
)

_NUM_BINS = 10


def source_coverage(
    financials_df: DataFrame,
    attributes_df: DataFrame,
    clicks_df: DataFrame,
    labels_df: DataFrame,
) -> DataFrame:
    """Count customers and their labels, grouped by which of the four tables contain the customer."""
    tables = {
        "has_financials": financials_df,
        "has_attributes": attributes_df,
        "has_clickstream": clicks_df,
        "has_label": labels_df,
    }
    tagged_dfs = (
        df.select("customer_id", lit(table_index).alias("table"))
        for table_index, df in enumerate(tables.values())
    )
    ids_df = drop_null_rows(reduce(DataFrame.union, tagged_dfs), "customer_id")
    counts_df = ids_df.groupBy("customer_id").agg(
        *(
            count_if(col("table") == table_index).alias(name)
            for table_index, name in enumerate(tables)
        )
    )
    flags_df = counts_df.select(
        *((col(name) > 0).alias(name) for name in tables),
        col("has_label").alias("labels"),
    )
    return flags_df.groupBy(*tables).agg(
        count("*").alias("customers"), F.sum("labels").alias("labels")
    )


def profile_features(
    features_df: DataFrame, features: Sequence[str] = schemas.FEATURES
) -> DataFrame:
    """Compute the null count, range, mean and sample standard deviation of each numeric column in one pass."""
    stats_df = (
        unpivot_columns(features_df, features, kind="double")
        .groupBy("column_name")
        .agg(
            count("value").alias("value_count"),
            count_if(col("value").isNull()).alias("null_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("stddev"),
        )
    )
    return fill_missing_column_stats(stats_df, features, ["value_count", "null_count"])


def population_stability_index(
    financials_df: DataFrame,
    base_year: int,
    current_year: int,
    features: Sequence[str] = schemas.NUMERIC_FINANCIALS,
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature between two years of financial profiles.

    Bins are the exact deciles of the base year. A value's bin is the fraction of base values below it, rounded
    down to whole tenths, so the rows are scanned once and never compared against a list of bin edges.
    """
    year = col("year")
    filtered_df = financials_df.withColumn("year", F.year("snapshot_date")).where(
        year.isin(base_year, current_year)
    )
    value_counts_df = (
        drop_null_rows(
            unpivot_columns(filtered_df, features, keep=["year"], kind="double"),
            "value",
        )
        .groupBy("column_name", "value")
        .agg(
            count_if(year == base_year).alias("base"),
            count_if(year == current_year).alias("current"),
        )
    )

    def count_in_bin(period: str, bin_index: int) -> Column:
        return F.sum(when(col("tenth") == bin_index, col(period)).otherwise(0))

    histograms_df = (
        with_weighted_decile(value_counts_df, ["column_name"], "value", "base")
        .groupBy("column_name")
        .agg(
            F.sum("base").alias("base_count"),
            F.sum("current").alias("current_count"),
            *(
                array(
                    *(count_in_bin(period, bin_index) for bin_index in range(_NUM_BINS))
                ).alias(period)
                for period in ("base", "current")
            ),
        )
    )

    def compute_bin_psi(base_bin_count: Column, current_bin_count: Column) -> Column:
        base_share = (base_bin_count + SMOOTHING) / (
            col("base_count") + _NUM_BINS * SMOOTHING
        )
        current_share = (current_bin_count + SMOOTHING) / (
            col("current_count") + _NUM_BINS * SMOOTHING
        )
        return (current_share - base_share) * log(current_share / base_share)

    psi = aggregate(
        zip_with("base", "current", compute_bin_psi), lit(0.0), lambda acc, x: acc + x
    )
    has_both_years = least("base_count", "current_count") > 0
    psi_df = histograms_df.withColumn(
        "stability_index", when(has_both_years, psi)
    ).drop("base", "current")
    return fill_missing_column_stats(psi_df, features, ["base_count", "current_count"])


def vocabulary_drift(
    vocabulary_df: DataFrame, added_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Report whether each code would be "new", "moved" or the "same" after refitting the vocabulary with added rows.

    The vocabulary stores value frequencies, so the data it was fitted on is not rescanned.
    """
    key_columns = ["column_name", "value"]
    old_df = vocabulary_df.where(col("column_name").isin(list(columns)))
    grouped_counts = old_df.unionByName(
        value_counts(added_df, columns), allowMissingColumns=True
    ).groupBy(*key_columns)
    new_df = assign_codes(grouped_counts.agg(F.sum("frequency").alias("frequency")))
    status = (
        when(old_df.code.isNull(), "new")
        .when(old_df.code == new_df.code, "same")
        .otherwise("moved")
    )
    return new_df.join(old_df, key_columns, "left").select(
        *key_columns,
        old_df.code.alias("old_code"),
        new_df.code.alias("new_code"),
        coalesce(old_df.frequency, lit(0)).alias("old_frequency"),
        new_df.frequency.alias("new_frequency"),
        status.alias("status"),
    )
