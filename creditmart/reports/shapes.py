"""Aggregation helpers shared by the reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    try_divide,
    when,
)

from creditmart.operators.ranking import with_running_total
from creditmart.session import create_local_df

# Added to every bin's count, so that an empty bin has a finite logarithm.
SMOOTHING = 0.5


def fill_missing_column_stats(
    stats: DataFrame, columns: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return one row of ``stats`` per ``column_name`` in ``columns``, filling missing ``count_cols`` with 0."""
    columns_df = create_local_df(
        stats.sparkSession, ([name] for name in columns), "column_name string"
    )
    return columns_df.join(stats, "column_name", "left").na.fill(0, list(count_cols))


def label_counts() -> list[Column]:
    """Return aggregate expressions that count the ``labels`` and ``defaults`` in a group of labelled rows."""
    return [count("*").alias("labels"), count_if(col("label") == 1).alias("defaults")]


def with_default_rate(counts: DataFrame) -> DataFrame:
    """Add ``default_rate``, which is null when the label count is 0."""
    return counts.withColumn("default_rate", try_divide("defaults", "labels"))


def share_of_group_total(value_col: str, *group_cols: str) -> Column:
    """Divide ``value_col`` by its group total, or return null if the total is 0. Intended for small summary groups."""
    return try_divide(value_col, F.sum(value_col).over(Window.partitionBy(*group_cols)))


def with_weighted_decile(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add ``tenth``, a decile from 0 to 9 based on the share of the group's weight on strictly lower values.

    ``counts`` must have one row per group and distinct value. The result is exact without sorting a group
    in a single task, and is null for a group with no weight.
    """
    cumulative = with_running_total(
        counts, group_cols, [asc(value_col)], col(weight_col)
    )
    decile = when(
        col("weight_in_all") > 0,
        least(expr("10 * weight_before div weight_in_all"), lit(9)),
    )
    return cumulative.withColumn("tenth", decile.cast("int")).drop(
        "weight_before", "weight_in_all"
    )
