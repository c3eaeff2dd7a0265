"""Customer features: aggregate the clickstream, assemble the feature store and join it to labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from creditmart import schemas
from creditmart.functions.months import month_number
from creditmart.operators.columns import move_columns_first, drop_null_rows
from creditmart.operators.encoding import Encoder, assign_codes, value_counts
from creditmart.operators.joins import (
    ROWS_PER_TASK,
    salted_join,
    is_skewed_key,
    bucketed_full_join,
)


def _int_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "int"]


def _sum_expressions(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def sum_measures(clicks: DataFrame, key_col: str = "customer_id") -> DataFrame:
    """Sum every int column per customer over the full history, returning bigint columns with the same names."""
    return clicks.groupBy(key_col).agg(
        *_sum_expressions([name for name in _int_columns(clicks) if name != key_col])
    )


def trailing_sums(clicks: DataFrame, window_months: int = 3) -> DataFrame:
    """Compute rolling row counts and sums over ``window_months`` months, for each month in which a customer has rows.

    Rows are pre-aggregated by month, so the window has one row per month even for a skewed key like a house account.
    """
    measures = _int_columns(clicks)
    valid_df = drop_null_rows(clicks, "customer_id", "snapshot_date")
    monthly_df = valid_df.groupBy(
        "customer_id", trunc("snapshot_date", "month").alias("month_start")
    ).agg(count("*").alias("row_count"), *_sum_expressions(measures))
    window = (
        Window.partitionBy("customer_id")
        .orderBy("_month")
        .rangeBetween(1 - window_months, 0)
    )
    rolling_sums = (
        F.sum(name).over(window).alias(name) for name in ("row_count", *measures)
    )
    indexed_df = monthly_df.withColumn("_month", month_number(col("month_start")))
    return indexed_df.select("customer_id", "month_start", *rolling_sums)


def fit_feature_vocabulary(financials: DataFrame, attributes: DataFrame) -> DataFrame:
    """Fit the vocabulary for the four categorical columns, each on its own cleaned table."""
    financial_counts = value_counts(financials, schemas.FINANCIAL_CATEGORIES)
    return assign_codes(
        financial_counts.unionByName(
            value_counts(attributes, schemas.ATTRIBUTE_CATEGORIES)
        )
    )


def _encode_join_inputs(
    encoder: Encoder,
    financials: DataFrame,
    attributes: DataFrame,
    latest_clicks: DataFrame,
) -> list[DataFrame]:
    return [
        encoder.encode(financials, schemas.FINANCIAL_CATEGORIES),
        encoder.encode(attributes.drop("snapshot_date"), schemas.ATTRIBUTE_CATEGORIES),
        latest_clicks.drop("snapshot_date"),
    ]


def assemble_features(
    encoder: Encoder,
    financials: DataFrame,
    attributes: DataFrame,
    latest_clicks: DataFrame,
    how: str = "full",
) -> DataFrame:
    """Build one wide numeric feature row per customer, taking ``snapshot_date`` from the financials.

    Categories are encoded before the join, so all columns from an unmatched side are null, including the codes.
    ``how="left"`` keeps only the customers that have financials.
    """
    join_inputs = _encode_join_inputs(encoder, financials, attributes, latest_clicks)
    return move_columns_first(
        salted_join(join_inputs, ["customer_id"], how), ["customer_id", "snapshot_date"]
    )


def assemble_from_buckets(
    encoder: Encoder,
    bucketed_dfs: Sequence[DataFrame],
    unbucketed_dfs: Sequence[DataFrame],
    num_buckets: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Build the same rows as :func:`assemble_features` from bucketed and unbucketed reads of its three tables.

    Non-skewed keys use a bucketed join with no shuffle. Since each bucket runs as a single task, rows with a skewed key
    (such as a house account) or a null ID come from the unbucketed reads instead; only those are shuffled and salted.
    """
    is_skewed = is_skewed_key(unbucketed_dfs, "customer_id", rows_per_task)
    non_skewed_dfs = _encode_join_inputs(
        encoder, *(df.where(~is_skewed) for df in bucketed_dfs)
    )
    skewed_dfs = _encode_join_inputs(
        encoder, *(df.where(is_skewed) for df in unbucketed_dfs)
    )
    joined_df = bucketed_full_join(non_skewed_dfs, "customer_id", num_buckets)
    joined_df = joined_df.unionByName(
        salted_join(skewed_dfs, ["customer_id"], "full", rows_per_task)
    )
    return move_columns_first(joined_df, ["customer_id", "snapshot_date"])


def attach_features(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Left join each label to all of its customer's feature rows. Unmatched labels appear once, with null features.

    This is not a point-in-time join, so features may postdate the label; check ``feature_date`` to detect this.
    """
    flagged_df = features.withColumnRenamed("snapshot_date", "feature_date").withColumn(
        "has_features", lit(True)
    )
    joined_df = salted_join([labels, flagged_df], ["customer_id"], "left").na.fill(
        {"has_features": False}
    )
    return move_columns_first(
        joined_df, [*labels.columns, "has_features", "feature_date"]
    )
