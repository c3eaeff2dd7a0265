"""Point-in-time customer history: validity periods, as-of joins and features without look-ahead leakage."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    last,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from creditmart import schemas
from creditmart.functions.delinquency import DEFAULT_DPD, LabelDefinition
from creditmart.operators.columns import move_columns_first, drop_null_rows
from creditmart.operators.loans import label_loans, build_loan_panel
from creditmart.operators.ranking import max_row_per_group


def add_validity_periods(
    *deliveries: DataFrame, key: str = "customer_id", date_col: str = "snapshot_date"
) -> DataFrame:
    """Deduplicate by key and date, and add ``starts_period`` (a value changed) and the period's ``valid_to``.

    Later deliveries take precedence, with ties broken by the greatest values in column order. Rows with a null key or
    date are dropped. Unchanged rows are kept because a backdated change can make them the start of a new period.
    Deduplication happens before the shuffle, so each key's window is bounded by the number of dates.
    """
    value_cols = [name for name in deliveries[0].columns if name not in (key, date_col)]
    tagged_dfs = (
        df.withColumn("_delivery", lit(index)) for index, df in enumerate(deliveries)
    )
    combined_df = drop_null_rows(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs),
        key,
        date_col,
    )
    daily_df = max_row_per_group(
        combined_df, [key, date_col], ["_delivery", *value_cols]
    ).select(key, date_col, *value_cols)

    desc_window = Window.partitionBy(key).orderBy(desc(date_col))
    state = struct(*value_cols)
    flagged_df = daily_df.withColumn(
        "starts_period", ~state.eqNullSafe(lead(state).over(desc_window))
    )
    future_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return flagged_df.withColumn(
        "valid_to", F.min(when(col("starts_period"), col(date_col))).over(future_window)
    )


def get_validity_periods(
    history: DataFrame, key: str = "customer_id", date_col: str = "snapshot_date"
) -> DataFrame:
    """Return one row per period from :func:`add_validity_periods`, with ``valid_from`` and ``valid_to`` after the key."""
    periods_df = (
        history.where("starts_period")
        .drop("starts_period")
        .withColumnRenamed(date_col, "valid_from")
    )
    return move_columns_first(periods_df, [key, "valid_from", "valid_to"])


def as_of_join(
    df: DataFrame,
    as_of_date: Column,
    sides: Mapping[str, DataFrame],
    key: str = "customer_id",
    date_col: str = "snapshot_date",
) -> DataFrame:
    """Add one struct column per side with its latest row for the same ``key`` on or before ``as_of_date``.

    Ties are broken by the greatest values in the side's column order. Null keys and dates never match, and input rows
    are neither dropped nor duplicated. Each side and the lookup dates are first deduplicated by key and date, so each
    key's window is bounded by the number of dates, even for a hot key such as a house account.
    """
    left_df = df.withColumn("_day", as_of_date)
    event_dfs = [
        drop_null_rows(left_df.select(key, "_day"), key, "_day")
        .distinct()
        .withColumn("_asked", lit(True))
    ]
    for name, side in sides.items():
        value_cols = [
            column for column in side.columns if column not in (key, date_col)
        ]
        daily_df = max_row_per_group(
            drop_null_rows(side, key, date_col), [key, date_col], value_cols
        )
        event_dfs.append(
            daily_df.select(
                key,
                col(date_col).alias("_day"),
                struct(date_col, *value_cols).alias(name),
            )
        )
    timeline_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), event_dfs
    )
    key_window = Window.partitionBy(key).orderBy("_day", asc_nulls_first("_asked"))
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    filled_df = timeline_df.withColumns(
        {name: last(name, ignorenulls=True).over(running_window) for name in sides}
    )
    return left_df.join(
        filled_df.where("_asked").drop("_asked"), [key, "_day"], "left"
    ).select(*df.columns, *sides)


def point_in_time_features(
    loans: DataFrame,
    financials: DataFrame,
    attributes: DataFrame,
    clicks: DataFrame,
    definition: LabelDefinition = LabelDefinition(),
) -> DataFrame:
    """Return each label with its loan start date, the silver features as of that date and each source's snapshot date."""
    feature_dfs = {
        "financials": financials.select(*schemas.SILVER_FINANCIAL_COLUMNS),
        "attributes": attributes.select(*schemas.SILVER_ATTRIBUTE_COLUMNS),
        "clickstream": clicks.select(*schemas.CLICKSTREAM_TYPES),
    }
    labels_df = label_loans(loans, definition, keep=["loan_start_date"])
    return as_of_join(labels_df, col("loan_start_date"), feature_dfs).select(
        *labels_df.columns,
        *(col(name)["snapshot_date"].alias(f"{name}_date") for name in feature_dfs),
        *(
            f"{name}.{column}"
            for name, df in feature_dfs.items()
            for column in df.columns
            if column in schemas.FEATURES
        ),
    )


def compute_borrower_history(
    loans: DataFrame, dpd_threshold: int = DEFAULT_DPD
) -> DataFrame:
    """Compute, for each loan, the borrower's history with the lender strictly before the loan's start date.

    Each loan uses its earliest start date and its earliest non-null customer id. The history covers that customer's
    loan and default counts, latest default date, worst days past due, and latest snapshot month and balance.
    """
    panel_df = build_loan_panel(
        loans, "customer_id", "loan_start_date", "balance", "dpd"
    )
    month = col("snapshot_date")
    customer = col("customer_id")
    originations_df = panel_df.groupBy("loan_id").agg(
        min_by(customer, when(customer.isNotNull(), month)).alias("customer_id"),
        F.min("loan_start_date").alias("start_date"),
    )

    # Count each loan in the first month it appears for the customer, and its default in the first month it defaults.
    default_month = when(col("dpd") >= dpd_threshold, month)
    loan_window = Window.partitionBy("customer_id", "loan_id")
    flags = {
        "is_new": month == F.min(month).over(loan_window),
        "is_new_default": month == F.min(default_month).over(loan_window),
    }
    monthly_df = (
        drop_null_rows(panel_df, "customer_id")
        .withColumns(flags)
        .groupBy(customer, month)
        .agg(
            count_if("is_new").alias("loans"),
            count_if("is_new_default").alias("defaults"),
            F.max(default_month).alias("default_date"),
            F.max("dpd").alias("dpd"),
            F.sum("balance").alias("balance"),
        )
    )
    running_window = Window.partitionBy(customer).orderBy(month)
    running_aggs = {
        "loans": F.sum,
        "defaults": F.sum,
        "default_date": F.max,
        "dpd": F.max,
    }
    history_df = monthly_df.withColumns(
        {name: agg(name).over(running_window) for name, agg in running_aggs.items()}
    )
    return as_of_join(
        originations_df, date_sub("start_date", 1), {"record": history_df}
    ).select(
        *originations_df.columns,
        coalesce("record.loans", lit(0)).alias("prior_loans"),
        coalesce("record.defaults", lit(0)).alias("prior_defaults"),
        col("record.default_date").alias("last_default_date"),
        col("record.dpd").alias("worst_dpd"),
        col("record.snapshot_date").alias("last_seen"),
        col("record.balance").alias("last_balance"),
    )
