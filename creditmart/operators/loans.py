"""Transform raw loan rows into monthly snapshots, delinquency measures and labels."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit

from creditmart.functions import delinquency
from creditmart.functions.delinquency import LabelDefinition
from creditmart.functions.text import read_date
from creditmart.operators.columns import (
    conform_types,
    require_columns,
    drop_null_rows,
    filter_without_pushdown,
    zero_fill,
)
from creditmart.operators.ranking import max_row_per_group
from creditmart.schemas import LABEL_TYPES, LOAN_TYPES, LOANS

PANEL_KEY = ("loan_id", "snapshot_date")


def _add_snapshot_month(raw_df: DataFrame) -> DataFrame:
    df = require_columns(raw_df, LOAN_TYPES, LOANS)
    return df.withColumn("snapshot_month", read_date(col("snapshot_date")))


def filter_to_months(raw_df: DataFrame, months: Iterable[date]) -> DataFrame:
    """Return the raw rows whose date exactly matches one of ``months``, adding that date as ``snapshot_month``.

    Mid-month rows do not belong to any snapshot.
    """
    return filter_without_pushdown(
        _add_snapshot_month(raw_df), col("snapshot_month").isin(list(months))
    )


def filter_from_month(raw_df: DataFrame, start_month: date) -> DataFrame:
    """Like :func:`filter_to_months`, but keep every first-of-month date on or after ``start_month``."""
    month = col("snapshot_month")
    return filter_without_pushdown(
        _add_snapshot_month(raw_df), (dayofmonth(month) == 1) & (month >= start_month)
    )


def with_delinquency(loans: DataFrame) -> DataFrame:
    """Add ``mob``, ``installments_missed``, ``first_missed_date`` and ``dpd`` to typed loan rows."""
    snapshot = col("snapshot_date")
    overdue = col("overdue_amt")
    return (
        loans.withColumn("mob", delinquency.months_on_book(col("installment_num")))
        .withColumn(
            "installments_missed",
            delinquency.installments_missed(overdue, col("due_amt")),
        )
        .withColumn(
            "first_missed_date",
            delinquency.first_missed_date(snapshot, col("installments_missed")),
        )
        .withColumn(
            "dpd",
            delinquency.days_past_due(snapshot, col("installments_missed"), overdue),
        )
    )


def clean_loans(snapshots: DataFrame) -> DataFrame:
    """Build silver rows from :func:`filter_to_months` output: cast types, fill null numbers with 0, add delinquency."""
    df = require_columns(snapshots, LOAN_TYPES, LOANS).withColumn(
        "snapshot_date", col("snapshot_month")
    )
    return with_delinquency(
        zero_fill(conform_types(df.drop("snapshot_month"), LOAN_TYPES))
    )


def filter_by_mob(loans: DataFrame, mob: int) -> DataFrame:
    """Return the silver rows at exactly the given month on book."""
    return loans.where(col("mob") == mob)


def label_loans(
    loans: DataFrame,
    definition: LabelDefinition = LabelDefinition(),
    keep: Iterable[str] = (),
) -> DataFrame:
    """Label each silver row at the definition's month on book, passing through the columns in ``keep``.

    Delinquency in earlier months does not affect the label.
    """
    label_cols = {
        "label": delinquency.default_flag(col("dpd"), definition.dpd),
        "label_def": lit(definition.name),
    }
    return (
        filter_by_mob(loans, definition.mob)
        .withColumns(label_cols)
        .select(*LABEL_TYPES, *keep)
    )


def build_loan_panel(loans: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate silver rows by loan and month, keeping the highest dpd and breaking ties by the greatest values.

    Each loan has at most one row per month, so windows partitioned by loan stay small regardless of
    duplicates in the source. Pass the required non-key ``columns`` to prune any columns that cannot
    affect them before the shuffle.
    """
    order_by = [
        "dpd",
        *(name for name in loans.columns if name not in (*PANEL_KEY, "dpd")),
    ]
    valid_df = drop_null_rows(loans, "loan_id")
    if not columns:
        return max_row_per_group(valid_df, PANEL_KEY, order_by)
    order_by = order_by[: max(map(order_by.index, columns)) + 1]
    if order_by == ["dpd"]:
        return valid_df.groupBy(*PANEL_KEY).agg(F.max("dpd").alias("dpd"))
    return max_row_per_group(
        valid_df.select(*PANEL_KEY, *order_by), PANEL_KEY, order_by
    ).select(*PANEL_KEY, *columns)
