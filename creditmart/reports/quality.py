"""Data quality reports on source data that the jobs silently repair, set to null, duplicate or drop."""

import string
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    desc,
    explode,
    first,
    lead,
    length,
    lit,
    struct,
    translate,
    trunc,
    when,
)

from creditmart import schemas
from creditmart.functions.months import month_spine
from creditmart.functions.text import parse_as, read_date
from creditmart.operators.cleaning import (
    FINANCIAL_RULES,
    CleaningRule,
    is_present,
    with_failures,
)
from creditmart.operators.columns import (
    drop_null_rows,
    unpivot_columns,
    filter_without_pushdown,
)
from creditmart.operators.loans import PANEL_KEY
from creditmart.reports.shapes import fill_missing_column_stats
from creditmart.session import create_local_df

LOAN_TERMS = ("customer_id", "loan_start_date", "tenure")
REPAIR_CLASSES = ("missing", "unusable", "sign_lost", "repaired", "clean")
_PLAIN_NUMBER_PATTERN = r"^-?[0-9]++(?:\.[0-9]++)?\z"
_LEADING_MINUS_PATTERN = r"^[^0-9-]*+-"


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports that share a schema, adding ``table_name`` as the first column."""
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in reports.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def row_counts(
    tables: Mapping[tuple[str, ...], DataFrame],
    key_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows per table, optionally grouped by ``by``. ``key_cols`` names the columns for each table's key parts."""

    def tag_rows(key: tuple[str, ...], df: DataFrame) -> DataFrame:
        return df.select(
            *(lit(part).alias(name) for name, part in zip(key_cols, key, strict=True)),
            *by,
        )

    combined = reduce(
        DataFrame.union, (tag_rows(key, table) for key, table in tables.items())
    )
    return combined.groupBy(*key_cols, *by).agg(count("*").alias("row_count"))


def profile_text_columns(raw_df: DataFrame) -> DataFrame:
    """Count rows, nulls, distinct values and characters per string column, to reconcile a copy with its source."""
    value_counts = (
        unpivot_columns(raw_df, raw_df.columns).groupBy("column_name", "value").count()
    )
    stats = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
        count("value").alias("distinct_count"),
        F.sum(length("value") * col("count")).alias("char_count"),
    )
    return fill_missing_column_stats(stats, raw_df.columns, stats.columns[1:])


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row with a customer table's row count, column count and distinct customer count."""
    return df.agg(
        count("*").alias("rows_out"),
        lit(len(df.columns)).alias("column_count"),
        count_distinct("customer_id").alias("customers"),
    )


def audit_repairs(raw_financials: DataFrame) -> DataFrame:
    """Count the values of each numeric financial column by their first matching class in ``REPAIR_CLASSES``."""
    columns = (*schemas.INCOME_COLUMNS, *schemas.COUNT_BOUNDS, *schemas.AMOUNT_COLUMNS)
    # Cleaning never drops a row because of its income, but this audit counts an unparseable income as unusable.
    rules = {
        name: CleaningRule(
            FINANCIAL_RULES[name].repair, FINANCIAL_RULES[name].accept or is_present
        )
        for name in columns
    }
    unpivoted = unpivot_columns(
        with_failures(raw_financials, rules), columns, keep=["failed_columns"]
    )
    raw_value = col("value")
    keeps_sign = col("column_name").isin(*schemas.INCOME_COLUMNS)
    outcome = (
        when(raw_value.isNull(), "missing")
        .when(array_contains("failed_columns", col("column_name")), "unusable")
        .when(~keeps_sign & raw_value.rlike(_LEADING_MINUS_PATTERN), "sign_lost")
        .when(~raw_value.rlike(_PLAIN_NUMBER_PATTERN), "repaired")
        .otherwise("clean")
    )
    classified = unpivoted.select("column_name", outcome.alias("outcome"))
    stats = classified.groupBy("column_name").agg(
        *(count_if(col("outcome") == name).alias(name) for name in REPAIR_CLASSES)
    )
    return fill_missing_column_stats(stats, columns, REPAIR_CLASSES)


def cast_failures(raw_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Count source nulls and values that fail to cast for each numeric or date column."""
    target_types = {
        name: dtype for name, dtype in column_types.items() if dtype != "string"
    }
    value = col("value")

    def check_casts(dtype: str) -> DataFrame:
        unpivoted = unpivot_columns(
            raw_df, [name for name in target_types if target_types[name] == dtype]
        )
        malformed = when(parse_as(value, dtype).isNull(), value)
        return unpivoted.select(
            "column_name", value.isNull().alias("empty"), malformed.alias("malformed")
        )

    # Count by malformed value first so the full scan uses a hash aggregate; min() on strings forces a sort aggregate.
    outcomes = reduce(
        DataFrame.union, map(check_casts, dict.fromkeys(target_types.values()))
    )
    outcome_counts = outcomes.groupBy(*outcomes.columns).count()
    stats = outcome_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("empty"), col("count"))).alias("null_count"),
        F.sum(when(col("malformed").isNotNull(), col("count"))).alias(
            "malformed_count"
        ),
        F.min("malformed").alias("first_malformed"),
    )
    columns_df = create_local_df(
        raw_df.sparkSession,
        target_types.items(),
        "column_name string, target_type string",
    )
    return columns_df.join(stats, "column_name", "left").na.fill(0)


def find_duplicate_keys(
    df: DataFrame, key_col: str, date_col: str | None = None
) -> DataFrame:
    """Find IDs, or (ID, date) pairs, with multiple rows. A ``version_count`` of 1 means exact duplicates."""
    keys = [key_col] if date_col is None else [key_col, date_col]
    versions = (
        drop_null_rows(df, *keys).groupBy(*df.columns).agg(count("*").alias("_copies"))
    )
    counts = versions.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("version_count")
    )
    snapshot = lit("all") if date_col is None else col(date_col).cast("string")
    return counts.where(col("row_count") > 1).select(
        col(key_col).alias("key_id"),
        snapshot.alias("snapshot"),
        "row_count",
        "version_count",
    )


def id_variants(tables: Iterable[DataFrame], id_col: str) -> DataFrame:
    """Find IDs that differ only in ASCII case or surrounding whitespace, paired with their most frequent spelling.

    IDs are matched exactly everywhere else, so each variant gets its own history or feature row.
    """
    ids = drop_null_rows(
        reduce(DataFrame.union, (df.select(id_col) for df in tables)), id_col
    )
    spelling_counts = ids.groupBy(col(id_col).alias("spelling")).agg(
        count("*").alias("row_count")
    )
    trimmed = btrim("spelling", lit(string.whitespace))
    normalized_id_window = Window.partitionBy(
        translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    )
    canonical_id = first("spelling").over(
        normalized_id_window.orderBy(desc("row_count"), "spelling")
    )
    variants = spelling_counts.select(
        "spelling", canonical_id.alias("usual_spelling"), "row_count"
    )
    return variants.where(col("spelling") != col("usual_spelling"))


def term_conflicts(loans: DataFrame) -> DataFrame:
    """Find loans whose typed rows conflict on a term fixed at disbursement, with the term's min and max value.

    A loan with two customers gets the features of the customer on its labelled row. Nulls are ignored.
    """
    ranges = (
        struct(
            F.min(name).cast("string").alias("least"),
            F.max(name).cast("string").alias("greatest"),
        ).alias(name)
        for name in LOAN_TERMS
    )
    per_loan = drop_null_rows(loans, "loan_id").groupBy("loan_id").agg(*ranges)
    terms = unpivot_columns(per_loan, LOAN_TERMS, keep=["loan_id"]).select(
        "loan_id", "column_name", "value.*"
    )
    return terms.where(col("least") != col("greatest"))


def snapshot_calendar(raw_loans: DataFrame, months: Iterable[date]) -> DataFrame:
    """Count snapshot rows and excluded mid-month rows for every month in the loan source's date range."""
    # The source has few distinct date strings, so aggregate before parsing.
    raw_counts = raw_loans.groupBy("snapshot_date").count()
    parsed = filter_without_pushdown(
        raw_counts.withColumn("day", read_date(col("snapshot_date"))),
        col("day").isNotNull(),
    )
    is_on_cycle = dayofmonth("day") == 1
    monthly_counts = parsed.groupBy(trunc("day", "month").alias("month")).agg(
        F.sum(when(is_on_cycle, col("count")).otherwise(0)).alias("snapshot_rows"),
        F.sum(when(~is_on_cycle, col("count")).otherwise(0)).alias("off_cycle_rows"),
    )
    # Fill gaps by expanding each observed month into itself and any empty months before the next one.
    range_end = coalesce(lead("month").over(Window.orderBy("month")) - 1, col("month"))
    calendar = monthly_counts.withColumn("until", range_end).withColumn(
        "month_start", explode(month_spine(col("month"), col("until")))
    )
    is_observed = col("month_start") == col("month")
    return calendar.select(
        "month_start",
        *(
            when(is_observed, col(name)).otherwise(0).alias(name)
            for name in ("snapshot_rows", "off_cycle_rows")
        ),
        col("month_start").isin(list(months)).alias("in_backfill"),
    )


def redelivery_diff(stored: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Return the loan months whose silver rows a redelivery would have "added", "removed" or "changed".

    Typed rows are compared as sets, so duplicates and source formatting differences are ignored.
    """
    combined = stored.withColumn("_resent", lit(False)).unionByName(
        redelivered.withColumn("_resent", lit(True))
    )
    versions = drop_null_rows(combined, "loan_id").groupBy(*stored.columns)
    versions = versions.agg(
        bool_or(~col("_resent")).alias("old"), bool_or("_resent").alias("new")
    )
    in_old, in_new = col("old"), col("new")
    change_type = (
        when(~bool_or(in_old), "added")
        .when(~bool_or(in_new), "removed")
        .when(bool_or(in_old != in_new), "changed")
    )
    diff = versions.groupBy(*PANEL_KEY).agg(
        change_type.alias("change"),
        F.max(when(in_old, col("dpd"))).alias("old_dpd"),
        F.max(when(in_new, col("dpd"))).alias("new_dpd"),
    )
    return drop_null_rows(diff, "change")
