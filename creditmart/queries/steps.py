"""Individual pipeline steps, each applied to a full export to show the effect of one rule on real data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from creditmart import schemas
from creditmart.functions import delinquency, months, repair
from creditmart.functions.delinquency import LabelDefinition
from creditmart.functions.text import read_date
from creditmart.operators import cleaning, columns, loans
from creditmart.operators.joins import salted_join
from creditmart.operators.ranking import latest_row
from creditmart.plans.datamart import Datamart
from creditmart.queries import inputs
from creditmart.reports import quality
from creditmart.sources.csv import read_csv, write_csv

_LOAN_MONTH = ("loan_id", "snapshot_date")


def _apply_column_rules(
    spark: SparkSession, source: str, table: str, names: Sequence[str]
) -> DataFrame:
    """Select the given columns from a customer export and apply only their cleaning rules."""
    rules = cleaning.ATTRIBUTE_RULES | cleaning.FINANCIAL_RULES
    raw_df = inputs.read_raw(spark, source, table).select("customer_id", *names)
    return cleaning.apply_rules(raw_df, {name: rules[name] for name in names})


def _select_raw_and_cleaned(
    df: DataFrame, name: str, repaired: Callable[[Column], Column], output_col: str
) -> DataFrame:
    return df.select("customer_id", name, repaired(col(name)).alias(output_col))


def _read_typed_loans(spark: SparkSession, source: str) -> DataFrame:
    return columns.conform_types(
        inputs.read_raw(spark, source, schemas.LOANS), schemas.LOAN_TYPES
    )


def csv_sink(spark: SparkSession, source: str) -> DataFrame:
    """Round-trip the attributes through CSV, preserving quotes, commas and leading and trailing spaces."""
    path = Datamart.temporary(spark).path("attributes.csv")
    write_csv(inputs.read_raw(spark, source, schemas.ATTRIBUTES), path)
    return read_csv(spark, path, multi_line=True)


def snapshot_sink(spark: SparkSession, source: str) -> DataFrame:
    """Write the silver loans, read them back and count the rows in each monthly snapshot."""
    stored_df = inputs.store_silver_loans(
        Datamart.temporary(spark), source
    ).silver_loans.read()
    return stored_df.groupBy("snapshot_date").agg(count("*").alias("row_count"))


def snapshot_union(spark: SparkSession, source: str) -> DataFrame:
    """Write label snapshots in two runs, one per year, and read them back as a single table."""
    mart = Datamart.temporary(spark)
    for year in sorted({month.year for month in inputs.MONTHS}):
        inputs.store_labels(
            mart, source, [month for month in inputs.MONTHS if month.year == year]
        )
    return mart.label_store.read()


def snapshot_filter(spark: SparkSession, source: str) -> DataFrame:
    """Filter raw loans to rows dated on the first day of a month in the standard range."""
    return loans.filter_to_months(
        inputs.read_raw(spark, source, schemas.LOANS), inputs.MONTHS
    )


def enforce_schema(spark: SparkSession, source: str) -> DataFrame:
    """Cast loan columns to their declared types; malformed values become null."""
    return _read_typed_loans(spark, source)


def fill_numeric_nulls(spark: SparkSession, source: str) -> DataFrame:
    """Fill nulls with 0 in the numeric columns of the typed loans."""
    return columns.zero_fill(_read_typed_loans(spark, source))


def require_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw financial rows where both required categories are non-null."""
    raw_df = inputs.read_raw(spark, source, schemas.FINANCIALS).select(
        "customer_id", *schemas.REQUIRED_CATEGORIES
    )
    return columns.drop_null_rows(raw_df, *schemas.REQUIRED_CATEGORIES)


def range_filter(spark: SparkSession, source: str) -> DataFrame:
    """Return the attribute rows whose age, parsed strictly and without repair, is in the valid range."""
    ages_df = columns.conform_types(
        inputs.read_raw(spark, source, schemas.ATTRIBUTES).select("customer_id", "age"),
        {"age": "int"},
    )
    return ages_df.where(columns.within(col("age"), 0, schemas.MAX_AGE))


def drop_columns(spark: SparkSession, source: str) -> DataFrame:
    """Drop the PII columns from the raw attributes."""
    return inputs.read_raw(spark, source, schemas.ATTRIBUTES).drop(*schemas.PII_COLUMNS)


def project_reorder(spark: SparkSession, source: str) -> DataFrame:
    """Return the cleaned attributes with customer_id and snapshot_date first, as in the feature store."""
    return columns.move_columns_first(
        inputs.read_cleaned(spark, source, schemas.ATTRIBUTES),
        ["customer_id", "snapshot_date"],
    )


def mob_filter(spark: SparkSession, source: str) -> DataFrame:
    """Filter silver loans to rows at exactly six months on book."""
    return loans.filter_by_mob(inputs.loans(spark, source), delinquency.DEFAULT_MOB)


def feature_outer_join(spark: SparkSession, source: str) -> DataFrame:
    """Combine raw income, occupation and clickstream row counts with a full outer join on customer_id."""
    feature_dfs = [
        inputs.read_raw(spark, source, schemas.FINANCIALS).select(
            "customer_id", "annual_income"
        ),
        inputs.read_raw(spark, source, schemas.ATTRIBUTES).select(
            "customer_id", "occupation"
        ),
        inputs.read_raw(spark, source, schemas.CLICKSTREAM)
        .groupBy("customer_id")
        .agg(count("*").alias("click_rows")),
    ]
    return salted_join(feature_dfs, ["customer_id"], "full")


def row_count_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each main export before and after the silver cleaning rules."""
    tables = {
        ("source", name): inputs.read_raw(spark, source, name)
        for name in schemas.SOURCE_COLUMNS
    }
    tables |= {
        ("silver", name): inputs.read_cleaned(spark, source, name)
        for name in cleaning.CLEANERS
    }
    tables["silver", schemas.LOANS] = inputs.loans(spark, source)
    return quality.row_counts(tables, ["stage", "table_name"])


def latest_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest typed row for each loan across all history, including mid-month snapshots."""
    return latest_row(_read_typed_loans(spark, source), key="loan_id")


def parse_income(spark: SparkSession, source: str) -> DataFrame:
    """Parse both income columns as whole amounts; unparseable values become null and their rows are kept."""
    return _apply_column_rules(
        spark, source, schemas.FINANCIALS, schemas.INCOME_COLUMNS
    )


def parse_bounded_count(spark: SparkSession, source: str) -> DataFrame:
    """Parse the seven financial count columns, keeping rows where all are parseable and within bounds."""
    return _apply_column_rules(
        spark, source, schemas.FINANCIALS, list(schemas.COUNT_BOUNDS)
    )


def parse_amount(spark: SparkSession, source: str) -> DataFrame:
    """Parse the six financial amount columns to two decimal places, keeping rows where all are parseable."""
    return _apply_column_rules(
        spark, source, schemas.FINANCIALS, schemas.AMOUNT_COLUMNS
    )


def parse_age(spark: SparkSession, source: str) -> DataFrame:
    """Repair the age column, keeping attribute rows where the result is in the valid range."""
    return _apply_column_rules(spark, source, schemas.ATTRIBUTES, ["age"])


def sanitize_required_category(spark: SparkSession, source: str) -> DataFrame:
    """Replace placeholders with "Unknown" in both required categories and drop rows missing either."""
    return _apply_column_rules(
        spark, source, schemas.FINANCIALS, schemas.REQUIRED_CATEGORIES
    )


def sanitize_optional_category(spark: SparkSession, source: str) -> DataFrame:
    """Return raw and cleaned occupations; cleaning maps nulls and placeholders to "Unknown"."""
    return _select_raw_and_cleaned(
        inputs.read_raw(spark, source, schemas.ATTRIBUTES),
        "occupation",
        repair.category,
        "cleaned",
    )


def duration_to_days(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw credit_history_age string with its duration in days."""
    financials_df = inputs.read_raw(spark, source, schemas.FINANCIALS)
    return _select_raw_and_cleaned(
        financials_df, "credit_history_age", repair.duration_days, "days"
    )


def clean_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Return the cleaned attributes without writing them."""
    return inputs.read_cleaned(spark, source, schemas.ATTRIBUTES)


def clean_financials(spark: SparkSession, source: str) -> DataFrame:
    """Return the cleaned financials without writing them."""
    return inputs.read_cleaned(spark, source, schemas.FINANCIALS)


def clean_clickstream(spark: SparkSession, source: str) -> DataFrame:
    """Return the typed clickstream without writing it."""
    return inputs.read_cleaned(spark, source, schemas.CLICKSTREAM)


def month_spine(spark: SparkSession, source: str) -> DataFrame:
    """Generate the expected month-start dates for each loan, from its earliest snapshot to its latest."""
    loans_df = columns.drop_null_rows(
        inputs.read_raw(spark, source, schemas.LOANS), "loan_id"
    )
    dates_df = loans_df.select("loan_id", read_date(col("snapshot_date")).alias("day"))
    date_ranges_df = dates_df.groupBy("loan_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    return date_ranges_df.select(
        "loan_id",
        explode(months.month_spine(col("first"), col("last"))).alias("month_start"),
    )


def months_on_book(spark: SparkSession, source: str) -> DataFrame:
    """Return the installment number and months on book for each silver loan row."""
    return inputs.loans(spark, source).select(*_LOAN_MONTH, "installment_num", "mob")


def installments_missed(spark: SparkSession, source: str) -> DataFrame:
    """Return the missed installment count and the amounts it is derived from for each silver loan row."""
    return inputs.loans(spark, source).select(
        *_LOAN_MONTH, "overdue_amt", "due_amt", "installments_missed"
    )


def first_missed_date(spark: SparkSession, source: str) -> DataFrame:
    """Return the missed installment count and first missed date for each silver loan row."""
    return inputs.loans(spark, source).select(
        *_LOAN_MONTH, "installments_missed", "first_missed_date"
    )


def days_past_due(spark: SparkSession, source: str) -> DataFrame:
    """Return the overdue amount, first missed date and days past due for each silver loan row."""
    return inputs.loans(spark, source).select(
        *_LOAN_MONTH, "overdue_amt", "first_missed_date", "dpd"
    )


def default_label(spark: SparkSession, source: str) -> DataFrame:
    """Flag silver loan rows that are 30 or more days past due, regardless of months on book."""
    flag = delinquency.default_flag(col("dpd")).alias("label")
    return inputs.loans(spark, source).select(*_LOAN_MONTH, "mob", "dpd", flag)


def label_definition(spark: SparkSession, source: str) -> DataFrame:
    """Build labels for a stricter definition (90 days past due at 12 months on book), tagged with its name."""
    return loans.label_loans(
        inputs.loans(spark, source), LabelDefinition(dpd=90, mob=12)
    )
