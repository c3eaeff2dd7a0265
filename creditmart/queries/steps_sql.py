"""DuckDB SQL equivalents of the queries in :mod:`creditmart.queries.steps`."""

from collections.abc import Iterable

from creditmart import schemas
from creditmart.queries import inputs_sql as sql
from creditmart.queries.inputs_sql import expand_template, select, text, union

_LOANS = text(schemas.LOANS)
_ATTRIBUTES = text(schemas.ATTRIBUTES)
_FINANCIALS = text(schemas.FINANCIALS)


def _select_cleaned(query: str, names: Iterable[str]) -> str:
    return f"SELECT customer_id, {', '.join(f'{sql.CLEANED_VALUES[name]} AS {name}' for name in names)} FROM ({query})"


def _select_valid(query: str, names: Iterable[str]) -> str:
    return f"SELECT * FROM ({_select_cleaned(query, names)}) WHERE {expand_template('@ IS NOT NULL', names, ' AND ')}"


def _select_from_silver_loans(columns: str) -> str:
    return f"SELECT loan_id, snapshot_date, {columns} FROM ({sql.SILVER_LOANS})"


CSV_SINK = _ATTRIBUTES
SNAPSHOT_SINK = f"SELECT snapshot_date, count(*) AS row_count FROM ({sql.SILVER_LOANS}) GROUP BY snapshot_date"
SNAPSHOT_UNION = sql.LABELS
SNAPSHOT_FILTER = f"""
    SELECT *, {sql.as_date("snapshot_date")} AS snapshot_month
    FROM ({_LOANS}) WHERE {sql.is_standard_month("snapshot_month")}"""
ENFORCE_SCHEMA = sql.TYPED_LOANS
FILL_NUMERIC_NULLS = f"SELECT * REPLACE ({expand_template('coalesce(@, 0) AS @', sql.NUMERIC_LOAN_COLUMNS)}) FROM ({sql.TYPED_LOANS})"
REQUIRE_NOT_NULL = f"""
    SELECT customer_id, credit_mix, payment_behaviour FROM ({_FINANCIALS})
    WHERE credit_mix IS NOT NULL AND payment_behaviour IS NOT NULL"""
RANGE_FILTER = f"""
    SELECT * FROM ({sql.cast_columns(_ATTRIBUTES, {"customer_id": "string", "age": "int"})}) WHERE age BETWEEN 0 AND 130"""
DROP_COLUMNS = f"SELECT * EXCLUDE (name, ssn) FROM ({_ATTRIBUTES})"
PROJECT_REORDER = (
    f"SELECT customer_id, snapshot_date, age, occupation FROM ({sql.SILVER_ATTRIBUTES})"
)
MOB_FILTER = f"SELECT * FROM ({sql.SILVER_LOANS}) WHERE mob = 6"

FEATURE_OUTER_JOIN = select(
    """SELECT customer_id, annual_income, occupation, click_rows
       FROM financials FULL JOIN attributes USING (customer_id) FULL JOIN clicks USING (customer_id)""",
    financials=_FINANCIALS,
    attributes=_ATTRIBUTES,
    clicks=f"SELECT customer_id, count(*) AS click_rows FROM ({text(schemas.CLICKSTREAM)}) GROUP BY customer_id",
)

ROW_COUNT_AUDIT = union(
    f"SELECT '{stage}' AS stage, '{table}' AS table_name, count(*) AS row_count FROM ({query}) HAVING count(*) > 0"
    for table, silver_query in (
        (schemas.LOANS, sql.SILVER_LOANS),
        (schemas.ATTRIBUTES, sql.SILVER_ATTRIBUTES),
        (schemas.FINANCIALS, sql.SILVER_FINANCIALS),
        (schemas.CLICKSTREAM, sql.SILVER_CLICKSTREAM),
    )
    for stage, query in (("source", text(table)), ("silver", silver_query))
)

LATEST_SNAPSHOT = sql.max_row_per_key(
    sql.TYPED_LOANS, "loan_id", ["snapshot_date", *schemas.LOAN_TYPES]
)

PARSE_INCOME = _select_cleaned(_FINANCIALS, schemas.INCOME_COLUMNS)
PARSE_BOUNDED_COUNT = _select_valid(_FINANCIALS, schemas.COUNT_BOUNDS)
PARSE_AMOUNT = _select_valid(_FINANCIALS, schemas.AMOUNT_COLUMNS)
PARSE_AGE = _select_valid(_ATTRIBUTES, ["age"])
SANITIZE_REQUIRED_CATEGORY = _select_valid(_FINANCIALS, schemas.REQUIRED_CATEGORIES)
SANITIZE_OPTIONAL_CATEGORY = f"""
    SELECT customer_id, occupation, {sql.sanitize_category("occupation")} AS cleaned FROM ({_ATTRIBUTES})"""
DURATION_TO_DAYS = f"SELECT customer_id, credit_history_age, {sql.HISTORY_DAYS} AS days FROM ({_FINANCIALS})"

CLEAN_ATTRIBUTES = sql.SILVER_ATTRIBUTES
CLEAN_FINANCIALS = sql.SILVER_FINANCIALS
CLEAN_CLICKSTREAM = sql.SILVER_CLICKSTREAM

MONTH_SPINE = f"""
    SELECT loan_id, CAST(unnest(generate_series(date_trunc('month', min(snapshot_date)),
             CAST(max(snapshot_date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM ({sql.TYPED_LOANS}) WHERE loan_id IS NOT NULL GROUP BY loan_id"""

MONTHS_ON_BOOK = _select_from_silver_loans("installment_num, mob")
INSTALLMENTS_MISSED = _select_from_silver_loans(
    "overdue_amt, due_amt, installments_missed"
)
FIRST_MISSED_DATE = _select_from_silver_loans("installments_missed, first_missed_date")
DAYS_PAST_DUE = _select_from_silver_loans("overdue_amt, first_missed_date, dpd")
DEFAULT_LABEL = _select_from_silver_loans(
    "mob, dpd, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label"
)
LABEL_DEFINITION = sql.labels(dpd=90, mob=12)
