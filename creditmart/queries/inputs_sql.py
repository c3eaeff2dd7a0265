"""DuckDB SQL for the parsing and cleaning rules, run against views named after the exports.

The queries are written for clarity and share no expressions with the Spark code, so the tests can
use them as an independent reference implementation.
"""

from collections.abc import Iterable

from creditmart import schemas

_WHITESPACE_PATTERN = "[[:space:]]*"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def select(body: str, **tables: str) -> str:
    """Build a query from ``body``, with each keyword argument defined as a named CTE."""
    return (
        "WITH "
        + ",\n".join(f"{name} AS ({sql})" for name, sql in tables.items())
        + f"\nSELECT * FROM ({body})"
    )


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def union(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def text(table: str) -> str:
    """Select all columns of an export, converting empty strings to null."""
    return f"SELECT nullif(COLUMNS(*), '') FROM {table}"


def as_int(value: str) -> str:
    """Parse a string expression as an integer, or null if invalid."""
    return rf"TRY_CAST(regexp_extract({value}, '^{_WHITESPACE_PATTERN}([+-]?[0-9]+)(\.[0-9]*)?{_WHITESPACE_PATTERN}$', 1) AS INTEGER)"


def as_float(value: str) -> str:
    """Parse a string expression as a finite float, or null if invalid."""
    number = f"TRY_CAST(regexp_extract({value}, '^{_WHITESPACE_PATTERN}({DECIMAL_PATTERN}){_WHITESPACE_PATTERN}$', 1) AS FLOAT)"
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def as_date(value: str) -> str:
    """Parse a string expression as a date, or null if invalid."""
    date_expr = f"regexp_extract({value}, '(?s)^{_WHITESPACE_PATTERN}([0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?)([ T].*|{_WHITESPACE_PATTERN})$', 1)"
    return (
        f"TRY_CAST(CASE WHEN {date_expr} NOT LIKE '0000%' THEN {date_expr} END AS DATE)"
    )


def cast_column(column: str, kind: str) -> str:
    """Cast a string column to the data type named by ``kind``."""
    return {"int": as_int, "float": as_float, "date": as_date, "string": str}[kind](
        column
    )


def cast_columns(query: str, column_types: dict[str, str]) -> str:
    """Select the given string columns from a query, casting each to its data type."""
    return f"SELECT {', '.join(f'{cast_column(name, dtype)} AS {name}' for name, dtype in column_types.items())} FROM ({query})"


def _clamp_to_int(number: str) -> str:
    return f"""CAST(CASE WHEN {number} > 2147483647 THEN 2147483647
                         WHEN {number} < -2147483648 THEN -2147483648 ELSE {number} END AS INTEGER)"""


def _round_to_whole(number: str) -> str:
    return f"round(CAST({number} AS DOUBLE))"


def is_standard_month(date_expr: str, last: str = "2024-12-01") -> str:
    """Build a predicate matching first-of-month dates from 2023-01-01 through ``last``."""
    return f"day({date_expr}) = 1 AND {date_expr} BETWEEN DATE '2023-01-01' AND DATE '{last}'"


MONTHS = "SELECT CAST(DATE '2023-01-01' + to_months(step::INTEGER) AS DATE) AS snapshot_date FROM range(24) steps(step)"

TYPED_LOANS = cast_columns(text(schemas.LOANS), schemas.LOAN_TYPES)
NUMERIC_LOAN_COLUMNS = [
    name for name, dtype in schemas.LOAN_TYPES.items() if dtype in ("int", "float")
]


def silver_loans(
    query: str = text(schemas.LOANS),
    last: str = "2024-12-01",
    extra_columns: Iterable[str] = (),
) -> str:
    """Transform a query of raw loans into silver rows, appending ``extra_columns`` unchanged."""
    missed_installments = "coalesce(ceil(CAST(overdue_amt AS DOUBLE) / nullif(CAST(due_amt AS DOUBLE), 0)), 0)"
    return select(
        f"""SELECT {expand_template("@", schemas.LOAN_TYPES)}, installment_num AS mob, installments_missed, first_missed_date,
               CASE WHEN overdue_amt > 0 THEN {_clamp_to_int("snapshot_date - reached")} ELSE 0 END AS dpd
               {expand_template(", @", extra_columns, "")}
            FROM dated""",
        loans=cast_columns(
            query, schemas.LOAN_TYPES | dict.fromkeys(extra_columns, "string")
        ),
        filled=f"""SELECT * REPLACE ({expand_template("coalesce(@, 0) AS @", NUMERIC_LOAN_COLUMNS)})
                   FROM loans WHERE {is_standard_month("snapshot_date", last)}""",
        missed=f"SELECT *, {_clamp_to_int(missed_installments)} AS installments_missed FROM filled",
        # Cap the offset: beyond 71 million months the day count overflows an int and nears DuckDB's date limit.
        dated="""SELECT *, CASE WHEN installments_missed > 0 THEN make_date(
                     (year(snapshot_date) * 12 + month(snapshot_date) - 1 - back + 96000000) // 12 - 8000000,
                     (month(snapshot_date) - 1 - back + 96000000) % 12 + 1, 1) END AS reached,
                   CASE WHEN year(reached) >= 1 THEN reached END AS first_missed_date
                 FROM (SELECT *, least(installments_missed, 70570000) AS back FROM missed)""",
    )


SILVER_LOANS = silver_loans()


def labels(loans: str = SILVER_LOANS, dpd: int = 30, mob: int = 6) -> str:
    """Label silver loans by whether they are at least ``dpd`` days past due at month on book ``mob``."""
    return f"""SELECT loan_id, customer_id, CASE WHEN dpd >= {dpd} THEN 1 ELSE 0 END AS label,
                 '{dpd}dpd_{mob}mob' AS label_def, snapshot_date
               FROM ({loans}) WHERE mob = {mob}"""


LABELS = labels()


def parse_income(column: str) -> str:
    """Parse an income: strip trailing non-digits, round to a whole number and clamp to the int range."""
    number = as_float(f"regexp_replace({column}, '[^0-9]+$', '')")
    return f"CAST({_clamp_to_int(_round_to_whole(number))} AS FLOAT)"


def parse_bounded_count(column: str) -> str:
    """Parse a count as an integer, or null if it is invalid or exceeds the column's upper bound."""
    number = _round_to_whole(as_float(f"regexp_replace({column}, '[^0-9.]', '', 'g')"))
    return f"CAST(CASE WHEN {number} <= {schemas.COUNT_BOUNDS[column]} THEN {number} END AS INTEGER)"


def parse_amount(column: str) -> str:
    """Parse an amount to two decimal places, ignoring surrounding non-digits; null if invalid."""
    number = as_float(f"regexp_replace({column}, '^[^0-9]+|[^0-9]+$', '', 'g')")
    return f"CAST(round(CAST({number} AS DOUBLE) * 100) / 100 AS FLOAT)"


def sanitize_category(column: str) -> str:
    """Replace nulls and placeholders (values not starting with an ASCII letter) with 'Unknown'."""
    return f"CASE WHEN regexp_matches({column}, '^[A-Za-z]') THEN {column} ELSE 'Unknown' END"


_AGE_DIGITS = "TRY_CAST(regexp_replace(age, '[^0-9]', '', 'g') AS INTEGER)"
AGE = f"CASE WHEN {_AGE_DIGITS} <= 130 THEN {_AGE_DIGITS} END"

_DURATION_UNIT_TEMPLATE = f"coalesce(TRY_CAST(regexp_extract(credit_history_age, '(?i)([0-9]+){_WHITESPACE_PATTERN}@', 1) AS DOUBLE), 0)"
HISTORY_DAYS = _clamp_to_int(
    f"(365 * {expand_template(_DURATION_UNIT_TEMPLATE, ['year'])} + 30 * {expand_template(_DURATION_UNIT_TEMPLATE, ['month'])})"
)

# Cleaning expressions for the required financial columns. A row is dropped if any evaluates to null.
REQUIRED_FINANCIAL_VALUES = {
    **{name: parse_bounded_count(name) for name in schemas.COUNT_BOUNDS},
    **{name: parse_amount(name) for name in schemas.AMOUNT_COLUMNS},
    **{
        name: f"CASE WHEN {name} IS NOT NULL THEN {sanitize_category(name)} END"
        for name in schemas.REQUIRED_CATEGORIES
    },
}
CLEANED_VALUES = {
    **{name: parse_income(name) for name in schemas.INCOME_COLUMNS},
    **REQUIRED_FINANCIAL_VALUES,
    "age": AGE,
}


def silver_financials(table: str) -> str:
    """Clean a financials export, dropping rows where a required value is missing or invalid."""
    cleaned_columns = ", ".join(
        f"{expr} AS {name}" for name, expr in CLEANED_VALUES.items() if name != "age"
    )
    return select(
        f"""SELECT * EXCLUDE (type_of_loan, credit_history_age)
              REPLACE ({_clamp_to_int("trunc(CAST(changed_credit_limit AS DOUBLE))")} AS changed_credit_limit,
                       {as_date("snapshot_date")} AS snapshot_date),
              {HISTORY_DAYS} AS credit_history_age_num
            FROM repaired WHERE {expand_template("@ IS NOT NULL", REQUIRED_FINANCIAL_VALUES, " AND ")}""",
        repaired=f"SELECT * REPLACE ({cleaned_columns}) FROM ({text(table)})",
    )


SILVER_FINANCIALS = silver_financials(schemas.FINANCIALS)
CLEANED_UPDATE = silver_financials(schemas.FINANCIALS_UPDATE)

SILVER_ATTRIBUTES = f"""
    SELECT customer_id, {AGE} AS age, {sanitize_category("occupation")} AS occupation,
           {as_date("snapshot_date")} AS snapshot_date
    FROM ({text(schemas.ATTRIBUTES)}) WHERE {AGE} IS NOT NULL"""

SILVER_CLICKSTREAM = cast_columns(text(schemas.CLICKSTREAM), schemas.CLICKSTREAM_TYPES)


def max_row_per_key(query: str, keys: str, order_by: Iterable[str]) -> str:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` descending, nulls last."""
    return f"""SELECT * FROM ({query})
               QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {expand_template("@ DESC NULLS LAST", order_by)}) = 1"""


def latest_clicks(clicks: str = SILVER_CLICKSTREAM) -> str:
    """Select the latest row for each customer from a typed clickstream query."""
    return max_row_per_key(
        clicks, "customer_id", ["snapshot_date", *schemas.CLICK_MEASURES]
    )


def unpivot(
    query: str, columns: Iterable[str], id_columns: str = "", kind: str = "DOUBLE"
) -> str:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, retaining ``id_columns``."""
    columns = list(columns)
    return f"""SELECT {id_columns}{", " if id_columns else ""}unnest([{expand_template("'@'", columns)}]) AS column_name,
                 unnest([{expand_template(f"CAST(@ AS {kind})", columns)}]) AS value FROM ({query})"""


def column_name_rows(columns: Iterable[str]) -> str:
    """Build a query with one ``column_name`` row for each given column."""
    return f"""SELECT unnest([{expand_template("'@'", columns)}]) AS column_name"""


def vocabulary(query: str, columns: Iterable[str]) -> str:
    """Assign zero-based codes to each column's non-null values, ordered by descending frequency, then value."""
    return f"""SELECT column_name, value,
                 (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INTEGER AS code,
                 count(*) AS frequency
               FROM ({unpivot(query, columns, kind="VARCHAR")}) WHERE value IS NOT NULL GROUP BY column_name, value"""


def encode_categories(query: str, fitted_on: str, columns: Iterable[str]) -> str:
    """Encode categorical columns using a vocabulary built from the ``fitted_on`` query."""
    code_template = """CAST(coalesce((SELECT code FROM codes WHERE column_name = '@' AND value = plain.@),
                            (SELECT count(*) FROM codes WHERE column_name = '@')) AS INTEGER) AS @"""
    return select(
        f"SELECT * REPLACE ({expand_template(code_template, columns)}) FROM plain",
        codes=vocabulary(fitted_on, columns),
        plain=query,
    )


def feature_store(
    financials: str = SILVER_FINANCIALS,
    attributes: str = SILVER_ATTRIBUTES,
    clicks: str = SILVER_CLICKSTREAM,
    fitted_on: str = "FROM financials",
) -> str:
    """Join the three cleaned tables into the feature store, fitting the financial vocabulary on ``fitted_on``."""
    return select(
        f"""SELECT coalesce(f.customer_id, a.customer_id, c.customer_id) AS customer_id, f.snapshot_date,
              {expand_template("@", schemas.FEATURES)}
            FROM f FULL JOIN a ON f.customer_id = a.customer_id
            FULL JOIN c ON coalesce(f.customer_id, a.customer_id) = c.customer_id""",
        financials=financials,
        attributes=attributes,
        f=encode_categories("FROM financials", fitted_on, schemas.FINANCIAL_CATEGORIES),
        a=encode_categories(
            "FROM attributes", "FROM attributes", schemas.ATTRIBUTE_CATEGORIES
        ),
        c=latest_clicks(clicks),
    )
