"""DuckDB SQL reference queries for :mod:`creditmart.queries.layers`."""

from creditmart import schemas
from creditmart.queries import inputs_sql as sql
from creditmart.queries.inputs_sql import expand_template, select, text, union

SILVER_LOANS = sql.SILVER_LOANS
SILVER_ATTRIBUTES = sql.SILVER_ATTRIBUTES
SILVER_FINANCIALS = sql.SILVER_FINANCIALS
SILVER_CLICKSTREAM = sql.SILVER_CLICKSTREAM
SILVER_CLICKSTREAM_LATEST = sql.latest_clicks()
GOLD_LABEL_STORE = sql.LABELS
GOLD_FEATURE_STORE = sql.feature_store()

SILVER_FEATURES = union(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {source}) AS rows_in, count(*) AS rows_out,
          {column_count} AS column_count, count(DISTINCT customer_id) AS customers
        FROM ({query})"""
    for table, source, query, column_count in (
        (schemas.ATTRIBUTES, schemas.ATTRIBUTES, SILVER_ATTRIBUTES, 4),
        (schemas.FINANCIALS, schemas.FINANCIALS, SILVER_FINANCIALS, 21),
        (schemas.CLICKSTREAM, schemas.CLICKSTREAM, SILVER_CLICKSTREAM, 22),
        (schemas.LATEST_CLICKS, schemas.CLICKSTREAM, SILVER_CLICKSTREAM_LATEST, 22),
        (
            schemas.FINANCIALS_UPDATE,
            schemas.FINANCIALS_UPDATE,
            text(schemas.FINANCIALS_UPDATE),
            22,
        ),
    )
)

# A backfill partitions MONTHLY_TABLES by month and writes WHOLE_TABLES unpartitioned.
MONTHLY_TABLES = (
    ("bronze", "loan_daily", sql.TYPED_LOANS),
    ("silver", "loan_daily", SILVER_LOANS),
    ("gold", "label_store", GOLD_LABEL_STORE),
)
WHOLE_TABLES = (
    *(
        ("bronze", table, text(table))
        for table in (schemas.ATTRIBUTES, schemas.FINANCIALS, schemas.CLICKSTREAM)
    ),
    ("silver", schemas.ATTRIBUTES, SILVER_ATTRIBUTES),
    ("silver", schemas.FINANCIALS, SILVER_FINANCIALS),
    ("silver", schemas.CLICKSTREAM, SILVER_CLICKSTREAM),
    ("silver", schemas.LATEST_CLICKS, SILVER_CLICKSTREAM_LATEST),
    ("gold", "feature_store", GOLD_FEATURE_STORE),
)


def aggregate_per_snapshot(agg_exprs: str) -> str:
    """Aggregate ``customer_id`` and ``stored`` per backfilled table and month; ``stored`` is null for empty months."""
    monthly_queries = (
        f"""SELECT '{layer}' AS layer, '{table}' AS table_name, CAST(snapshot_date AS VARCHAR) AS snapshot, {agg_exprs}
            FROM ({sql.MONTHS})
            LEFT JOIN (SELECT snapshot_date, customer_id, true AS stored FROM ({query})) USING (snapshot_date)
            GROUP BY snapshot_date"""
        for layer, table, query in MONTHLY_TABLES
    )
    unpartitioned_queries = (
        f"SELECT '{layer}', '{table}', 'all', {agg_exprs} FROM (SELECT customer_id, true AS stored FROM ({query}))"
        for layer, table, query in WHOLE_TABLES
    )
    return union([*monthly_queries, *unpartitioned_queries])


STORED_ROWS = aggregate_per_snapshot("count(stored) AS row_count")

BUCKETED_FEATURE_STORE = GOLD_FEATURE_STORE

FEATURE_STORE_AS_OF = sql.feature_store(
    *(
        f"SELECT * FROM ({query}) WHERE snapshot_date <= DATE '2023-12-01'"
        for query in (SILVER_FINANCIALS, SILVER_ATTRIBUTES, SILVER_CLICKSTREAM)
    )
)

LABELLED_FEATURES = select(
    f"""SELECT labels.*, store.customer_id IS NOT NULL AS has_features, store.snapshot_date AS feature_date,
          {expand_template("@", schemas.FEATURES)}
        FROM labels LEFT JOIN store ON labels.customer_id = store.customer_id""",
    labels=GOLD_LABEL_STORE,
    store=GOLD_FEATURE_STORE,
)

SNAPSHOT_SCAN = f"SELECT * FROM ({SILVER_LOANS}) WHERE snapshot_date IN (DATE '2024-02-01', DATE '2024-03-01')"

LABEL_PREVIEW = f"""
    SELECT CAST(row_number() OVER (
             ORDER BY snapshot_date, loan_id NULLS LAST, customer_id NULLS LAST, label) AS INTEGER) AS row_no,
           *, count(*) OVER () AS total_rows
    FROM ({GOLD_LABEL_STORE}) QUALIFY row_no <= 20"""

CATEGORY_VOCABULARY = union(
    [
        sql.vocabulary(SILVER_ATTRIBUTES, schemas.ATTRIBUTE_CATEGORIES),
        sql.vocabulary(SILVER_FINANCIALS, schemas.FINANCIAL_CATEGORIES),
    ]
)

_UNSEEN = "CAST(@ IS NOT NULL AND @ NOT IN (SELECT @ FROM fitted WHERE @ IS NOT NULL) AS INTEGER)"
CATEGORY_ENCODE = select(
    sql.encode_categories("FROM counted", "FROM fitted", schemas.FINANCIAL_CATEGORIES),
    fitted=SILVER_FINANCIALS,
    counted=f"""SELECT customer_id, snapshot_date, {expand_template("@", schemas.FINANCIAL_CATEGORIES)},
                  {expand_template(_UNSEEN, schemas.FINANCIAL_CATEGORIES, " + ")} AS unseen_count
                FROM ({sql.CLEANED_UPDATE})""",
)

_SUMS = expand_template("CAST(sum(@) AS BIGINT) AS @", schemas.CLICK_MEASURES)
CLICKSTREAM_SUM = (
    f"SELECT customer_id, {_SUMS} FROM ({SILVER_CLICKSTREAM}) GROUP BY customer_id"
)

CLICKSTREAM_TRAILING_SUMS = select(
    f"""SELECT months.customer_id, months.month_start, count(*) AS row_count, {_SUMS}
        FROM months JOIN clicks ON months.customer_id = clicks.customer_id
          AND date_diff('month', clicks.month_start, months.month_start) BETWEEN 0 AND 2
        GROUP BY months.customer_id, months.month_start""",
    clicks=f"SELECT *, CAST(date_trunc('month', snapshot_date) AS DATE) AS month_start FROM ({SILVER_CLICKSTREAM})",
    months="SELECT DISTINCT customer_id, month_start FROM clicks",
)

_FAILURES = ", ".join(
    f"CASE WHEN {expr} IS NULL THEN '{name}' END"
    for name, expr in sql.REQUIRED_FINANCIAL_VALUES.items()
)
FEATURE_ROW_QUARANTINE = select(
    """SELECT table_name, customer_id, snapshot_date, array_to_string(list_sort(failed), ',') AS failed_columns,
         CAST(len(failed) AS INTEGER) AS failure_count
       FROM checked WHERE len(failed) > 0""",
    checked=union(
        f"""SELECT '{table}' AS table_name, customer_id, snapshot_date,
              list_filter([{failure_exprs}], lambda name: name IS NOT NULL) AS failed
            FROM ({text(table)})"""
        for table, failure_exprs in (
            (schemas.ATTRIBUTES, f"CASE WHEN {sql.AGE} IS NULL THEN 'age' END"),
            (schemas.FINANCIALS, _FAILURES),
        )
    ),
)


def _latest_as_of_loan_start(query: str, tiebreak_columns: tuple[str, ...]) -> str:
    as_of_query = f"""SELECT loan_start_date, side.* FROM (SELECT DISTINCT customer_id, loan_start_date FROM due) starts
                JOIN ({query}) side ON side.customer_id = starts.customer_id AND side.snapshot_date <= loan_start_date"""
    return sql.max_row_per_key(
        as_of_query,
        "customer_id, loan_start_date",
        ["snapshot_date", *tiebreak_columns],
    )


POINT_IN_TIME_FEATURES = select(
    f"""SELECT loan_id, customer_id, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label, '30dpd_6mob' AS label_def,
          due.snapshot_date, loan_start_date, f.snapshot_date AS financials_date, a.snapshot_date AS attributes_date,
          c.snapshot_date AS clickstream_date, {expand_template("@", schemas.FEATURES)}
        FROM due {expand_template("LEFT JOIN @ USING (customer_id, loan_start_date)", "fac", " ")}""",
    due=f"SELECT * FROM ({SILVER_LOANS}) WHERE mob = 6",
    f=_latest_as_of_loan_start(SILVER_FINANCIALS, schemas.SILVER_FINANCIAL_COLUMNS),
    a=_latest_as_of_loan_start(SILVER_ATTRIBUTES, schemas.SILVER_ATTRIBUTE_COLUMNS),
    c=_latest_as_of_loan_start(SILVER_CLICKSTREAM, schemas.CLICK_MEASURES),
)
