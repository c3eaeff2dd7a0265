"""DuckDB SQL equivalents of the queries in :mod:`creditmart.queries.updates`."""

from creditmart import schemas
from creditmart.queries import inputs_sql as sql
from creditmart.queries.inputs_sql import select, text, union
from creditmart.queries.layers_sql import GOLD_FEATURE_STORE, aggregate_per_snapshot

_RESENT_LOANS = sql.silver_loans(text(schemas.LOAN_REDELIVERY))
_RERUN = "snapshot_date IN (DATE '2024-03-01', DATE '2024-06-01', DATE '2024-09-01')"

BACKFILL = sql.LABELS
MONTHLY_INCREMENT = sql.labels(sql.silver_loans(last="2025-01-01"))

SNAPSHOT_RERUN = union(
    [
        f"SELECT * FROM ({sql.LABELS}) WHERE NOT {_RERUN}",
        f"SELECT * FROM ({sql.labels(_RESENT_LOANS)}) WHERE {_RERUN}",
    ]
)

LABEL_STORE_DEFINITIONS = select(
    union(
        sql.labels("FROM silver", dpd, mob) for dpd, mob in ((30, 6), (60, 6), (90, 12))
    ),
    silver=sql.SILVER_LOANS,
)

LOAN_CORRECTIONS_UPSERT = select(
    """SELECT *, 'original' AS origin FROM stored_loans ANTI JOIN incoming USING (loan_id, snapshot_date)
       UNION ALL SELECT *, 'redelivery' FROM incoming""",
    stored_loans=sql.SILVER_LOANS,
    incoming=f"SELECT * FROM ({_RESENT_LOANS}) WHERE loan_id IS NOT NULL",
)

FINANCIALS_UPSERT = select(
    sql.max_row_per_key(
        "SELECT * FROM profiles WHERE customer_id IS NOT NULL",
        "customer_id",
        ["snapshot_date", "origin = 'update'", *schemas.SILVER_FINANCIAL_COLUMNS],
    ),
    profiles=f"""SELECT *, 'original' AS origin FROM ({sql.SILVER_FINANCIALS})
                 UNION ALL SELECT *, 'update' FROM ({sql.CLEANED_UPDATE})""",
)

FEATURE_STORE_REFRESH = select(
    sql.feature_store(
        "SELECT * FROM first_export ANTI JOIN winners USING (customer_id) UNION ALL SELECT * FROM winners",
        fitted_on="FROM first_export",
    ),
    first_export=sql.SILVER_FINANCIALS,
    winners=f"SELECT * EXCLUDE (origin) FROM ({FINANCIALS_UPSERT}) WHERE origin = 'update'",
)

_RESENT_WHOLE = (
    "loan_id IS NOT NULL AND snapshot_date IN (DATE '2024-03-01', DATE '2024-09-01')"
)
REDELIVERY_DIFF = select(
    """SELECT loan_id, snapshot_date,
         CASE WHEN old_size IS NULL THEN 'added' WHEN new_size IS NULL THEN 'removed' ELSE 'changed' END AS change,
         old_dpd, new_dpd
       FROM differing
       LEFT JOIN old_keys USING (loan_id, snapshot_date) LEFT JOIN new_keys USING (loan_id, snapshot_date)""",
    old_rows=f"SELECT * FROM ({sql.SILVER_LOANS}) WHERE {_RESENT_WHOLE}",
    new_rows=f"SELECT * FROM ({_RESENT_LOANS}) WHERE {_RESENT_WHOLE}",
    differing="""SELECT DISTINCT loan_id, snapshot_date
                 FROM ((FROM old_rows EXCEPT FROM new_rows) UNION ALL (FROM new_rows EXCEPT FROM old_rows))""",
    old_keys="SELECT loan_id, snapshot_date, count(*) AS old_size, max(dpd) AS old_dpd FROM old_rows GROUP BY ALL",
    new_keys="SELECT loan_id, snapshot_date, count(*) AS new_size, max(dpd) AS new_dpd FROM new_rows GROUP BY ALL",
)

_IS_EXPIRED = "coalesce(customer_id IN (FROM expired), false)"
_SIGHTINGS = union(
    f"SELECT customer_id, {sql.as_date('snapshot_date')} AS seen FROM ({text(name)})"
    for name in schemas.SOURCE_COLUMNS
)
CUSTOMER_ERASURE = select(
    aggregate_per_snapshot(
        f"""count(stored) FILTER ({_IS_EXPIRED}) AS rows_erased, count(stored) FILTER (NOT {_IS_EXPIRED}) AS rows_kept,
            count(DISTINCT customer_id) FILTER ({_IS_EXPIRED}) AS customers_erased"""
    ),
    expired=f"SELECT customer_id FROM ({_SIGHTINGS}) GROUP BY customer_id HAVING max(seen) < DATE '2024-01-01'",
)


def overwrite_redelivered_months(loans: str) -> str:
    """Build SQL that replaces the three rerun months in a silver loans query with the redelivered rows."""
    return union(
        [
            f"SELECT * FROM ({loans}) WHERE NOT {_RERUN}",
            f"SELECT * FROM ({_RESENT_LOANS}) WHERE {_RERUN}",
        ]
    )


_IS_LABEL = "mob = 6"
_IS_DEFAULT = "mob = 6 AND dpd >= 30"
LABEL_STORE_SYNC = select(
    union(
        f"""SELECT {run_no} AS run_no, snapshot_date, count(mob) AS silver_rows,
              coalesce(sum(dpd), 0)::BIGINT AS dpd_total,
              count(*) FILTER ({_IS_LABEL}) AS labels, count(*) FILTER ({_IS_DEFAULT}) AS defaults,
              coalesce(sum(coalesce(feature_rows, 1)) FILTER ({_IS_LABEL}), 0)::BIGINT AS labelled_rows,
              coalesce(sum(coalesce(feature_rows, 1)) FILTER ({_IS_DEFAULT}), 0)::BIGINT AS labelled_defaults
            FROM ({sql.MONTHS}) LEFT JOIN {loans_cte} USING (snapshot_date) LEFT JOIN customers USING (customer_id)
            GROUP BY snapshot_date"""
        for run_no, loans_cte in enumerate(("built", "corrected", "run_again"), 1)
    ),
    built=sql.SILVER_LOANS,
    corrected=f"SELECT * EXCLUDE (origin) FROM ({LOAN_CORRECTIONS_UPSERT})",
    run_again=overwrite_redelivered_months("FROM corrected"),
    customers=f"SELECT customer_id, count(*) AS feature_rows FROM ({sql.feature_store()}) GROUP BY customer_id",
)

_PROFILE = [
    name
    for name in schemas.SILVER_FINANCIAL_COLUMNS
    if name not in ("customer_id", "snapshot_date")
]
_BY_DATE = "OVER (PARTITION BY customer_id ORDER BY snapshot_date)"
FINANCIALS_HISTORY = select(
    f"""SELECT customer_id, snapshot_date AS valid_from, lead(snapshot_date) {_BY_DATE} AS valid_to,
          {sql.expand_template("@", _PROFILE)}
        FROM changes""",
    profiles=f"""SELECT *, 0 AS delivery FROM ({sql.SILVER_FINANCIALS})
                 UNION ALL SELECT *, 1 FROM ({sql.CLEANED_UPDATE})""",
    winners=sql.max_row_per_key(
        "FROM profiles WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL",
        "customer_id, snapshot_date",
        ["delivery", *_PROFILE],
    ),
    changes=f"""FROM winners
                QUALIFY row_number() {_BY_DATE} = 1
                  OR {sql.expand_template(f"@ IS DISTINCT FROM lag(@) {_BY_DATE}", _PROFILE, " OR ")}""",
)

_AS_BUILT = {
    ("silver", schemas.ATTRIBUTES): sql.SILVER_ATTRIBUTES,
    ("silver", schemas.FINANCIALS): sql.SILVER_FINANCIALS,
    ("silver", schemas.LATEST_CLICKS): sql.latest_clicks(),
    ("gold", "feature_store"): GOLD_FEATURE_STORE,
}
_AS_UPDATED = _AS_BUILT | {
    ("bronze", "financials_updates/0"): text(schemas.FINANCIALS_UPDATE),
    ("silver", schemas.FINANCIALS): FINANCIALS_UPSERT,
    ("silver", "financials_history"): f"""
        SELECT DISTINCT ON (customer_id, snapshot_date) *, NULL AS starts_period, NULL AS valid_to
        FROM ({union([sql.SILVER_FINANCIALS, sql.CLEANED_UPDATE])})
        WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL""",
    ("gold", "feature_store"): FEATURE_STORE_REFRESH,
}
FEATURE_ROLLBACK = union(
    f"""SELECT unnest({versions}) AS version, '{layer}' AS layer, '{table}' AS table_name, count(*) AS row_count,
          (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {query})) AS column_count,
          count(DISTINCT customer_id) AS customers
        FROM ({query})"""
    for versions, tables in (([1, 3], _AS_BUILT), ([2], _AS_UPDATED))
    for (layer, table), query in tables.items()
)

_STORE_VALUES = [
    "snapshot_date",
    *(
        name
        for name in (
            *_PROFILE,
            *schemas.SILVER_ATTRIBUTE_COLUMNS,
            *schemas.CLICKSTREAM_TYPES,
        )
        if name not in ("customer_id", "snapshot_date")
    ),
]
_NAME_IF_CHANGED = """CASE WHEN list_sort(list(@) FILTER (later)) IS DISTINCT FROM list_sort(list(@) FILTER (NOT later))
                      THEN '@' END"""
FEATURE_STORE_CHANGES = select(
    """SELECT customer_id,
         CASE 0 WHEN rows_before THEN 'added' WHEN rows_after THEN 'removed' ELSE 'changed' END AS change,
         rows_before, rows_after, changed_columns
       FROM compared WHERE changed_columns <> ''""",
    sides=f"""SELECT *, false AS later FROM ({GOLD_FEATURE_STORE})
              UNION ALL SELECT *, true FROM ({FEATURE_STORE_REFRESH})""",
    compared=f"""SELECT customer_id, count(*) FILTER (NOT later) AS rows_before, count(*) FILTER (later) AS rows_after,
                   concat_ws(',', {sql.expand_template(_NAME_IF_CHANGED, _STORE_VALUES)}) AS changed_columns
                 FROM sides GROUP BY customer_id""",
)
