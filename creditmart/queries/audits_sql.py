"""DuckDB SQL equivalents of :mod:`creditmart.queries.audits`, excluding the approximate queries."""

import string

from creditmart import schemas
from creditmart.queries import inputs_sql as sql
from creditmart.queries.inputs_sql import select, text, union

SNAPSHOT_CALENDAR = select(
    f"""SELECT month_start,
          count(*) FILTER (snapshot_date = month_start) AS snapshot_rows,
          count(*) FILTER (snapshot_date <> month_start) AS off_cycle_rows,
          {sql.is_standard_month("month_start")} AS in_backfill
        FROM calendar LEFT JOIN loans ON date_trunc('month', snapshot_date) = month_start GROUP BY month_start""",
    loans=sql.TYPED_LOANS,
    calendar="""SELECT CAST(unnest(generate_series(date_trunc('month', min(snapshot_date)),
                  CAST(max(snapshot_date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM loans""",
)

CLEANING_REPAIR_AUDIT = union(
    rf"""SELECT '{name}' AS column_name,
           count(*) FILTER (class = 'missing') AS missing, count(*) FILTER (class = 'unusable') AS unusable,
           count(*) FILTER (class = 'sign_lost') AS sign_lost, count(*) FILTER (class = 'repaired') AS repaired,
           count(*) FILTER (class = 'clean') AS clean
         FROM (SELECT CASE WHEN {name} IS NULL THEN 'missing'
                 WHEN {sql.CLEANED_VALUES[name]} IS NULL THEN 'unusable'
                 WHEN {name not in schemas.INCOME_COLUMNS} AND regexp_matches({name}, '^[^0-9]*-') THEN 'sign_lost'
                 WHEN NOT regexp_full_match({name}, '-?[0-9]+(\.[0-9]+)?') THEN 'repaired' ELSE 'clean' END AS class
               FROM ({text(schemas.FINANCIALS)}))"""
    for name in (
        *schemas.INCOME_COLUMNS,
        *schemas.COUNT_BOUNDS,
        *schemas.AMOUNT_COLUMNS,
    )
)

CAST_FAILURE_AUDIT = union(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS target_type, count(*) AS row_count,
          count(*) - count(value) AS null_count, count(malformed) AS malformed_count, min(malformed) AS first_malformed
        FROM (SELECT {name} AS value, CASE WHEN {sql.cast_column(name, dtype)} IS NULL THEN {name} END AS malformed
              FROM ({text(table)}))"""
    for table, column_types in (
        (schemas.LOANS, schemas.LOAN_TYPES),
        (schemas.CLICKSTREAM, schemas.CLICKSTREAM_TYPES),
    )
    for name, dtype in column_types.items()
    if dtype != "string"
)

DUPLICATE_KEY_AUDIT = union(
    f"""SELECT '{table}' AS table_name, {key} AS key_id, {snapshot} AS snapshot, count(*) AS row_count,
          count(DISTINCT whole_row) AS version_count
        FROM ({query}) AS whole_row WHERE {key} IS NOT NULL AND {snapshot} IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1"""
    for table, query, key, snapshot in (
        ("silver_loans", sql.SILVER_LOANS, "loan_id", "CAST(snapshot_date AS VARCHAR)"),
        (
            "silver_clickstream",
            sql.SILVER_CLICKSTREAM,
            "customer_id",
            "CAST(snapshot_date AS VARCHAR)",
        ),
        ("silver_attributes", sql.SILVER_ATTRIBUTES, "customer_id", "'all'"),
        ("silver_financials", sql.SILVER_FINANCIALS, "customer_id", "'all'"),
    )
)

_PLAIN_SPELLING = f"""translate(regexp_replace(spelling, '^[[:space:]]+|[[:space:]]+$', '', 'g'),
                                '{string.ascii_uppercase}', '{string.ascii_lowercase}')"""
ID_VARIANT_AUDIT = select(
    """SELECT spelling, usual_spelling, row_count, id_column
       FROM spellings JOIN usual USING (id_column, plain) WHERE spelling <> usual_spelling""",
    ids=union(
        f"SELECT '{column}' AS id_column, {column} AS spelling FROM {table} WHERE {column} <> ''"
        for table, column in (
            (schemas.LOANS, "loan_id"),
            *((table, "customer_id") for table in schemas.SOURCE_COLUMNS),
        )
    ),
    spellings=f"SELECT id_column, spelling, {_PLAIN_SPELLING} AS plain, count(*) AS row_count FROM ids GROUP BY ALL",
    usual="""SELECT id_column, plain, first(spelling ORDER BY row_count DESC, spelling) AS usual_spelling
             FROM spellings GROUP BY id_column, plain""",
)

LOAN_TERM_CONFLICTS = union(
    f"""SELECT loan_id, '{name}' AS column_name, min({name})::VARCHAR AS least, max({name})::VARCHAR AS greatest
        FROM ({sql.TYPED_LOANS}) WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(DISTINCT {name}) > 1"""
    for name in ("customer_id", "loan_start_date", "tenure")
)

UNLABELLED_LOANS = f"""
    SELECT loan_id, max(installment_num) AS highest_installment,
           CASE WHEN coalesce(max(installment_num), 0) < 6 THEN 'not_reached'
                WHEN count(*) FILTER (installment_num = 6) = 0 THEN 'row_missing'
                WHEN count(*) FILTER (installment_num = 6 AND day(snapshot_date) = 1) > 0 THEN 'out_of_range'
                WHEN count(snapshot_date) FILTER (installment_num = 6) > 0 THEN 'off_cycle'
                ELSE 'bad_date' END AS reason
    FROM ({sql.TYPED_LOANS}) ANTI JOIN ({sql.LABELS}) USING (loan_id) WHERE loan_id IS NOT NULL GROUP BY loan_id"""

FEATURE_SOURCE_COVERAGE = select(
    """SELECT id IN (FROM financials) AS has_financials, id IN (FROM attributes) AS has_attributes,
         id IN (FROM clicks) AS has_clickstream, id IN (FROM labelled) AS has_label, count(*) AS customers,
         CAST(sum((SELECT count(*) FROM labelled WHERE labelled.id = everyone.id)) AS BIGINT) AS labels
       FROM everyone GROUP BY ALL""",
    **{
        name: f"SELECT customer_id AS id FROM ({query}) WHERE customer_id IS NOT NULL"
        for name, query in (
            ("financials", sql.SILVER_FINANCIALS),
            ("attributes", sql.SILVER_ATTRIBUTES),
            ("clicks", sql.SILVER_CLICKSTREAM),
            ("labelled", sql.LABELS),
        )
    },
    everyone="FROM financials UNION FROM attributes UNION FROM clicks UNION FROM labelled",
)

FEATURE_TIMING_AUDIT = select(
    """SELECT snapshot_date, count(*) AS labels,
         count(*) FILTER (click_date > loan_start_date) AS click_after_start,
         count(*) FILTER (financial_date > loan_start_date) AS financials_after_start,
         count(*) FILTER (click_date > snapshot_date) AS click_after_label,
         count(*) FILTER (financial_date > snapshot_date) AS financials_after_label
       FROM labelled LEFT JOIN clicks USING (customer_id) LEFT JOIN financials USING (customer_id)
       GROUP BY snapshot_date""",
    labelled=f"SELECT * FROM ({sql.SILVER_LOANS}) WHERE mob = 6",
    clicks=f"SELECT customer_id, snapshot_date AS click_date FROM ({sql.latest_clicks()})",
    financials=f"SELECT customer_id, max(snapshot_date) AS financial_date FROM ({sql.SILVER_FINANCIALS}) GROUP BY ALL",
)

FINANCIALS_STABILITY = select(
    """SELECT column_name, base_count, current_count,
         CASE WHEN base_count > 0 AND current_count > 0
              THEN sum((current_share - base_share) * ln(current_share / base_share)) END AS stability_index
       FROM shares GROUP BY column_name, base_count, current_count""",
    stacked=sql.unpivot(
        sql.SILVER_FINANCIALS, schemas.NUMERIC_FINANCIALS, "year(snapshot_date) AS yr"
    ),
    observed="SELECT * FROM stacked WHERE value IS NOT NULL AND yr IN (2023, 2024)",
    cuts="""SELECT column_name, list_transform(range(1, 10), lambda j: sorted[(j * len(sorted) + 9) // 10]) AS cuts
            FROM (SELECT column_name, list(value ORDER BY value) AS sorted
                  FROM observed WHERE yr = 2023 GROUP BY column_name)""",
    binned="""SELECT column_name, yr, coalesce(len(list_filter(cuts, lambda cut: cut < value)), 0) AS bin
              FROM observed LEFT JOIN cuts USING (column_name)""",
    counts=f"""SELECT column_name, bin, count(*) FILTER (yr = 2023) AS base, count(*) FILTER (yr = 2024) AS now
               FROM (SELECT *, unnest(range(10)) AS bin FROM ({sql.column_name_rows(schemas.NUMERIC_FINANCIALS)}))
               LEFT JOIN binned USING (column_name, bin) GROUP BY column_name, bin""",
    shares="""SELECT column_name, CAST(sum(base) OVER feature AS BIGINT) AS base_count,
                CAST(sum(now) OVER feature AS BIGINT) AS current_count,
                (base + 0.5e0) / (base_count + 5) AS base_share, (now + 0.5e0) / (current_count + 5) AS current_share
              FROM counts WINDOW feature AS (PARTITION BY column_name)""",
)

VOCABULARY_DRIFT = select(
    """SELECT column_name, value, fitted.code AS old_code, refitted.code AS new_code,
         coalesce(fitted.frequency, 0) AS old_frequency, refitted.frequency AS new_frequency,
         CASE WHEN fitted.code IS NULL THEN 'new'
              WHEN fitted.code = refitted.code THEN 'same' ELSE 'moved' END AS status
       FROM refitted LEFT JOIN fitted USING (column_name, value)""",
    fitted=sql.vocabulary(sql.SILVER_FINANCIALS, schemas.FINANCIAL_CATEGORIES),
    refitted=sql.vocabulary(
        union([sql.SILVER_FINANCIALS, sql.CLEANED_UPDATE]), schemas.FINANCIAL_CATEGORIES
    ),
)
