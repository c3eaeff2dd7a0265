"""DuckDB SQL equivalents of :mod:`creditmart.queries.defaults`."""

from creditmart import schemas
from creditmart.queries import inputs_sql as sql
from creditmart.queries.inputs_sql import select, union
from creditmart.queries.layers_sql import (
    CATEGORY_VOCABULARY,
    GOLD_FEATURE_STORE,
    LABELLED_FEATURES,
)

_RATES = "count(label) AS labels, count(*) FILTER (label = 1) AS defaults, defaults / nullif(labels, 0) AS default_rate"

DEFAULT_RATE_BY_MONTH = select(
    """SELECT *, sum(defaults) OVER so_far / nullif(sum(labels) OVER so_far, 0) AS running_rate
       FROM monthly WINDOW so_far AS (ORDER BY snapshot_date)""",
    monthly=f"""SELECT snapshot_date, {_RATES}
                FROM ({sql.MONTHS}) LEFT JOIN ({sql.LABELS}) USING (snapshot_date) GROUP BY snapshot_date""",
)

LABEL_THRESHOLD_GRID = select(
    union(
        f"""SELECT '{dpd}dpd_{mob}mob' AS label_def, {dpd} AS dpd_threshold, {mob} AS mob, {_RATES}
            FROM ({sql.labels("FROM silver", dpd, mob)})"""
        for dpd in (30, 60, 90)
        for mob in (3, 6, 9, 12)
    ),
    silver=sql.SILVER_LOANS,
)

FEATURE_STORE_PROFILE = f"""
    SELECT column_name, count(value) AS value_count, count(stored) - count(value) AS null_count,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean, stddev_samp(value) AS stddev
    FROM ({sql.column_name_rows(schemas.FEATURES)})
    LEFT JOIN ({sql.unpivot(GOLD_FEATURE_STORE, schemas.FEATURES, "true AS stored")}) USING (column_name)
    GROUP BY column_name"""

DEFAULT_RATE_BY_CATEGORY = select(
    f"""SELECT column_name, code, value, {_RATES}
        FROM coded LEFT JOIN ({CATEGORY_VOCABULARY}) USING (column_name, code) GROUP BY column_name, code, value""",
    coded=f"""SELECT label, column_name, coalesce(value, -1) AS code
              FROM ({sql.unpivot(LABELLED_FEATURES, schemas.CATEGORIES, "label", "INTEGER")})""",
)

DEFAULT_RATE_BY_INCOME_DECILE = select(
    f"""SELECT decile, min(annual_income) AS min_income, max(annual_income) AS max_income, {_RATES}
        FROM ranked GROUP BY decile""",
    ranked=f"""SELECT label, annual_income, CAST(CASE WHEN annual_income IS NULL THEN 0
                 ELSE 1 + 10 * (rank() OVER (ORDER BY annual_income NULLS LAST) - 1) // count(annual_income) OVER ()
                 END AS INTEGER) AS decile
               FROM ({LABELLED_FEATURES})""",
)

FEATURE_LABEL_CORRELATION = select(
    f"""SELECT column_name, count(value) AS pairs,
          CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT label) > 1 THEN corr(value, label) END AS correlation,
          avg(value) FILTER (label = 1) AS mean_default, avg(value) FILTER (label = 0) AS mean_other
        FROM ({sql.column_name_rows(schemas.NUMERIC_FEATURES)}) LEFT JOIN known USING (column_name) GROUP BY column_name""",
    stacked=sql.unpivot(LABELLED_FEATURES, schemas.NUMERIC_FEATURES, "label"),
    known="SELECT * FROM stacked WHERE value IS NOT NULL",
)

FEATURE_INFORMATION_VALUE = select(
    """SELECT * EXCLUDE (good, bad), ln(good / bad) AS weight_of_evidence,
         sum((good - bad) * ln(good / bad)) OVER (PARTITION BY column_name) AS information_value
       FROM shares""",
    stacked=sql.unpivot(LABELLED_FEATURES, schemas.NUMERIC_FEATURES, "label"),
    ranked="""SELECT *, CAST(CASE WHEN value IS NULL THEN 0 ELSE
                1 + 10 * (rank() OVER (feature ORDER BY value NULLS LAST) - 1) // count(value) OVER feature
                END AS INTEGER) AS decile
              FROM stacked WINDOW feature AS (PARTITION BY column_name)""",
    deciles=f"""SELECT column_name, decile, min(value) AS min_value, max(value) AS max_value, {_RATES}
                FROM ranked GROUP BY column_name, decile""",
    shares="""SELECT *, (labels - defaults + 0.5e0) / sum(labels - defaults + 0.5e0) OVER feature AS good,
                (defaults + 0.5e0) / sum(defaults + 0.5e0) OVER feature AS bad
              FROM deciles WINDOW feature AS (PARTITION BY column_name)""",
)
