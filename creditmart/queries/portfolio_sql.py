"""DuckDB SQL reference queries for :mod:`creditmart.queries.portfolio`."""

from creditmart import schemas
from creditmart.queries import inputs_sql as sql
from creditmart.queries.inputs_sql import expand_template, select

LOAN_PANEL = sql.max_row_per_key(
    f"SELECT * FROM ({sql.SILVER_LOANS}) WHERE loan_id IS NOT NULL",
    "loan_id, snapshot_date",
    ["dpd", *schemas.SILVER_LOAN_TYPES],
)

_BUCKETED = f"""
    SELECT *, CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd = 0 THEN 'current' WHEN dpd < 30 THEN '1-29'
                   WHEN dpd < 60 THEN '30-59' WHEN dpd < 90 THEN '60-89' ELSE '90+' END AS bucket
    FROM ({LOAN_PANEL})"""
_A_MONTH_APART = "earlier.loan_id = later.loan_id AND earlier.snapshot_date + INTERVAL 1 MONTH = later.snapshot_date"

LOAN_PANEL_GAPS = select(
    """SELECT loan_id, CAST(previous_date + INTERVAL 1 MONTH AS DATE) AS gap_start, previous_date, next_date,
         CAST(date_diff('month', previous_date, next_date) - 1 AS INTEGER) AS missing_months
       FROM steps WHERE missing_months > 0""",
    steps=f"""SELECT loan_id, snapshot_date AS previous_date,
                lead(snapshot_date) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS next_date
              FROM ({LOAN_PANEL})""",
)

BALANCE_RECONCILIATION = select(
    f"""SELECT later.loan_id, later.snapshot_date, earlier.balance AS previous_balance, later.paid_amt, later.balance,
          later.balance::DOUBLE - (earlier.balance::DOUBLE - later.paid_amt::DOUBLE) AS difference
        FROM panel AS earlier JOIN panel AS later ON {_A_MONTH_APART} WHERE abs(difference) > 1""",
    panel=LOAN_PANEL,
)

VINTAGE_CURVES = select(
    """SELECT cohort, mob, count(DISTINCT loan_id) AS loans, count(DISTINCT loan_id) FILTER (dpd >= 30) AS in_default,
         count(DISTINCT loan_id) FILTER (was_late) AS ever_default,
         in_default / loans AS default_rate, ever_default / loans AS ever_rate
       FROM marked WHERE cohort IS NOT NULL GROUP BY cohort, mob""",
    marked=f"""SELECT *, CAST(date_trunc('month', min(loan_start_date) OVER (PARTITION BY loan_id)) AS DATE) AS cohort,
                 bool_or(dpd >= 30) OVER (PARTITION BY loan_id ORDER BY mob) AS was_late
               FROM ({LOAN_PANEL})""",
)

DELINQUENCY_BUCKETS = select(
    """SELECT *, balance / nullif(sum(balance) OVER (PARTITION BY snapshot_date), 0) AS balance_share,
         paid_amt / nullif(due_amt, 0) AS collection_rate
       FROM totals""",
    totals=f"""SELECT snapshot_date, bucket, count(*) AS loans,
                 {expand_template("sum(@::DOUBLE) AS @", ["balance", "overdue_amt", "due_amt", "paid_amt"])}
               FROM ({_BUCKETED}) GROUP BY snapshot_date, bucket""",
)

ROLL_RATES = select(
    "SELECT *, moves / sum(moves) OVER (PARTITION BY from_bucket) AS roll_rate FROM counted",
    panel=_BUCKETED,
    counted=f"""SELECT earlier.bucket AS from_bucket, coalesce(later.bucket, 'gone') AS to_bucket, count(*) AS moves
                FROM panel AS earlier LEFT JOIN panel AS later ON {_A_MONTH_APART}
                WHERE earlier.snapshot_date < DATE '2024-12-01' GROUP BY ALL""",
)

ROLL_RATE_PROJECTION = select(
    "\nUNION ALL ".join(
        f"SELECT {month} AS months_ahead, * FROM book_{month}" for month in range(13)
    ),
    buckets="SELECT unnest(['current', '1-29', '30-59', '60-89', '90+', 'unknown', 'gone']) AS bucket",
    seen=ROLL_RATES,
    rates="""SELECT bucket AS from_bucket, coalesce(to_bucket, bucket) AS to_bucket, coalesce(roll_rate, 1) AS roll_rate
             FROM buckets LEFT JOIN seen ON bucket = from_bucket""",
    book_0=f"""SELECT bucket, CAST(count(*) FILTER (snapshot_date = DATE '2024-12-01') AS DOUBLE) AS expected_loans
               FROM buckets LEFT JOIN ({_BUCKETED}) USING (bucket) GROUP BY bucket""",
    **{
        f"book_{month + 1}": f"""SELECT buckets.bucket, coalesce(sum(expected_loans * roll_rate), 0) AS expected_loans
            FROM buckets LEFT JOIN rates ON buckets.bucket = to_bucket
            LEFT JOIN book_{month} AS book ON book.bucket = from_bucket GROUP BY buckets.bucket"""
        for month in range(12)
    },
)

LOAN_LATEST_STATUS = f"""
    SELECT loan_id, customer_id, snapshot_date, mob, balance, overdue_amt, dpd,
           CAST(count(*) OVER loan AS INTEGER) AS months_seen, max(dpd) OVER loan AS worst_dpd,
           CAST(count(*) FILTER (dpd >= 30) OVER loan AS INTEGER) AS months_in_default,
           min(snapshot_date) FILTER (dpd >= 30) OVER loan AS first_default_date
    FROM ({LOAN_PANEL}) WINDOW loan AS (PARTITION BY loan_id) QUALIFY snapshot_date = max(snapshot_date) OVER loan"""

DELINQUENCY_EPISODES = select(
    """SELECT episodes.*, CASE WHEN panel.loan_id IS NOT NULL THEN 'cured'
                               WHEN end_date = DATE '2024-12-01' THEN 'open' ELSE 'unobserved' END AS outcome
       FROM episodes
       LEFT JOIN panel ON panel.loan_id = episodes.loan_id AND snapshot_date = end_date + INTERVAL 1 MONTH""",
    panel=LOAN_PANEL,
    late="SELECT * FROM panel WHERE overdue_amt > 0",
    started=f"""SELECT later.*, max(later.snapshot_date) FILTER (earlier.loan_id IS NULL)
                  OVER (PARTITION BY later.loan_id ORDER BY later.snapshot_date) AS start_date
                FROM late AS later LEFT JOIN late AS earlier ON {_A_MONTH_APART}""",
    episodes="""SELECT loan_id, start_date, max(snapshot_date) AS end_date, CAST(count(*) AS INTEGER) AS months,
                  max(dpd) AS peak_dpd, max(overdue_amt) AS peak_overdue
                FROM started GROUP BY loan_id, start_date""",
)

CUSTOMER_EXPOSURE = f"""
    SELECT customer_id, snapshot_date, count(*) AS loans, count(*) FILTER (dpd >= 30) AS loans_in_default,
           sum(balance::DOUBLE) AS balance, coalesce(sum(overdue_amt::DOUBLE) FILTER (overdue_amt > 0), 0) AS arrears,
           max(dpd) AS worst_dpd
    FROM ({LOAN_PANEL}) WHERE customer_id IS NOT NULL GROUP BY customer_id, snapshot_date"""

TOP_OVERDUE_CUSTOMERS = select(
    """SELECT snapshot_date,
         (row_number() OVER (PARTITION BY snapshot_date ORDER BY arrears_cents DESC, customer_id))::INTEGER AS place,
         customer_id, arrears_cents, late_loans
       FROM totals QUALIFY place <= 20""",
    totals=f"""SELECT snapshot_date, customer_id, count(*) AS late_loans,
                 CAST(sum(CAST(round(overdue_amt::DOUBLE * 100) AS BIGINT)) AS BIGINT) AS arrears_cents
               FROM ({LOAN_PANEL}) WHERE customer_id IS NOT NULL AND overdue_amt > 0
               GROUP BY snapshot_date, customer_id""",
)

TIME_TO_DEFAULT = select(
    "SELECT *, product(1 - defaults / at_risk) OVER (ORDER BY mob) AS survival FROM exits",
    lives=f"""SELECT min(mob) FILTER (dpd >= 30) IS NOT NULL AS defaulted,
                coalesce(min(mob) FILTER (dpd >= 30), max(mob)) AS exit_mob
              FROM ({LOAN_PANEL}) GROUP BY loan_id HAVING min(loan_start_date) >= DATE '2023-01-01'""",
    exits="""SELECT exit_mob AS mob,
               (SELECT count(*) FROM lives AS other WHERE other.exit_mob >= lives.exit_mob) AS at_risk,
               count(*) FILTER (defaulted) AS defaults, count(*) FILTER (NOT defaulted) AS censored
             FROM lives GROUP BY exit_mob""",
)

BORROWER_HISTORY = select(
    """SELECT starts.*, count(DISTINCT past.loan_id) AS prior_loans,
         count(DISTINCT past.loan_id) FILTER (dpd >= 30) AS prior_defaults,
         max(snapshot_date) FILTER (dpd >= 30) AS last_default_date, max(dpd) AS worst_dpd,
         max(snapshot_date) AS last_seen,
         sum(balance::DOUBLE) FILTER (snapshot_date = latest) AS last_balance
       FROM starts LEFT JOIN (
         SELECT starts.loan_id AS of_loan, panel.*, max(snapshot_date) OVER (PARTITION BY starts.loan_id) AS latest
         FROM starts JOIN panel ON starts.customer_id = panel.customer_id AND snapshot_date < start_date
       ) past ON of_loan = starts.loan_id GROUP BY starts.loan_id, starts.customer_id, start_date""",
    panel=LOAN_PANEL,
    starts="""SELECT loan_id, arg_min(customer_id, snapshot_date) AS customer_id, min(loan_start_date) AS start_date
              FROM panel GROUP BY loan_id""",
)
