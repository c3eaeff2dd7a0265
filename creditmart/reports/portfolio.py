"""Loan portfolio performance reports. Each takes silver loans and operates on the loan-month panel.

The panel has at most one row per loan and month, so per-loan window partitions stay small even if
the source has duplicates. Groupings by customer, month or bucket are plain aggregations, which Spark
partially aggregates before the shuffle.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    asc,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    desc_nulls_first,
    exp,
    floor,
    get,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    max_by,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    trunc,
    try_divide,
    try_sum,
    unix_date,
    when,
)

from creditmart.functions.delinquency import BUCKETS, DEFAULT_DPD, dpd_bucket
from creditmart.functions.months import month_number
from creditmart.operators.columns import drop_null_rows
from creditmart.operators.loans import PANEL_KEY, build_loan_panel
from creditmart.operators.ranking import top_n_per_group, with_running_total
from creditmart.reports.shapes import share_of_group_total
from creditmart.session import create_local_df

GONE_BUCKET = "gone"


def _loan_history_window() -> WindowSpec:
    return Window.partitionBy("loan_id").orderBy("snapshot_date")


def _next_month_value(value: Column) -> Column:
    """Return ``value`` from the loan's row exactly one month later, or null if there is no such row."""
    is_consecutive = lead("snapshot_date").over(_loan_history_window()) == add_months(
        "snapshot_date", 1
    )
    return when(is_consecutive, lead(value).over(_loan_history_window()))


def _is_in_default(threshold: int) -> Column:
    return col("dpd") >= threshold


def sum_arrears() -> Column:
    """Sum the positive overdue amounts, so that prepaid loans do not offset arrears."""
    return F.sum(greatest("overdue_amt", lit(0.0))).alias("arrears")


def find_panel_gaps(loans: DataFrame) -> DataFrame:
    """Find ranges of missing months between successive snapshots of each loan."""
    sorted_dates = sort_array(collect_set("snapshot_date")).alias("days")
    loan_dates = drop_null_rows(loans, "loan_id").groupBy("loan_id").agg(sorted_dates)
    date_pairs = loan_dates.select("*", posexplode("days").alias("at", "next_date"))
    date_pairs = date_pairs.withColumn("previous_date", get("days", col("at") - 1))
    return date_pairs.select(
        "loan_id",
        add_months("previous_date", 1).alias("gap_start"),
        "previous_date",
        "next_date",
        (month_number(col("next_date")) - month_number(col("previous_date")) - 1).alias(
            "missing_months"
        ),
    ).where(col("missing_months") > 0)


def find_balance_mismatches(loans: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Find loan months whose balance is not the previous month's minus the payment, e.g. from a zero-filled gap."""
    is_consecutive = lag("snapshot_date").over(_loan_history_window()) == add_months(
        "snapshot_date", -1
    )
    previous_balance = when(
        is_consecutive, lag("balance").over(_loan_history_window())
    ).alias("previous_balance")
    balances = build_loan_panel(loans, "paid_amt", "balance").select(
        *PANEL_KEY, previous_balance, "paid_amt", "balance"
    )
    difference = col("balance") - (
        col("previous_balance").cast("double") - col("paid_amt")
    )
    return balances.withColumn("difference", difference).where(
        F.abs("difference") > tolerance
    )


def vintage_curves(loans: DataFrame, threshold: int = DEFAULT_DPD) -> DataFrame:
    """Compute current and cumulative default counts and rates per monthly cohort and month on book."""
    loan_window = Window.partitionBy("loan_id")
    panel = build_loan_panel(loans, "loan_start_date", "installment_num", "dpd").select(
        "loan_id",
        trunc(F.min("loan_start_date").over(loan_window), "month").alias("cohort"),
        col("installment_num").alias("mob"),
        _is_in_default(threshold).alias("late"),
        F.min(when(_is_in_default(threshold), col("installment_num")))
        .over(loan_window)
        .alias("first_late_mob"),
    )
    per_loan = drop_null_rows(panel, "cohort").groupBy(
        "loan_id", "cohort", "mob", "first_late_mob"
    )
    curves = (
        per_loan.agg(bool_or("late").alias("late"))
        .groupBy("cohort", "mob")
        .agg(
            count("*").alias("loans"),
            count_if("late").alias("in_default"),
            count_if(col("first_late_mob") <= col("mob")).alias("ever_default"),
        )
    )
    return curves.withColumns(
        {
            "default_rate": col("in_default") / col("loans"),
            "ever_rate": col("ever_default") / col("loans"),
        }
    )


def delinquency_buckets(loans: DataFrame) -> DataFrame:
    """Aggregate loan counts, balances, arrears and collections by month and days-past-due bucket."""
    amount_cols = ("balance", "overdue_amt", "due_amt", "paid_amt")
    totals = (
        build_loan_panel(loans, "dpd", *amount_cols)
        .groupBy("snapshot_date", dpd_bucket(col("dpd")).alias("bucket"))
        .agg(
            count("*").alias("loans"),
            *(F.sum(name).alias(name) for name in amount_cols)
        )
    )
    shares = totals.withColumn(
        "balance_share", share_of_group_total("balance", "snapshot_date")
    )
    return shares.withColumn("collection_rate", try_divide("paid_amt", "due_amt"))


def _bucket_transitions(loans: DataFrame) -> DataFrame:
    """Pair each panel row's bucket with the loan's bucket one month later, using a single shuffle.

    Each row's date and bucket are bit-packed into an integer and collected into a set per loan, which stays small
    regardless of duplicates. The highest code for a date gives the bucket of its panel row.
    """
    bucket_order = lit([BUCKETS[-1], *BUCKETS[:-1]])
    code = unix_date("snapshot_date") * 8 + (
        array_position(bucket_order, dpd_bucket(col("dpd"))) - 1
    ).cast("int")
    loan_codes = (
        drop_null_rows(loans, "loan_id")
        .groupBy("loan_id")
        .agg(sort_array(collect_set(code)).alias("codes"))
    )
    panel_codes = F.filter(
        "codes",
        lambda x, i: ~shiftright(x, 3).eqNullSafe(shiftright(get("codes", i + 1), 3)),
    )
    exploded = loan_codes.select(panel_codes.alias("panel")).select(
        "panel", posexplode("panel").alias("at", "code")
    )
    (snapshot_date, bucket), (next_date, next_bucket) = (
        (
            date_from_unix_date(shiftright(packed, 3)),
            get(bucket_order, packed.bitwiseAND(7)),
        )
        for packed in (col("code"), get("panel", col("at") + 1))
    )
    to_bucket = when(next_date == add_months(snapshot_date, 1), next_bucket).otherwise(
        GONE_BUCKET
    )
    return exploded.select(
        snapshot_date.alias("snapshot_date"),
        bucket.alias("from_bucket"),
        to_bucket.alias("to_bucket"),
    )


def roll_rates(loans: DataFrame, last_month: date) -> DataFrame:
    """Compute monthly transition rates between buckets. Loans absent from the next snapshot move to "gone".

    Only transitions starting before ``last_month`` are counted, since it has no following snapshot.
    """
    transitions = _bucket_transitions(loans).where(col("snapshot_date") < last_month)
    counts = transitions.groupBy("from_bucket", "to_bucket").agg(
        count("*").alias("moves")
    )
    return counts.withColumn("roll_rate", share_of_group_total("moves", "from_bucket"))


def roll_rate_projection(
    loans: DataFrame, last_month: date, months_ahead: int = 12
) -> DataFrame:
    """Project monthly loan counts per bucket from ``last_month`` using the observed roll rates.

    Transitions and opening counts are aggregated in one pass, and only that bucket-by-bucket table is
    collected to the driver. A bucket with no observed outgoing transitions is an absorbing state.
    """
    states = (*BUCKETS, GONE_BUCKET)
    counts = (
        _bucket_transitions(loans)
        .groupBy("from_bucket", "to_bucket")
        .agg(
            count_if(col("snapshot_date") < last_month),
            count_if(col("snapshot_date") == last_month),
        )
    )
    transition_counts = np.zeros((len(states), len(states)))
    opening_counts = np.zeros(len(states))
    for from_bucket, to_bucket, transition_count, opening_count in counts.collect():
        transition_counts[states.index(from_bucket), states.index(to_bucket)] = (
            transition_count
        )
        opening_counts[states.index(from_bucket)] += opening_count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    projection = [
        (month, state, float(expected))
        for month in range(months_ahead + 1)
        for state, expected in zip(
            states, opening_counts @ np.linalg.matrix_power(transition_matrix, month)
        )
    ]
    return create_local_df(
        loans.sparkSession,
        projection,
        "months_ahead int, bucket string, expected_loans double",
    )


def latest_status(loans: DataFrame, threshold: int = DEFAULT_DPD) -> DataFrame:
    """Return each loan's latest status and its worst delinquency to date."""
    status_cols = (
        "customer_id",
        "snapshot_date",
        "mob",
        "balance",
        "overdue_amt",
        "dpd",
    )
    return (
        build_loan_panel(
            loans, "customer_id", "installment_num", "balance", "overdue_amt", "dpd"
        )
        .withColumnRenamed("installment_num", "mob")
        .groupBy("loan_id")
        .agg(
            max_by(struct(*status_cols), "snapshot_date").alias("latest"),
            count("*").cast("int").alias("months_seen"),
            F.max("dpd").alias("worst_dpd"),
            count_if(_is_in_default(threshold)).cast("int").alias("months_in_default"),
            F.min(when(_is_in_default(threshold), col("snapshot_date"))).alias(
                "first_default_date"
            ),
        )
        .select(
            "loan_id",
            "latest.*",
            "months_seen",
            "worst_dpd",
            "months_in_default",
            "first_default_date",
        )
    )


def delinquency_episodes(loans: DataFrame, last_month: date) -> DataFrame:
    """Group each loan's consecutive months in arrears into episodes, classified as cured, open or unobserved."""
    panel = build_loan_panel(loans, "overdue_amt", "dpd").withColumn(
        "followed", _next_month_value(col("snapshot_date"))
    )
    overdue = panel.where(col("overdue_amt") > 0)
    # Gaps and islands: month number minus row number is constant across consecutive months, so it identifies the run.
    runs = overdue.withColumn(
        "run",
        month_number(col("snapshot_date")) - row_number().over(_loan_history_window()),
    )
    episodes = runs.groupBy("loan_id", "run").agg(
        F.min("snapshot_date").alias("start_date"),
        F.max("snapshot_date").alias("end_date"),
        count("*").cast("int").alias("months"),
        F.max("dpd").alias("peak_dpd"),
        F.max("overdue_amt").alias("peak_overdue"),
        F.max("followed").alias("followed"),
    )
    outcome = (
        when(col("followed") > col("end_date"), "cured")
        .when(col("end_date") == last_month, "open")
        .otherwise("unobserved")
    )
    return episodes.withColumn("outcome", outcome).drop("run", "followed")


def customer_exposure(loans: DataFrame, threshold: int = DEFAULT_DPD) -> DataFrame:
    """Aggregate loan counts, balance and arrears by customer and month."""
    panel = drop_null_rows(
        build_loan_panel(loans, "customer_id", "balance", "overdue_amt", "dpd"),
        "customer_id",
    )
    return panel.groupBy("customer_id", "snapshot_date").agg(
        count("*").alias("loans"),
        count_if(_is_in_default(threshold)).alias("loans_in_default"),
        F.sum("balance").alias("balance"),
        sum_arrears(),
        F.max("dpd").alias("worst_dpd"),
    )


def top_overdue_customers(loans: DataFrame, limit: int = 20) -> DataFrame:
    """Return the customers with the largest arrears per month, summed in integer cents so that ties are exact.

    A total that overflows 64 bits is null and ranks first.
    """
    panel = drop_null_rows(
        build_loan_panel(loans, "customer_id", "overdue_amt"), "customer_id"
    )
    cents = floor(col("overdue_amt").cast("double") * 100 + 0.5)
    totals = (
        panel.where(col("overdue_amt") > 0)
        .groupBy("snapshot_date", "customer_id")
        .agg(try_sum(cents).alias("arrears_cents"), count("*").alias("late_loans"))
    )
    sort_order = [desc_nulls_first("arrears_cents"), asc("customer_id")]
    top_customers = top_n_per_group(
        totals, ["snapshot_date"], sort_order, limit, "place"
    )
    return top_customers.select(
        "snapshot_date", "place", "customer_id", "arrears_cents", "late_loans"
    )


def time_to_default(
    loans: DataFrame, min_start_date: date, threshold: int = DEFAULT_DPD
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for time to first default, by month on book.

    Loans that started before ``min_start_date`` are excluded because their first months were not observed.
    A loan that never defaults is right-censored at its last month on book.
    """
    mob = col("installment_num")
    durations = (
        build_loan_panel(loans, "loan_start_date", "installment_num", "dpd")
        .groupBy("loan_id")
        .agg(
            F.min("loan_start_date").alias("started"),
            F.min(when(_is_in_default(threshold), mob)).alias("default_mob"),
            F.max(mob).alias("last_mob"),
        )
        .where(col("started") >= min_start_date)
    )
    exit_counts = durations.groupBy(
        coalesce("default_mob", "last_mob").alias("mob")
    ).agg(
        count("default_mob").alias("defaults"),
        count_if(col("default_mob").isNull()).alias("censored"),
    )
    mob_order = [asc("mob")]
    risk_table = with_running_total(
        exit_counts, [], mob_order, col("defaults") + col("censored")
    ).select(
        "mob",
        (col("weight_in_all") - col("weight_before")).alias("at_risk"),
        "defaults",
        "censored",
    )
    # Compute the cumulative product as a running sum of logarithms. The hazard can reach 1 only in the last month.
    hazard = col("defaults") / col("at_risk")
    log_survival = col("weight_before") + log1p(-hazard)
    curve = with_running_total(risk_table, [], mob_order, log1p(-hazard))
    return curve.select(
        *risk_table.columns,
        when(hazard < 1, exp(log_survival)).otherwise(0.0).alias("survival")
    )
