"""Reporting queries for the loan portfolio."""

from pyspark.sql import DataFrame, SparkSession

from creditmart.operators import history, loans
from creditmart.plans.backfill import FIRST_MONTH, LAST_MONTH
from creditmart.plans.datamart import Datamart
from creditmart.queries import inputs
from creditmart.reports import portfolio


def loan_panel(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate silver loans to one row per loan and month."""
    return loans.build_loan_panel(inputs.loans(spark, source))


def loan_panel_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find missing months between each loan's first and last snapshots."""
    return portfolio.find_panel_gaps(inputs.loans(spark, source))


def balance_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find loan snapshots whose balance does not reconcile with the previous balance minus the payment."""
    return portfolio.find_balance_mismatches(inputs.loans(spark, source))


def vintage_curves(spark: SparkSession, source: str) -> DataFrame:
    """Compute current and cumulative default rates by monthly origination cohort and month on book."""
    return portfolio.vintage_curves(inputs.loans(spark, source))


def delinquency_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the portfolio by month and days-past-due bucket."""
    return portfolio.delinquency_buckets(inputs.loans(spark, source))


def roll_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute month-over-month transition rates between delinquency buckets."""
    return portfolio.roll_rates(inputs.loans(spark, source), LAST_MONTH)


def roll_rate_projection(spark: SparkSession, source: str) -> DataFrame:
    """Project the latest month's loan counts per bucket twelve months ahead using roll rates."""
    return portfolio.roll_rate_projection(inputs.loans(spark, source), LAST_MONTH)


def loan_latest_status(spark: SparkSession, source: str) -> DataFrame:
    """Return each loan's latest status and worst delinquency."""
    return portfolio.latest_status(inputs.loans(spark, source))


def delinquency_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Group each loan's consecutive months in arrears into episodes and report their outcomes."""
    return portfolio.delinquency_episodes(inputs.loans(spark, source), LAST_MONTH)


def customer_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate loan count, balance and arrears per customer and month."""
    return portfolio.customer_exposure(inputs.loans(spark, source))


def top_overdue_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 customers with the largest arrears in each month."""
    return portfolio.top_overdue_customers(inputs.loans(spark, source))


def time_to_default(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for time to first default, in months on book."""
    return portfolio.time_to_default(inputs.loans(spark, source), FIRST_MONTH)


def borrower_history(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the borrower's repayment history before each loan's start date."""
    return history.compute_borrower_history(
        inputs.store_silver_loans(Datamart.temporary(spark), source).silver_loans.read()
    )
