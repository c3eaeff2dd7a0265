"""Tests for the portfolio reports, using loan histories small enough to verify by hand."""

from datetime import date

import pytest

from creditmart.functions.months import months_between
from creditmart.operators.loans import filter_to_months, clean_loans
from creditmart.reports import portfolio
from tests.builders import row_multiset, make_loan, make_string_df

SEP, OCT, NOV, DEC = MONTHS = months_between("2024-09-01", "2024-12-01")

# Overdue installment counts from September to December; None marks a missing snapshot.
HISTORIES = {
    "clean": (0, 0, 0, 0),
    "cured": (0, 1, 0, 0),
    "sinking": (0, 1, 2, 3),
    "gap": (1, None, 1, None),
    "repaid": (0, 0, None, None),
}


@pytest.fixture(scope="module")
def loans(spark):
    rows = [
        make_loan(
            loan_id=loan_id,
            loan_start_date="2024-08-15",
            installment_num=str(mob),
            snapshot_date=str(month),
            overdue_amt=str(1000 * overdue_count),
        )
        for loan_id, history in HISTORIES.items()
        for mob, (month, overdue_count) in enumerate(zip(MONTHS, history), start=1)
        if overdue_count is not None
    ]
    return clean_loans(filter_to_months(make_string_df(spark, rows * 2), MONTHS))


def test_panel_gaps_report_missing_month_between_snapshots(loans):
    assert row_multiset(portfolio.find_panel_gaps(loans)) == {
        ("gap", OCT, SEP, NOV, 1): 1
    }


def test_delinquency_episodes_are_classified_as_cured_open_or_unobserved(loans):
    episodes_df = portfolio.delinquency_episodes(loans, DEC).select(
        "loan_id", "start_date", "months", "outcome"
    )
    assert set(row_multiset(episodes_df)) == {
        ("cured", OCT, 1, "cured"),
        ("sinking", OCT, 3, "open"),
        ("gap", SEP, 1, "unobserved"),
        ("gap", NOV, 1, "unobserved"),
    }


def test_vintage_curves_count_cured_loans_as_ever_default(loans):
    curves_df = portfolio.vintage_curves(loans).select(
        "mob", "loans", "in_default", "ever_default"
    )
    assert set(row_multiset(curves_df)) == {
        (1, 5, 1, 1),
        (2, 4, 2, 2),
        (3, 4, 2, 3),
        (4, 3, 1, 2),
    }


def test_loan_missing_next_month_rolls_to_gone_bucket(loans):
    rates_df = (
        portfolio.roll_rates(loans, DEC)
        .where("from_bucket = '30-59'")
        .select("to_bucket", "roll_rate")
    )
    assert dict(rates_df.collect()) == {"gone": 0.5, "current": 0.25, "60-89": 0.25}


def test_roll_rate_projection_preserves_total_loan_count(loans):
    projection = (
        portfolio.roll_rate_projection(loans, DEC)
        .toPandas()
        .set_index(["months_ahead", "bucket"])["expected_loans"]
    )
    assert projection.groupby("months_ahead").sum().tolist() == pytest.approx([3] * 13)
    assert projection[1, "gone"] == pytest.approx(2 / 8)
    assert projection[1, "90+"] == 1


def test_time_to_default_censors_loans_that_end_without_default(loans):
    survival_curve = portfolio.time_to_default(loans, date(2024, 1, 1)).collect()
    assert {row.mob: row[1:] for row in survival_curve} == {
        1: pytest.approx((5, 1, 0, 0.8)),
        2: pytest.approx((4, 2, 1, 0.4)),
        4: pytest.approx((1, 0, 1, 0.4)),
    }
    all_defaulted_df = portfolio.time_to_default(
        loans.where("loan_id in ('gap', 'cured')"), date(2024, 1, 1)
    )
    assert dict(all_defaulted_df.select("mob", "survival").collect()) == {
        1: pytest.approx(0.5),
        2: 0.0,
    }
    assert portfolio.time_to_default(loans, SEP).isEmpty()
