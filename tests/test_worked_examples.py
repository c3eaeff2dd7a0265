"""Tests for the audits and reports against hand-calculated results for a small synthetic loan portfolio.

Loan A has conflicting rows in July and a malformed balance in August. B is duplicated in July, when it is overdue with
a zero due amount, and has no August snapshot. In July, customers C1 and C2 tie on overdue amount. Loans D to H are
unlabelled, each for a different reason.
"""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditmart import schemas
from creditmart.operators import history
from creditmart.queries import audits, defaults, inputs, portfolio, updates
from tests.builders import attribute, row_multiset, click, financial, make_loan

JUN, JUL, AUG, SEP = (date(2023, month, 1) for month in (6, 7, 8, 9))
MAR = date(2024, 3, 1)


def make_loan_snapshot(loan_id, customer_id, snapshot_date, installment, **overrides):
    return make_loan(
        loan_id=loan_id,
        customer_id=customer_id,
        snapshot_date=snapshot_date,
        installment_num=installment,
        **overrides,
    )


ZERO_DUE_LOAN = make_loan_snapshot(
    "B",
    "C1",
    "2023-07-01",
    "6",
    due_amt="0",
    paid_amt="0",
    overdue_amt="500.125",
    balance="1000",
)
EXPORTS = {
    schemas.LOANS: [
        make_loan_snapshot("A", "C1", "2023-06-01", "5", balance="5000"),
        make_loan_snapshot(
            "A", "C1", "2023-07-01", "6", balance="4001", overdue_amt="1000"
        ),
        make_loan_snapshot("A", "C1", "2023-07-01", "6"),
        make_loan_snapshot(
            "A", "C1", "2023-08-01", "7", balance="n/a", overdue_amt="2000"
        ),
        ZERO_DUE_LOAN,
        ZERO_DUE_LOAN,
        make_loan_snapshot(
            "B", "C1", "2023-09-01", "8", overdue_amt="-5", balance="100", tenure="12"
        ),
        make_loan_snapshot(
            "C",
            "C2",
            "2023-07-01",
            "6",
            overdue_amt="1500.125",
            balance="4999",
            loan_start_date="2023-02-01",
        ),
        make_loan_snapshot(None, None, "2023-07-01", "6", balance=None),
        make_loan_snapshot("D", "c1 ", "2023-07-01", "3", balance="0"),
        make_loan_snapshot("E", None, "2023-07-15", "7"),
        make_loan_snapshot("F", None, "2022-12-01", "6"),
        make_loan_snapshot("G", None, "2023-07-15", "6"),
        make_loan_snapshot("H", None, "pending", "6"),
        make_loan_snapshot("R", "C1", "2024-03-01", "12", loan_start_date="2023-09-01"),
        make_loan_snapshot("S", None, "2024-03-01", "12"),
        make_loan_snapshot("T", None, "2024-03-01", "12", overdue_amt="3000"),
    ],
    schemas.LOAN_REDELIVERY: [
        *[
            make_loan_snapshot(
                "R", "C1", "2024-03-01", "12.0", loan_start_date="2023-09-01"
            )
        ]
        * 2,
        make_loan_snapshot("S", None, "2024-03-01", "12", overdue_amt="1000"),
        make_loan_snapshot("U", None, "2024-09-01", "1", due_amt="0", overdue_amt="1"),
        make_loan_snapshot("A", "C1", "2023-07-01", "6", balance="1"),
    ],
    schemas.FINANCIALS: [
        financial(annual_income="100"),
        financial(
            customer_id="C2",
            annual_income="300_",
            credit_mix="Bad",
            snapshot_date="2023-08-01",
        ),
        *[
            financial(
                customer_id="C4",
                annual_income="-7",
                num_of_loan="-10",
                snapshot_date="2024-01-01",
            )
        ]
        * 2,
        financial(customer_id="C5", annual_income=None, num_of_loan="11"),
    ],
    schemas.FINANCIALS_UPDATE: [
        *[financial(credit_mix="Bad")] * 2,
        financial(credit_mix="New"),
    ],
    schemas.ATTRIBUTES: [
        attribute(age="30"),
        *(attribute(customer_id="C6", age=age) for age in ("40", "50")),
    ],
    schemas.CLICKSTREAM: [
        click(fe_1="5"),
        click(fe_1="2.9", snapshot_date="2023-07-01"),
        click(customer_id="C2", fe_1="n/a", snapshot_date="2023-02-01"),
        click(customer_id="C2", fe_1=" ", snapshot_date=None),
    ],
}

# With two baseline values, five of the nine cut points are 100 and four are 300. The baseline values fall in bins 0
# and 5, and the current values in bin 0.
INCOME_PSI = (2.5 - 1.5) / 7 * math.log(2.5 / 1.5) + (0.5 - 1.5) / 7 * math.log(
    0.5 / 1.5
)
# Good/bad label counts are 1/0 in decile 0, 3/1 in decile 1 and 0/1 in decile 9. Each count is smoothed by adding 0.5.
GOOD_BAD_SHARES_BY_BIN = {
    0: (1.5 / 5.5, 0.5 / 3.5),
    1: (3.5 / 5.5, 1.5 / 3.5),
    9: (0.5 / 5.5, 1.5 / 3.5),
}
INFORMATION_VALUE = sum(
    (good - bad) * math.log(good / bad) for good, bad in GOOD_BAD_SHARES_BY_BIN.values()
)

# Maps each query to a filter condition and the rows expected after filtering.
WORKED_EXAMPLES = {
    portfolio.balance_reconciliation: ("true", [("A", AUG, 4001, 1000, 0, -3001)]),
    portfolio.delinquency_buckets: (
        "snapshot_date = '2023-07-01'",
        [
            (JUL, "30-59", 1, 4001, 1000, 1000, 1000, 0.4001, 1),
            (JUL, "60-89", 1, 4999, 1500.125, 1000, 1000, 0.4999, 1),
            (JUL, "current", 1, 0, 0, 1000, 1000, 0, 1),
            (JUL, "unknown", 1, 1000, 500.125, 0, 0, 0.1, None),
        ],
    ),
    portfolio.loan_latest_status: (
        "loan_id < 'C'",
        [
            ("A", "C1", AUG, 7, 0, 2000, 61, 3, 61, 2, JUL),
            ("B", "C1", SEP, 8, 100, -5, 0, 2, 0, 0, None),
        ],
    ),
    portfolio.customer_exposure: (
        "snapshot_date in ('2023-07-01', '2023-09-01')",
        [
            ("C1", JUL, 2, 1, 5001, 1500.125, 30),
            ("C1", SEP, 1, 0, 100, 0, 0),
            ("C2", JUL, 1, 1, 4999, 1500.125, 61),
            ("c1 ", JUL, 1, 0, 0, 0, 0),
        ],
    ),
    portfolio.top_overdue_customers: (
        "true",
        [
            (JUL, 1, "C1", 150_013, 2),
            (JUL, 2, "C2", 150_013, 1),
            (AUG, 1, "C1", 200_000, 1),
        ],
    ),
    portfolio.borrower_history: (
        "loan_id in ('A', 'R', 'S')",
        [
            ("A", "C1", date(2023, 1, 1), 0, 0, None, None, None, None),
            ("R", "C1", SEP, 2, 1, AUG, 61, AUG, 0),
            ("S", None, date(2023, 1, 1), 0, 0, None, None, None, None),
        ],
    ),
    updates.redelivery_diff: (
        "true",
        [
            ("S", MAR, "changed", 0, 29),
            ("T", MAR, "removed", 91, None),
            ("U", date(2024, 9, 1), "added", None, None),
        ],
    ),
    audits.financials_stability: (
        "column_name = 'annual_income'",
        [("annual_income", 2, 2, INCOME_PSI)],
    ),
    audits.vocabulary_drift: (
        "column_name != 'payment_behaviour'",
        [
            ("credit_mix", "Bad", 1, 0, 1, 3, "moved"),
            ("credit_mix", "Good", 0, 1, 3, 3, "moved"),
            ("credit_mix", "New", None, 2, 0, 1, "new"),
            ("payment_of_min_amount", "Yes", 0, 0, 4, 7, "same"),
        ],
    ),
    audits.feature_timing_audit: ("true", [(JUL, 6, 4, 1, 0, 1)]),
    audits.feature_source_coverage: (
        "true",
        [
            (False, True, False, False, 1, 0),
            (True, False, False, False, 1, 0),
            (True, False, True, True, 1, 1),
            (True, True, True, True, 1, 4),
        ],
    ),
    audits.unlabelled_loans: (
        "loan_id < 'R'",
        [
            ("D", 3, "not_reached"),
            ("E", 7, "row_missing"),
            ("F", 6, "out_of_range"),
            ("G", 6, "off_cycle"),
            ("H", 6, "bad_date"),
        ],
    ),
    audits.snapshot_calendar: (
        "month_start in ('2022-11-01', '2022-12-01', '2023-01-01', '2023-07-01', '2024-03-01', '2024-04-01')",
        [
            (date(2022, 12, 1), 1, 0, False),
            (date(2023, 1, 1), 0, 0, True),
            (JUL, 7, 2, True),
            (MAR, 3, 0, True),
        ],
    ),
    audits.cast_failure_audit: (
        "null_count + malformed_count > 0",
        [
            (schemas.CLICKSTREAM, "fe_1", "int", 4, 0, 2, " "),
            (schemas.CLICKSTREAM, "snapshot_date", "date", 4, 1, 0, None),
            (schemas.LOANS, "balance", "float", 17, 1, 1, "n/a"),
            (schemas.LOANS, "snapshot_date", "date", 17, 0, 1, "pending"),
        ],
    ),
    audits.cleaning_repair_audit: (
        "clean < 5",
        [("annual_income", 1, 0, 0, 1, 3), ("num_of_loan", 0, 1, 2, 0, 2)],
    ),
    audits.duplicate_key_audit: (
        "true",
        [
            ("silver_attributes", "C6", "all", 2, 2),
            ("silver_financials", "C4", "all", 2, 1),
            ("silver_loans", "A", "2023-07-01", 2, 2),
            ("silver_loans", "B", "2023-07-01", 2, 1),
        ],
    ),
    audits.id_variant_audit: ("true", [("c1 ", "C1", 1, "customer_id")]),
    audits.loan_term_conflicts: ("true", [("B", "tenure", "10", "12")]),
    defaults.feature_store_profile: (
        "column_name in ('age', 'fe_1')",
        [("age", 3, 3, 30, 50, 40, 10), ("fe_1", 1, 5, 2, 2, 2, None)],
    ),
    defaults.feature_label_correlation: (
        "column_name in ('age', 'annual_income')",
        [("age", 4, None, 30, 30), ("annual_income", 5, math.sqrt(3 / 8), 200, 100)],
    ),
    defaults.label_threshold_grid: (
        "mob in (6, 9) or labels = 3 and dpd_threshold = 90",
        [
            ("30dpd_6mob", 30, 6, 6, 2, 1 / 3),
            ("30dpd_9mob", 30, 9, 0, 0, None),
            ("60dpd_6mob", 60, 6, 6, 1, 1 / 6),
            ("60dpd_9mob", 60, 9, 0, 0, None),
            ("90dpd_12mob", 90, 12, 3, 1, 1 / 3),
            ("90dpd_6mob", 90, 6, 6, 0, 0),
            ("90dpd_9mob", 90, 9, 0, 0, None),
        ],
    ),
    defaults.default_rate_by_month: (
        "snapshot_date between '2023-06-01' and '2023-08-01'",
        [(JUN, 0, 0, None, None), (JUL, 6, 2, 1 / 3, 1 / 3), (AUG, 0, 0, None, 1 / 3)],
    ),
    defaults.default_rate_by_category: (
        "column_name in ('credit_mix', 'occupation')",
        [
            ("credit_mix", -1, None, 1, 0, 0),
            ("credit_mix", 0, "Good", 4, 1, 0.25),
            ("credit_mix", 1, "Bad", 1, 1, 1),
            ("occupation", -1, None, 2, 1, 0.5),
            ("occupation", 0, "Cook", 4, 1, 0.25),
        ],
    ),
    defaults.default_rate_by_income_decile: (
        "true",
        [(0, None, None, 1, 0, 0), (1, 100, 100, 4, 1, 0.25), (9, 300, 300, 1, 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    for name, rows in EXPORTS.items():
        schema = pa.schema(dict.fromkeys(rows[0], pa.string()))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", WORKED_EXAMPLES, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_result(spark, source, query):
    condition, expected_rows = WORKED_EXAMPLES[query]
    result_df = query(spark, source).where(condition)
    for actual, expected in zip(
        result_df.orderBy(*result_df.columns).collect(), expected_rows, strict=True
    ):
        assert tuple(actual) == tuple(
            pytest.approx(value) if type(value) in (int, float) else value
            for value in expected
        )


def test_information_value_matches_hand_calculated_result(spark, source):
    rows = (
        defaults.feature_information_value(spark, source)
        .where("column_name = 'annual_income'")
        .collect()
    )
    expected_woe = {
        decile: math.log(good / bad)
        for decile, (good, bad) in GOOD_BAD_SHARES_BY_BIN.items()
    }
    assert {row.decile: row.weight_of_evidence for row in rows} == pytest.approx(
        expected_woe
    )
    assert [row.information_value for row in rows] == pytest.approx(
        [INFORMATION_VALUE] * 3
    )


def test_point_in_time_join_uses_features_as_of_loan_start_date(spark, source):
    table_names = schemas.FINANCIALS, schemas.ATTRIBUTES, schemas.CLICKSTREAM
    feature_dfs = (inputs.read_cleaned(spark, source, name) for name in table_names)
    joined_df = history.point_in_time_features(
        inputs.loans(spark, source), *feature_dfs
    )
    assert row_multiset(
        joined_df.select(
            "customer_id",
            "annual_income",
            "credit_mix",
            "age",
            "clickstream_date",
            "fe_1",
        )
    ) == {
        ("C1", 100, "Good", 30, date(2023, 1, 1), 5): 4,
        ("C2", None, None, None, date(2023, 2, 1), None): 1,
        (None, None, None, None, None, None): 1,
    }
