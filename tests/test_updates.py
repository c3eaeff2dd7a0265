"""Tests for merging later exports into existing tables."""

from datetime import date

import pytest

from creditmart import schemas
from creditmart.functions.delinquency import LabelDefinition
from creditmart.plans import gold, silver, updates
from creditmart.plans.backfill import (
    backfill_labels,
    rebuild_features,
    redeliver_features,
)
from creditmart.sources.exports import ExportFolder
from tests.builders import (
    attribute,
    row_multiset,
    click,
    get_parquet_mtimes,
    financial,
    make_loan,
    make_string_df,
    write_csv_file,
)

JUL, AUG = date(2023, 7, 1), date(2023, 8, 1)


def test_corrections_replace_all_rows_with_matching_keys(spark, mart):
    existing_rows = [
        *[
            make_loan(loan_id="fixed", balance="1"),
            make_loan(loan_id="fixed", balance="2"),
        ],
        *[
            make_loan(loan_id="kept"),
            make_loan(loan_id=None),
            make_loan(loan_id="fixed", snapshot_date="2023-08-01"),
        ],
    ]
    backfill_labels(mart, make_string_df(spark, existing_rows), [JUL, AUG])
    august_mtimes = get_parquet_mtimes(f"{mart.silver_loans.path}/snapshot_date={AUG}")
    correction = make_loan(loan_id="fixed", balance="3", overdue_amt="5")
    incoming_rows = [
        correction,
        correction,
        make_loan(loan_id="new"),
        make_loan(loan_id=None, balance="9"),
    ]
    incoming_rows.append(make_loan(snapshot_date="2030-01-01"))

    for _ in range(2):
        assert updates.merge_loan_corrections(
            mart, make_string_df(spark, incoming_rows), [JUL, AUG]
        )[1:] == ([JUL], 1)
        assert row_multiset(
            updates.read_corrected_loans(mart).select(
                "loan_id", "snapshot_date", "balance", "origin"
            )
        ) == {
            ("fixed", JUL, 3, "redelivery"): 2,
            ("new", JUL, 4000, "redelivery"): 1,
            ("kept", JUL, 4000, "original"): 1,
            (None, JUL, 4000, "original"): 1,
            ("fixed", AUG, 4000, "original"): 1,
        }
        assert row_multiset(
            updates.get_unmatched_corrections_table(mart).read().select("balance")
        ) == {(9,): 1}
    assert (
        get_parquet_mtimes(f"{mart.silver_loans.path}/snapshot_date={AUG}")
        == august_mtimes
    )
    assert row_multiset(
        mart.label_store.read().where("label = 1").select("loan_id")
    ) == {("fixed",): 2}


def test_redelivery_preserves_previously_quarantined_rows(spark, mart):
    backfill_labels(mart, make_string_df(spark, [make_loan()]), [JUL])
    for balance in ("1", "2", "1"):
        updates.merge_loan_corrections(
            mart,
            make_string_df(spark, [make_loan(loan_id=None, balance=balance)]),
            [JUL],
        )
    assert row_multiset(
        updates.get_unmatched_corrections_table(mart).read().select("balance")
    ) == {(1,): 1, (2,): 1}


def test_restatement_creates_one_version_and_is_idempotent(spark, mart):
    loans_df = make_string_df(
        spark,
        [make_loan(), make_loan(loan_id="L2"), make_loan(snapshot_date="2023-08-01")],
    )
    with mart.loan_run("backfill") as run:
        backfill_labels(run, loans_df, [JUL, AUG])
        gold.build_labels(run, [JUL, AUG], LabelDefinition(90, 6))
    original_labels = row_multiset(mart.label_store.read())

    def merge_and_get_version(rows):
        updates.merge_loan_corrections(mart, make_string_df(spark, rows), [JUL, AUG])
        return mart.loan_versions.version().number

    redelivery = [
        make_loan(overdue_amt="1000"),
        make_loan(loan_id="L2", installment_num="7"),
    ]
    assert [
        merge_and_get_version(redelivery),
        merge_and_get_version(redelivery[::-1]),
    ] == [2, 2]
    assert (
        len(original_labels) == 6
        and row_multiset(mart.at_version(1).label_store.read()) == original_labels
    )
    assert row_multiset(
        mart.label_store.read().select("label_def", "snapshot_date", "label")
    ) == {
        ("30dpd_6mob", JUL, 1): 1,
        ("90dpd_6mob", JUL, 0): 1,
        ("30dpd_6mob", AUG, 0): 1,
        ("90dpd_6mob", AUG, 0): 1,
    }
    assert merge_and_get_version([make_loan(snapshot_date="2030-01-01")]) == 3


def test_feature_redelivery_reports_counts_per_table(spark, mart, tmp_path):
    tables = {
        schemas.FINANCIALS: [financial(), financial(customer_id="C2")],
        schemas.ATTRIBUTES: [attribute(), attribute(age="old")],
        schemas.CLICKSTREAM: [click(), click(), click(customer_id="C3")],
    }
    rebuild_features(
        mart, {name: make_string_df(spark, rows) for name, rows in tables.items()}
    )
    redelivered_rows = [
        financial(customer_id="C4"),
        financial(customer_id=None),
        financial(num_of_loan="99"),
    ]
    write_csv_file(tmp_path / "later" / f"{schemas.FINANCIALS}.csv", redelivered_rows)
    write_csv_file(tmp_path / "later" / f"{schemas.ATTRIBUTES}.csv", [], attribute())
    write_csv_file(tmp_path / "later" / "desks.csv", [{"desk": "1"}])
    report_df = redeliver_features(mart, ExportFolder(spark, str(tmp_path / "later")))
    assert {row[:2]: row[2:] for row in report_df.collect()} == {
        ("bronze", schemas.FINANCIALS): (2, 3, 22, 2),
        ("bronze", schemas.ATTRIBUTES): (2, 0, 6, 0),
        ("bronze", schemas.CLICKSTREAM): (3, 3, 22, 2),
        ("bronze", "desks"): (None, 1, 1, 0),
        ("silver", schemas.FINANCIALS): (2, 2, 21, 1),
        ("silver", schemas.ATTRIBUTES): (1, 0, 4, 0),
        ("silver", schemas.CLICKSTREAM): (3, 3, 22, 2),
        ("silver", schemas.LATEST_CLICKS): (2, 2, 22, 2),
        ("silver", "desks"): (None, 1, 1, 0),
        ("gold", "feature_store"): (3, 4, 43, 3),
    }


def make_financial_profile(customer_id, snapshot_date, rate, **overrides):
    return financial(
        customer_id=customer_id,
        snapshot_date=snapshot_date,
        interest_rate=rate,
        **overrides,
    )


EXISTING_ROWS = [
    make_financial_profile("newer", "2023-01-01", "1"),
    make_financial_profile("newer", "2023-02-01", "2"),
    make_financial_profile("same day", "2023-01-01", "9"),
    make_financial_profile("stale", "2024-01-01", "3"),
    make_financial_profile("stale", "2023-01-01", "4"),
    make_financial_profile("undated", None, "9"),
    make_financial_profile("rejected", "2023-01-01", "5"),
    make_financial_profile(None, "2023-01-01", "6"),
]
UPDATE_ROWS = [
    make_financial_profile("newer", "2025-01-01", "11", credit_mix="Unheard"),
    make_financial_profile("newer", "2025-01-01", "10"),
    make_financial_profile("same day", "2023-01-01", "1", credit_mix="Unheard"),
    make_financial_profile("stale", "2023-06-01", "13"),
    make_financial_profile("stale", None, "14"),
    make_financial_profile("undated", None, "2"),
    make_financial_profile("rejected", "2025-01-01", "999"),
    make_financial_profile("clicks only", "2025-01-01", "15"),
    make_financial_profile(None, "2025-01-01", "16"),
]


def test_merge_keeps_latest_profile_and_prefers_incoming_on_ties(spark, mart):
    silver.store_feature(mart, schemas.FINANCIALS, make_string_df(spark, EXISTING_ROWS))
    for update_rows in (UPDATE_ROWS, UPDATE_ROWS[::-1] * 2):
        merged_df = updates.merge_financials(mart, make_string_df(spark, update_rows))
        assert set(
            row_multiset(merged_df.select("customer_id", "interest_rate", "origin"))
        ) == {
            ("newer", 11, "update"),
            ("same day", 1, "update"),
            ("stale", 3, "original"),
            ("undated", 2, "update"),
            ("rejected", 5, "original"),
            ("clicks only", 15, "update"),
        }
        assert merged_df.count() == 6


def test_backdated_profile_prepends_splits_or_merges_validity_periods(spark, mart):
    def month_start(month):
        return date(2023, month, 1)

    def make_profiles_df(*entries):
        return make_string_df(
            spark,
            [
                make_financial_profile(
                    customer_id, month and str(month_start(month)), rate
                )
                for customer_id, month, rate in entries
            ],
        )

    existing = [
        ("split", 2, "1"),
        ("split", 6, "1"),
        ("joined", 1, "1"),
        ("joined", 2, "9"),
        ("joined", 3, "1"),
    ]
    existing += [
        ("tied", 1, "3"),
        ("tied", 1, "4"),
        ("undated", None, "1"),
        (None, 1, "1"),
    ]
    incoming = [
        ("split", 4, "2"),
        ("split", 1, "7"),
        ("joined", 2, "1"),
        ("new", 5, "5"),
        ("tied", 9, "999"),
    ]
    silver.store_feature(mart, schemas.FINANCIALS, make_profiles_df(*existing))
    for entries in (incoming, incoming[::-1] * 2):
        updates.merge_into_financials_history(mart, make_profiles_df(*entries))
        history_df = updates.financials_history(mart).select(
            "customer_id", "valid_from", "valid_to", "interest_rate"
        )
        assert sorted(map(tuple, history_df.collect())) == [
            ("joined", month_start(1), None, 1),
            ("new", month_start(5), None, 5),
            ("split", month_start(1), month_start(2), 7),
            ("split", month_start(2), month_start(4), 1),
            ("split", month_start(4), month_start(6), 2),
            ("split", month_start(6), None, 1),
            ("tied", month_start(1), None, 4),
        ]


def test_refresh_applies_only_latest_updates_and_preserves_vocabulary(spark, mart):
    tables = {
        schemas.FINANCIALS: EXISTING_ROWS,
        schemas.ATTRIBUTES: [
            attribute(customer_id="newer", age=age) for age in ("30", "31")
        ],
        schemas.CLICKSTREAM: [click(customer_id="clicks only")],
    }
    rebuild_features(
        mart, {name: make_string_df(spark, rows) for name, rows in tables.items()}
    )
    vocabulary_mtimes = get_parquet_mtimes(mart.vocabulary.path)

    for _ in range(2):
        assert (
            updates.refresh_feature_store(mart, make_string_df(spark, UPDATE_ROWS)) == 4
        )
        assert row_multiset(
            mart.feature_store.read().select(
                "customer_id", "interest_rate", "credit_mix", "age", "fe_1"
            )
        ) == {
            ("newer", 11, 1, 30, None): 1,
            ("newer", 11, 1, 31, None): 1,
            ("same day", 1, 1, None, None): 1,
            ("stale", 3, 0, None, None): 1,
            ("stale", 4, 0, None, None): 1,
            ("undated", 2, 0, None, None): 1,
            ("rejected", 5, 0, None, None): 1,
            ("clicks only", 15, 0, None, 1): 1,
            (None, 6, 0, None, None): 1,
        }
    assert get_parquet_mtimes(mart.vocabulary.path) == vocabulary_mtimes
