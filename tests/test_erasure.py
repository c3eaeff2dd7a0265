"""Tests that erasure removes a customer from every file and preserves all other data. All customers are synthetic."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from creditmart import schemas
from creditmart.operators import joins
from creditmart.operators.cleaning import clean_clickstream
from creditmart.operators.deliveries import parse_source_files
from creditmart.plans import bronze, erasure, gold, updates
from creditmart.plans.backfill import backfill_labels, rebuild_features
from creditmart.plans.datamart import Datamart
from creditmart.plans.repair import verify_integrity
from creditmart.sources.csv import scan_csv
from creditmart.streaming.customers import get_latest_clicks_table
from creditmart.streaming.loans import get_rejected_loan_files_table
from tests.builders import (
    attribute,
    row_multiset,
    click,
    get_parquet_mtimes,
    financial,
    make_loan,
    make_string_df,
)

JUL, AUG = date(2023, 7, 1), date(2023, 8, 1)
LOANS = [
    *(
        make_loan(loan_id=f"L{i}", customer_id=customer_id)
        for i, customer_id in enumerate(("gone", "active", None))
    ),
    make_loan(customer_id="gone", snapshot_date="2023-08-01"),
]
TABLES = {
    schemas.FINANCIALS: [
        financial(customer_id="gone"),
        financial(customer_id="undated", snapshot_date="?"),
    ],
    schemas.ATTRIBUTES: [attribute(customer_id="gone")],
    schemas.CLICKSTREAM: [click(customer_id="active", snapshot_date="2024-01-01")],
}


def make_customers_df(spark, *customer_ids):
    return make_string_df(
        spark, [{"customer_id": customer_id} for customer_id in customer_ids]
    )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a datamart with two versions, orphaned files from an aborted run, and one table of every other type."""
    base_dir = tmp_path_factory.mktemp("built")
    mart = Datamart(spark, str(base_dir / "mart"))
    backfill_labels(mart, make_string_df(spark, LOANS), [JUL, AUG])
    rebuild_features(
        mart, {name: make_string_df(spark, rows) for name, rows in TABLES.items()}
    )
    corrections = [
        make_loan(loan_id=loan_id, customer_id=customer_id)
        for loan_id in ("new", None)
        for customer_id in ("gone", "active")
    ]
    updates.merge_loan_corrections(mart, make_string_df(spark, corrections), [JUL, AUG])
    with pytest.raises(KeyboardInterrupt), mart.loan_run("killed") as run:
        bronze.land_loans(run, make_string_df(spark, LOANS), [JUL])
        raise KeyboardInterrupt

    gold.build_feature_store_as_of(mart, JUL)
    source_file = {
        "file_path": "d/a b:c.csv",
        "file_text": "customer_id,ssn\ngone,1\nshifted,gone,2\nactive,3",
    }
    bronze.land_deliveries(
        mart, parse_source_files(make_string_df(spark, [source_file]))
    )
    (base_dir / "t.csv").write_text("customer_id\ngone,1\nactive,2\n")
    bronze.quarantine_malformed(mart, "t", scan_csv(spark, str(base_dir / "t.csv")))
    mart.table("audits", "keys").replace(
        make_string_df(spark, [{"key": key} for key in ("gone", "active", None)])
    )
    get_latest_clicks_table(mart).upsert(
        clean_clickstream(make_string_df(spark, [click(customer_id="gone"), click()])),
        0,
    )
    get_rejected_loan_files_table(mart).put_batch(
        make_string_df(spark, [{"record": 'L1,"gone"'}, {"record": "L2,active"}]), 0
    )
    return base_dir / "mart"


@pytest.fixture
def filled(built, mart):
    """Copy the prebuilt datamart so that none of its directories was created by this Spark application."""
    shutil.copytree(built, mart.root)
    return mart


def stored_rows(mart):
    return [
        str(row)
        for file in get_parquet_mtimes(mart.root)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def read_all_versions(mart):
    versions = (mart.at_version(version).loan_tables().values() for version in (1, 2))
    return [row_multiset(table.read()) for tables in versions for table in tables]


def test_finds_expired_customers(spark):
    source_dfs = [make_string_df(spark, rows) for rows in (LOANS, *TABLES.values())]
    assert row_multiset(
        erasure.find_expired_customers(source_dfs, date(2024, 1, 1))
    ) == {("gone",): 1}


def test_erases_customer_from_all_files_and_preserves_others_in_every_version(
    spark, filled
):
    tables_before = read_all_versions(filled)
    retained_rows = {
        row for row in stored_rows(filled) if "gone" not in row and "'mob'" not in row
    }
    report = {
        row[:3]: row[3:]
        for row in erasure.erase_customers(
            filled, make_customers_df(spark, "gone")
        ).collect()
    }

    assert (
        report["silver", "loan_daily", str(JUL)],
        report["gold", "label_store", str(AUG)],
    ) == ((2, 3, 1), (1, 0, 1))
    assert report["audits", "keys", "all"] == (1, 2, 1)
    assert not any(
        "gone" in row for row in stored_rows(filled)
    ) and retained_rows <= set(stored_rows(filled))
    assert not any(
        b"gone" in file.read_bytes()
        for file in Path(filled.root).rglob("*")
        if file.is_file()
    )
    assert read_all_versions(filled) == [
        Counter(row for row in rows.elements() if "gone" not in row)
        for rows in tables_before
    ]
    assert (
        filled.features("bronze", schemas.ATTRIBUTES).read().isEmpty()
        and filled.silver_loans.read([AUG]).isEmpty()
    )
    assert [
        row.customer_id for row in get_latest_clicks_table(filled).read().collect()
    ] == ["C1"]
    assert verify_integrity(filled).where("damaged").isEmpty()

    assert {
        row.rows_erased
        for row in erasure.erase_customers(
            filled, make_customers_df(spark, "gone")
        ).collect()
    } == {0}
    assert (
        filled.loan_versions.roll_back(1) == 3
        and filled.label_store.read().count() == 2
    )


def test_erasing_unmatched_id_leaves_tables_unchanged(spark, filled):
    mtimes_before = get_parquet_mtimes(filled.root)
    assert {
        row.rows_erased
        for row in erasure.erase_customers(
            filled, make_customers_df(spark, "Gone")
        ).collect()
    } == {0}
    assert (
        get_parquet_mtimes(filled.root) == mtimes_before
        and filled.at_version(1).label_store.read().count() == 4
    )


def test_erases_same_rows_above_broadcast_threshold(spark, mart, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    bronze.land_loans(mart, make_string_df(spark, LOANS), [JUL, AUG])
    erasure.erase_customers(mart, make_customers_df(spark, "gone", None))
    assert row_multiset(mart.bronze_loans.read().select("customer_id")) == {
        ("active",): 1,
        (None,): 1,
    }


@pytest.mark.parametrize("readable", [True, False])
def test_erasure_fails_if_unmanaged_file_may_contain_customer(spark, mart, readable):
    make_customers_df(spark, "gone").coalesce(1).write.parquet(
        mart.path("somebody", "copy")
    )
    if not readable:
        min(get_parquet_mtimes(mart.root)).write_text(
            "deliberately corrupted for the test"
        )
    with pytest.raises(erasure.IncompleteErasureError, match="somebody"):
        erasure.erase_customers(mart, make_customers_df(spark, "gone"))
