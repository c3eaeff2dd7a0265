"""Tests for versioning all loan layers together: publishing, time travel, rollback and expiration."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from creditmart.functions.delinquency import LabelDefinition
from creditmart.plans import gold, inspection, silver
from creditmart.plans.backfill import backfill_labels
from creditmart.session import create_local_df
from tests.builders import row_multiset, get_parquet_mtimes, make_loan, make_string_df

JUL, AUG, SEP = (date(2023, month, 1) for month in (7, 8, 9))


def overwrite_partitions(table, **ids_by_month):
    """Overwrite each given monthly partition with one row, or empty it if its id is None."""
    rows = {
        {"jul": JUL, "aug": AUG, "sep": SEP}[month]: row_id
        for month, row_id in ids_by_month.items()
    }
    df = create_local_df(
        table.spark,
        (row for row in rows.items() if row[1]),
        "snapshot_date date, id string",
    )
    return table.replace(df, rows)


def ids(table):
    return sorted(row.id for row in table.read().collect())


def read_parquet_ids(folder, column="id"):
    """Read sorted column values from all Parquet files, including hidden folders, bypassing Spark and versioning."""
    return sorted(
        value
        for file in get_parquet_mtimes(folder)
        for value in pq.ParquetFile(file).read()[column].to_pylist()
    )


def read_layers(mart):
    return [
        row_multiset(table.read())
        for table in (mart.bronze_loans, mart.silver_loans, mart.label_store)
    ]


@pytest.mark.parametrize(
    ("module", "job"), [(silver, "build_loans"), (gold, "rebuild_stored_labels")]
)
def test_uncommitted_layers_are_not_visible_to_readers(
    spark, mart, monkeypatch, module, job
):
    backfill_labels(mart, make_string_df(spark, [make_loan()]), [JUL])
    layers_before = read_layers(mart)
    mtimes_before = get_parquet_mtimes(mart.root)

    def assert_isolation_and_interrupt(run, *args, **kwargs):
        assert (
            run.bronze_loans.read().first().loan_id == "new"
            and read_layers(mart) == layers_before
        )
        assert all(
            read_parquet_ids(mart.path(layer), "loan_id") == ["L1"]
            for layer in ("bronze", "silver", "gold")
        )
        raise InterruptedError

    monkeypatch.setattr(module, job, assert_isolation_and_interrupt)
    with pytest.raises(InterruptedError):
        backfill_labels(mart, make_string_df(spark, [make_loan(loan_id="new")]), [JUL])
    assert (
        read_layers(mart) == layers_before
        and get_parquet_mtimes(mart.root) == mtimes_before
    )


def test_rollback_restores_all_layers_without_rewriting_data(spark, mart):
    unlabelled_loan = make_loan(snapshot_date="2023-09-01", installment_num="8")
    loans_df = make_string_df(
        spark, [make_loan(), make_loan(), make_loan(loan_id=None), unlabelled_loan]
    )
    backfill_labels(mart, loans_df, [JUL])
    v1_layers = read_layers(mart)
    bad_loans_df = make_string_df(
        spark, [make_loan(loan_id="bad", snapshot_date="2023-08-01")]
    )
    backfill_labels(mart, bad_loans_df, [JUL, AUG], LabelDefinition(60, 6))
    v2_layers = read_layers(mart)
    file_names = sorted(file.name for file in get_parquet_mtimes(mart.root))

    assert mart.loan_versions.roll_back(1) == 3
    assert (read_layers(mart), read_layers(mart.at_version(2))) == (
        v1_layers,
        v2_layers,
    )
    assert sorted(file.name for file in get_parquet_mtimes(mart.root)) == file_names
    assert mart.label_definitions() == [
        LabelDefinition()
    ] and mart.silver_loans.months() == [JUL]
    inspection.validate_parquet_labels(mart)

    backfill_labels(mart, loans_df, [SEP])
    mart.loan_versions.expire(keep=1)
    sizes = {
        row[:2]: row[2:]
        for row in inspection.layer_sizes(mart, [JUL, AUG, SEP]).collect()
    }
    assert [sizes["silver", month] for month in (JUL, AUG, SEP)] == [
        (3, 1),
        (0, 0),
        (1, 1),
    ]
    assert [sizes["gold", month] for month in (JUL, AUG, SEP)] == [
        (3, 1),
        (0, 0),
        (0, 0),
    ]
    assert not get_parquet_mtimes(mart.path("writes"))
