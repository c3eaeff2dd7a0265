"""Tests that a backfill updates both stores atomically. All data is synthetic, and files are corrupted on purpose."""

import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from creditmart import filesystem, schemas
from creditmart.cli import main
from creditmart.plans import gold
from creditmart.plans.backfill import run_backfill, get_completed_months
from creditmart.plans.bronze import (
    MalformedLimitError,
    quarantine_malformed_records,
    land_features,
)
from creditmart.plans.datamart import Datamart
from creditmart.sources.csv import read_csv
from creditmart.sources.exports import ExportFolder
from creditmart.sources.receipts import CorruptSnapshotError
from tests.builders import (
    attribute,
    row_multiset,
    click,
    get_parquet_mtimes,
    financial,
    make_loan,
    write_csv_file,
)

JUL, AUG = date(2023, 7, 1), date(2023, 8, 1)


def write_exports(folder, overdue_amt, age):
    tables = {
        schemas.LOANS: [make_loan(overdue_amt=overdue_amt)],
        schemas.ATTRIBUTES: [attribute(age=age)],
        schemas.FINANCIALS: [financial()],
        schemas.CLICKSTREAM: [click()],
    }
    for name, rows in tables.items():
        write_csv_file(folder / f"{name}.csv", rows)
    return str(folder)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a datamart from two backfills: a borrower aged 30 with no arrears, then aged 31 and in default."""
    folder = tmp_path_factory.mktemp("built")
    for overdue_amt, age in (("0", "30"), ("1000", "31")):
        run_backfill(
            spark,
            write_exports(folder / age, overdue_amt, age),
            str(folder / "mart"),
            JUL,
            JUL,
        )
    return Datamart(spark, str(folder / "mart"))


@pytest.fixture
def filled(built, mart):
    shutil.copytree(built.root, mart.root)
    return mart


def collect_training_rows(mart):
    return list(row_multiset(gold.read_labelled_features(mart).select("label", "age")))


def get_version_numbers(mart):
    published = mart.as_published()
    return published.version.number, published.feature_version.number


def read_parquet_rows(folder):
    return sorted(
        str(row)
        for file in get_parquet_mtimes(folder)
        for row in pq.ParquetFile(file).read().to_pylist()
    )


def read_snapshot_rows(mart):
    """Return the rows of each snapshot in both stores, keyed by the unversioned path it occupies while current."""
    mart = mart.as_published()
    return {
        f"{mart.root}/{table}/{name}": read_parquet_rows(snapshot.folder)
        for store, version in (
            (mart.loan_versions, mart.version),
            (mart.feature_versions, mart.feature_version),
        )
        for table in version.tables
        for name, snapshot in store.snapshots(version, table).items()
    }


def test_labels_are_joined_to_features_as_of_the_same_publish(spark, filled):
    pinned_mart = filled.as_published()
    filled.feature_versions.roll_back(1)
    assert collect_training_rows(filled) == [(1, 30)]
    assert (
        collect_training_rows(pinned_mart)
        == collect_training_rows(filled.as_published(2))
        == [(1, 31)]
    )
    assert collect_training_rows(filled.as_published(1)) == [(0, 30)]


@pytest.mark.parametrize("job", ["build_labels", "build_feature_store"])
def test_neither_store_is_published_if_one_fails(
    spark, filled, tmp_path, monkeypatch, job
):
    source = write_exports(tmp_path / "exports", "0", "32")
    mtimes_before = get_parquet_mtimes(filled.root)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, job, Mock(side_effect=InterruptedError))
        run_backfill(spark, source, filled.root, JUL, JUL)
    assert (
        get_version_numbers(filled) == (2, 2)
        and get_parquet_mtimes(filled.root) == mtimes_before
    )

    run_backfill(spark, source, filled.root, JUL, JUL, resume=True)
    assert get_version_numbers(filled) == (3, 3) and collect_training_rows(filled) == [
        (0, 32)
    ]


def test_batched_backfill_publishes_feature_tables_in_final_step(
    spark, mart, tmp_path, monkeypatch
):
    def resume_backfill():
        run_backfill(spark, source, mart.root, JUL, AUG, resume=True, months_per_step=1)

    source = write_exports(tmp_path / "exports", "0", "30")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "build_feature_store", Mock(side_effect=InterruptedError))
        resume_backfill()
    assert get_version_numbers(mart) == (1, 0) and get_completed_months(mart) == {JUL}
    resume_backfill()
    assert (
        get_version_numbers(mart) == get_version_numbers(mart.as_published(2)) == (2, 1)
    )
    resume_backfill()
    assert get_version_numbers(mart) == (2, 2)


@pytest.mark.parametrize("renames", [0, 1, 2, 7, 8, 24])
def test_rollback_of_both_stores_is_atomic_when_a_rename_fails(
    filled, monkeypatch, renames
):
    expected = read_snapshot_rows(filled.as_published(1 if renames else 2))
    original_rename = filesystem.rename
    remaining = [renames]

    def rename_or_interrupt(*args):
        if not remaining[0]:
            raise InterruptedError
        remaining[0] -= 1
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "rename", rename_or_interrupt)
        gold.roll_back_stores(filled, 1)
    assert read_snapshot_rows(filled) == expected
    filled.loan_versions.settle()
    filled.feature_versions.settle()
    assert {folder: read_parquet_rows(folder) for folder in expected} == expected


def test_cli_rolls_back_both_stores_and_csv_copy(spark, filled):
    main(["rollback", "1", "--both", "--root", filled.root], spark)
    assert get_version_numbers(filled) == (3, 3) and collect_training_rows(filled) == [
        (0, 30)
    ]
    assert read_csv(spark, filled.path("gold", "feature_store_csv")).first().age == "30"

    filled.loan_versions.roll_back(2)
    gold.roll_back_stores(filled, 3)
    assert get_version_numbers(filled) == (5, 3)


def test_neither_store_is_rolled_back_if_feature_version_is_corrupt_or_expired(filled):
    min(
        get_parquet_mtimes(filled.as_published(1).feature_store.snapshot().folder)
    ).unlink()
    with pytest.raises(CorruptSnapshotError):
        gold.roll_back_stores(filled, 1)
    filled.feature_versions.expire(keep=1)
    with pytest.raises(LookupError, match="has expired"):
        gold.roll_back_stores(filled, 1)
    assert get_version_numbers(filled) == (2, 2)


def test_concurrent_runs_on_different_stores_do_not_conflict(spark, filled):
    with filled.loan_run("slow") as run:
        run.silver_loans.drop([JUL])
        filled.features("bronze", "desks").replace(spark.range(2))
    assert get_version_numbers(filled) == (3, 3) and "desks" in filled.feature_names(
        "bronze"
    )


def test_feature_only_versions_do_not_block_loan_streaming(spark, mart):
    mart.features("bronze", "desks").replace(spark.range(1))
    mart.require_sole_loan_feed("label_stream")
    mart.loan_versions.note_started([str(JUL)])
    with pytest.raises(ValueError, match="already fed through ledger"):
        mart.require_sole_loan_feed("label_stream")


def test_export_with_trailing_commas_leaves_stores_unchanged(spark, filled, tmp_path):
    source = write_exports(tmp_path / "exports", "0", "32")
    rows_before = read_snapshot_rows(filled)
    loans_path = Path(source) / f"{schemas.LOANS}.csv"
    loans_path.write_text(loans_path.read_text().rstrip("\n") + ",\n")
    with pytest.raises(
        MalformedLimitError, match=f"1 of the 1 records of {schemas.LOANS}"
    ):
        main(
            [
                "backfill",
                "--root",
                filled.root,
                "--source",
                source,
                "--max-malformed",
                "0.5",
            ],
            spark,
        )
    assert read_snapshot_rows(filled) == rows_before
    assert row_multiset(
        filled.malformed_records.read().select("record_no", "problem")
    ) == {(1, "field_count"): 1}


@pytest.mark.parametrize("multi_line", [False, True])
def test_malformed_record_ratio_limit_is_inclusive(spark, mart, tmp_path, multi_line):
    first_field = '"two\nlines"' if multi_line else "one"
    (tmp_path / "desks.csv").write_text(
        f'a,b\n{first_field},1\nshort\n"stray"quote,3\n4,4\n5,5\n'
    )

    def make_export_folder(limit):
        return ExportFolder(
            spark, str(tmp_path), multi_line=multi_line, max_malformed=limit
        )

    with pytest.raises(MalformedLimitError, match="2 of the 5 records") as exc_info:
        land_features(mart, {"desks": make_export_folder(0.39).open("desks")})
    assert len(
        read_parquet_rows(str(exc_info.value).partition("see ")[2])
    ) == 2 and not mart.feature_names("bronze")
    with pytest.raises(MalformedLimitError, match="2 of the 5 records"):
        quarantine_malformed_records(mart, make_export_folder(0), "desks", "desks")
    assert land_features(mart, {"desks": make_export_folder(0.4).open("desks")}) == {
        "desks": 3
    }
    with pytest.raises(ValueError, match="share from 0 to 1"):
        make_export_folder(5)
