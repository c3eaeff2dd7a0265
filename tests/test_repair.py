"""Tests for corruption detection and repair, using synthetic rows and deliberately corrupted files."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from creditmart import schemas
from creditmart.cli import main
from creditmart.functions.delinquency import LabelDefinition
from creditmart.plans import gold, updates
from creditmart.plans.backfill import run_backfill
from creditmart.plans.datamart import Datamart
from creditmart.plans.repair import repair, verify_integrity
from creditmart.sources.exports import ExportFolder
from creditmart.sources.receipts import CorruptSnapshotError, RowMismatchError
from tests.builders import (
    attribute,
    click,
    get_parquet_mtimes,
    financial,
    make_loan,
    make_string_df,
    write_csv_file,
)

JUL, AUG, SEP = (date(2023, month, 1) for month in (7, 8, 9))


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a datamart with a corrected July, an uncorrected August, an empty September and two label definitions."""
    base_dir = tmp_path_factory.mktemp("built")
    tables = {
        schemas.LOANS: [
            make_loan(),
            make_loan(loan_id="L2"),
            make_loan(loan_id="august-loan", snapshot_date="2023-08-01"),
        ],
        schemas.ATTRIBUTES: [attribute()],
        schemas.FINANCIALS: [
            financial(),
            financial(customer_id="C2", credit_mix="Bad"),
        ],
        schemas.CLICKSTREAM: [click(), click(fe_1="7", snapshot_date="2024-05-01")],
    }
    for name, rows in tables.items():
        write_csv_file(base_dir / "exports" / f"{name}.csv", rows)
    mart = Datamart(spark, str(base_dir / "mart"))
    run_backfill(spark, str(base_dir / "exports"), mart.root, JUL, SEP)
    gold.build_labels(mart, [JUL], LabelDefinition(60, 6))
    for correction in (make_loan(overdue_amt="1000"), make_loan(loan_id="late")):
        updates.merge_loan_corrections(mart, make_string_df(spark, [correction]), [JUL])
    return base_dir


@pytest.fixture
def exports(spark, built, tmp_path):
    """Copy the prebuilt datamart to the ``mart`` fixture's location and return its export folder."""
    shutil.copytree(built, tmp_path, dirs_exist_ok=True)
    return ExportFolder(spark, str(tmp_path / "exports"))


def get_layer_mtimes(mart):
    return {
        file: mtime
        for layer in ("bronze", "silver", "gold")
        for file, mtime in get_parquet_mtimes(mart.path(layer)).items()
    }


def read_layer_rows(mart):
    """Return all bronze, silver and gold rows as sorted strings, each with its directory and non-null columns."""
    rows = (
        (file.parent, row)
        for file in get_layer_mtimes(mart)
        for row in pq.ParquetFile(file).read().to_pylist()
    )
    return sorted(
        f"{folder} {[field for field in row.items() if field[1] is not None]}"
        for folder, row in rows
    )


def damaged(report_df):
    return {row[:3] for row in report_df.collect() if row.damaged}


def test_repair_rebuilds_only_snapshots_with_missing_corrupt_or_unexpected_files(
    mart, exports
):
    rows_before = read_layer_rows(mart)
    labels = mart.labels(LabelDefinition())
    for table in (mart.bronze_loans, mart.silver_loans, labels):
        min(get_parquet_mtimes(table.snapshots()[JUL].folder)).unlink()
        with pytest.raises(CorruptSnapshotError):
            table.read([JUL])
    truncated_file = min(
        get_parquet_mtimes(mart.features("silver", schemas.FINANCIALS).path)
    )
    truncated_file.write_bytes(
        truncated_file.read_bytes()[: truncated_file.stat().st_size // 2]
    )
    # Keep the file's name and size and delete its CRC sidecar, so a normal read cannot detect the change.
    tampered_file = min(get_parquet_mtimes(labels.snapshots()[AUG].folder))
    tampered_file.write_bytes(
        tampered_file.read_bytes().replace(b"august-loan", b"forged-loan")
    )
    tampered_file.with_name(f".{tampered_file.name}.crc").unlink()
    assert labels.read([AUG]).first().loan_id == "forged-loan"
    shutil.copy(tampered_file, labels.snapshots()[SEP].folder)
    corrupt_file = min(
        get_parquet_mtimes(mart.features("bronze", schemas.ATTRIBUTES).path)
    )
    corrupt_file.write_bytes(corrupt_file.read_bytes()[::-1])
    mtimes_before = get_layer_mtimes(mart)

    assert damaged(repair(mart, exports)) == {
        ("bronze", "loan_daily", str(JUL)),
        ("silver", "loan_daily", str(JUL)),
        *(("gold", "label_store", str(month)) for month in (JUL, AUG, SEP)),
        ("silver", schemas.FINANCIALS, "all"),
        ("bronze", schemas.ATTRIBUTES, "all"),
    }
    assert (
        read_layer_rows(mart) == rows_before
        and mart.loan_versions.version().number == 4
    )
    assert (
        len(
            {
                file.parent
                for file, _ in mtimes_before.items() ^ get_layer_mtimes(mart).items()
            }
        )
        == 7
    )
    assert mart.at_version(1).bronze_loans.read().count() == 3
    assert damaged(verify_integrity(mart)) == set()


def test_repair_restores_all_layers_from_exports_and_stored_corrections(mart, exports):
    rows_before = read_layer_rows(mart)
    for file in (
        get_layer_mtimes(mart).keys()
        - get_parquet_mtimes(mart.loan_corrections.path).keys()
    ):
        file.unlink()
    corrupt_snapshots = damaged(repair(mart, exports))
    assert {
        ("gold", "vocabulary", "all"),
        ("gold", "label_store/60dpd_6mob", str(JUL)),
    } < corrupt_snapshots
    assert read_layer_rows(mart) == rows_before and not any(
        snapshot == str(SEP) for _, _, snapshot in corrupt_snapshots
    )


def test_repair_restores_corrections_from_silver_without_exports(spark, mart, exports):
    rows_before = read_layer_rows(mart)
    shutil.rmtree(mart.loan_corrections.path)
    assert damaged(repair(mart, ExportFolder(spark, "nowhere"))) == {
        ("silver", "loan_corrections", str(JUL))
    }
    assert read_layer_rows(mart) == rows_before


def test_repair_rejects_modified_source(mart, exports):
    write_csv_file(
        Path(exports.path) / f"{schemas.LOANS}.csv",
        [make_loan(), make_loan(loan_id="L2", balance="1")],
    )
    write_csv_file(
        Path(exports.path) / f"{schemas.ATTRIBUTES}.csv", [attribute(age="35")]
    )
    for table in (mart.bronze_loans, mart.features("bronze", schemas.ATTRIBUTES)):
        min(get_parquet_mtimes(table.path)).unlink()
    mtimes_before = get_parquet_mtimes(mart.root)
    with pytest.raises(RowMismatchError):
        repair(mart, exports)
    assert get_parquet_mtimes(mart.root) == mtimes_before


def test_repair_restores_bronze_without_erased_customers(spark, mart, exports):
    path_args = ["--root", mart.root, "--source", exports.path]
    main(["erase", "2023-06-01", *path_args], spark)
    rows_before = read_layer_rows(mart)
    assert not any("'C2'" in row for row in rows_before)
    min(get_parquet_mtimes(mart.features("bronze", schemas.FINANCIALS).path)).unlink()
    with pytest.raises(RowMismatchError):
        repair(mart, exports)

    min(get_parquet_mtimes(mart.bronze_loans.path)).unlink()
    main(["repair", "--erased-before", "2023-06-01", *path_args], spark)
    assert read_layer_rows(mart) == rows_before
