"""Tests for atomic versioning of the customer tables. All data is synthetic, and files are deliberately corrupted."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from creditmart import filesystem, schemas
from creditmart.plans import erasure, gold, updates
from creditmart.plans.backfill import rebuild_features
from creditmart.plans.datamart import Datamart
from creditmart.plans.repair import repair
from creditmart.reports.changes import find_changed_keys
from creditmart.session import create_local_df
from creditmart.sources.csv import read_csv
from creditmart.sources.exports import ExportFolder
from creditmart.sources.receipts import CorruptSnapshotError
from creditmart.sources.tables import Table
from tests.builders import (
    attribute,
    row_multiset,
    click,
    get_parquet_mtimes,
    financial,
    get_physical_plan,
    make_string_df,
    write_csv_file,
)

EXPORTS = {
    schemas.ATTRIBUTES: [attribute()],
    schemas.FINANCIALS: [
        financial(),
        financial(customer_id="C2"),
        financial(customer_id="gone", credit_mix="Bad"),
    ],
    schemas.CLICKSTREAM: [click()],
}
UPDATE = [
    financial(snapshot_date="2025-01-01", interest_rate="9"),
    financial(customer_id="late", credit_mix="Bad"),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build version 1 from the exports, then merge a financials update to create version 2."""
    mart = Datamart(spark, str(tmp_path_factory.mktemp("built") / "mart"))
    rebuild_features(
        mart, {name: make_string_df(spark, rows) for name, rows in EXPORTS.items()}
    )
    assert updates.apply_financials_update(mart, make_string_df(spark, UPDATE)) == 2
    return mart


@pytest.fixture
def filled(built, mart):
    """Copy the prebuilt datamart so that none of its directories was created by this Spark application."""
    shutil.copytree(built.root, mart.root)
    return mart


def read_parquet_rows(directory):
    return sorted(
        str(row)
        for file in get_parquet_mtimes(directory)
        for row in pq.ParquetFile(file).read().to_pylist()
    )


def read_published_tables(mart):
    """Return each customer table's rows from the snapshot that the version references."""
    return {
        table.name: read_parquet_rows(table.snapshot().folder)
        for table in mart.customer_tables().values()
    }


def read_unversioned_tables(mart):
    """Return each table's rows as seen by an engine that ignores version metadata."""
    table_dirs = {
        file.parent.parent
        for layer in ("bronze", "silver", "gold")
        for file in get_parquet_mtimes(mart.path(layer))
    }
    return {
        str(table_dir.relative_to(mart.root)): read_parquet_rows(table_dir)
        for table_dir in table_dirs
    }


def collect_customer_ids(df):
    return sorted(row.customer_id for row in df.collect())


def test_update_creates_one_version_and_reuses_unchanged_tables(built):
    v1, v2 = built.feature_versions.kept()
    assert {name for name in v2.tables if v2.tables[name] != v1.tables.get(name)} == {
        "bronze/financials_updates/0",
        f"silver/features/{schemas.FINANCIALS}",
        "silver/financials_history",
        "gold/feature_store",
    }
    assert read_unversioned_tables(built) == read_published_tables(built)
    assert collect_customer_ids(built.feature_store.read()) == [
        "C1",
        "C2",
        "gone",
        "late",
    ]
    assert collect_customer_ids(built.at_feature_version(1).feature_store.read()) == [
        "C1",
        "C2",
        "gone",
    ]
    with pytest.raises(LookupError, match="has no table"):
        built.at_feature_version(1).financials_history.read()
    with pytest.raises(ValueError, match="cannot be written to"):
        gold.build_feature_store(built.at_feature_version(1))


def test_rebuild_interrupted_after_fitting_preserves_previous_vocabulary(
    spark, filled, monkeypatch
):
    mtimes_before = get_parquet_mtimes(filled.root)
    tables_before = read_published_tables(filled)
    new_exports = {
        schemas.FINANCIALS: [financial(credit_mix="Bad")],
        "desks": [{"desk": "1"}],
    }
    monkeypatch.setattr(gold, "assemble_features", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        rebuild_features(
            filled,
            {name: make_string_df(spark, rows) for name, rows in new_exports.items()},
        )
    assert (
        read_published_tables(filled) == tables_before
        and get_parquet_mtimes(filled.root) == mtimes_before
    )
    assert filled.feature_names("bronze") == sorted(EXPORTS)


def test_update_interrupted_before_publish_leaves_tables_unchanged(
    spark, filled, stop_before_publishing
):
    tables_before = read_published_tables(filled)
    with stop_before_publishing():
        updates.apply_financials_update(
            filled, make_string_df(spark, [financial(customer_id="later")])
        )
    assert (
        read_published_tables(filled)
        == read_unversioned_tables(filled)
        == tables_before
    )
    assert (
        len(filled.feature_versions.free()) == 4
        and not filled.feature_versions.unneeded()
    )


@pytest.mark.parametrize("renames", range(7))
def test_rollback_is_atomic_when_interrupted_at_any_rename(
    filled, monkeypatch, renames
):
    expected = read_published_tables(filled.at_feature_version(1 if renames else 2))
    original_rename = filesystem.rename
    remaining_renames = [renames]

    def rename_or_fail(*args):
        if not remaining_renames[0]:
            raise InterruptedError
        remaining_renames[0] -= 1
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "rename", rename_or_fail)
        filled.feature_versions.roll_back(1)
    assert read_published_tables(filled) == expected
    filled.feature_versions.settle()
    assert read_unversioned_tables(filled) == expected


def test_rollback_restores_vocabulary_and_csv_export_and_expiry_retains_them(
    spark, filled
):
    v2_tables = read_published_tables(filled)
    rebuild_features(
        filled,
        {schemas.FINANCIALS: make_string_df(spark, [financial(credit_mix="Bad")])},
    )
    assert (
        read_published_tables(filled)["gold/vocabulary"] != v2_tables["gold/vocabulary"]
        and not filled.merged_exports()
    )

    assert gold.roll_back_features(filled, 2) == 4
    expiry = filled.feature_versions.expire(keep=1)
    assert (expiry.versions, len(expiry.removed), len(expiry.left)) == ([1, 2, 3], 7, 2)
    assert read_published_tables(filled) == read_unversioned_tables(filled) == v2_tables
    assert collect_customer_ids(
        read_csv(spark, filled.path("gold", "feature_store_csv"))
    ) == ["C1", "C2", "gone", "late"]


def test_version_with_missing_files_cannot_be_read_or_restored(filled):
    table = filled.at_feature_version(1).feature_store
    min(get_parquet_mtimes(table.snapshot().folder)).unlink()
    for operation in (table.read, lambda: gold.roll_back_features(filled, 1)):
        with pytest.raises(CorruptSnapshotError):
            operation()


def test_legacy_unversioned_tables_can_be_read_but_not_replaced(spark, mart):
    table = mart.features("bronze", "desks")
    Table(spark, table.path).replace(spark.range(3))
    with pytest.raises(FileExistsError, match="no version names"):
        table.replace(spark.range(1))
    assert mart.feature_names("bronze") == ["desks"] and table.read().count() == 3


def test_repair_replays_financials_updates(spark, filled, tmp_path):
    backdated = [
        financial(snapshot_date="2024-01-01", interest_rate="5"),
        financial(customer_id="C2", num_of_loan="1"),
    ]
    updates.apply_financials_update(filled, make_string_df(spark, backdated))
    for name, rows in (EXPORTS | {schemas.FINANCIALS_UPDATE: backdated}).items():
        write_csv_file(tmp_path / "exports" / f"{name}.csv", rows)
    tables_before = read_published_tables(filled)
    intact_path = filled.merged_export(0).path
    for table in filled.customer_tables().values():
        if table.path != intact_path:
            min(get_parquet_mtimes(table.path)).unlink()

    assert (
        repair(filled, ExportFolder(spark, str(tmp_path / "exports")))
        .where("damaged")
        .count()
        == len(tables_before) - 1
    )
    assert (
        read_published_tables(filled)
        == read_unversioned_tables(filled)
        == tables_before
        and filled.feature_versions.version().number == 3
    )


def test_erasure_applies_to_all_restorable_versions(spark, filled):
    filled.feature_versions.roll_back(1)
    versions_before = [
        read_published_tables(filled.at_feature_version(version))
        for version in (1, 2, 3)
    ]
    erasure.erase_customers(
        filled,
        make_string_df(spark, [{"customer_id": "gone"}, {"customer_id": "late"}]),
    )

    def exclude_erased(rows):
        return [row for row in rows if "'gone'" not in row and "'late'" not in row]

    for version, tables in enumerate(versions_before, 1):
        assert read_published_tables(filled.at_feature_version(version)) == {
            name: exclude_erased(rows) for name, rows in tables.items()
        }
    assert read_parquet_rows(filled.root) == exclude_erased(
        read_parquet_rows(filled.root)
    )
    assert not any(
        b"gone" in file.read_bytes()
        for file in Path(filled.root).rglob("*")
        if file.is_file()
    )


def test_detects_changed_columns_regardless_of_row_order_without_join(spark):
    before = [
        ("same", 1, None),
        ("swapped", 1, 2),
        ("twice", 1, 1),
        ("twice", 2, 2),
        ("lost", 1, 1),
        (None, 1, None),
    ]
    after = [
        ("same", 1, None),
        ("swapped", 2, 1),
        ("twice", 2, 2),
        ("twice", 1, 1),
        ("new", None, None),
        (None, 1, 0),
    ]
    snapshots = (before + [("doubled", 1, 1)], after + [("doubled", 1, 1)] * 2)
    changes_df = find_changed_keys(
        *(
            create_local_df(spark, rows, "id string, a int, `b.c` int")
            for rows in snapshots
        ),
        "id",
    )
    assert set(row_multiset(changes_df)) == {
        ("swapped", "changed", 1, 1, "a,b.c"),
        ("lost", "removed", 1, 0, "a,b.c"),
        ("new", "added", 0, 1, "a,b.c"),
        ("doubled", "changed", 1, 2, "a,b.c"),
        (None, "changed", 1, 1, "b.c"),
    }
    assert "Join" not in get_physical_plan(changes_df)
