"""End-to-end tests of the datamart lifecycle through the CLI."""

import pytest

from creditmart import schemas
from creditmart.cli import main
from creditmart.plans.auditing import AUDITS
from creditmart.plans.datamart import Datamart
from creditmart.plans.reporting import REPORTS
from creditmart.streaming.loans import get_landed_loans_table, read_watch_list
from tests.builders import (
    attribute,
    row_multiset,
    get_parquet_mtimes,
    make_loan,
    write_csv_file,
)


@pytest.fixture(scope="module")
def source(data_dir, tmp_path_factory):
    exports_dir = tmp_path_factory.mktemp("exports")
    for name in (
        *schemas.SOURCE_COLUMNS,
        schemas.LOAN_REDELIVERY,
        schemas.FINANCIALS_UPDATE,
    ):
        (exports_dir / f"{name}.parquet").write_bytes(
            (data_dir / "sf0.001" / f"{name}.parquet").read_bytes()
        )
    return ["--source", str(exports_dir), "--format", "parquet"]


@pytest.fixture(scope="module")
def built(spark, source, tmp_path_factory):
    mart = Datamart(spark, str(tmp_path_factory.mktemp("mart")))
    main(["backfill", "--root", mart.root, *source], spark)
    return mart


def run(mart, *args):
    main([args[0], "--root", mart.root, *args[1:]], mart.spark)


def test_report_publishes_all_reports(built):
    with pytest.raises(LookupError, match="no boosted model"):
        run(built, "report", "score-reasons")
    run(built, "train", "boosted")
    run(built, "report", *REPORTS)
    assert all(built.table("reports", name).read().columns for name in REPORTS)


def test_audit_writes_all_audit_tables(mart, source):
    run(mart, "audit", *source, *AUDITS)
    assert all(mart.table("audits", name).read().columns for name in AUDITS)


def test_silver_and_quarantine_row_counts_sum_to_bronze(built):
    run(built, "quarantine")
    silver_count, bronze_count = (
        built.features(layer, schemas.ATTRIBUTES).read().count()
        for layer in ("silver", "bronze")
    )
    assert (
        0
        < built.quarantine(schemas.ATTRIBUTES).read().count()
        == bronze_count - silver_count
    )


def test_train_model_and_score(built, source, capsys):
    run(built, "train", "logistic")
    assert "auc" in capsys.readouterr().out
    run(built, "score", *source)
    assert (
        built.table("scores", schemas.FINANCIALS_UPDATE)
        .read()
        .where("score between 0 and 1")
        .count()
        > 0
    )
    with pytest.raises(ValueError, match="at least one default"):
        run(built, "train", "boosted", "--before", "2020-01-01")


def test_corrections_and_updates_propagate_to_gold_tables(built, source):
    run(built, "label", "--dpd", "60", "--mob", "3")
    run(built, "correct-loans", *source)
    label_counts = dict(built.label_store.read().groupBy("label_def").count().collect())
    loan_counts = dict(built.silver_loans.read().groupBy("mob").count().collect())
    assert label_counts == {"30dpd_6mob": loan_counts[6], "60dpd_3mob": loan_counts[3]}

    count_before = (
        built.feature_store.read().where("year(snapshot_date) = 2025").count()
    )
    run(built, "update-financials", *source)
    assert (
        built.feature_store.read().where("year(snapshot_date) = 2025").count()
        > count_before
    )
    run(built, "as-of", "2023-12-01")


def test_rollback_restores_version_and_expire_removes_old_versions(built, source):
    def read_layers(mart):
        return row_multiset(mart.silver_loans.read()), row_multiset(
            mart.label_store.read()
        )

    first_version = read_layers(built.at_version(1))
    run(built, "rollback", "1")
    assert read_layers(built) == first_version
    run(built, "correct-loans", *source)
    assert read_layers(built) != first_version
    assert (
        built.spark.read.parquet(built.silver_loans.path).count()
        == built.silver_loans.read().count()
    )
    run(built, "expire", "--keep", "2")
    run(built, "versions")
    assert (
        built.table("reports", "versions").read().select("version").distinct().count()
        == 2
    )


def test_financials_update_can_be_diffed_and_rolled_back(built):
    run(built, "feature-changes", "1")
    assert not built.table("reports", "feature_changes").read().isEmpty()
    run(built, "rollback", "--features", "1")
    run(built, "feature-changes", "1", "3")
    assert built.table("reports", "feature_changes").read().isEmpty()
    run(built, "expire", "--features", "--keep", "2")
    run(built, "versions", "--features")
    assert {
        row.version for row in built.table("reports", "versions").read().collect()
    } == {2, 3}


def test_missing_data_file_is_reported_and_repaired(built, source):
    min(get_parquet_mtimes(built.silver_loans.path)).unlink()
    with pytest.raises(SystemExit, match="damaged"):
        run(built, "verify")
    run(built, "repair", *source)
    assert built.table("reports", "damage").read().where("damaged").count() == 1


def test_land_export_handles_multiline_fields(mart, tmp_path, capsys):
    (tmp_path / "notes.csv").write_bytes(b'id,note\n1,"two\nlines"\n2\n')
    run(mart, "land-export", "notes", str(tmp_path / "notes.csv"))
    assert "quarantine" in capsys.readouterr().out
    assert mart.table("bronze", "numbered", "notes").read().first()[1:] == (
        1,
        "1",
        "two\nlines",
    )


def test_redeliver_features_and_erase_customers(built, source, tmp_path):
    write_csv_file(tmp_path / f"{schemas.ATTRIBUTES}.csv", [attribute()])
    run(built, "redeliver-features", "--source", str(tmp_path))
    assert built.features("silver", schemas.ATTRIBUTES).read().count() == 1
    run(built, "point-in-time")
    run(built, "erase", "2024-01-01", *source)
    assert (
        built.table("reports", "erasure")
        .read()
        .where("rows_erased > 0 and table_name like 'point%'")
        .count()
        == 1
    )


def test_land_validates_headers_and_ingests_deliveries(mart, tmp_path):
    write_csv_file(
        tmp_path / "in" / "north" / f"{schemas.ATTRIBUTES}.csv",
        [attribute()],
        ["customer_id", "age"],
    )
    run(mart, "land", str(tmp_path / "in"))
    header_report = mart.table("reports", "delivered_headers").read().first()
    assert header_report.missing_columns == "name,occupation,snapshot_date,ssn"
    assert mart.delivered_records.read().count() == 1


def test_backfill_deliveries_builds_datamart(mart, tmp_path):
    write_csv_file(
        tmp_path / "in" / "north" / f"{schemas.LOANS}.csv",
        [make_loan()],
        reversed(make_loan()),
    )
    write_csv_file(
        tmp_path / "in" / "south" / f"{schemas.LOANS}.csv",
        [make_loan(loan_id="L2")],
        list(make_loan())[:-1],
    )
    write_csv_file(
        tmp_path / "in" / "south" / f"{schemas.ATTRIBUTES}.csv", [attribute()]
    )
    run(
        mart,
        "backfill-deliveries",
        str(tmp_path / "in"),
        "--start",
        "2023-07-01",
        "--end",
        "2023-07-01",
    )
    assert [row.loan_id for row in mart.label_store.read().collect()] == ["L1"]
    assert [row.age for row in mart.feature_store.read().collect()] == [34]


def test_stream_processes_pending_inbox_files(mart, tmp_path):
    write_csv_file(
        tmp_path / "inbox" / "1.csv",
        [make_loan(overdue_amt="1000"), make_loan(loan_id="L2")],
    )
    run(mart, "stream", "watch-list", "--inbox", str(tmp_path / "inbox"))
    assert [row.loan_id for row in read_watch_list(mart).collect()] == ["L1"]


def test_stream_ingests_each_branch_file_exactly_once(mart, tmp_path):
    for branch in ("north", "south"):
        write_csv_file(
            tmp_path / "inbox" / branch / f"{schemas.LOANS}.csv",
            [make_loan(loan_id=branch)],
        )
        run(mart, "stream", "loan-files", "--inbox", str(tmp_path / "inbox"))
    ingested_rows = (
        get_landed_loans_table(mart).read().select("loan_id", "file_path").collect()
    )
    assert sorted(ingested_rows) == [
        (branch, f"{branch}/{schemas.LOANS}.csv") for branch in ("north", "south")
    ]
