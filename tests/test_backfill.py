"""End-to-end backfill tests: reruns, incremental loads and resuming after a failure."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from creditmart import schemas
from creditmart.functions.delinquency import LabelDefinition
from creditmart.operators.columns import MissingColumnsError, as_text
from creditmart.plans import bronze, gold, silver
from creditmart.plans.backfill import run_backfill, backfill_labels
from creditmart.plans.datamart import Datamart
from creditmart.sources.csv import read_csv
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

JUL, AUG, SEP, OCT = (date(2023, month, 1) for month in (7, 8, 9, 10))
MONTHS = [JUL, AUG, SEP, OCT]

# August has no rows, and September has rows but no labels.
LOANS = [
    make_loan(loan_id="late", overdue_amt="1000"),
    make_loan(loan_id="late", overdue_amt="1000"),
    make_loan(loan_id=None, customer_id=' C"1, '),
    make_loan(loan_id="young", installment_num="5", snapshot_date="2023-09-01"),
    make_loan(loan_id="october", snapshot_date="2023-10-1 08:00"),
    make_loan(loan_id="mid-month", snapshot_date="2023-07-15"),
    make_loan(loan_id="undated", snapshot_date="pending"),
]
EXPECTED_LABELS = {
    ("late", "C1", 1, "30dpd_6mob", JUL): 2,
    (None, ' C"1, ', 0, "30dpd_6mob", JUL): 1,
    ("october", "C1", 0, "30dpd_6mob", OCT): 1,
}


@pytest.fixture
def exports(tmp_path):
    tables = {
        schemas.LOANS: LOANS,
        schemas.ATTRIBUTES: [
            attribute(name="Two\nLines"),
            attribute(customer_id="C2", age="900"),
        ],
        schemas.FINANCIALS: [financial()],
        schemas.CLICKSTREAM: [
            click(),
            click(fe_1="7", snapshot_date="2024-05-01"),
            click(customer_id="C3"),
        ],
        "branch_targets": [{"desk": "007"}],
    }
    for name, rows in tables.items():
        write_csv_file(tmp_path / "exports" / f"{name}.csv", rows, reversed(rows[0]))
    return tmp_path / "exports"


def read_layers(mart):
    return [
        row_multiset(table.read())
        for table in (mart.bronze_loans, mart.silver_loans, mart.label_store)
    ]


def test_backfill_builds_all_layers_and_is_idempotent(spark, exports, mart):
    report = run_backfill(
        spark, str(exports), mart.root, "2023-07-20", "2023-10-01", multi_line=True
    )

    counts = {
        (row.layer, row.table_name, row.snapshot): row.row_count
        for row in report.row_counts.collect()
    }
    for layer, table, expected in (
        ("bronze", "loan_daily", [3, 0, 1, 1]),
        ("silver", "loan_daily", [3, 0, 1, 1]),
        ("gold", "label_store", [3, 0, 0, 1]),
    ):
        assert [counts.pop((layer, table, str(month))) for month in MONTHS] == expected
    assert {key[:2]: count for key, count in counts.items()} == {
        ("bronze", schemas.ATTRIBUTES): 2,
        ("bronze", schemas.FINANCIALS): 1,
        ("bronze", schemas.CLICKSTREAM): 3,
        ("bronze", "branch_targets"): 1,
        ("silver", schemas.ATTRIBUTES): 1,
        ("silver", schemas.FINANCIALS): 1,
        ("silver", schemas.CLICKSTREAM): 3,
        ("silver", schemas.LATEST_CLICKS): 2,
        ("silver", "branch_targets"): 1,
        ("gold", "feature_store"): 2,
    }
    assert [
        (row.row_no, row.loan_id, row.total_rows)
        for row in report.label_preview.collect()
    ] == [
        (1, "late", 4),
        (2, "late", 4),
        (3, None, 4),
        (4, "october", 4),
    ]
    assert row_multiset(mart.label_store.read()) == EXPECTED_LABELS
    assert row_multiset(mart.features("silver", "branch_targets").read()) == {
        ("007",): 1
    }
    assert row_multiset(
        mart.feature_store.read().select("customer_id", "age", "fe_1")
    ) == {("C1", 34, 7): 1, ("C3", None, 1): 1}
    exported_df = read_csv(spark, mart.path("gold", "feature_store_csv"))
    assert row_multiset(exported_df) == row_multiset(as_text(mart.feature_store.read()))

    before = read_layers(mart), row_multiset(mart.feature_store.read())
    run_backfill(spark, str(exports), mart.root, JUL, OCT, multi_line=True)
    assert (read_layers(mart), row_multiset(mart.feature_store.read())) == before

    as_of_df = gold.build_feature_store_as_of(mart, date(2024, 4, 30))
    assert row_multiset(as_of_df.select("customer_id", "fe_1")) == {
        ("C1", 1): 1,
        ("C3", 1): 1,
    }


def test_backfill_writes_nothing_if_an_export_is_incomplete(spark, exports, tmp_path):
    root = tmp_path / "mart"
    write_csv_file(
        exports / f"{schemas.CLICKSTREAM}.csv",
        [click()],
        ["customer_id", "snapshot_date"],
    )
    with pytest.raises(MissingColumnsError, match="fe_1"):
        run_backfill(spark, str(exports), str(root))
    with pytest.raises(FileNotFoundError, match=schemas.LOANS):
        run_backfill(spark, str(exports), str(root), source_format="parquet")
    assert not root.exists()


def test_full_backfill_matches_incremental_monthly_runs(spark, mart, tmp_path):
    raw_df = make_string_df(spark, LOANS)
    backfill_labels(mart, raw_df, MONTHS)
    incremental_mart = Datamart(spark, str(tmp_path / "singly"))
    for month in reversed(MONTHS):
        mtimes_before = get_parquet_mtimes(f"{incremental_mart.root}/gold")
        backfill_labels(incremental_mart, raw_df, [month])
        assert (
            mtimes_before.items()
            <= get_parquet_mtimes(f"{incremental_mart.root}/gold").items()
        )
    assert read_layers(incremental_mart) == read_layers(mart)


def test_rerun_without_rows_clears_month_partition_in_all_layers(spark, mart):
    backfill_labels(mart, make_string_df(spark, LOANS), MONTHS)
    backfill_labels(
        mart,
        make_string_df(
            spark, [make_loan(snapshot_date="2023-10-01", loan_id="not asked for")]
        ),
        [JUL],
    )
    assert [sorted(row[0] for row in layer) for layer in read_layers(mart)] == [
        ["october", "young"]
    ] * 2 + [["october"]]


def test_label_definitions_do_not_overwrite_each_other(spark, mart):
    backfill_labels(mart, make_string_df(spark, LOANS), MONTHS)
    gold.build_labels(mart, MONTHS, LabelDefinition(60, 5))
    gold.build_labels(mart, MONTHS)
    assert row_multiset(mart.label_store.read()) == EXPECTED_LABELS | {
        ("young", "C1", 0, "60dpd_5mob", SEP): 1
    }
    assert mart.label_definitions() == [LabelDefinition(30, 6), LabelDefinition(60, 5)]


def test_rerun_rebuilds_labels_for_all_definitions(spark, mart):
    backfill_labels(mart, make_string_df(spark, LOANS), MONTHS)
    gold.build_labels(mart, [JUL], LabelDefinition(60, 6))
    backfill_labels(
        mart,
        make_string_df(
            spark,
            [make_loan(overdue_amt="3000"), make_loan(snapshot_date="2023-10-01")],
        ),
        [JUL, OCT],
    )
    assert row_multiset(
        mart.label_store.read().select("label_def", "snapshot_date", "label")
    ) == {
        ("30dpd_6mob", JUL, 1): 1,
        ("60dpd_6mob", JUL, 1): 1,
        ("30dpd_6mob", OCT, 0): 1,
    }


def test_silver_tables_exclude_pii_columns(spark, mart):
    pii = {"name": "Made Up", "ssn": "000-00-0000"}
    tables = {
        "update": attribute(),
        schemas.FINANCIALS: financial(**pii),
        schemas.CLICKSTREAM: click(**pii),
    }
    bronze.land_features(
        mart, {name: make_string_df(spark, [row]) for name, row in tables.items()}
    )
    assert len(silver_tables := silver.build_features(mart)) == 4
    assert not any(
        pii.keys() & mart.features("silver", name).read().columns
        for name in silver_tables
    )


def inject_failure_after(monkeypatch, module, job, month):
    """Patch a job to write incorrect rows for a month and then fail, simulating a run killed midway."""
    original_job = getattr(module, job)

    def run_then_fail(mart, *args):
        original_job(mart, *args)
        months = args[-1] if job == "land_loans" else args[0]
        if month in months:
            overrides = {"snapshot_date": lit(month), "label": lit(1)}
            partial_df = mart.silver_loans.read().limit(1).withColumns(overrides)
            mart.labels(LabelDefinition()).replace(partial_df, [month])
            raise InterruptedError

    monkeypatch.setattr(module, job, run_then_fail)


@pytest.mark.parametrize(
    ("module", "job"),
    [(bronze, "land_loans"), (silver, "build_loans"), (gold, "build_labels")],
)
def test_interrupted_run_resumes_without_rewriting_completed_months(
    spark, mart, monkeypatch, module, job
):
    def run():
        return backfill_labels(
            mart, make_string_df(spark, LOANS), MONTHS, resume=True, months_per_step=2
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after(patch, module, job, SEP)
        run()
    july_mtimes = {
        file: mtime
        for file, mtime in get_parquet_mtimes(mart.root).items()
        if str(JUL) in str(file)
    }

    assert run() == [SEP, OCT]
    assert row_multiset(mart.label_store.read()) == EXPECTED_LABELS
    final_mtimes = get_parquet_mtimes(mart.root)
    assert july_mtimes and july_mtimes.items() <= final_mtimes.items()
    assert run() == []
    assert get_parquet_mtimes(mart.root) == final_mtimes


def test_interrupted_rerun_is_not_treated_as_complete(spark, mart, monkeypatch):
    raw_df = make_string_df(spark, LOANS)
    backfill_labels(mart, raw_df, MONTHS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after(patch, silver, "build_loans", JUL)
        backfill_labels(mart, raw_df, [JUL, AUG], months_per_step=1)
    assert backfill_labels(mart, raw_df, MONTHS, resume=True) == [JUL, AUG]
    assert row_multiset(mart.label_store.read()) == EXPECTED_LABELS
