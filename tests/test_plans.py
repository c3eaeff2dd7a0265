"""Tests for the physical plan properties that the reports need in order to scale."""

import re
from datetime import date

import pytest

from creditmart import schemas
from creditmart.plans import updates
from creditmart.plans.backfill import backfill_deliveries, backfill_labels
from creditmart.queries import audits, deliveries, inputs, layers, portfolio, steps
from creditmart.streaming.loans import filter_new_rows
from tests.builders import make_loan, get_physical_plan, make_string_df

# Maximum number of shuffles allowed for each query.
EXPECTED_SHUFFLES = {
    steps.days_past_due: 0,
    steps.label_definition: 0,
    deliveries.csv_scan: 0,
    deliveries.csv_header_check: 0,
    deliveries.csv_schema_inference: 1,
    layers.clickstream_sum: 1,
    layers.clickstream_trailing_sums: 2,
    audits.unlabelled_loans: 1,
    portfolio.loan_panel: 1,
    portfolio.loan_panel_gaps: 1,
    portfolio.roll_rates: 3,
    portfolio.balance_reconciliation: 2,
    portfolio.delinquency_episodes: 2,
    portfolio.vintage_curves: 3,
    portfolio.top_overdue_customers: 3,
}


@pytest.fixture
def source(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
def test_plan_has_single_scan_bounded_shuffles_and_no_python_udfs(spark, source, query):
    plan = get_physical_plan(query(spark, source))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") <= EXPECTED_SHUFFLES[query]
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (portfolio.loan_panel_gaps, "loan_id,snapshot_date"),
        (portfolio.roll_rates, "loan_id,due_amt,overdue_amt,snapshot_date"),
        (audits.unlabelled_loans, "loan_id,installment_num,snapshot_date"),
        (audits.snapshot_calendar, "snapshot_date"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_scan_prunes_unused_columns(spark, source, query, columns):
    scanned_columns = re.search(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(query(spark, source))
    )[1]
    assert re.sub(r"#\d+", "", scanned_columns) == columns


def test_snapshot_filter_parses_date_once(spark, source):
    assert (
        get_physical_plan(steps.snapshot_filter(spark, source)).count("regexp_extract")
        == 1
    )


def test_roll_rates_shuffle_loans_once(spark, source):
    assert (
        get_physical_plan(portfolio.roll_rates(spark, source)).count(
            "hashpartitioning(loan_id"
        )
        == 1
    )


def test_small_corrections_merge_scans_existing_loans_once_without_shuffling_them_by_key(
    spark, mart, monkeypatch
):
    months = [date(2023, 7, 1)]
    plans = []
    original_grouped_by_month = updates.grouped_by_month
    backfill_labels(
        mart,
        make_string_df(spark, [make_loan(loan_id="fixed"), make_loan(loan_id="kept")]),
        months,
    )
    monkeypatch.setattr(
        updates,
        "grouped_by_month",
        lambda df: plans.append(get_physical_plan(df)) or original_grouped_by_month(df),
    )
    updates.merge_loan_corrections(
        mart, make_string_df(spark, [make_loan(loan_id="fixed")]), months
    )
    # Existing loans are scanned once and corrections twice. Only the correction keys are shuffled.
    assert (
        plans[0].count("FileScan") == 3
        and plans[0].count("Exchange hashpartitioning") == 1
    )
    assert re.search("BroadcastHashJoin.*LeftAnti", plans[0])


def test_small_late_batch_filters_existing_digests_before_shuffle(spark):
    existing_df = spark.range(10_000_000).selectExpr("id as digest")
    new_df = filter_new_rows(
        spark.range(9_999_999, 10_000_001).selectExpr("id as digest"), existing_df
    )
    semi_join_subplan = get_physical_plan(new_df).partition("LeftSemi, BuildRight")[2]
    assert (
        "Range (0, 10000000" in semi_join_subplan
        and "hashpartitioning" not in semi_join_subplan
    )
    assert new_df.collect() == [(10_000_000,)]


def test_datamart_backfill_reads_source_files_once(spark, mart, source):
    files_df = inputs.read_raw(spark, source, schemas.DELIVERIES)
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(batch.num_rows)
            yield batch

    backfill_deliveries(
        mart, files_df.mapInArrow(count_reads, files_df.schema), inputs.MONTHS[:2]
    )
    assert read_count.value == files_df.count()


def test_models_and_default_rates_use_full_feature_store(spark, source):
    features_df = inputs.build_both_stores(spark, source).feature_store.read()
    assert (
        len(features_df.columns) == 43
        and not features_df.where("fe_20 is not null").isEmpty()
    )
