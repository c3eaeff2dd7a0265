"""Tests that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from creditmart import schemas
from creditmart.queries import audits
from creditmart.queries import inputs_sql as sql
from creditmart.reports import estimates
from creditmart.session import create_local_df
from tests.builders import row_multiset, get_physical_plan
from tests.compare import connect


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.1"


def test_distinct_borrower_estimates_are_within_five_percent(spark, folder):
    exact = connect(folder).execute(
        f"""SELECT period, count(*), count(DISTINCT customer_id), count(DISTINCT customer_id) FILTER (dpd >= 30)
            FROM (SELECT *, unnest([strftime(snapshot_date, '%Y-%m'), strftime(snapshot_date, '%Y'), 'all']) AS period
                  FROM ({sql.SILVER_LOANS}) WHERE customer_id IS NOT NULL) GROUP BY period"""
    )
    expected = {
        row[0]: (row[1], pytest.approx(row[2:], rel=0.05, abs=2))
        for row in exact.fetchall()
    }
    estimated = audits.approx_distinct_borrowers(spark, str(folder)).collect()
    assert {row[0]: (row[1], row[2:]) for row in estimated} == expected


def test_distinct_borrowers_handles_no_defaults_and_null_ids(spark):
    df = create_local_df(
        spark, [("a", 0), ("a", None), (None, 90)], "customer_id string, dpd int"
    )
    loans_df = df.withColumn("snapshot_date", lit("2024-03-01").cast("date"))
    assert set(row_multiset(estimates.distinct_borrowers(loans_df))) == {
        (period, 2, 1, 0) for period in ("2024-03", "2024", "all")
    }
    assert estimates.distinct_borrowers(loans_df.where("dpd > 99")).isEmpty()


def test_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    financials_pdf = connect(folder).execute(sql.SILVER_FINANCIALS).df()
    rows = audits.approx_financial_quantiles(spark, str(folder)).collect()
    assert len(rows) == 80
    for column, percentile, count, value in rows:
        values = financials_pdf[column].dropna().to_numpy(float)
        assert count == len(values) and value in values
        assert (
            np.mean(values < value) - 0.002
            <= percentile / 100
            <= np.mean(values <= value) + 0.002
        )


def test_percentiles_of_all_null_column_are_null(spark):
    df = create_local_df(spark, [(None, 5)], "none int, one int")
    assert set(
        row_multiset(estimates.estimate_quantiles(df, ["none", "one"], [1, 99]))
    ) == {
        *(("none", percentile, 0, None) for percentile in (1, 99)),
        *(("one", percentile, 1, 5.0) for percentile in (1, 99)),
    }


def test_percentiles_of_empty_input_are_null(spark):
    assert row_multiset(
        estimates.estimate_quantiles(
            create_local_df(spark, [], "none int"), ["none"], [50]
        )
    ) == {("none", 50, 0, None): 1}


def test_sketches_preserve_scan_parallelism_when_partitions_exceed_merge_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(estimates, "_FIRST_MERGES", 3)
    customer_id = when(col("id") % 4 == 0, "house").otherwise(col("id").cast("string"))
    df = spark.range(2000, numPartitions=20).withColumn("customer_id", customer_id)
    median_df = estimates.estimate_quantiles(df, ["id"], [50])
    heavy_hitters_df = estimates.heavy_customers(df)
    assert row_multiset(median_df) == {("id", 50, 2000, 999.0): 1} and row_multiset(
        heavy_hitters_df
    ) == {("house", 500, 2000): 1}
    assert "Coalesce" not in get_physical_plan(median_df) + get_physical_plan(
        heavy_hitters_df
    )


def test_detects_heavy_hitters_in_loans_and_clickstream(spark, folder):
    heavy_hitters = audits.approx_heavy_customers(spark, str(folder)).collect()
    for table in (schemas.LOANS, schemas.CLICKSTREAM):
        count_sql = f"SELECT customer_id, count(*) FROM {table} WHERE customer_id <> '' GROUP BY ALL"
        exact = dict(connect(folder).execute(count_sql).fetchall())
        total = sum(exact.values())
        estimated = {
            row.customer_id: row for row in heavy_hitters if row.table_name == table
        }
        assert (
            {key for key in exact if exact[key] >= 0.01 * total}
            <= estimated.keys()
            != set()
        )
        for key, row in estimated.items():
            assert row.total_rows == total and exact[key] >= 0.005 * total
            assert abs(row.estimated_rows - exact[key]) <= 0.001 * total


def test_detects_only_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    customer_id = (
        when(bucket < 10, "just enough")
        .when(bucket < 14, "too light")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(500_000, numPartitions=16).select(customer_id.alias("customer_id"))
    assert [row.customer_id for row in estimates.heavy_customers(df).collect()] == [
        "just enough"
    ]
    assert estimates.heavy_customers(df.where("customer_id = 'nobody'")).isEmpty()
