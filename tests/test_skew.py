"""Tests that skew-resistant operators match their standard equivalents and distribute hot keys across tasks."""

import random
from collections import Counter
from datetime import date
from functools import reduce
from itertools import accumulate

import pytest
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id, when

from creditmart.operators import joins
from creditmart.operators.joins import salted_join, salted_anti_join
from creditmart.operators.loans import filter_to_months, build_loan_panel, clean_loans
from creditmart.operators.ranking import latest_row, top_n_per_group, with_running_total
from creditmart.session import create_local_df
from tests.builders import row_multiset, make_loan, get_physical_plan, make_string_df


def make_join_input(spark, value_col, key_counts):
    rows = [(key, i % 7) for key, count in key_counts.items() for i in range(count)]
    return create_local_df(spark, rows, f"key string, {value_col} int")


@pytest.fixture
def sides(spark):
    return [
        make_join_input(
            spark,
            "a",
            {
                "hot in a": 90,
                "hot in b": 2,
                "only a": 60,
                "both": 9,
                "cold": 1,
                None: 70,
            },
        ),
        make_join_input(
            spark,
            "b",
            {
                "hot in a": 2,
                "hot in b": 80,
                "only b": 50,
                "both": 8,
                "cold": 1,
                None: 3,
            },
        ),
        make_join_input(
            spark, "c", {"hot in a": 1, "only b": 1, "only c": 40, "cold": 2, None: 1}
        ),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("rows_per_task", [3, 10_000])
def test_salted_join_matches_standard_join(sides, how, rows_per_task):
    expected_df = reduce(
        lambda left_df, right_df: left_df.join(right_df, "key", how), sides
    )
    salted_df = salted_join(sides, ["key"], how, rows_per_task)
    assert salted_df.columns == expected_df.columns
    assert row_multiset(salted_df) == row_multiset(expected_df)


def test_salted_join_handles_hot_keys_beyond_broadcast_limit(sides, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    assert row_multiset(salted_join(sides[:2], ["key"], "full", 3)) == row_multiset(
        sides[0].join(sides[1], "key", "full")
    )


def test_salted_joins_support_composite_keys(spark):
    left_df = create_local_df(
        spark, [("x", 1)] * 30 + [("x", None)] * 30 + [("x", 2)], "id string, month int"
    )
    right_df = create_local_df(
        spark,
        [("x", 1, "r"), ("x", None, "n"), ("y", 1, "y")],
        "id string, month int, note string",
    )
    keys = ["id", "month"]
    assert row_multiset(
        salted_join([left_df, right_df], keys, "full", 4)
    ) == row_multiset(left_df.join(right_df, keys, "full"))
    assert row_multiset(salted_anti_join(left_df, right_df.union(right_df), keys)) == {
        ("x", None): 30,
        ("x", 2): 1,
    }


@pytest.mark.parametrize("hot_key", ["house", None])
def test_salted_join_distributes_duplicate_hot_key_rows_across_partitions(
    spark, hot_key
):
    key_col = (
        when(col("id") % 3 == 0, lit(hot_key))
        .otherwise(col("id").cast("string"))
        .alias("key")
    )
    left_df = spark.range(30_000, numPartitions=64).select(key_col)
    right_df = spark.range(1).select(lit("house").alias("key"), lit(1).alias("found"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined_df = salted_join([left_df, right_df], ["key"], "full", rows_per_task=100)
        hot_key_df = joined_df.select("key", spark_partition_id().alias("task")).where(
            col("key").eqNullSafe(hot_key)
        )
        partition_sizes = Counter(row.task for row in hot_key_df.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert partition_sizes.total() == 10_000
    assert max(partition_sizes.values()) < 3_500


@pytest.mark.parametrize("one_task_rows", [7, 1000])
def test_running_total_matches_sequential_sum(spark, one_task_rows):
    rng = random.Random(3)
    group_sizes = {"big": 90, "small": 3, None: 20}
    rows = [
        (group, value, rng.randint(0, 5))
        for group, size in group_sizes.items()
        for value in range(size)
    ]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "name string, value int, weight int"
    )
    totals_df = with_running_total(
        df, ["name"], [desc("value")], col("weight"), one_task_rows
    )
    assert totals_df.columns == [*df.columns, "weight_before", "weight_in_all"]
    sorted_rows = totals_df.orderBy(desc("value")).collect()
    for group in group_sizes:
        *prefix_sums, group_total = accumulate(
            (weight for name, _, weight in reversed(rows) if name == group), initial=0
        )
        assert [row[3:] for row in sorted_rows if row.name == group] == [
            (total, group_total) for total in prefix_sums
        ]


def test_running_total_without_group_keys(spark):
    totals_df = with_running_total(
        spark.range(50), [], [asc("id")], lit(2), one_task_rows=7
    )
    assert set(row_multiset(totals_df)) == {(i, 2 * i, 100) for i in range(50)}


def test_latest_row_selects_one_intact_row_regardless_of_input_order(spark):
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    rows = [
        *[
            ("a", 9, 9, january),
            ("a", 1, None, march),
            ("a", None, 5, march),
            ("a", 9, 9, None),
        ],
        *[("b", None, 1, None), ("b", -1, None, None)],
        *[(None, 1, 1, january), (None, 1, 2, january)],
    ]
    for input_rows in (rows, rows[::-1] * 3):
        df = create_local_df(
            spark, input_rows, "customer_id string, x int, y int, snapshot_date date"
        )
        assert row_multiset(latest_row(df)) == {
            ("a", 1, None, march): 1,
            ("b", -1, None, None): 1,
            (None, 1, 2, january): 1,
        }


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", col("id") % 2)
    plan = get_physical_plan(top_n_per_group(df, ["key"], [desc("id")], 20, "place"))
    assert plan.index("Exchange") < plan.index("20, Partial")


def test_projected_panel_selects_same_rows_as_full_panel(spark):
    conflicting_rows = [
        make_loan(
            customer_id=customer, overdue_amt=overdue, due_amt=due, balance=balance
        )
        for customer, overdue, due, balance in (
            ("C9", "0", "1000", "9"),
            ("C9", "500", "0", "8"),
            ("C1", "900", "1000", "1"),
            ("C1", "800", "1000", "7"),
            (None, "950", "1000", "6"),
        )
    ]
    silver_df = clean_loans(
        filter_to_months(
            make_string_df(spark, [*conflicting_rows, make_loan(loan_id=None)]),
            [date(2023, 7, 1)],
        )
    )
    full_df = build_loan_panel(silver_df)
    assert row_multiset(full_df.select("customer_id", "balance")) == {("C1", 1.0): 1}
    for columns in (["dpd"], ["customer_id"], ["balance", "dpd"]):
        assert row_multiset(build_loan_panel(silver_df, *columns)) == row_multiset(
            full_df.select("loan_id", "snapshot_date", *columns)
        )
