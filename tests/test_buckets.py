"""Tests for silver tables bucketed by customer and the feature store joined from them. All customers are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from creditmart import schemas
from creditmart.operators.features import assemble_features, assemble_from_buckets
from creditmart.operators.joins import bucketed_full_join
from creditmart.plans import gold, updates
from creditmart.plans.backfill import rebuild_features
from creditmart.plans.datamart import Datamart
from tests.builders import (
    attribute,
    row_multiset,
    click,
    financial,
    get_physical_plan,
    make_string_df,
)


@pytest.fixture(scope="module")
def bucketed(spark, tmp_path_factory):
    """Build a bucketed datamart whose financials are skewed towards a house account.

    The tables have partially overlapping customers, and each includes duplicate and null ids.
    """

    def make_df(make_row, start_id, *extra_rows):
        ids = [*(f"C{i}" for i in range(start_id, start_id + 30)), "C25", "house", None]
        return make_string_df(
            spark,
            [*(make_row(customer_id=customer_id) for customer_id in ids), *extra_rows],
        )

    skewed_rows = (
        financial(customer_id="house", annual_income=str(i)) for i in range(399)
    )
    tables = {
        schemas.FINANCIALS: make_df(financial, 0, *skewed_rows),
        schemas.ATTRIBUTES: make_df(attribute, 10),
    }
    mart = Datamart(spark, str(tmp_path_factory.mktemp("built") / "the bank's mart"))
    rebuild_features(
        mart, tables | {schemas.CLICKSTREAM: make_df(click, 20)}, buckets=4
    )
    return mart


def read_bucketed_and_unbucketed(mart):
    tables = [mart.features("silver", name) for name in schemas.CUSTOMER_JOIN_TABLES]
    return [table.read_by_bucket() for table in tables], [
        table.read().drop("origin") for table in tables
    ]


def test_bucketing_preserves_rows_and_leaves_no_catalog_tables(spark, bucketed):
    assert row_multiset(bucketed.feature_store.read()) == row_multiset(
        assemble_features(
            bucketed.encoder(), *read_bucketed_and_unbucketed(bucketed)[1]
        )
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("creditmart")
    ]


def test_bucketed_join_replaces_four_row_shuffles_with_one_key_shuffle(bucketed):
    bucketed_dfs, unbucketed_dfs = read_bucketed_and_unbucketed(bucketed)
    assert (
        get_physical_plan(assemble_features(bucketed.encoder(), *unbucketed_dfs)).count(
            "Exchange"
        )
        == 4
    )
    joined_df = bucketed_full_join(bucketed_dfs, "customer_id", 4)
    assert get_physical_plan(joined_df).count("Exchange") <= 1
    ids = (
        df.select("customer_id").collect()
        for df in (joined_df, bucketed.feature_store.read())
    )
    assert (
        len(
            {
                tuple(sorted(row.customer_id for row in rows if row.customer_id))
                for rows in ids
            }
        )
        == 1
    )
    plan = get_physical_plan(
        assemble_from_buckets(bucketed.encoder(), bucketed_dfs, unbucketed_dfs, 4)
    )
    assert plan[: plan.rindex("SelectedBucketsCount")].count("Exchange") <= 1


def test_bucketed_join_splits_skewed_key_across_tasks(spark, bucketed):
    joined_df = assemble_from_buckets(
        bucketed.encoder(), *read_bucketed_and_unbucketed(bucketed), 4, rows_per_task=20
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    partition_ids = [row.task for row in rows if row.customer_id == "house"]
    assert (
        len(partition_ids) == 400
        and max(map(partition_ids.count, set(partition_ids))) < 200
    )
    assert sorted(str(row[:-1]) for row in rows) == sorted(
        map(str, row_multiset(bucketed.feature_store.read()).elements())
    )


def test_merge_preserves_bucketing(spark, bucketed):
    updates.merge_financials(
        bucketed, make_string_df(spark, [financial(customer_id="C39")])
    )
    table = bucketed.features("silver", schemas.FINANCIALS)
    assert table.buckets() == ("customer_id", 4) and not table.is_damaged()
    gold.build_feature_store(bucketed)
    assert row_multiset(bucketed.feature_store.read()) == row_multiset(
        assemble_features(
            bucketed.encoder(), *read_bucketed_and_unbucketed(bucketed)[1]
        )
    )
