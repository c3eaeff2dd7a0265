"""Tests that the salted join matches a regular join and spreads a hot key across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from creditmart.llm.lookup import salted_join
from creditmart.session import create_local_df
from tests.builders import row_multiset


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, how):
    rows = [
        *((1, item) for item in range(40)),
        (2, 7),
        (2, 7),
        (2, None),
        (3, 1),
        (None, 1),
    ]
    rows = create_local_df(spark, rows, "key long, item long")
    lookup = create_local_df(
        spark,
        [(1, "large"), (2, None), (4, "unused"), (None, "unnamed")],
        "key long, value string",
    )
    joined = salted_join(rows, lookup, "key", "item", how)
    assert joined.columns == ["key", "item", "value"] and row_multiset(
        joined
    ) == row_multiset(rows.join(lookup, "key", how))
    assert salted_join(rows.limit(0), lookup, "key", "item", how).isEmpty()


def test_hot_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed = session.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    joined = salted_join(
        skewed, skewed.groupBy("key").agg(F.max("id").alias("last")), "key", "id"
    )
    partition_counts = (
        joined.where("last = 29997").groupBy(spark_partition_id()).count().collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 10_000
        and max(row["count"] for row in partition_counts) < 2_000
    )
