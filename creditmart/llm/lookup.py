"""Skew-aware helpers for joining rows with per-group values.

Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate on the join key does not, so a
plain join between rows and their group's aggregate sends all rows of a hot key to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from creditmart.operators.joins import can_broadcast
from creditmart.scratch import materialize


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Compute ``df.join(lookup_df, key, how)`` with salting to avoid skew.

    ``how`` must be "inner" or "left", and ``lookup_df`` must have one row per key. The salt is the hash of
    ``salt_col`` modulo the number of shuffle partitions. Each lookup row is replicated only for the salts that occur
    with its key, so no count or broadcast is needed and small groups stay small.
    ``df`` is evaluated twice and must be deterministic.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_col), lit(n_salts)))
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def split_by_group_size(
    df: DataFrame, key: str, max_rows: int, counted: str = "*"
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows from groups of at most ``max_rows`` and rows from larger groups (None if there are none).

    Rows with a null ``key`` go to the first DataFrame. Group sizes exclude rows whose ``counted`` column is null.
    Eagerly runs a Spark job that reads only these two columns.
    """
    group_sizes = (
        df.where(col(key).isNotNull()).groupBy(key).agg(count(counted).alias("_size"))
    )
    hot_keys, n_hot_keys = materialize(
        group_sizes.where(col("_size") > max_rows).select(key)
    )
    if not n_hot_keys:
        return df, None
    hot_keys = hot_keys.hint(
        "broadcast" if can_broadcast(hot_keys, n_hot_keys) else "merge"
    )
    return df.join(hot_keys, key, "anti"), df.join(hot_keys, key, "semi")
