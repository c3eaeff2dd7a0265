"""Change detection between two versions of a table that may contain duplicate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, when, xxhash64

from creditmart.operators.columns import column_named


def find_changed_keys(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return each added, removed or changed key with its ``change``, rows_before, rows_after and changed_columns.

    Each column is compared as a multiset of values per key, so a different row count marks every column as changed.
    Null keys and values are compared like any others, and a column missing from one side is treated as null there.

    Avoids a join by adding the 64-bit value hashes of one side and subtracting those of the other. Partial
    aggregation reduces even a heavily skewed key to one row per task.
    """
    signed_dfs = (
        df.withColumn("_sign", lit(sign))
        for df, sign in ((before_df, -1), (after_df, 1))
    )
    combined_df = DataFrame.unionByName(*signed_dfs, allowMissingColumns=True)
    value_columns = [name for name in combined_df.columns if name not in (key, "_sign")]
    sign = col("_sign")
    hash_deltas = {
        name: F.sum(xxhash64(column_named(name)).cast("decimal(19,0)") * sign)
        for name in value_columns
    }
    diff_df = combined_df.groupBy(key).agg(
        count_if(sign < 0).alias("rows_before"),
        count_if(sign > 0).alias("rows_after"),
        concat_ws(
            ",", *(when(delta != 0, name) for name, delta in hash_deltas.items())
        ).alias("changed_columns"),
    )
    rows_before = col("rows_before")
    rows_after = col("rows_after")
    change_type = (
        when(rows_before == 0, "added")
        .when(rows_after == 0, "removed")
        .otherwise("changed")
    )
    changed_df = diff_df.where(
        (rows_before != rows_after) | (col("changed_columns") != "")
    )
    return changed_df.select(
        key, change_type.alias("change"), rows_before, rows_after, "changed_columns"
    )
