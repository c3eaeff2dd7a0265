"""Equi-joins for skewed data, where one key or the null key holds a large share of the rows.

Spark's adaptive skew handling cannot split a full outer join or the right side of a left join, and a
house account skews both. These joins count rows per key first and salt the hot keys.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from creditmart.operators.columns import column_named
from creditmart.scratch import materialize
from creditmart.session import input_bytes, create_local_df

ROWS_PER_TASK = 500_000

# The hottest keys are salted and broadcast. Any other key accounts for under 0.1% of the work and is joined normally.
MAX_HOT_KEYS = 1000
MAX_SPLITS = 2048

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 8 * 2**20


def salted_join(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    how: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``sides[0].join(sides[1], keys, how).join(...)`` with hot keys salted, for "inner", "left" or "full".

    As in a regular join, null keys never match and duplicate keys multiply rows. Eagerly runs a job over the
    join keys, so the inputs should be stored tables or cheap to compute.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"cannot balance a {how!r} join")
    keys = list(keys)
    hot_keys_df = _find_hot_keys(sides, keys, rows_per_task)
    if hot_keys_df is None:
        return reduce(lambda left, right: left.join(right, keys, how), sides)

    salted_dfs = [
        _add_salt(side, index, keys, hot_keys_df) for index, side in enumerate(sides)
    ]
    joined_df = reduce(
        lambda left, right: left.join(right, [*keys, "_salt"], how), salted_dfs
    )

    # A salt value with no rows from the split side contains only replicated rows, which must be dropped.
    flag_cols = [f"_is_original_{index}" for index in range(len(sides))]
    return joined_df.where(coalesce(greatest(*flag_cols), lit(True))).drop(
        "_salt", *flag_cols
    )


def is_skewed_key(
    sides: Sequence[DataFrame], key: str, rows_per_task: int = ROWS_PER_TASK
) -> Column:
    """Return a predicate for the hot or null keys that :func:`salted_join` would salt. Eagerly runs a job."""
    hot_keys_df = _find_hot_keys(sides, [key], rows_per_task)
    hot_keys = (
        []
        if hot_keys_df is None
        else [row[key] for row in hot_keys_df.collect() if row[key] is not None]
    )
    return col(key).isNull() | col(key).isin(hot_keys)


def bucketed_full_join(sides: Sequence[DataFrame], key: str, buckets: int) -> DataFrame:
    """Full outer join inputs that share the bucket count ``buckets`` and have no null keys. Only keys are shuffled.

    Spark loses the partitioning after a full outer join but not a left join, so each side is left joined to all keys.
    """
    # A direct union of columnar scans reports their partitioning without preserving it, hence the inner distinct.
    keys_df = (
        reduce(DataFrame.union, (side.select(key).distinct() for side in sides))
        .repartition(buckets, key)
        .distinct()
    )
    return reduce(
        lambda joined_df, side: joined_df.join(side.hint("merge"), key, "left"),
        sides,
        keys_df,
    )


def salted_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is not in ``right_df``, using a salted join. Null keys are kept."""
    right_keys_df = right_df.select(*keys).distinct().withColumn("_present", lit(True))
    joined_df = salted_join([left_df, right_keys_df], keys, "left")
    return joined_df.where(col("_present").isNull()).select(
        *map(column_named, left_df.columns)
    )


def can_broadcast(stored_df: DataFrame, count: int) -> bool:
    """Return whether a stored table of ``count`` rows is small enough to broadcast."""
    return count <= MAX_BROADCAST_ROWS and input_bytes(stored_df) <= MAX_BROADCAST_BYTES


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in scratch space and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    stored_df, count = materialize(df)
    return stored_df.hint("broadcast" if can_broadcast(stored_df, count) else "merge")


def _find_hot_keys(
    sides: Sequence[DataFrame], keys: list[str], rows_per_task: int
) -> DataFrame | None:
    """Return the keys too large for one task with their largest side and split count, or None if there are none."""
    tagged_df = reduce(
        DataFrame.union,
        (side.select(*keys, lit(i).alias("_side")) for i, side in enumerate(sides)),
    )
    count_cols = [f"_rows_{index}" for index in range(len(sides))]
    counts_df = tagged_df.groupBy(*keys).agg(
        *(count_if(col("_side") == i).alias(name) for i, name in enumerate(count_cols))
    )
    estimated_rows = reduce(
        operator.mul,
        (greatest(col(name).cast("double"), lit(1.0)) for name in count_cols),
    )
    skewed_df = counts_df.withColumn("_work", estimated_rows).where(
        col("_work") > rows_per_task
    )
    hot_keys = skewed_df.orderBy(desc("_work")).limit(MAX_HOT_KEYS).collect()
    if not hot_keys:
        return None

    split_plan = []
    for row in hot_keys:
        rows_by_side = [row[name] for name in count_cols]
        n_splits = min(
            math.ceil(row["_work"] / rows_per_task), max(rows_by_side), MAX_SPLITS
        )
        split_plan.append(
            (
                *(row[key] for key in keys),
                rows_by_side.index(max(rows_by_side)),
                n_splits,
            )
        )
    schema = counts_df.select(
        *keys, lit(0).alias("_split_side"), lit(0).alias("_splits")
    ).schema
    return create_local_df(counts_df.sparkSession, split_plan, schema)


def _add_salt(
    side: DataFrame, side_index: int, keys: list[str], hot: DataFrame
) -> DataFrame:
    """Distribute a hot key's rows across its salt values if this is its largest side; otherwise replicate them to each.

    The salt depends on a row's content and partition, not its position, so it is deterministic across task
    retries. Exact duplicates are still distributed because their partition ids differ.
    """
    row_hash = xxhash64(spark_partition_id(), *map(column_named, side.columns))
    df = side.withColumn("_spread", row_hash).join(broadcast(hot), keys, "left")
    is_split_side = col("_split_side") == side_index
    salts = (
        when(
            reduce(operator.or_, (col(key).isNull() for key in keys)), array("_spread")
        )
        .when(is_split_side, array(pmod("_spread", "_splits")))
        .otherwise(sequence(lit(0), coalesce(col("_splits") - 1, lit(0))))
    )
    df = df.withColumn(f"_is_original_{side_index}", is_split_side).withColumn(
        "_salt", explode(salts)
    )
    return df.drop("_spread", "_split_side", "_splits")
