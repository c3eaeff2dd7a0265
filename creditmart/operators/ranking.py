"""Ranking and running totals that avoid shuffling a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from creditmart.scratch import materialize

MAX_SINGLE_TASK_ROWS = 1_000_000


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies limits of up to 1000 within each task before the shuffle, so each task shuffles at most
    that many rows for a hot key.
    """
    # Sorting is fast when keys differ in their first eight bytes. Ids rarely do, so sort by a hash first.
    window = Window.partitionBy("_group", *group_by).orderBy(*order_by)
    ranked_df = rows.withColumn("_group", xxhash64(*group_by)).withColumn(
        rank_col, row_number().over(window)
    )
    return ranked_df.where(col(rank_col) <= limit).drop("_group")


def max_row_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's row with the greatest ``order_by`` values, compared column by column with nulls lowest."""
    return top_n_per_group(
        rows, group_by, [desc_nulls_last(name) for name in order_by], 1, "_place"
    ).drop("_place")


def latest_row(
    rows: DataFrame, key: str = "customer_id", day: str = "snapshot_date"
) -> DataFrame:
    """Return the latest row for each key. The remaining columns break ties, so the result is deterministic."""
    return max_row_per_group(
        rows, [key], [day, *(name for name in rows.columns if name not in (key, day))]
    )


def with_running_total(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    weight: Column,
    one_task_rows: int = MAX_SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add each group's exclusive running total of ``weight`` as ``weight_before`` and its total as ``weight_in_all``.

    Designed for a few groups of any size; ``order_by`` must have no ties. Inputs larger than ``one_task_rows`` are
    range partitioned, and each partition is summed independently and offset by the total of the preceding
    partitions. Eagerly runs a job to get the row count.
    """

    def window_sums(
        value: Column, partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> tuple[Column, Column]:
        group_window = Window.partitionBy(*partition_cols)
        preceding_window = group_window.orderBy(*sort_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return coalesce(F.sum(value).over(preceding_window), lit(0)), F.sum(value).over(
            group_window
        )

    rows, count = materialize(rows)
    if count <= one_task_rows:
        running_total, group_total = window_sums(weight, group_by, order_by)
        return rows.withColumns(
            {"weight_before": running_total, "weight_in_all": group_total}
        )

    # Range bounds are sampled, so materialize the partitions before two branches depend on them. Using a struct
    # as the join key makes the join null-safe for the group columns.
    ranged_df = rows.repartitionByRange(*group_by, *order_by)
    ranged_df, _ = materialize(
        ranged_df.withColumn(
            "_part", struct(*group_by, spark_partition_id().alias("_range"))
        )
    )
    totals_df = ranged_df.groupBy("_part").agg(F.sum(weight).alias("_total"))
    offset, group_total = window_sums(
        col("_total"), [f"_part.{name}" for name in group_by], ["_part._range"]
    )
    offsets_df = totals_df.select(
        "_part", offset.alias("_start"), group_total.alias("weight_in_all")
    )
    local_sums_df = ranged_df.withColumn(
        "weight_before", window_sums(weight, ["_part"], order_by)[0]
    )
    joined_df = local_sums_df.join(offsets_df, "_part").withColumn(
        "weight_before", col("weight_before") + col("_start")
    )
    return joined_df.drop("_part", "_start")
