"""Approximate statistics from fixed-size sketches, computed in one pass with no shuffle that grows with the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from creditmart import schemas
from creditmart.functions.delinquency import DEFAULT_DPD
from creditmart.operators.columns import drop_null_rows

# 2**14 HyperLogLog registers have a standard error of 0.8 percent.
_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error below 0.1 percent with 99 percent confidence.
_RANK_SKETCH_SIZE = 4096
# A frequent-items sketch of this size has a count error below 0.1 percent of the total rows.
_TRACKED_IDS = 10_000
# Merge per-task sketches into this many groups first, so that no single task has to merge them all.
_FIRST_MERGES = 256


def _merge_group() -> Column:
    return spark_partition_id() % _FIRST_MERGES


def distinct_borrowers(loans: DataFrame, dpd_threshold: int = DEFAULT_DPD) -> DataFrame:
    """Estimate distinct borrowers and borrowers in default per month, per year and overall ("all").

    Only the monthly sketches are built from rows; each yearly sketch is the union of its monthly sketches.
    """
    customer_id = col("customer_id")
    monthly_sketches_df = (
        drop_null_rows(loans, "customer_id")
        .groupBy("snapshot_date", _merge_group())
        .agg(
            F.count("*").alias("loan_rows"),
            hll_sketch_agg(customer_id, _REGISTER_BITS).alias("borrowers"),
            hll_sketch_agg(
                when(col("dpd") >= dpd_threshold, customer_id), _REGISTER_BITS
            ).alias("default_borrowers"),
        )
    )
    periods = array(
        date_format("snapshot_date", "yyyy-MM"),
        date_format("snapshot_date", "yyyy"),
        lit("all"),
    )
    return (
        monthly_sketches_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("loan_rows").alias("loan_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("borrowers", "default_borrowers")
            ),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str] = schemas.NUMERIC_FINANCIALS,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Return approximate percentiles and the exact non-null count for each column.

    Each estimate is an actual value from the column. KLL sketches are randomized, so a rerun may return a nearby value.
    """
    sketches = (
        struct(
            F.count(name).alias("value_count"),
            kll_sketch_agg_double(col(name).cast("double"), _RANK_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        for name in columns
    )
    partials_df = df.groupBy(_merge_group()).agg(array(*sketches).alias("parts"))

    def summarize_column(position: int, name: str) -> Column:
        partial = col("parts")[position]
        count = coalesce(F.sum(partial["value_count"]), lit(0))
        sketch = kll_merge_agg_double(partial["sketch"], _RANK_SKETCH_SIZE)
        quantiles = kll_sketch_get_quantile_double(
            sketch, lit([percentile / 100 for percentile in percentiles])
        )
        quantiles = when(count > 0, quantiles)
        return struct(
            lit(name).alias("column_name"),
            count.alias("value_count"),
            quantiles.alias("values"),
        )

    stats_df = partials_df.agg(
        array(*(summarize_column(*column) for column in enumerate(columns))).alias(
            "all"
        )
    )
    stats_df = stats_df.select(inline("all"))
    exploded_df = stats_df.select(
        "*", posexplode(lit(list(percentiles))).alias("position", "percentile")
    )
    return exploded_df.select(
        "column_name",
        "percentile",
        "value_count",
        get("values", col("position")).alias("value"),
    )


def heavy_customers(raw_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters, such as house accounts: customer ids with at least ``min_share`` of the rows that have an id.

    The threshold is 25 percent below ``min_share``. This margin exceeds the sketch's error bound, so there are
    no false negatives, and no id with less than half of ``min_share`` is returned.
    """
    threshold = 0.75 * min_share
    max_items_tracked = lit(max(_TRACKED_IDS, round(100 / min_share)))
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("customer_id"), max_items_tracked
    )
    partials = drop_null_rows(raw_df, "customer_id").groupBy(_merge_group())
    partials = partials.agg(partial_sketch.alias("part"), F.count("*").alias("rows"))
    merged_sketch = call_function(
        "approx_top_k_combine", col("part"), max_items_tracked
    )
    # Spark fails when combining zero sketches. Group by a constant so that empty input produces no groups.
    sketch_df = partials.groupBy(lit(True)).agg(
        merged_sketch.alias("merged"), F.sum("rows").alias("total_rows")
    )
    top_k = call_function(
        "approx_top_k_estimate", col("merged"), lit(int(1 / threshold) + 1)
    )
    candidates_df = sketch_df.select(
        inline(top_k).alias("customer_id", "estimated_rows"), "total_rows"
    )
    return candidates_df.where(col("estimated_rows") >= threshold * col("total_rows"))
