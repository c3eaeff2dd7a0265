"""Evaluation metrics for loan default models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from creditmart.operators.ranking import with_running_total


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability of default."""
    return 1 / (1 + exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the per-row log loss (natural log), which stays finite even if the probability would round to 0 or 1."""
    neg_margin = when(label == 1, -log_odds).otherwise(log_odds)
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))


def area_under_roc(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Compute the exact ROC ``auc`` per group, counting ties as half. It is null unless the group has both classes."""
    counts_by_score = (
        scored_df.where(col(score_col).isNotNull())
        .groupBy(*group_cols, score_col)
        .agg(
            count_if(col("label") == 1).alias("defaults"),
            count_if(col("label") == 0).alias("others"),
        )
    )
    ranked_df = with_running_total(
        counts_by_score, group_cols, [asc(score_col)], col("others")
    )
    concordant_pairs = F.sum(
        col("defaults") * (col("weight_before") + col("others") / 2)
    )
    total_pairs = F.sum("defaults").cast("double") * F.sum("others")
    return ranked_df.groupBy(*group_cols).agg(
        try_divide(concordant_pairs, total_pairs).alias("auc")
    )
