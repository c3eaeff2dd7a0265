"""A logistic regression scorecard on six financial features, with a monthly backtest."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from creditmart.models import metrics
from creditmart.models.training import has_both_labels, stored_for_training
from creditmart.operators.columns import drop_null_rows
from creditmart.session import create_local_df, run_concurrently
from creditmart.sources.tables import Table

INPUTS = (
    "interest_rate",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "num_credit_inquiries",
    "outstanding_debt",
    "credit_history_age_num",
)

# L2 regularisation strength: adds PENALTY / 2 times the squared weights of the standardised inputs to the mean log loss.
PENALTY = 0.01
_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class Scorecard:
    """A linear model of the log odds of default on raw inputs; standardisation is already included in the weights.

    If the training data lacked either class, ``intercept`` is ``None`` and all scores are null.
    """

    intercept: float | None
    weights: Mapping[str, float]

    def log_odds(self) -> Column:
        """Return a column expression for the log odds of default."""
        terms = (
            col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return sum(terms, lit(self.intercept).cast("double"))

    def score(self, df: DataFrame) -> DataFrame:
        """Drop rows with missing inputs and add the probability of default as ``score``."""
        return drop_null_rows(df, *self.weights).withColumn(
            "score", metrics.probability(self.log_odds())
        )

    def save(self, table: Table) -> None:
        """Save the scorecard as one row per term, so that any SQL engine can apply it."""
        terms = [(_INTERCEPT, self.intercept), *self.weights.items()]
        table.replace(
            create_local_df(table.spark, terms, "term string, weight double").coalesce(
                1
            )
        )

    @classmethod
    def load(cls, table: Table) -> "Scorecard":
        """Load a scorecard written by :meth:`save`."""
        weights = {row.term: row.weight for row in table.read().collect()}
        return cls(weights.pop(_INTERCEPT), weights)


def _prepare_examples(
    labelled_df: DataFrame, inputs: Sequence[str], *extra_cols: str
) -> DataFrame:
    return stored_for_training(
        drop_null_rows(labelled_df, *inputs).select("label", *inputs, *extra_cols)
    )


def _fit(train_df: DataFrame, inputs: Sequence[str], penalty: float) -> Scorecard:
    assembled_df = VectorAssembler(
        inputCols=list(inputs), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=penalty, standardization=True).fit(assembled_df)
    return Scorecard(
        float(model.intercept),
        dict(zip(inputs, map(float, model.coefficients.toArray()))),
    )


def fit_scorecard(
    labelled_df: DataFrame, inputs: Sequence[str] = INPUTS, penalty: float = PENALTY
) -> Scorecard:
    """Fit a ridge logistic regression on the rows with no missing inputs."""
    train_df = _prepare_examples(labelled_df, inputs)
    return (
        _fit(train_df, inputs, penalty)
        if has_both_labels(train_df)
        else Scorecard(None, dict.fromkeys(inputs, 0.0))
    )


def backtest(
    labelled_df: DataFrame,
    months: Sequence[date],
    inputs: Sequence[str] = INPUTS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Run an expanding-window backtest: for each month, train on all earlier labels and evaluate on that month.

    The labels are joined and projected once, the models are fitted concurrently, and all months are scored in one pass.
    """
    spark = labelled_df.sparkSession
    df = _prepare_examples(labelled_df, inputs, "snapshot_date")
    counts = (
        df.groupBy("snapshot_date")
        .agg(count("*").alias("rows"), F.sum("label").alias("defaults"))
        .collect()
    )
    history = {
        month: [
            row for row in counts if row.snapshot_date and row.snapshot_date < month
        ]
        for month in months
    }
    train_sizes = {
        month: sum(row.rows for row in prior_counts)
        for month, prior_counts in history.items()
    }
    trainable_months = [
        month
        for month in months
        if 0 < sum(row.defaults for row in history[month]) < train_sizes[month]
    ]

    fit_tasks = (
        partial(_fit, df.where(col("snapshot_date") < month), inputs, penalty)
        for month in trainable_months
    )
    log_odds = lit(None).cast("double")
    for month, scorecard in zip(trainable_months, run_concurrently(spark, fit_tasks)):
        log_odds = when(col("snapshot_date") == month, scorecard.log_odds()).otherwise(
            log_odds
        )

    test_df = df.where(col("snapshot_date").isin(list(months))).withColumn(
        "log_odds", log_odds
    )
    losses = metrics.log_loss(col("log_odds"), col("label"))
    metrics_df = test_df.groupBy("snapshot_date").agg(
        count("*").alias("test_rows"),
        count_if(col("label") == 1).alias("test_defaults"),
        avg(metrics.probability(col("log_odds"))).alias("mean_score"),
        avg(losses).alias("log_loss"),
    )
    months_df = create_local_df(
        spark, train_sizes.items(), "snapshot_date date, train_rows bigint"
    )
    return (
        months_df.join(metrics_df, "snapshot_date", "left")
        .na.fill(0, ["test_rows", "test_defaults"])
        .join(
            metrics.area_under_roc(test_df, ["snapshot_date"], "log_odds"),
            "snapshot_date",
            "left",
        )
    )
