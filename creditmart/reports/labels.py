"""Reports on label store contents, label coverage and feature-label relationships."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    dayofmonth,
    desc,
    get,
    lit,
    log,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from creditmart import schemas
from creditmart.functions.delinquency import DEFAULT_MOB, LabelDefinition
from creditmart.functions.text import read_date
from creditmart.operators.columns import conform_types, drop_null_rows, unpivot_columns
from creditmart.operators.loans import filter_by_mob
from creditmart.reports.shapes import (
    SMOOTHING,
    fill_missing_column_stats,
    label_counts,
    share_of_group_total,
    with_default_rate,
    with_weighted_decile,
)
from creditmart.session import create_local_df

MISSING_SOURCE_CODE = -1
CANDIDATE_DEFINITIONS = tuple(
    LabelDefinition(dpd, mob) for dpd in (30, 60, 90) for mob in (3, 6, 9, 12)
)

# Reasons a loan has no label, indexed by the most checks passed by any of its rows at the label's month on book.
_MISSING_LABEL_REASONS = ("row_missing", "bad_date", "off_cycle", "out_of_range")


def preview_labels(labels: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` labels in deterministic order, with row numbers and the total row count."""
    sort_order = [
        asc_nulls_last(name)
        for name in ("snapshot_date", "loan_id", "customer_id", "label", "label_def")
    ]
    row_no = row_number().over(Window.orderBy(*sort_order)).alias("row_no")
    total_rows = lit(labels.count()).cast("bigint").alias("total_rows")
    return (
        labels.orderBy(*sort_order)
        .limit(limit)
        .select(row_no, *schemas.LABEL_TYPES, total_rows)
    )


def default_rate_by_month(labels: DataFrame, months: Sequence[date]) -> DataFrame:
    """Compute the label count, default count, default rate and cumulative default rate for each given month."""
    calendar = create_local_df(
        labels.sparkSession, ([month] for month in months), "snapshot_date date"
    )
    counts = calendar.join(
        labels.groupBy("snapshot_date").agg(*label_counts()), "snapshot_date", "left"
    ).na.fill(0)
    running_window = Window.orderBy("snapshot_date")
    running_rate = try_divide(
        F.sum("defaults").over(running_window), F.sum("labels").over(running_window)
    )
    return with_default_rate(counts).withColumn("running_rate", running_rate)


def compare_definitions(
    loans: DataFrame, definitions: Sequence[LabelDefinition] = CANDIDATE_DEFINITIONS
) -> DataFrame:
    """Count the labels and defaults each candidate definition would produce, in one pass over silver loans."""
    definitions_df = create_local_df(
        loans.sparkSession,
        (
            (definition.name, definition.dpd, definition.mob)
            for definition in definitions
        ),
        "label_def string, dpd_threshold int, mob int",
    )
    loans_at_mob = loans.where(
        col("mob").isin(sorted({definition.mob for definition in definitions}))
    )
    dpd_counts = loans_at_mob.groupBy("mob", "dpd").agg(count("*").alias("rows"))
    counts = (
        definitions_df.join(dpd_counts, "mob", "left")
        .groupBy(*definitions_df.columns)
        .agg(
            F.sum("rows").alias("labels"),
            F.sum(when(col("dpd") >= col("dpd_threshold"), col("rows"))).alias(
                "defaults"
            ),
        )
    )
    return with_default_rate(counts.na.fill(0))


def unlabelled_loans(
    raw_loans: DataFrame, months: Sequence[date], mob: int = DEFAULT_MOB
) -> DataFrame:
    """Return the raw loans that get no label in the given months, with the reason.

    "not_reached" means the loan has not reached ``mob``. Otherwise the row at that month on book is absent
    ("row_missing"), has no parseable date ("bad_date"), is dated mid-month ("off_cycle") or falls outside
    ``months`` ("out_of_range").
    """
    parsed = conform_types(
        drop_null_rows(raw_loans, "loan_id"), {"installment_num": "int"}
    )
    parsed = parsed.withColumn(
        "day", when(col("installment_num") == mob, read_date(col("snapshot_date")))
    )
    checks_passed = (
        when(
            ~col("installment_num").eqNullSafe(mob),
            _MISSING_LABEL_REASONS.index("row_missing"),
        )
        .when(col("day").isNull(), _MISSING_LABEL_REASONS.index("bad_date"))
        .when(dayofmonth("day") != 1, _MISSING_LABEL_REASONS.index("off_cycle"))
        .when(
            ~col("day").isin(list(months)), _MISSING_LABEL_REASONS.index("out_of_range")
        )
        .otherwise(len(_MISSING_LABEL_REASONS))
    )
    loans = parsed.groupBy("loan_id").agg(
        F.max("installment_num").alias("highest_installment"),
        F.max(checks_passed).alias("nearness"),
    )
    failed_check = get(lit(list(_MISSING_LABEL_REASONS)), col("nearness"))
    reason = when(col("highest_installment") >= mob, failed_check).otherwise(
        "not_reached"
    )
    unlabelled = loans.where(col("nearness") < len(_MISSING_LABEL_REASONS))
    return unlabelled.select("loan_id", "highest_installment", reason.alias("reason"))


def feature_leakage_by_month(
    loans: DataFrame, financials: DataFrame, clicks: DataFrame, mob: int = DEFAULT_MOB
) -> DataFrame:
    """Count labels per month whose customer's latest clicks or financials postdate the loan start or label date.

    Such features leak future data into a model. Both sides are aggregated before the join, so a hot key such
    as a house account contributes one row per date pair rather than one per loan.
    """
    snapshot_date = col("snapshot_date")
    feature_dates = clicks.select(
        "customer_id", snapshot_date.alias("click")
    ).unionByName(
        financials.select("customer_id", snapshot_date.alias("financials")),
        allowMissingColumns=True,
    )
    latest = feature_dates.groupBy("customer_id").agg(
        F.max("click").alias("click"), F.max("financials").alias("financials")
    )
    labels = (
        filter_by_mob(loans, mob)
        .groupBy("customer_id", "snapshot_date", "loan_start_date")
        .count()
    )
    leakage_counts = [
        F.sum(when(col(source) > col(cutoff_col), col("count")).otherwise(0)).alias(
            f"{source}_after_{name}"
        )
        for name, cutoff_col in (
            ("start", "loan_start_date"),
            ("label", "snapshot_date"),
        )
        for source in ("click", "financials")
    ]
    joined = labels.join(latest, "customer_id", "left")
    return joined.groupBy("snapshot_date").agg(
        F.sum("count").alias("labels"), *leakage_counts
    )


def default_rate_by_category(labelled: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the default rate per category and code. Code -1 covers labels with no matching source row."""
    codes = unpivot_columns(labelled, schemas.CATEGORIES, keep=["label"])
    counts = codes.groupBy(
        "column_name", coalesce("value", lit(MISSING_SOURCE_CODE)).alias("code")
    ).agg(*label_counts())
    decoded = counts.join(vocabulary, ["column_name", "code"], "left")
    return with_default_rate(
        decoded.select("column_name", "code", "value", "labels", "defaults")
    )


def default_rate_by_decile(labelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the default rate and the min, mean and max value for each exact decile of each numeric column.

    Tied values share a decile, so some deciles may be absent. Null values go in decile 0.
    """
    value = col("value")
    by_value = unpivot_columns(
        labelled, columns, keep=["label"], kind="double"
    ).groupBy("column_name", "value")
    counts = by_value.agg(*label_counts()).withColumn("known", value.isNotNull())
    binned = with_weighted_decile(counts, ["column_name", "known"], "value", "labels")
    decile = when(col("known"), col("tenth") + 1).otherwise(0).alias("decile")
    deciles = binned.groupBy("column_name", decile).agg(
        F.min(value).alias("min_value"),
        (F.sum(value * col("labels")) / F.sum("labels")).alias("mean_value"),
        F.max(value).alias("max_value"),
        F.sum("labels").alias("labels"),
        F.sum("defaults").alias("defaults"),
    )
    return with_default_rate(deciles)


def default_rate_by_income_decile(labelled: DataFrame) -> DataFrame:
    """Apply :func:`default_rate_by_decile` to annual income."""
    return default_rate_by_decile(labelled, ["annual_income"]).select(
        "decile",
        col("min_value").cast("float").alias("min_income"),
        col("max_value").cast("float").alias("max_income"),
        "labels",
        "defaults",
        "default_rate",
    )


def information_value(
    labelled: DataFrame, features: Sequence[str] = schemas.NUMERIC_FEATURES
) -> DataFrame:
    """Compute the weight of evidence (WoE) per decile and the information value per feature.

    Unlike correlation, this also captures non-monotonic effects and the effect of missing values.
    A positive WoE indicates a decile with below-average risk.
    """
    smoothed = default_rate_by_decile(labelled, features).withColumns(
        {
            "bad": col("defaults") + SMOOTHING,
            "good": col("labels") - col("defaults") + SMOOTHING,
        }
    )
    shares = smoothed.withColumns(
        {name: share_of_group_total(name, "column_name") for name in ("good", "bad")}
    )
    woe_df = shares.withColumn("weight_of_evidence", log(col("good") / col("bad")))
    total_iv = F.sum((col("good") - col("bad")) * col("weight_of_evidence")).over(
        Window.partitionBy("column_name")
    )
    return woe_df.withColumn("information_value", total_iv).drop(
        "mean_value", "good", "bad"
    )


def score_calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed default rates for each decile of ``score``.

    ``defaults_caught`` is the share of all defaults avoided by declining this decile and all riskier ones.
    """
    deciles = default_rate_by_decile(drop_null_rows(scored, "score"), ["score"])
    score_window = Window.partitionBy("column_name")
    cumulative_defaults = F.sum("defaults").over(score_window.orderBy(desc("decile")))
    return deciles.select(
        "decile",
        "labels",
        "defaults",
        col("mean_value").alias("mean_score"),
        "default_rate",
        try_divide(cumulative_defaults, F.sum("defaults").over(score_window)).alias(
            "defaults_caught"
        ),
    )


def feature_correlation(
    labelled: DataFrame, features: Sequence[str] = schemas.NUMERIC_FEATURES
) -> DataFrame:
    """Compute each feature's Pearson correlation with the label, and its mean for defaults and non-defaults."""
    value, label = col("value"), col("label")
    pairs = drop_null_rows(
        unpivot_columns(labelled, features, keep=["label"], kind="double"), "value"
    )
    has_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    correlation = try_divide(
        covar_pop(value, label), stddev_pop(value) * stddev_pop(label)
    )
    stats = pairs.groupBy("column_name").agg(
        count("*").alias("pairs"),
        when(has_variance, correlation).alias("correlation"),
        avg(when(label == 1, value)).alias("mean_default"),
        avg(when(label == 0, value)).alias("mean_other"),
    )
    return fill_missing_column_stats(stats, features, ["pairs"])
