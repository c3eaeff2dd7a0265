"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012), with built-in functions only.

Each document gets a rate, its expected number of copies. Of all rates up to a cap that give every source its target
of words, entropy balancing picks those nearest to one copy each, in relative entropy. They are an exponential tilt,
rate = min(cap, exp(multiplier * relative size)), and each source's multiplier is found by Newton's method on the
convex dual. The rates are then rounded into whole copies. The outcome is a small plan with one row per source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from creditmart.operators.ranking import with_running_total
from creditmart.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-6

_MAX_STEPS = 100


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def _null_safe_key(source: Column) -> Column:
    """A source as a value that joins even if it is null, and then sorts last."""
    return struct(source.isNull().alias("is_null"), source.alias("source"))


def _deterministic_sum(values: Column) -> Column:
    """A sum that does not depend on the order of the rows, so that reruns agree to the last digit."""
    return F.sum(values.cast("decimal(28,6)")).cast("double")


def cyclic_weights(sized: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """source and ``weight``: the sources by code point, null last, take the weights of ``cycle`` in turn."""
    ranked = with_running_total(
        sized.select("source").distinct(), [], [asc_nulls_last("source")], lit(1)
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        (col("weight_before") % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _with_targets(sources: DataFrame, share: float, cap: int) -> DataFrame:
    """Add each source's target. What a capped source cannot take is shared again by weight, until none is above."""
    limit = cap * col("source_size").cast("double")
    weight = col("weight")
    per_weight = 0.0
    while True:
        is_capped = limit <= per_weight * weight
        total, capped, free = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            _deterministic_sum(when(~is_capped, weight)),
        ).first()
        raised = (share * total - (capped or 0)) / free if free else per_weight
        if raised <= per_weight:
            return sources.withColumn("target", least(limit, per_weight * weight))
        per_weight = raised


def _relative_size(size: Column) -> Column:
    return F.pow(size / col("mean_size"), col("length_tilt"))


def _sampling_rate(size: Column) -> Column:
    """A document's expected copies under its source's row of the plan. One without words has none."""
    tilted = least(
        exp(col("multiplier") * _relative_size(size)), col("cap").cast("double")
    )
    is_full = col("target") >= col("cap") * col("source_size")
    return (
        when((size == 0) | (col("target") == 0), 0.0)
        .when(is_full, col("cap"))
        .otherwise(tilted)
    )


def _solve_multipliers(histogram: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each source's multiplier. A Newton step that would leave the known bounds on it halves them instead."""
    log_ratio = coalesce(log(try_divide("target", "source_size")), lit(0.0))
    ends = [
        try_divide(log_ratio, _relative_size(col(size)))
        for size in ("least_size", "greatest_size")
    ]
    state = sources.withColumns(
        {"multiplier": log_ratio, "low": least(*ends), "high": greatest(*ends)}
    )
    state, _ = materialize(state)

    rate = _sampling_rate(col("size"))
    words = col("size") * col("documents")
    slope = when(
        rate < col("cap"), words * rate * _relative_size(col("size"))
    ).otherwise(0.0)
    excess = coalesce(col("expected") - col("target"), lit(0.0))
    is_open = F.abs(excess) > TOLERANCE * col("target") + 1e-3
    low = when(excess < 0, col("multiplier")).otherwise(col("low"))
    high = when(excess > 0, col("multiplier")).otherwise(col("high"))
    newton = col("multiplier") - try_divide(excess, "slope")
    stepped = when(~is_open, col("multiplier")).when(
        (low < newton) & (newton < high), newton
    )
    updates = {
        "multiplier": stepped.otherwise((low + high) / 2),
        "low": low,
        "high": high,
        "is_open": is_open,
    }
    for _ in range(_MAX_STEPS):
        sums = histogram.join(state, "key").groupBy("key")
        sums = sums.agg(
            _deterministic_sum(words * rate).alias("expected"),
            _deterministic_sum(slope).alias("slope"),
        )
        state, _ = materialize(
            state.join(sums, "key", "left")
            .withColumns(updates)
            .drop("expected", "slope")
        )
        if state.where("is_open").isEmpty():
            return state.drop("low", "high", "is_open", "least_size", "greatest_size")
    raise ArithmeticError(f"the multipliers did not settle in {_MAX_STEPS} steps")


def _pareto_rank(doc_id: Column, size: Column) -> Column:
    """A document's place in the draw for one copy more, by Pareto sampling; null if its rate is whole.

    Taking documents in this order makes each one's chance close to the fraction of its rate.
    """
    fraction = _sampling_rate(size) % 1
    uniform = (pmod(xxhash64(doc_id, size, "seed"), lit(1 << 52)) + 0.5) / (1 << 52)
    return when(
        fraction > 0, log(uniform / (1 - uniform)) - log(fraction) + log1p(-fraction)
    )


def _with_sampling_thresholds(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the limits of two draws, which hand out the words that the whole parts of the rates leave of the target.

    The first takes documents while they fit. The second fills the gap with the next ones that are small beside it.
    """
    size = col("size")
    lot = _pareto_rank(col("doc_id"), size).alias("lot")
    floor = F.floor(_sampling_rate(size)).alias("whole")
    drawn = sized.join(plan, "key").select("key", "size", lot, floor)
    drawn, _ = materialize(drawn)
    whole = drawn.groupBy("key").agg(F.sum(size * col("whole")).alias("whole"))
    plan = (
        plan.join(whole, "key")
        .withColumn("gap", col("target") - col("whole"))
        .drop("whole")
    )
    lots = (
        drawn.where(col("lot").isNotNull())
        .groupBy("key", "lot", "size")
        .agg(F.sum(size).alias("words"))
    )

    def draw(
        entries: DataFrame, plan: DataFrame, overshoot: float, name: str
    ) -> DataFrame:
        entries = entries.join(plan, "key")
        totals = with_running_total(
            entries, ["key"], [asc("lot"), asc("size")], col("words"), one_task_rows=0
        )
        taken = totals.where(
            col("weight_before") + (1 - overshoot) * col("words") <= col("gap")
        )
        return taken.groupBy("key").agg(
            F.max("lot").alias(name), F.sum("words").alias("taken")
        )

    plan = plan.join(
        draw(lots, plan.select("key", "gap"), 0, "first_limit"), "key", "left"
    )
    plan, _ = materialize(
        plan.withColumn("gap", col("gap") - coalesce("taken", lit(0))).drop("taken")
    )
    is_left = col("first_limit").isNull() | (col("lot") > col("first_limit"))
    left = lots.join(plan.select("key", "first_limit", "gap"), "key").where(
        is_left & (size <= col("gap"))
    )
    second = draw(
        left.select(lots.columns), plan.select("key", "gap"), 0.5, "second_limit"
    )
    return plan.join(second.drop("taken"), "key", "left")


def build_mix_plan(
    sized: DataFrame,
    weights: DataFrame,
    share: float,
    cap: int,
    length_tilt: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """The plan, with source_size and target, for a mix of ``share`` times all words with at most ``cap`` copies each.

    ``sized`` has doc_id, source and size, and ``weights`` has source and weight. Null is a source like any other, and
    one without a positive weight gives nothing. If the caps do not allow ``share``, the mix is smaller. A
    ``length_tilt`` of 0 gives all documents of a source one rate. At 1 the entropy counts documents and not words, so
    long ones bear most of the change and the fewest are dropped or repeated. The same rows give the same plan.
    """
    if share < 0 or cap < 1 or not 0 <= length_tilt <= 1:
        raise ValueError(
            "share must not be negative, cap must be 1 or more, and length_tilt from 0 to 1"
        )
    sized = sized.select(
        "doc_id",
        _null_safe_key(col("source")).alias("key"),
        coalesce("size", lit(0)).alias("size"),
    )
    histogram, _ = materialize(
        sized.groupBy("key", "size").agg(count("*").alias("documents"))
    )
    size, has_words = col("size"), col("size") > 0
    sources = histogram.groupBy("key").agg(
        F.sum(size * col("documents")).alias("source_size"),
        coalesce(F.min(when(has_words, size)), lit(1)).alias("least_size"),
        greatest(F.max(size), lit(1)).alias("greatest_size"),
        # The size of the document that an average word is in, which keeps relative sizes around 1.
        coalesce(
            try_divide(
                _deterministic_sum(size * size * col("documents")),
                F.sum(size * col("documents")),
            ),
            lit(1.0),
        ).alias("mean_size"),
    )
    weights = weights.groupBy(_null_safe_key(col("source")).alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sources.join(weights, "key", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    settings = {
        "cap": lit(cap),
        "length_tilt": lit(float(length_tilt)),
        "seed": lit(seed),
    }
    sources, _ = materialize(sources.withColumns(settings))
    return materialize(
        _with_sampling_thresholds(
            sized, _solve_multipliers(histogram, _with_targets(sources, share, cap))
        )
    )[0]


def _copy_count(doc_id: Column, size: Column) -> Column:
    lot = _pareto_rank(doc_id, size)
    wins = (lot <= col("first_limit")) | (
        (size <= col("gap")) & (lot <= col("second_limit"))
    )
    return F.floor(_sampling_rate(size)) + when(wins, 1).otherwise(0)


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target, ``taken`` words, source, rate and ``copies`` of every row of ``sized``.

    A document without words gets no copy. Rows that agree in id, source and size get the same number each; a null id
    is a value like any other. Other columns are ignored, and no rows give no rows.
    """
    rows = sized.select("doc_id", "source", coalesce("size", lit(0)).alias("size"))
    rows = rows.withColumn("key", _null_safe_key(col("source")))
    size = col("size")
    copies = _copy_count(col("doc_id"), size)
    return rows.join(plan, "key").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * size).alias("taken"),
        "source",
        _sampling_rate(size).alias("rate"),
        copies.alias("copies"),
    )


def sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words, stored so that the texts are read once."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )[0]


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as the plan says.

    A null source is one like any other, and a text without words, null too, is dropped. A text of any length counts
    whole, equal rows get equally many copies, further columns pass through whatever their names, and no rows give none.
    """
    size = word_count("text").alias("size")
    key = _null_safe_key(col("source")).alias("key")
    rows = docs.select(struct("*").alias("row"), "doc_id", size, key)
    copies = _copy_count(col("doc_id"), col("size")).cast("int")
    return (
        rows.join(plan, "key")
        .select("row", explode(array_repeat(lit(0), copies)))
        .select("row.*")
    )
