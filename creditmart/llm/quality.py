"""A quality classifier: a linear support vector machine on naive Bayes features (Wang and Manning, 2012).

Each document is represented by its set of word n-grams and word-shape n-grams. Shape features capture all-caps text,
symbols and consecutive repeats even in out-of-vocabulary words. Each binary indicator is scaled by its log-count ratio
between the classes, and the hinge loss is minimised by dual coordinate descent (Hsieh et al., 2008).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from creditmart.llm.arrays import Ragged, Words, hash_ngrams, sigmoid
from creditmart.llm.labelled import MAX_TRAINING_ROWS, sample_training_data
from creditmart.llm.workers import make_text_udf

FOLDS = 4
MIN_SCORE = 0.3

_WORD_FEATURES, _SHAPE_FEATURES = 1 << 20, 1 << 16
_FEATURES = _WORD_FEATURES + _SHAPE_FEATURES
_MAX_EPOCHS = 1000
_TOLERANCE = 0.1


def _byte_shape(byte: int) -> int:
    char = bytes([byte])
    if char.islower() or byte > 0x7F:
        return ord("a")
    return ord("A") if char.isupper() else ord("0") if char.isdigit() else byte


_SHAPE = np.array([_byte_shape(byte) for byte in range(256)], np.uint64)


def _extract_indicators(texts: pa.Array) -> Ragged:
    """Return the distinct hashed word 1- and 2-grams and word-shape 1- to 3-grams of each text."""
    words = Words.find(texts)
    hashes = words.hashes()
    is_repeat = hashes.values == np.roll(hashes.values, 1)
    is_repeat[words.offsets[:-1][hashes.sizes > 0]] = False
    shapes = is_repeat.astype(np.uint64) + np.uint64(1)
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << np.uint64(8) | _SHAPE.take(words.data[positions])

    groups = [(hash_ngrams(hashes, width), 0, _WORD_FEATURES) for width in (1, 2)]
    groups += [
        (
            hash_ngrams(Ragged(shapes, words.offsets), width),
            _WORD_FEATURES,
            _SHAPE_FEATURES,
        )
        for width in (1, 2, 3)
    ]
    features = [
        (offset + (ngrams.values & np.uint64(size - 1))).astype(np.int32)
        for ngrams, offset, size in groups
    ]
    rows_by_group = [
        Ragged(values, ngrams.offsets).rows()
        for values, (ngrams, _, _) in zip(features, groups)
    ]
    merged = np.concatenate(
        [np.empty(0, np.int32), *(part for row in zip(*rows_by_group) for part in row)]
    )
    return Ragged(merged, sum(ngrams.offsets for ngrams, _, _ in groups)).counted()[0]


def _normalization_factors(features: Ragged) -> np.ndarray:
    """Return per-indicator factors that L2-normalise each text's word features and shape features separately."""
    is_shape = features.values >= _WORD_FEATURES
    n_shapes = features.where(is_shape).sizes
    sizes = np.column_stack([features.sizes - n_shapes, n_shapes]).ravel()
    return np.repeat((1 / np.sqrt(np.maximum(sizes, 1))).astype(np.float32), sizes)


def _log_count_ratios(rows: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of the positive to the negative class; 0 for unseen features."""
    counts = {1: np.zeros(_FEATURES, np.float32), -1: np.zeros(_FEATURES, np.float32)}
    for row, sign in zip(rows, signs.tolist()):
        counts[sign][row] += 1
    # Split one pseudocount between the classes in proportion to their priors, so smoothing favours neither.
    priors = {
        sign: (np.count_nonzero(signs == sign) + 1) / (len(signs) + 2)
        for sign in counts
    }
    return np.log((counts[1] / priors[1] + 1) / (counts[-1] / priors[-1] + 1))


def dual_coordinate_descent(
    rows: list[np.ndarray],
    values: list[np.ndarray],
    signs: np.ndarray,
    n_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared norm plus ``cost`` times the total hinge loss."""
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(value @ value) + 1 for value in values]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            sign = int(signs[i])
            gradient = sign * (float(weights.take(rows[i]) @ values[i]) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                max_violation = max(max_violation, abs(gradient))
                weights[rows[i]] += (dual - duals[i]) * sign * values[i]
                bias += (dual - duals[i]) * sign
                duals[i] = dual
        if max_violation < _TOLERANCE:
            return weights, bias
    raise RuntimeError(
        f"the margins have not settled after {_MAX_EPOCHS} epochs; lower the cost"
    )


def _fit_fold(sample: pa.Table, cost: float) -> pa.Table:
    """Fit on the rows outside this fold. Return the model with the margins and labels of the held-out rows."""
    rows, values = [], []
    for batch in sample.to_batches():
        features = Ragged.from_arrow(batch["features"])
        rows += features.rows()
        values += Ragged(_normalization_factors(features), features.offsets).rows()
    order = np.argsort(sample["doc_id"].to_numpy())
    signs = np.where(sample["label"].to_numpy() > 0, 1, -1)
    is_held_out = sample["is_own"].to_numpy()
    train_idx = order[~is_held_out[order]]
    held_out_idx = order[is_held_out[order]]

    ratios = _log_count_ratios([rows[i] for i in train_idx], signs[train_idx])
    for i in train_idx:
        values[i] *= ratios.take(rows[i])
    weights, bias = dual_coordinate_descent(
        [rows[i] for i in train_idx],
        [values[i] for i in train_idx],
        signs[train_idx],
        _FEATURES,
        cost,
    )
    weights *= ratios
    margins = [float(weights.take(rows[i]) @ values[i]) + bias for i in held_out_idx]
    model_columns = {"weights": [weights.tobytes()], "bias": [bias]}
    held_out_columns = {
        "margins": pa.array([margins], pa.list_(pa.float64())),
        "signs": pa.array([signs[held_out_idx]]),
    }
    return pa.table({"fold": sample["fold"][:1], **model_columns, **held_out_columns})


def _fit_platt_scaling(margins: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept of the sigmoid that maps margins to probabilities (Platt scaling)."""
    n_positive = np.count_nonzero(signs > 0)
    n_negative = np.count_nonzero(signs < 0)
    targets = np.where(
        signs > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    # The second derivative of the logistic loss is at most 1/4, so steps based on that bound always reduce the loss.
    step = np.linalg.inv(design.T @ design / 4 + 1e-3 * np.eye(2))
    for _ in range(500):
        coefficients += step @ (design.T @ (targets - sigmoid(design @ coefficients)))
    return coefficients


@dataclass(frozen=True)
class QualityModel:
    """A linear model of the log-odds of good quality. The weights include the log-count ratios and calibration."""

    weights: np.ndarray
    bias: float

    def _score(self, texts: pa.Array) -> pa.Array:
        features = _extract_indicators(texts)
        terms = (
            self.weights.take(features.values) * _normalization_factors(features)
        ).astype(np.float64)
        return pa.array(sigmoid(Ragged(terms, features.offsets).sums() + self.bias))

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability of good quality, based only on the full text. Null or blank text uses just the bias."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark, lambda texts: broadcast_model.value._score(texts), "double"
        )(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    cost: float = 1.0,
) -> QualityModel:
    """Fit on at most ``max_rows`` documents selected by ``sample_training_data``. A positive label means good quality.

    Four tasks each hold out one fold of the sample. Their models are averaged, and the out-of-fold margins calibrate
    the score. With no labelled rows every score is 0.5; with a single class, scores are biased towards it. Null text
    is treated as empty, and columns other than doc_id, text and the label are ignored.
    """
    spark = docs.sparkSession
    features_udf = make_text_udf(
        spark, lambda texts: _extract_indicators(texts).to_arrow(), "array<int>"
    )
    sample = sample_training_data(docs, labels, label, max_rows)
    sample = sample.select("doc_id", "label", features_udf("text").alias("features"))
    fold_rows = sample.withColumn("fold", explode(sequence(lit(0), lit(FOLDS - 1))))
    fold_rows = fold_rows.withColumn(
        "is_own", pmod(F.hash("doc_id"), lit(FOLDS)) == col("fold")
    )
    fits = (
        fold_rows.repartitionById(FOLDS, "fold")
        .groupBy("fold")
        .applyInArrow(
            lambda table: _fit_fold(table, cost),
            "fold int, weights binary, bias double, margins array<double>, signs array<long>",
        )
    )
    fits = sorted(fits.collect())
    if not fits:
        return QualityModel(np.zeros(_FEATURES, np.float32), 0.0)
    slope, intercept = _fit_platt_scaling(
        *(np.concatenate([fit[name] for fit in fits]) for name in ("margins", "signs"))
    )
    weights = np.mean([np.frombuffer(fit.weights, np.float32) for fit in fits], axis=0)
    return QualityModel(
        weights * np.float32(slope),
        float(slope * np.mean([fit.bias for fit in fits]) + intercept),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score``, with all their columns. Duplicates get the same result."""
    return docs.where(model.score(docs.sparkSession, "text") >= min_score)
