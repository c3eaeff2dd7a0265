"""Ordinal toxicity grading with cumulative-link regression (McCullagh, 1980) on sparse word and stem counts.

Each text is scored with one weight per term, and increasing thresholds map the score to a grade:
P(grade > j) = sigmoid(score - threshold[j]). Grade 0 is clean.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from creditmart.llm.arrays import Ragged, Words, sigmoid
from creditmart.llm.workers import make_text_udf
from creditmart.operators.joins import materialize_with_join_hint
from creditmart.scratch import materialize

STEM_BYTES = (4, 5, 6, 7)
# False negatives cost more than false positives, so the decision threshold is well below 0.5.
TOXIC_FROM = 0.3

# Chi-square critical value for p = 0.001 with one degree of freedom.
_SIGNIFICANT = 10.83
_RIDGE = 1e-3
_MAX_STEPS = 1000
_IS_WORD = np.array([byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)])


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``width`` columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def _extract_terms(texts: pa.Array) -> Ragged:
    """Hash each word and its stems, so that words with unseen suffixes still match known terms."""
    words = Words.find(texts, _IS_WORD, lower=True)
    stems = [
        words._replace(ends=np.minimum(words.ends, words.starts + length))
        for length in STEM_BYTES
    ]
    hashes = np.column_stack([tokens.hashes().values for tokens in (words, *stems)])
    # Skip stems that equal the whole word to avoid double counting.
    keep_mask = np.column_stack(
        [np.ones(len(hashes), bool), *(stem.ends < words.ends for stem in stems)]
    )
    return Ragged(hashes.view(np.int64).ravel(), words.offsets * hashes.shape[1]).where(
        keep_mask.ravel()
    )


def _count_terms(texts: pa.Array) -> pa.Array:
    terms, counts = _extract_terms(texts).counted()
    entries = pa.StructArray.from_arrays([terms.values, counts], ["term", "count"])
    return pa.ListArray.from_arrays(terms.offsets.astype(np.int32), entries)


def _log_term_frequency(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts)


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diag: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system from matrix-vector products, preconditioned by its approximate diagonal."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diag
    sq_norm = initial_sq_norm = residual @ direction
    while sq_norm > 1e-6 * initial_sq_norm:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / diag), sq_norm
        direction = residual / diag + sq_norm / prev_sq_norm * direction
    return solution


def fit_cumulative_link(
    features: SparseMatrix, grades: np.ndarray, n_grades: int, sparsity: float
) -> np.ndarray:
    """Maximise the likelihood with matrix-free damped Newton steps and return the weights followed by the thresholds.

    The L1 penalty on the weights is implemented as iteratively reweighted ridge. One featureless pseudo-observation
    per grade keeps the thresholds finite and distinct. Raises ``RuntimeError`` if the fit does not converge.
    """
    rows, columns, values, n_terms = features
    grades = np.concatenate([grades, np.arange(n_grades)])
    cut_indices = np.array([grades, grades + 1])
    boundary_offsets = np.where(
        cut_indices == 0, np.inf, np.where(cut_indices == n_grades, -np.inf, 0)
    )

    def compute_margins(params: np.ndarray) -> np.ndarray:
        """Return each row's score minus the lower threshold of its grade, and its score minus the upper one."""
        return (
            np.bincount(rows, values * params[columns], len(grades))
            - np.pad(params[n_terms:], 1)[cut_indices]
        )

    def apply_transpose(
        by_margin: np.ndarray, cells: np.ndarray = values
    ) -> np.ndarray:
        by_term = np.bincount(columns, cells * by_margin.sum(axis=0)[rows], n_terms)
        return np.concatenate(
            [by_term, -np.bincount(cut_indices.ravel(), by_margin.ravel())[1:-1]]
        )

    def compute_loss(params: np.ndarray, ridge: np.ndarray) -> float:
        lower, upper = compute_margins(params) + boundary_offsets
        if (lower <= upper).any():
            return np.inf
        neg_log_likelihood = (
            np.logaddexp(0, -lower)
            + np.logaddexp(0, upper)
            - np.log(-np.expm1(upper - lower))
        )
        return neg_log_likelihood.sum() + ridge @ params**2 / 2

    def apply_hessian(
        density: np.ndarray, coupling: np.ndarray, ridge: np.ndarray, vector: np.ndarray
    ) -> np.ndarray:
        deltas = compute_margins(vector)
        return (
            apply_transpose(density * deltas + coupling * (deltas - deltas[::-1]))
            + ridge * vector
        )

    exceedance_rates = np.cumsum(np.bincount(grades)[::-1])[::-1][1:] / len(grades)
    params = np.concatenate([np.zeros(n_terms), np.log(1 / exceedance_rates - 1)])
    ridge = np.concatenate(
        [np.full(n_terms, sparsity + _RIDGE), np.full(n_grades - 1, _RIDGE)]
    )
    for _ in range(_MAX_STEPS):
        lower, upper = compute_margins(params) + boundary_offsets
        tail_probs = sigmoid(np.array([lower, upper]))
        gap_grad = 1 / np.expm1(lower - upper)
        density, coupling = tail_probs * (1 - tail_probs), gap_grad * (1 + gap_grad)
        neg_grad = (
            apply_transpose(
                np.array([1 - tail_probs[0] + gap_grad, -tail_probs[1] - gap_grad])
            )
            - ridge * params
        )
        hessian_diag = np.abs(apply_transpose(density, values**2)) + ridge
        step = _conjugate_gradient(
            partial(apply_hessian, density, coupling, ridge), neg_grad, hessian_diag
        )
        if np.abs(step).max() < 1e-2:
            return params
        current_loss = compute_loss(params, ridge)
        while compute_loss(params + step, ridge) > current_loss:
            step /= 2
        params += step
        ridge[:n_terms] = sparsity / (np.abs(params[:n_terms]) + 1e-3) + _RIDGE
    raise RuntimeError(
        f"the weights have not settled after {_MAX_STEPS} steps; raise the sparsity"
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected term hashes in ascending order, their weights and the grade thresholds."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def _predict(self, texts: pa.Array) -> pa.Array:
        terms = _extract_terms(texts)
        known_terms, counts = terms.where(
            pc.is_in(terms.values, pa.array(self.terms)).to_numpy(False)
        ).counted()
        term_scores = self.weights[
            np.searchsorted(self.terms, known_terms.values)
        ] * _log_term_frequency(counts)
        margins = (
            Ragged(term_scores, known_terms.offsets).sums() - self.thresholds[:, None]
        )
        tail_probs = sigmoid(margins)
        fields = [
            tail_probs.sum(axis=0),
            tail_probs[0],
            (tail_probs > 0.5).sum(axis=0, dtype=np.int32),
            margins[0],
        ]
        return pa.StructArray.from_arrays(
            fields, ["severity", "p_toxic", "grade", "margin"]
        )

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of ``severity`` (expected grade), ``p_toxic`` (P(grade > 0)) and the median ``grade``.

        Its ``margin`` field is the log-odds of ``p_toxic``. Scores are summed over the whole text, so length does not
        dilute toxic terms. Null text is treated as empty and scores 0. Median ties resolve to the lower grade.
        """
        return make_text_udf(
            spark,
            self._predict,
            "severity double, p_toxic double, grade int, margin double",
        )(text)


def _select_significant_terms(
    cells: DataFrame, n_clean: int, n_toxic: int
) -> DataFrame:
    """Select all terms whose presence is significantly associated with toxicity, using a likelihood-ratio test."""
    is_toxic = col("grade") > 0
    doc_counts = cells.groupBy("term").agg(
        count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean")
    )

    def entropy(toxic: Column, clean: Column) -> Column:
        def x_log_x(count: Column) -> Column:
            return count * log(greatest(count, lit(1)))

        return x_log_x(toxic + clean) - x_log_x(toxic) - x_log_x(clean)

    toxic, clean = col("toxic"), col("clean")
    gain = (
        entropy(lit(n_toxic), lit(n_clean))
        - entropy(toxic, clean)
        - entropy(n_toxic - toxic, n_clean - clean)
    )
    return doc_counts.where(2 * gain >= _SIGNIFICANT).select("term")


def _with_terms(sample: DataFrame, *keep: Column | str) -> DataFrame:
    """Materialize the sample's ``keep`` columns with a unique ``row`` ID and the term counts of each text."""
    count_terms_udf = make_text_udf(
        sample.sparkSession, _count_terms, "array<struct<term: long, count: long>>"
    )
    row_id = monotonically_increasing_id().alias("row")
    return materialize(
        sample.select(*keep, row_id, count_terms_udf("text").alias("terms"))
    )[0]


def _fit(graded_df: DataFrame, n_grades: int, sparsity: float) -> ToxicityModel:
    row_grades = (
        graded_df.select("row", col("grade").cast("long")).toArrow().sort_by("row")
    )
    grades = row_grades["grade"].to_numpy()
    term_counts = graded_df.select("row", "grade", inline("terms"))
    significant_terms = materialize_with_join_hint(
        _select_significant_terms(
            term_counts, int((grades == 0).sum()), int((grades > 0).sum())
        )
    )
    term_counts = (
        term_counts.join(significant_terms, "term")
        .select("row", "term", "count")
        .toArrow()
    )
    terms, col_indices = np.unique(term_counts["term"].to_numpy(), return_inverse=True)
    row_indices = np.searchsorted(
        row_grades["row"].to_numpy(), term_counts["row"].to_numpy()
    )
    features = SparseMatrix(
        row_indices,
        col_indices,
        _log_term_frequency(term_counts["count"].to_numpy()),
        len(terms),
    )
    params = fit_cumulative_link(features, grades, n_grades, sparsity)
    return ToxicityModel(terms, params[: len(terms)], params[len(terms) :])


def fit_toxicity_model(
    sample: DataFrame, n_grades: int = 4, sparsity: float = 1.0
) -> ToxicityModel:
    """Fit a model on the ``text`` and ``grade`` columns of a bounded sample, e.g. from ``sample_training_data``.

    Term counting and feature selection run in Spark. All significant terms, with no cap, are collected to the driver
    as sparse counts. Other columns are ignored, as are rows whose grade is null or outside 0 to ``n_grades`` - 1.
    Rows are not deduplicated. An empty sample makes all grades equally likely.
    """
    if n_grades < 2:
        raise ValueError("there must be two grades at least")
    return _fit(
        _with_terms(sample.where(col("grade").between(0, n_grades - 1)), "grade"),
        n_grades,
        sparsity,
    )


def grade_by_margin(
    sample: DataFrame, n_grades: int = 4, n_folds: int = 3, sparsity: float = 1.0
) -> DataFrame:
    """Derive ordinal grades from a bounded sample's binary toxicity ``label``, returning ``text`` and ``grade``.

    Clean texts get grade 0. Toxic texts are scored out of fold by a binary model, with duplicates kept in the same
    fold. The margins are binned into grades by quantile; equal margins share a grade. Null labels are dropped.
    """
    is_toxic = col("label") > 0
    fold = pmod(xxhash64("text"), lit(n_folds))
    labelled_df = sample.where(is_toxic.isNotNull())
    terms_df = _with_terms(
        labelled_df, "text", is_toxic.cast("int").alias("grade"), fold.alias("fold")
    )

    def score_fold(is_held_out: Column) -> DataFrame:
        prediction = _fit(terms_df.where(~is_held_out), 2, sparsity).predict(
            sample.sparkSession, "text"
        )
        return terms_df.where(is_held_out & (col("grade") > 0)).select(
            "text", prediction["margin"].alias("margin")
        )

    toxic_df, _ = materialize(
        reduce(DataFrame.union, (score_fold(col("fold") == i) for i in range(n_folds)))
    )
    cutoffs = toxic_df.approxQuantile(
        "margin", [i / (n_grades - 1) for i in range(1, n_grades - 1)], 0
    )
    grade = sum(((col("margin") > cutoff).cast("int") for cutoff in cutoffs), lit(1))
    return (
        terms_df.where(col("grade") == 0)
        .select("text", "grade")
        .union(toxic_df.select("text", grade))
    )
