"""Tests for the language, quality and toxicity classifiers on synthetic data."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from creditmart.llm import quality, toxicity
from creditmart.llm.arrays import sigmoid
from creditmart.llm.labelled import sample_training_data
from creditmart.llm.language import fit_language_model, filter_by_language
from creditmart.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    filter_by_quality,
)
from creditmart.llm.toxicity import (
    SparseMatrix,
    fit_cumulative_link,
    fit_toxicity_model,
    grade_by_margin,
)
from creditmart.session import create_local_df
from tests.builders import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": ("str", "ok", "ung", "el", "ach", "ö"),
    "cc": ("да", "не", "ли", "ро"),
}
LANGUAGE_DOCS_SCHEMA = "doc_id long, text string, lang string"


def evaluate_column(spark, column, texts):
    return [
        row[1]
        for row in documents(spark, enumerate(texts))
        .select("doc_id", column)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (seed, generate_text(seed, 30, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(10)
    ]
    rows += [(1, None, "dd"), (None, "123", "ee"), (2, "abc", None)]
    return fit_language_model(documents(spark, rows, LANGUAGE_DOCS_SCHEMA))


def test_predicts_language_of_unseen_texts(spark, language_model):
    assert language_model.languages == ["aa", "bb", "cc"]
    texts = [
        generate_text(99, 6, syllables).upper() for syllables in LANGUAGES.values()
    ]
    texts.append(generate_text(98, 50) + " " + generate_text(97, 5000, LANGUAGES["bb"]))
    predictions = evaluate_column(spark, language_model.predict(spark, "text"), texts)
    assert [row.lang_pred for row in predictions] == ["aa", "bb", "cc", "bb"]
    assert min(row.score for row in predictions) > 0.99


def test_language_prediction_is_independent_of_other_rows(spark, language_model):
    column = language_model.predict(spark, "text")
    batch_predictions = evaluate_column(
        spark, column, [*EDGE_CASE_TEXTS, "ok ka", "lo"]
    )
    assert batch_predictions[-2:] == evaluate_column(
        spark, column, ["ok ka"]
    ) + evaluate_column(spark, column, ["lo"])
    assert [i for i, row in enumerate(batch_predictions) if row == ("und", 0, 0)] == [
        0,
        1,
        2,
        5,
    ]
    assert all(0 <= row.score <= 1 for row in batch_predictions)


def test_language_filter_drops_undetermined_texts(spark, language_model):
    docs_df = documents(
        spark,
        [
            (1, generate_text(5)),
            (1, generate_text(5)),
            (2, None),
            (3, "42"),
            (4, "中文"),
        ],
    )
    filtered_df = filter_by_language(docs_df, language_model)
    assert filtered_df.columns == docs_df.columns and row_multiset(
        filtered_df.select("doc_id")
    ) == {(1,): 2}


def test_language_filter_keeps_requested_and_rejects_unknown_languages(
    spark, language_model
):
    texts = [
        generate_text(5),
        generate_text(6, 40, LANGUAGES["bb"]),
        "asdfgh qwerty zxcvb hjkl " * 9,
        "hyvää päivää kaikille " * 9,
    ]
    docs_df = documents(spark, enumerate(texts))
    assert row_multiset(
        filter_by_language(docs_df, language_model).select("doc_id")
    ) == {(0,): 1, (1,): 1}
    assert row_multiset(
        filter_by_language(docs_df, language_model, ["bb", "cc"]).select("doc_id")
    ) == {(1,): 1}
    with pytest.raises(ValueError, match="not learnt zz"):
        filter_by_language(docs_df, language_model, ["zz"])
    with pytest.raises(ValueError, match="no language"):
        filter_by_language(
            docs_df, fit_language_model(documents(spark, [], LANGUAGE_DOCS_SCHEMA))
        )


def test_posteriors_match_reference_naive_bayes_on_raw_ngrams(spark):
    def count_ngrams(text):
        suffixes = (
            f" {word}  "[i:] for word in text.split() for i in range(len(word) + 1)
        )
        return Counter(suffix[:length] for suffix in suffixes for length in (1, 2, 3))

    training = [("ab abc ca", "x"), ("ba a", "x"), ("cab bc cc b", "y")]
    counts = {
        name: sum(
            (count_ngrams(text) for text, lang in training if lang == name), Counter()
        )
        for name in "xy"
    }
    vocab = counts["x"].keys() | counts["y"].keys()
    texts = ["ab", "bc", "ca b", "c q"]
    expected = []
    for text in texts:
        joint = {}
        for name, lang_counts in counts.items():
            probs = {
                ngram: (lang_counts[ngram] + 0.1)
                / (lang_counts.total() + 0.1 * len(vocab))
                for ngram in vocab
            }
            likelihood = math.prod(
                probs.get(ngram, 1) ** (count / 3)
                for ngram, count in count_ngrams(text).items()
            )
            joint[name] = likelihood * sum(lang == name for _, lang in training)
        expected.append(
            (
                max(joint, key=joint.get),
                pytest.approx(max(joint.values()) / sum(joint.values()), rel=1e-4),
            )
        )
    model = fit_language_model(documents(spark, training, "text string, lang string"))
    assert [
        row[:2] for row in evaluate_column(spark, model.predict(spark, "text"), texts)
    ] == expected


def test_language_model_breaks_ties_by_name_and_enforces_max_languages(spark):
    docs_df = documents(
        spark, [(0, "same", "y"), (1, "same", "x")], LANGUAGE_DOCS_SCHEMA
    )
    assert evaluate_column(
        spark, fit_language_model(docs_df).predict(spark, "text"), ["same"]
    ) == [("x", 0.5, 1)]
    assert evaluate_column(
        spark, fit_language_model(docs_df.limit(0)).predict(spark, "text"), ["same"]
    ) == [("und", 0, 0)]
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(docs_df, max_languages=1)


def generate_low_quality_text(seed):
    words = generate_text(seed, 24).split()
    return (
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(words[:1] * 24),
    )[seed % 3]


def test_training_sample_respects_max_rows_and_deduplicates_labelled_ids(spark):
    docs_df = documents(
        spark, [*((doc_id, "a") for doc_id in range(40)), (1, "b"), (None, "c")]
    )
    labels = [
        (1, 0),
        (1, 1),
        (2, None),
        (None, 1),
        (99, 1),
        *((doc_id, 0) for doc_id in range(10, 40)),
    ]
    labels = with_conflicting_columns(
        create_local_df(spark, labels, "doc_id long, quality int")
    )
    assert row_multiset(
        sample_training_data(docs_df, labels, "quality").where(
            "doc_id < 10 or doc_id > 39"
        )
    ) == {(1, 1, "b"): 1}
    assert sample_training_data(docs_df, labels, "quality", max_rows=7).count() == 7


def test_dual_coordinate_descent_finds_maximum_margin():
    indices = [np.array([0])] * 4
    values = [np.array([x], np.float32) for x in (-3, -2, 2, 5)]
    weights, bias = dual_coordinate_descent(
        indices, values, np.array([-1, -1, 1, 1]), 1, cost=100
    )
    assert weights[0] == pytest.approx(0.5, abs=0.05) and bias == pytest.approx(
        0, abs=0.1
    )


def test_fit_fold_matches_dense_dual_solution(monkeypatch):
    monkeypatch.setattr(quality, "_TOLERANCE", 1e-4)
    labels = np.arange(40) % 3 > 0
    is_holdout = np.arange(40) >= 30
    features = quality._extract_indicators(
        pa.array(
            [
                generate_text(i) if is_good else generate_low_quality_text(i // 3)
                for i, is_good in enumerate(labels)
            ]
        )
    )
    sample = {
        "doc_id": np.arange(40),
        "label": labels * 1,
        "is_own": is_holdout,
        "fold": [0] * 40,
    }
    fitted = quality._fit_fold(
        pa.table(sample | {"features": features.to_arrow()}), cost=1.0
    )

    feature_ids = np.unique(features.values)
    indicators = np.array([np.isin(feature_ids, row) for row in features.rows()])
    is_word = feature_ids < quality._WORD_FEATURES
    pos_freq, neg_freq = (
        indicators[~is_holdout & in_class].sum(axis=0)
        * 32
        / ((~is_holdout & in_class).sum() + 1)
        + 1
        for in_class in (labels, ~labels)
    )
    sizes = np.where(
        is_word,
        *(
            indicators[:, mask].sum(axis=1, keepdims=True)
            for mask in (is_word, ~is_word)
        ),
    )
    dense = np.column_stack(
        [indicators * np.log(pos_freq / neg_freq) / np.sqrt(sizes), np.ones(40)]
    )
    signed = (dense * np.where(labels, 1, -1)[:, None])[~is_holdout]
    kernel, duals = signed @ signed.T, np.zeros(30)
    for _ in range(20_000):
        duals = np.clip(duals + (1 - kernel @ duals) / kernel.trace(), 0, 1)
    assert fitted["margins"][0].as_py() == pytest.approx(
        dense[is_holdout] @ (duals @ signed), abs=1e-3
    )


def test_solvers_raise_on_non_convergence(monkeypatch):
    monkeypatch.setattr(quality, "_MAX_EPOCHS", 1)
    monkeypatch.setattr(toxicity, "_MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        dual_coordinate_descent(
            [np.array([0])], [np.ones(1, np.float32)], np.array([1]), 1, cost=1
        )
    with pytest.raises(RuntimeError, match="not settled"):
        fit_cumulative_link(
            to_sparse(np.eye(2).repeat(9, axis=0)),
            np.arange(2).repeat(9),
            2,
            sparsity=1.0,
        )


def test_quality_filter_drops_unseen_low_quality_text_and_keeps_prose(spark):
    rows = [
        (seed, generate_text(seed) if seed % 4 else generate_low_quality_text(seed))
        for seed in range(200)
    ]
    labels_df = create_local_df(
        spark,
        [(seed, int(seed % 4 > 0)) for seed in range(200)],
        "doc_id long, quality int",
    )
    model = fit_quality_model(documents(spark, rows), labels_df)
    texts = {
        seed: generate_text(seed, 30) if seed % 2 else generate_low_quality_text(seed)
        for seed in range(500, 530)
    } | {501: generate_text(501, 3000)}
    unseen_df = documents(spark, texts.items())
    filtered_df = filter_by_quality(unseen_df, model)
    assert filtered_df.columns == unseen_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(501, 530, 2)
    )

    scores = evaluate_column(spark, model.score(spark, "text"), EDGE_CASE_TEXTS)
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert np.array_equal(
        fit_quality_model(documents(spark, rows[::-1]), labels_df).weights,
        model.weights,
    )


@pytest.mark.parametrize(
    "labelled, lean",
    [([], 0), ([(3, 1)], 1), ([(doc_id, 0) for doc_id in range(11)], -1)],
)
def test_quality_model_with_missing_class_is_biased_toward_observed_labels(
    spark, labelled, lean
):
    model = fit_quality_model(
        documents(spark, make_edge_case_rows()),
        create_local_df(spark, labelled, "doc_id long, quality int"),
    )
    assert (
        np.sign(evaluate_column(spark, model.score(spark, "text"), ["one"])[0] - 0.5)
        == lean
    )


def to_sparse(dense):
    return SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape[1])


def test_cumulative_link_fit_matches_direct_search_on_penalised_loss():
    rng = np.random.default_rng(1)
    features = rng.poisson(0.7, (150, 4)).astype(float)
    grades = np.digitize(
        features @ [2, -1.5, 1, 0] + rng.logistic(size=150), [0.5, 2.5]
    )

    def loss(params):
        scores = np.append(features @ params[:4], [0, 0, 0])
        probs = -np.diff(sigmoid(scores[:, None] - params[4:]), prepend=1, append=0)
        return (
            -np.log(probs[np.arange(153), [*grades, 0, 1, 2]]).sum()
            + 3 * np.abs(params[:4]).sum()
        )

    best_params = np.array([0, 0, 0, 0, 0.5, 2.5])
    for step in np.repeat(0.25 * 0.5 ** np.arange(9), 40):
        best_params = min(
            (
                best_params + delta
                for delta in step * np.vstack([np.zeros(6), np.eye(6), -np.eye(6)])
            ),
            key=loss,
        )
    assert fit_cumulative_link(
        to_sparse(features), grades, 3, sparsity=3.0
    ) == pytest.approx(best_params, abs=0.05)


def test_toxicity_model_keeps_all_predictive_terms(spark):
    rows = [(f"{i:03d}", 1) for i in range(700)] * 9 + [("fine", 0)] * 12_000
    model = fit_toxicity_model(
        documents(spark, rows, "text string, grade int"), n_grades=2
    )
    assert len(model.terms) == 701


def test_cumulative_link_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.poisson(0.5, (20_000, 3)).astype(float)
    true_params = np.array([2.0, -1.0, 0.0, 0.5, 1.5, 3.0])
    exceedance_probs = sigmoid((features @ true_params[:3])[:, None] - true_params[3:])
    grades = (rng.random((len(features), 1)) < exceedance_probs).sum(axis=1)
    assert fit_cumulative_link(
        to_sparse(features), grades, 4, sparsity=1.0
    ) == pytest.approx(true_params, abs=0.08)


def test_severity_increases_with_toxic_term_count_and_handles_unseen_suffixes(spark):
    def generate_toxic_text(seed, count, suffix=""):
        return " ".join([generate_text(seed), *[f"grumbok{suffix}"] * count])

    suffixes = ("", "ish", "ed", "er", "ly")
    rows = [
        (
            generate_toxic_text(seed, (0, 1, 4, 12)[seed % 4], suffixes[seed % 5]),
            seed % 4,
        )
        for seed in range(240)
    ]
    rows += [(None, 0), ("grumbok", None), ("grumbok", 9)]
    model = fit_toxicity_model(documents(spark, rows, "text string, grade int"))
    assert np.all(np.diff(model.thresholds) > 0)

    texts = [generate_toxic_text(900, count) for count in (0, 1, 4, 12)] + [
        generate_text(901, 20_000) + " GRUMBOKS!",
        *EDGE_CASE_TEXTS,
    ]
    predictions = evaluate_column(spark, model.predict(spark, "text"), texts)
    assert [row.grade for row in predictions[:4]] == [0, 1, 2, 3] and predictions[
        4
    ].grade > 0
    assert [row.severity for row in predictions[:4]] == pytest.approx(
        [0, 1, 2, 3], abs=0.2
    )
    assert {row.grade for row in predictions[5:]} == {0}


def test_empty_training_data_gives_uniform_grade_probabilities(spark):
    model = fit_toxicity_model(documents(spark, [], "text string, grade int"))
    assert evaluate_column(spark, model.predict(spark, "text"), ["any"])[
        0
    ].severity == pytest.approx(1.5, abs=0.01)


def test_binary_labels_are_graded_by_margin_and_duplicates_get_same_grade(spark):
    counts = [(0, 0, 0, 1, 6, 40)[seed % 6] for seed in range(300)]
    rows = [
        (" ".join([generate_text(seed), *["grumbok"] * count]), int(count > 0))
        for seed, count in enumerate(counts)
    ]
    sample_df = documents(
        spark,
        [*rows, *rows[:12], (None, 0), ("unlabelled", None)],
        "text string, label int",
    )
    graded_rows = row_multiset(grade_by_margin(sample_df))
    assert (len(graded_rows), graded_rows.total()) == (301, 313)
    grades = dict(graded_rows.keys())
    means = [
        np.mean(
            [
                grades[text]
                for (text, _), term_count in zip(rows, counts)
                if term_count == count
            ]
        )
        for count in (0, 1, 6, 40)
    ]
    assert means == pytest.approx([0, 1, 2, 3], abs=0.2)
