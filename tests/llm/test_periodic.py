"""Tests for periodic run detection, using a brute-force search over all periods. All texts are synthetic."""

import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from creditmart.llm.arrays import Ragged, sizes_to_offsets
from creditmart.llm.periodic import collapse_periodic_runs, find_runs
from creditmart.llm.queries import summarize_periodic_runs
from creditmart.llm.suffixes import NOT_FOUND, WaveletTree
from tests.builders import get_physical_plan
from tests.llm.corpus import documents, generate_words, make_edge_case_rows
from tests.llm.plain import collapsed, find_periodic_runs, split_words


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[int]:
    """Generate randomly truncated nested repeats whose blocks occur in long arithmetic progressions."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = [
        token
        for _ in range(rng.randint(1, 2))
        for token in generate_nested_repeats(rng, depth - 1)
    ]
    unit += rng.choices(range(3), k=rng.randint(0, 2))
    repeated = unit * rng.randint(2, 4 if depth > 1 else 12)
    return repeated[rng.randrange(len(unit)) : len(repeated) - rng.randrange(len(unit))]


def assert_runs_match_reference(rows, min_length, min_periods=3):
    offsets = sizes_to_offsets([len(row) for row in rows])
    actual = find_runs(
        Ragged(np.array([token for row in rows for token in row], int), offsets),
        min_length,
        min_periods,
    )
    assert actual.T.tolist() == [
        [offset + start, offset + start + length, period]
        for offset, row in zip(offsets.tolist(), rows)
        for start, length, period in find_periodic_runs(row, min_length, min_periods)
    ]


@pytest.mark.parametrize("size", [1, 2, 7, 16, 21])
def test_wavelet_tree_successor_matches_brute_force_for_all_ranges(size):
    values = np.random.default_rng(size).permutation(size)
    queries = [
        (low, high, bound)
        for low, bound in product(range(size), repeat=2)
        for high in range(low + 1, size + 1)
    ]
    lows, highs, bounds = np.array(queries).T
    expected = [
        min((value for value in values[low:high] if value >= bound), default=NOT_FOUND)
        for low, high, bound in queries
    ]
    assert (
        WaveletTree(values).successor(np.array([lows, highs]), bounds).tolist()
        == expected
    )


@pytest.mark.parametrize("min_length", [1, 4, 10])
def test_finds_all_runs_in_short_binary_sequences(min_length):
    assert_runs_match_reference(
        [row for size in range(13) for row in product((0, 1), repeat=size)], min_length
    )


@pytest.mark.parametrize(
    ("min_length", "min_periods"), [(24, 3), (22, 3), (21, 3), (3, 3), (50, 4)]
)
def test_finds_all_runs_in_nested_repeats(min_length, min_periods):
    rng = random.Random(min_length)
    assert_runs_match_reference(
        [generate_nested_repeats(rng, 2 + i % 2) for i in range(150)],
        min_length,
        min_periods,
    )


def test_finds_three_period_run_with_periodic_blocks_at_any_offset():
    rows = [
        [7] * offset + ((unit * 4)[rotation:])[: 3 * len(unit) - n_trimmed]
        for unit in ([0] * 40 + [1], [0, 1, 2] * 11 + [0], [0, 1] * 31 + [2])
        for offset, rotation, n_trimmed in product(
            (0, 5), range(0, len(unit), 3), (0, 1)
        )
    ]
    assert_runs_match_reference(rows, 24)


def test_finds_all_runs_in_fibonacci_word():
    previous, word = [0], [0, 1]
    while len(word) < 1500:
        previous, word = word, word + previous
    assert_runs_match_reference([word], 24)


def test_edge_cases_match_reference_and_runs_do_not_span_documents(spark):
    partial_runs = [(60 + i, "ka lo " * 8) for i in range(9)]
    rows = [row for row in make_edge_case_rows() if len(split_words(row[1])) < 1000]
    rows += [*partial_runs, (70, "So\n" + "é\tÉ x  " * 13)]
    actual = collapse_periodic_runs(documents(spark, rows))
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    assert Counter(
        (*row[:2], tuple(map(tuple, row.runs)), row.collapsed)
        for row in actual.collect()
    ) == Counter(
        (
            doc_id,
            len(words),
            tuple(find_periodic_runs(words)),
            collapsed(words, find_periodic_runs(words)),
        )
        for doc_id, words in tokenized
    )


def test_finds_runs_at_end_of_very_long_text(spark):
    filler = [f"w{i}" for i in range(200_000)]
    text = " ".join([*filler, *["ka", "lo"] * 50_000, "stop", *filler[:30_000] * 3])
    row = collapse_periodic_runs(documents(spark, [(1, text)])).first()
    assert list(map(tuple, row.runs)) == [
        (200_000, 100_000, 2),
        (300_001, 90_000, 30_000),
    ]
    assert row.collapsed == " ".join([*filler, "ka", "lo", "stop", *filler[:30_000]])


def test_summary_reports_most_repetitive_run_and_breaks_ties_by_earliest_start(spark):
    unit4, unit8, unit6 = (generate_words(seed, seed) for seed in (4, 8, 6))
    text = " ".join(
        [*unit6 * 5, "|", *unit8 * 7, *unit8[:4], "|", *unit4 * 7, *unit4[:2]]
    )
    rows = {
        row.doc_id: row
        for row in summarize_periodic_runs(
            documents(spark, [(1, text), (2, None)])
        ).collect()
    }
    digests = [
        hashlib.sha256(value.encode()).hexdigest()
        for value in (
            "0,30,6\n31,60,8\n92,30,4\n",
            " ".join([*unit6, "|", *unit8, "|", *unit4]),
            "",
        )
    ]
    assert tuple(rows[1]) == (1, 3, 31, 60, 8, 7500, *digests[:2])
    assert tuple(rows[2]) == (2, 0, None, None, None, None, digests[2], digests[2])


def test_handles_empty_input_without_shuffle_and_validates_min_periods(spark):
    summary = summarize_periodic_runs(
        spark.range(0).selectExpr("id as doc_id", "'' as text")
    )
    assert "Exchange" not in get_physical_plan(summary) and summary.isEmpty()
    with pytest.raises(ValueError, match="at least 3"):
        collapse_periodic_runs(summary, min_periods=2)
