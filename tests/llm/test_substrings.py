"""Tests for repeated passage removal, using a brute-force count of all windows. All texts are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from creditmart.llm.arrays import Ragged, sizes_to_offsets, mix64
from creditmart.llm.recompression import NO_ANCHOR, segment_by_anchor, recompress
from creditmart.llm.substrings import remove_repeated_passages, hash_windows
from tests.builders import get_physical_plan
from tests.llm.corpus import documents, generate_words, make_edge_case_rows
from tests.llm.plain import split_words, remove_duplicate_substrings


def generate_overlapping_sequences(
    seed: int, alphabet: int, n_rows: int = 60
) -> list[list[int]]:
    """Generate rows that mix overlapping slices of one base sequence with random tokens and periodic runs."""
    rng = random.Random(seed)
    base_sequence = rng.choices(range(alphabet), k=1500)
    base_sequence[200:200] = [0] * 50 + [1, 2] * 30

    def generate_fragment() -> list[int]:
        start = rng.randrange(len(base_sequence))
        noise = rng.choices(range(alphabet), k=rng.randrange(30))
        return (
            base_sequence[start : start + rng.randrange(90)]
            + noise
            + noise[:2] * rng.randrange(4)
        )

    return [
        [token for _ in range(rng.randrange(5)) for token in generate_fragment()]
        for _ in range(n_rows)
    ]


def hash_tokens(rows: list[list[int]]) -> Ragged:
    return Ragged(
        mix64(np.array([token for row in rows for token in row])),
        sizes_to_offsets(list(map(len, rows))),
    )


def assert_matches_reference(spark, rows, window=35):
    actual = remove_repeated_passages(documents(spark, rows), window).collect()
    expected = remove_duplicate_substrings([text for _, text in rows], window)
    assert Counter((*row[:3], row.kept) for row in actual) == Counter(
        (doc_id, *result) for (doc_id, _), result in zip(rows, expected)
    )
    return actual


@pytest.mark.parametrize("alphabet", [2, 1000])
def test_equal_symbol_ids_expand_to_equal_word_sequences(alphabet):
    words = hash_tokens(generate_overlapping_sequences(0, alphabet)).values
    expansions = defaultdict(set)
    for symbols in recompress(words, 35):
        for symbol_id, start, end in zip(*symbols[:3]):
            expansions[symbol_id].add(words[start:end].tobytes())
    assert len(expansions) > 100 and all(
        len(variants) == 1 for variants in expansions.values()
    )


@pytest.mark.parametrize("window", [2, 9, 35, 64])
@pytest.mark.parametrize("alphabet", [2, 3, 10, 1000])
def test_each_window_has_one_anchor_shared_by_equal_windows(alphabet, window):
    rows = generate_overlapping_sequences(window, alphabet, 200)
    anchors_by_window, n_windows = defaultdict(set), 0
    for batch in (rows, rows[::-1], *([row] for row in rows[:20] if row)):
        words = hash_tokens(batch)
        n_windows += sum(max(len(row) - window + 1, 0) for row in batch)
        for start, end, anchor in zip(*segment_by_anchor(words, window)):
            n_windows -= end - start
            for i in range(start, end):
                anchors_by_window[words.values[i : i + window].tobytes()].add(anchor)
    assert n_windows == 0 and all(
        len(anchors) == 1 for anchors in anchors_by_window.values()
    )


def test_text_without_repeats_has_few_segments_and_mostly_unique_anchors():
    size = 100_000
    starts, ends, anchors = segment_by_anchor(
        hash_tokens([random.Random(0).choices(range(500), k=size)]), 35
    )
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    assert len(anchors) < size / 7
    assert (ends - starts)[
        (counts[inverse] == 1) & (anchors != NO_ANCHOR)
    ].sum() > 0.97 * size


@pytest.mark.parametrize(("alphabet", "window"), [(2, 35), (1000, 35), (3, 8), (50, 2)])
def test_overlapping_passages_are_removed_at_exact_word_offsets(
    spark, alphabet, window
):
    rows = [
        (doc_id, " ".join(map(str, row)))
        for doc_id, row in enumerate(generate_overlapping_sequences(1, alphabet))
    ]
    for row in assert_matches_reference(spark, rows, window):
        removed_indices = [
            i for start, length in row.removed for i in range(start, start + length)
        ]
        remaining_words = [
            word
            for i, word in enumerate(split_words(rows[row.doc_id][1]))
            if i not in removed_indices
        ]
        assert (
            removed_indices == sorted(set(removed_indices))
            and " ".join(remaining_words) == row.kept
        )


def test_removal_requires_full_window_of_identical_words(spark):
    short, full, cased, repeated = (
        generate_words(seed, size) for seed, size in enumerate((34, 35, 35, 40))
    )
    texts = [
        ["a", *short, "b"],
        ["c", *short, "d"],
        short,
        short,
        ["e", *full],
        [*full, "f"],
        cased,
    ]
    texts += [[*cased[:-1], cased[-1].upper()], [*repeated, "g", *repeated]]
    rows = [
        (doc_id, ("\n " if doc_id % 2 else " ").join(words))
        for doc_id, words in enumerate(texts)
    ]
    actual = sorted(assert_matches_reference(spark, rows))
    assert [row.n_removed for row in actual] == [0, 0, 0, 0, 35, 35, 0, 0, 80]


def test_handles_edge_cases_and_passage_at_end_of_very_long_text(spark):
    words = generate_words(7, 150_000)
    assert_matches_reference(
        spark,
        [
            *make_edge_case_rows(),
            (None, " ".join(words)),
            (None, " ".join(words[-50:])),
        ],
    )


def test_handles_skew_from_frequent_passage_and_duplicate_rows(spark):
    passage, duplicate_text = (" ".join(generate_words(seed, 60)) for seed in (-1, -2))
    unique_texts = [" ".join(generate_words(10 + i, 50)) for i in range(600)]
    texts_with_passage = [
        f"{text[:100]} {passage} {text[100:]}" for text in unique_texts[:300]
    ]
    assert_matches_reference(
        spark,
        [
            *enumerate([*texts_with_passage, *unique_texts[300:]]),
            *[(None, duplicate_text)] * 300,
        ],
    )


def test_rows_colliding_on_first_hash_keep_their_own_spans(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: coalesce(col("doc_id") % 2, lit(0))
    )
    rows = [
        (doc_id, " ".join(map(str, row)))
        for doc_id, row in enumerate(generate_overlapping_sequences(2, 1000))
    ]
    assert_matches_reference(spark, rows)


def test_windows_colliding_on_first_hash_are_distinguished():
    # A long Thue-Morse sequence and its complement collide under any polynomial hash modulo a power of two.
    sequence = [i.bit_count() % 2 for i in range(2048)]
    hashes = hash_windows(
        hash_tokens([sequence, [1 - bit for bit in sequence], [7, *sequence]]),
        len(sequence),
    )
    original, complement, _, shifted = zip(*hashes.values())
    assert (
        original == shifted and original[0] == complement[0] and original != complement
    )


def test_text_column_is_shuffled_once(spark, data_dir):
    deduplicated = remove_repeated_passages(
        spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    )
    deduplicated.collect()
    final_plan = get_physical_plan(deduplicated).split("Initial Plan")[0]
    assert (
        sum(
            "ReusedExchange" in line and "text#" in line
            for line in final_plan.splitlines()
        )
        == 2
    )
    assert "Broadcast" not in final_plan


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
