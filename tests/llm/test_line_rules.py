"""Tests for line filtering rules and repetition metrics on synthetic texts, some deliberately low quality."""

import random
from itertools import groupby

from creditmart.llm.line_rules import (
    BOILERPLATE,
    MENU_ENTRIES,
    RULES,
    LineRules,
    clean_lines,
)
from tests.builders import get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def run_clean_lines(spark, texts, **rules):
    return (
        clean_lines(documents(spark, enumerate(texts)), LineRules(**rules))
        .orderBy("doc_id")
        .collect()
    )


def test_failed_lines_are_removed_and_counted_by_rule(either_mode):
    invalid_lines = [
        "Home | Shop | Help | Jobs",
        "  Back to top ",
        "We follow a Cookie Policy.",
        "no end",
        "Buy!! it## now$$.",
    ]
    valid_lines = [
        generate_text(1, 80),
        "",
        "A price of $5 is fine, really! And a tail without an end",
        generate_text(2, 80),
    ]
    (row,) = run_clean_lines(
        either_mode,
        [
            "\n".join(
                [
                    invalid_lines[0],
                    *valid_lines[:2],
                    *invalid_lines[1:],
                    *valid_lines[2:],
                ]
            )
        ],
    )
    assert row.clean_text == "\n".join(valid_lines)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
        row.kept,
    ) == (2, 1, 2, True)


def failed_rule(line):
    """Return the first rule the line fails, or None. This reference implementation uses no regular expressions."""
    words = line.split()
    symbol_runs = [
        "".join(run)
        for is_symbol, run in groupby(line, "#*$%&|<>!?»·".__contains__)
        if is_symbol
    ]
    n_separators = sum(run in ("|", ">", "»", "·") for run in symbol_runs)
    symbol_pairs = [first + second for first in ">!?" for second in ">!?"]
    n_noisy_runs = sum(
        any(symbol in run for symbol in (*"#*$%&<|", *symbol_pairs))
        for run in symbol_runs
    )
    is_short = len(words) <= 30
    if not words:
        return None
    if (
        is_short
        and line.strip(' .!?|»>$#"').lower() in MENU_ENTRIES
        or n_separators > max(0.2 * len(words), 1)
    ):
        return "navigation"
    if is_short and any(notice in line.lower() for notice in BOILERPLATE):
        return "boilerplate"
    has_sentence_end = any(
        word.rstrip('"»').endswith((".", "!", "?")) for word in words
    )
    return (
        "punctuation"
        if not has_sentence_end or n_noisy_runs > max(0.3 * len(words), 1)
        else None
    )


def test_line_rules_match_reference(spark):
    rng = random.Random(0)
    words = ["kalo"] * 12 + [
        "end.",
        'so?"',
        "a.b",
        "|",
        "»",
        ">",
        ">>",
        "wow!!",
        "$5",
        "##",
        "Home",
        "Click here",
    ]
    lengths = (0, 1, 1, 2, 5, 10, 29, 30, 31)
    texts = [
        [" ".join(rng.choices(words, k=k)) for k in rng.choices(lengths, k=5)]
        for _ in range(400)
    ]
    rows = run_clean_lines(spark, map("\n".join, texts), max_repeated_percent=100)
    for lines, row in zip(texts, rows, strict=True):
        failures = list(map(failed_rule, lines))
        assert [row[f"n_{rule}_lines"] for rule in RULES] == list(
            map(failures.count, RULES)
        )
        assert row.clean_text == "\n".join(
            line for line in lines if not failed_rule(line)
        )
        removed_fraction = sum(len(line) for line in lines if failed_rule(line)) / len(
            "\n".join(lines)
        )
        assert row.kept == (
            len(" ".join(lines).split()) >= 10 and removed_fraction <= 0.4
        )
    assert 0 < sum(row.kept for row in rows) < len(rows)


def test_rejects_document_when_removed_fraction_exceeds_limit(spark):
    valid_line = (
        "A b c d e f g h i j k l m n o p q r s t u v w x y z a b c d."[:59] + "."
    )
    at_limit, over_limit = run_clean_lines(
        spark, [f"{valid_line[1:]}\n{'x' * 40}", f"{valid_line[1:]}\n{'x' * 41}"]
    )
    assert (at_limit.lost_share, at_limit.kept) == (0.4, True)
    assert (over_limit.base_failed, over_limit.kept) == (False, False)


def test_metrics_match_hand_computed_values(spark):
    (row,) = run_clean_lines(spark, ["é#  <b>\n\n \né#  <b>\né# <b>\n\U0001f600|"])
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.base_failed,
    ) == (7, 17, 10, 1, True)


def test_repeated_word_count_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [rng.choices("abc"[: 1 + size % 3], k=size) for size in range(70)]
    for words, row in zip(
        texts, run_clean_lines(spark, map(" ".join, texts)), strict=True
    ):
        windows = [words[i : i + 5] for i in range(len(words) - 4)]
        covered = {
            i + offset
            for i, window in enumerate(windows)
            if windows.count(window) > 1
            for offset in range(5)
        }
        assert row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 10 or 5 * len(covered) > len(words))


def test_handles_edge_cases_without_shuffle_or_python_udfs(spark):
    docs = documents(spark, make_edge_case_rows())
    rows = clean_lines(docs).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert {
        (row.n_words, row.kept, row.lost_share)
        for row in rows
        if row.doc_id in (0, 1, 2)
    } == {(0, False, 0)}
    assert [row.n_repeat_words for row in rows if row.doc_id == 10] == [150_000]
    assert [row.kept for row in rows if row.doc_id == 50] == [True, True]
    plan = get_physical_plan(clean_lines(docs))
    assert (
        plan.count("Exchange") == get_physical_plan(docs).count("Exchange")
        and "Python" not in plan
    )
