"""Line-level cleaning: remove lines that fail a quality rule, and reject documents that lose too much text.

Implemented as a single projection of built-in functions, so no text is shuffled.
"""

import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5
RULES = ("punctuation", "navigation", "boilerplate")

# Website boilerplate phrases, in lowercase.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

# Navigation menu entries, in lowercase.
MENU_ENTRIES = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "sign up",
)

_SENTENCE_END = r"""[.!?…][)"'”’»]*(?:\s|$)|[。！？।؟]"""
# Each line is scanned once for runs of these symbols, and the rules then inspect only the extracted runs.
_MARKS = r"[#*$%&|<>!?»·]+"
_SEPARATOR = r"^[|>»·]$"
_NOISE = r"[#*$%&<|]|[>!?]{2}"


@dataclass(frozen=True)
class LineRules:
    """Rule thresholds. Ratios are per word in a line, except ``max_lost``, a fraction of the text's characters."""

    max_noise: float = 0.3
    max_separators: float = 0.2
    max_notice_words: int = 30
    boilerplate: tuple[str, ...] = BOILERPLATE
    menu_entries: tuple[str, ...] = MENU_ENTRIES
    max_lost: float = 0.4
    min_words: int = 10
    max_repeated_percent: int = 20


def _first_failed_rule(line: Column, rules: LineRules) -> Column:
    """Return the name of the first rule that a line (a struct of text, words and marks) fails, or null if it passes."""
    n_words = size(line["words"])

    def exceeds_ratio(pattern: str, ratio: float) -> Column:
        return size(F.filter(line["marks"], lambda run: run.rlike(pattern))) > greatest(
            n_words * ratio, lit(1)
        )

    def has_boilerplate(lowered: Column) -> Column:
        return reduce(
            operator.or_, map(lowered.contains, rules.boilerplate), lit(False)
        )

    menu_pattern = "|".join(map(re.escape, rules.menu_entries)) or "(?!)"
    is_short = n_words <= rules.max_notice_words
    is_menu_entry = is_short & line["text"].rlike(rf"(?i)^\W*(?:{menu_pattern})\W*$")
    return (
        when(n_words == 0, lit(None))
        .when(
            is_menu_entry | exceeds_ratio(_SEPARATOR, rules.max_separators),
            "navigation",
        )
        .when(
            is_short & exists(array(lower(line["text"])), has_boilerplate),
            "boilerplate",
        )
        .when(
            ~line["text"].rlike(_SENTENCE_END) | exceeds_ratio(_NOISE, rules.max_noise),
            "punctuation",
        )
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words, the number of ``words`` covered by a duplicate n-gram, comparing n-grams by 64-bit hash."""

    def hash_ngram(word: Column, i: Column) -> Column:
        return xxhash64(
            word, *(get("words", i + offset) for offset in range(1, WINDOW_WORDS))
        )

    ngram_count = greatest(size("words") - WINDOW_WORDS + 1, lit(0))
    df = df.withColumn(
        "windows", transform(F.slice("words", 1, ngram_count), hash_ngram)
    )

    # Sorting makes duplicate n-grams adjacent. Skip the sort for texts without duplicates.
    indexed = arrays_zip(
        "windows", sequence(lit(0), size("windows") - 1).alias("start")
    )
    df = df.withColumn(
        "by_hash",
        when(size(array_distinct("windows")) < ngram_count, sort_array(indexed)),
    )

    def is_duplicate(ngram: Column, i: Column) -> Column:
        prev_hash, next_hash = (
            get("by_hash", i + offset)["windows"] for offset in (-1, 1)
        )
        return (ngram["windows"] == prev_hash) | (ngram["windows"] == next_hash)

    df = df.withColumn("starts", sort_array(F.filter("by_hash", is_duplicate)["start"]))
    newly_covered = transform(
        "starts",
        lambda start, i: least(start - get("starts", i - 1), lit(WINDOW_WORDS)),
    )
    return df.withColumn("n_repeat_words", coalesce(_array_sum(newly_covered), lit(0)))


def _split_line(line: Column) -> Column:
    words, marks = (
        regexp_extract_all(line, lit(pattern), 0) for pattern in (WORD, _MARKS)
    )
    return struct(line.alias("text"), words.alias("words"), marks.alias("marks"))


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return one row per row of ``docs``, with quality metrics, filter flags and the text with failed lines removed.

    A line fails *navigation* if it is a menu entry or a list of them; *boilerplate* if it is short and contains a
    boilerplate phrase; and *punctuation* if it has no sentence ending or too many symbols. Blank lines are kept.

    Returns doc_id; n_words and their total length, word_chars; n_symbols; n_dup_lines, the number of non-blank lines
    that duplicate an earlier one; n_repeat_words; base_failed, true if the text is too short or too repetitive;
    ``kept``, true unless base_failed is set or lost_share exceeds ``max_lost``; the number of lines removed by each
    rule; lost_share; and clean_text.

    A null text is treated as empty: all counts are 0 and ``kept`` is false. Long texts are not truncated. Rows are
    processed independently. Columns other than doc_id and text are ignored. Empty input gives empty output.
    """
    text = coalesce("text", lit(""))
    df = docs.select(
        "doc_id",
        text.alias("text"),
        transform(split(text, "\n"), _split_line).alias("lines"),
    )
    failures = transform("lines", lambda line: _first_failed_rule(line, rules))
    df = _with_repeated_words(
        df.withColumns({"words": flatten("lines.words"), "failures": failures})
    )

    non_blank_lines = F.filter("lines", lambda line: size(line["words"]) > 0)["text"]
    passed_lines = F.filter("lines.text", lambda _, i: get("failures", i).isNull())
    failed_lines = F.filter("lines.text", lambda _, i: get("failures", i).isNotNull())
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(concat_ws("", flatten("lines.marks")), lit(SYMBOL)),
        "n_dup_lines": size(non_blank_lines) - size(array_distinct(non_blank_lines)),
        "n_repeat_words": col("n_repeat_words"),
    }
    rule_counts = {
        f"n_{rule}_lines": size("failures") - size(array_remove("failures", rule))
        for rule in RULES
    }
    metrics = df.select(
        "doc_id",
        *(
            count.cast("long").alias(name)
            for name, count in (counts | rule_counts).items()
        ),
        (length(concat_ws("", failed_lines)) / greatest(length("text"), lit(1))).alias(
            "lost_share"
        ),
        concat_ws("\n", passed_lines).alias("clean_text"),
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    flags = base_failed.alias("base_failed"), (
        ~base_failed & (col("lost_share") <= rules.max_lost)
    ).alias("kept")
    return metrics.select(
        "doc_id", *counts, *flags, *rule_counts, "lost_share", "clean_text"
    )
