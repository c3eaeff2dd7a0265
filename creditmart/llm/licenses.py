"""Detect licence notices using exact phrase matching and a set-containment join of text blocks with licence templates.

The join orders words by their frequency in the corpus and applies prefix, length and position filters before it
verifies a pair (Xiao et al., 2008). It is exact, and uses built-in functions only.
"""

import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    forall,
    format_string,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from creditmart.scratch import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_WORDS = 100_000

# (label, phrase) pairs. A phrase matches wherever its words appear consecutively.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# (label, name) pairs for public licences. Names are short, so their words must match in order.
NAMES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Apache License"),
    ("bsd", "BSD License"),
    ("bsd", "BSD 2-Clause"),
    ("bsd", "BSD 3-Clause"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0"),
    ("cc0", "Public Domain Dedication"),
    ("gpl", "GNU General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "MIT License"),
    ("mpl", "Mozilla Public License"),
)

# (label, key sentence) pairs for public licences. These match even if slightly reworded.
TEMPLATES = (
    (
        "apache",
        "Licensed under the Apache License; you may not use this file except in compliance with the License",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Sentence or paragraph boundary. A single line break does not count, since notices are line-wrapped.
SENTENCE_END = r"[.!?]\s|\n[ \t\r]*+\n"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class _Template(NamedTuple):
    label: str
    words: frozenset[str]
    needed: int
    in_a_row: str


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.translate(_LOWER))


def _compile_templates(
    templates: Sequence[tuple[str, str]],
    names: Sequence[tuple[str, str]],
    containment: float,
) -> list[_Template]:
    def build_template(
        label: str, text: str, threshold: Fraction, exact_phrase: str
    ) -> _Template:
        words = frozenset(_words(text))
        return _Template(label, words, math.ceil(threshold * len(words)), exact_phrase)

    compiled = [
        build_template(label, text, Fraction(str(containment)), "")
        for label, text in templates
    ]
    compiled += [
        build_template(label, text, Fraction(1), f" {' '.join(_words(text))} ")
        for label, text in names
    ]
    if (
        not 0 < containment <= 1
        or not compiled
        or not all(template.words for template in compiled)
    ):
        raise ValueError(
            "containment must be above 0 and at most 1, and every template needs a word"
        )
    if sum(len(template.words) for template in compiled) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates are broadcast, and may hold {MAX_TEMPLATE_WORDS} words in all"
        )
    return compiled


def _find_phrase_positions(words: Column, phrase: list[str]) -> Column:
    """Return the start positions of a phrase. Only texts that contain all of its words are searched."""
    starts = transform(
        words,
        lambda word, i: when(
            (word == phrase[0]) & (F.slice(words, i + 1, len(phrase)) == lit(phrase)), i
        ),
    )
    has_all_words = forall(lit(phrase), lambda word: array_contains(words, word))
    return when(has_all_words, array_compact(starts)).otherwise(
        array().cast("array<int>")
    )


def _filter_blocks_by_vocabulary(blocks: Column, vocabulary: list[str]) -> Column:
    """Keep the blocks that contain a vocabulary word.

    Each has its index, its distinct vocabulary words, and ``wording``, its word sequence with other words blanked out.
    """
    masked = transform(
        blocks,
        lambda block: transform(block, lambda word: when(word.isin(vocabulary), word)),
    )
    indexed = transform(
        masked, lambda words, i: struct(i.alias("block"), words.alias("words"))
    )
    return transform(
        F.filter(indexed, lambda entry: array_max(entry["words"]).isNotNull()),
        lambda entry: struct(
            entry["block"].alias("block"),
            array_distinct(array_compact(entry["words"])).alias("words"),
            format_string(" %s ", array_join(entry["words"], " ", "")).alias("wording"),
        ),
    )


def _scan_texts(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]],
    vocabulary: list[str],
    separator: str,
) -> DataFrame:
    """Count phrase matches and reduce each block to the template vocabulary in a single pass over the texts."""
    lowered = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    blocks = transform(
        split(lowered, separator), lambda block: regexp_extract_all(block, lit(WORD), 0)
    )
    tokenized = docs.select("doc_id", blocks.alias("blocks")).withColumn(
        "words", flatten("blocks")
    )
    phrase_matches = [
        struct(
            lit(label).alias("label"),
            _find_phrase_positions(col("words"), _words(phrase)).alias("places"),
        )
        for label, phrase in phrases
    ]
    scanned = tokenized.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        array(*phrase_matches)
        .cast("array<struct<label: string, places: array<int>>>")
        .alias("found"),
        _filter_blocks_by_vocabulary(col("blocks"), vocabulary).alias("blocks"),
    )
    positions = flatten("found.places")
    return scanned.select(
        monotonically_increasing_id().alias("row_id"),
        "doc_id",
        "n_words",
        size(positions).cast("long").alias("n_base"),
        array_min(positions).cast("long").alias("first_word"),
        array_max(positions).cast("long").alias("last_word"),
        F.filter("found", lambda entry: size(entry["places"]) > 0)["label"].alias(
            "base_labels"
        ),
        "blocks",
    )


def _match_templates(
    scanned: DataFrame, templates: list[_Template], vocabulary: list[str]
) -> DataFrame:
    """Return row_id, block, label and containment for each block-template pair that meets the threshold."""
    blocks = scanned.select("row_id", inline("blocks"))
    frequency = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    sorted_vocabulary = sorted(
        vocabulary, key=lambda word: (frequency.get(word, 0), word)
    )

    entries = []
    for label, words, required_overlap, exact_phrase in templates:
        ordered = [word for word in sorted_vocabulary if word in words]
        fields = {
            "label": label,
            "template": ordered,
            "needed": required_overlap,
            "in_a_row": exact_phrase,
        }
        entries.append(
            struct(*(lit(value).alias(name) for name, value in fields.items()))
        )
    prefix = F.slice("template", 1, size("template") - col("needed") + 1)
    index = scanned.sparkSession.range(1).select(inline(array(*entries)))
    index = index.select("*", explode(prefix).alias("word"))

    min_overlap = min(template.needed for template in templates)
    ordered = blocks.where(size("words") >= min_overlap)
    ordered = ordered.withColumn(
        "words", array_intersect(lit(sorted_vocabulary), "words")
    )
    probes = ordered.select(
        "*",
        posexplode(F.slice("words", 1, size("words") - min_overlap + 1)).alias(
            "at", "word"
        ),
    )
    length_filter = size("words") >= col("needed")
    position_filter = size("words") - col("at") >= col("needed")
    candidates = probes.join(broadcast(index), "word").where(
        length_filter & position_filter
    )

    # The join emits a pair once per shared prefix word, so deduplicate by keeping only the first.
    common_words = array_intersect("words", "template")
    verified = candidates.where(
        (size(common_words) >= col("needed")) & (get(common_words, 0) == col("word"))
    )
    verified = verified.where(col("wording").contains(col("in_a_row")))
    return verified.select(
        "row_id",
        "block",
        "label",
        (size(common_words) / size("template")).alias("containment"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    containment: float = 0.85,
    block_separator: str = SENTENCE_END,
    names: Sequence[tuple[str, str]] = NAMES,
) -> DataFrame:
    """Return one row per row of ``docs``, with the licences detected in its text.

    Words are runs of digits, lowercased ASCII letters and non-ASCII characters. Texts are split into blocks on the
    pattern ``block_separator``, which must not match a word. A block gets a template's label if it contains at least
    the fraction ``containment`` of the template's distinct words, in any order. ``names`` use the same join, but a
    block must contain all of a name's words consecutively.

    Returns doc_id and n_words; the number of phrase matches (n_base), their first and last start positions (first_word,
    last_word) and their base_labels; ``labels`` from both phrase and block matches; ``score``, which is 1 for a phrase
    match, otherwise the highest containment or 0; and ``matches`` as structs of block index, label and containment.
    Label arrays are sorted and deduplicated.

    A null text is treated as empty: no words, null positions, no labels. Long texts are not truncated. Rows are
    processed independently, even if their ids are null or duplicated. Columns other than doc_id and text are ignored.
    Empty input gives empty output.
    """
    compiled = _compile_templates(templates, names, containment)
    vocabulary = sorted(frozenset().union(*(template.words for template in compiled)))
    scanned, _ = materialize(_scan_texts(docs, phrases, vocabulary, block_separator))
    match = struct("block", "label", "containment")
    matches = (
        _match_templates(scanned, compiled, vocabulary)
        .groupBy("row_id")
        .agg(collect_set(match).alias("matches"))
    )
    joined = scanned.drop("blocks").join(matches, "row_id", "left")
    joined = joined.withColumn("matches", sort_array(coalesce("matches", array())))
    max_containment = coalesce(array_max("matches.containment"), lit(0.0))
    return joined.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        sort_array(array_distinct("base_labels")).alias("base_labels"),
        sort_array(array_union("base_labels", "matches.label")).alias("labels"),
        when(col("n_base") > 0, 1.0).otherwise(max_containment).alias("score"),
        "matches",
    )
