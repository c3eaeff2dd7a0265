"""Tests for license phrase matching (hand-computed cases) and the containment join (brute-force reference)."""

import random

import pytest

from creditmart.llm.licenses import scan_licenses
from tests.builders import row_multiset, get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows


def test_phrases_match_on_consecutive_words(either_mode):
    texts = [
        "CC BY-NC 4.0; see the General\nPublic_License. cc by",
        "All rights... RESERVED!",
        "acc by, cc byé, general public licenses, rights reserved",
        "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.",
    ]
    actual = (
        scan_licenses(documents(either_mode, enumerate(texts)))
        .drop("matches")
        .orderBy("doc_id")
    )
    assert list(map(tuple, actual.collect())) == [
        (0, 12, 3, 0, 10, ["cc-by", "gpl"], ["cc-by", "cc-by-nc", "gpl"], 1.0),
        (1, 3, 1, 0, 0, ["reserved"], ["reserved"], 1.0),
        (2, 9, 0, None, None, [], [], 0.0),
        (3, 13, 0, None, None, [], ["apache", "mit"], 1.0),
    ]


@pytest.mark.parametrize("containment", [0.5, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, containment):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(18)]
    templates = {
        f"t{size}": set(rng.sample(vocabulary, size)) for size in (3, 5, 7, 10, 12)
    }
    weights = range(1, len(vocabulary) + 1)
    texts = [
        [rng.choices(vocabulary, weights, k=rng.randrange(40)) for _ in range(4)]
        for _ in range(80)
    ]
    expected = {
        (doc_id, block_index, label, len(words & set(block)) / len(words))
        for doc_id, blocks in enumerate(texts)
        for block_index, block in enumerate(blocks)
        for label, words in templates.items()
        if len(words & set(block)) / len(words) >= containment
    }
    docs = documents(
        spark, enumerate("\n\n".join(map(" ".join, blocks)) for blocks in texts)
    )
    actual = scan_licenses(
        docs,
        [(label, " ".join(words)) for label, words in templates.items()],
        [],
        containment,
    )
    assert expected and row_multiset(
        actual.selectExpr("doc_id", "inline(matches)")
    ) == dict.fromkeys(expected, 1)


def test_detects_edited_multiline_notice(spark):
    notice = "Permission is hereby granted, free of\ncharge, to anyone obtaining a copy\nof this person software"
    row = scan_licenses(documents(spark, [(0, f"Intro\n\n{notice}")])).first()
    assert (row.labels, row.matches[0].block, row.score) == (["mit"], 1, 14 / 15)


def test_labels_wrapped_notices_and_ignores_incidental_keywords(spark):
    labels_by_text = {
        "* Redistribution and use in source and binary forms, with or without\n * modification, are permitted": [
            "bsd"
        ],
        '# Licensed under the Apache\n# License, Version 2.0 (the "License");\n# you may not use this file': [
            "apache"
        ],
        "you can redistribute it and/or modify\r\nit under the terms of the GNU GPL, a public license": [
            "gpl"
        ],
        "The professor at MIT lost a driving license.": [],
        "She teaches at MIT. License plates are sold in the hall.": [],
        "Take the license, MIT said, by CC in NC.": [],
    }
    actual = scan_licenses(documents(spark, enumerate(labels_by_text))).orderBy(
        "doc_id"
    )
    assert [row.labels for row in actual.collect()] == list(labels_by_text.values())


def test_edge_cases_return_one_row_each_without_python_udfs(spark):
    actual = scan_licenses(documents(spark, [*make_edge_case_rows(), (50, "cc by")]))
    assert actual.count() == len(make_edge_case_rows()) + 1
    assert row_multiset(
        actual.where("n_base > 0 or score > 0").select("doc_id", "n_words")
    ) == {(50, 2): 1}
    extremes = actual.where("doc_id in (0, 1, 10)").select("n_words", "first_word")
    assert row_multiset(extremes) == {(0, None): 2, (150_000, None): 1}
    assert "Python" not in get_physical_plan(actual)
