"""Tests for the Jaccard similarity join and connected components, using a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditmart.llm import jaccard
from creditmart.llm.components import connected_components
from creditmart.llm.jaccard import (
    drop_near_duplicates,
    prefix_signatures,
    find_near_duplicate_groups,
)
from creditmart.session import create_local_df
from tests.builders import row_multiset
from tests.llm.corpus import (
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(rows, width=5, percent=80):
    sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            old_label, new_label = labels[i], labels[j]
            labels = [new_label if label == old_label else label for label in labels]
    member_ids = [
        [
            row[0]
            for row, label in zip(rows, labels)
            if label == group and row[0] is not None
        ]
        for group in labels
    ]
    return Counter(
        (row[0], len(shingle_set), min(ids, default=None))
        for row, shingle_set, ids in zip(rows, sets, member_ids)
    )


def generate_near_duplicates(seed):
    """Generate chains of progressively edited texts of varying length. Half of the chains share a passage."""
    rng, texts = random.Random(seed), []
    passage = generate_words(-1, 60)
    for chain in range(24):
        words = generate_words(chain, rng.choice([3, 6, 12, 40, 150])) + passage * (
            chain % 2
        )
        for revision in range(8):
            texts.append(" ".join(words))
            words = list(words)
            words.insert(
                rng.choice([0, len(words), rng.randrange(len(words))]),
                f"edit{chain}x{revision}",
            )
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=1500)
@given(st.data(), st.sampled_from([50, 80, 95]))
def test_similar_sets_share_a_signature_within_size_bounds(data, percent):
    hashes = data.draw(
        st.lists(st.integers(-(2**62), 2**62), min_size=1, max_size=70, unique=True)
    )
    widths = sorted(
        data.draw(
            st.lists(st.integers(1, 3), min_size=len(hashes), max_size=len(hashes))
        )
    )
    dropped_indices = st.sets(
        st.integers(0, len(hashes) - 1), max_size=len(hashes) * (100 - percent) // 100
    )
    left, right = (
        set(range(len(hashes))) - data.draw(dropped_indices) for _ in range(2)
    )
    if 100 * len(left & right) >= percent * len(left | right):
        left_sigs, right_sigs = (
            prefix_signatures(
                len(indices),
                [hashes[i] for i in indices],
                [widths[i] for i in indices],
                percent,
                3,
            )
            for indices in (sorted(left), sorted(right))
        )
        assert any(
            left_sigs[key] >= len(right) and right_sigs[key] >= len(left)
            for key in left_sigs.keys() & right_sigs.keys()
        )


def test_frequent_shingles_are_signatures_only_in_combination():
    shared = list(range(1000, 1100))
    assert prefix_signatures(100, shared, [1] * 100, 80, 3).keys() == set(shared[:21])
    assert not prefix_signatures(100, shared, [2] * 100, 80, 3).keys() & set(shared)


@pytest.mark.parametrize(
    "settings_",
    [
        {},
        {"class_limits": (2, 6), "hot_from": 3},
        {"width": 2, "percent": 60, "class_limits": (1,)},
    ],
    ids=["defaults", "combinations and hot shingles", "other threshold"],
)
def test_groups_match_brute_force(spark, monkeypatch, settings_):
    monkeypatch.setattr(jaccard, "_MEMBERS_PER_SALT", 2)
    rows = generate_near_duplicates(len(settings_))
    expected = brute_force_groups(
        rows, settings_.get("width", 5), settings_.get("percent", 80)
    )
    assert 24 <= len({group for _, _, group in expected}) < len(rows)
    assert (
        row_multiset(find_near_duplicate_groups(documents(spark, rows), **settings_))
        == expected
    )


def test_threshold_is_inclusive_and_edge_cases_match_brute_force(spark):
    words = generate_words(7, 15)
    rows = [
        *make_edge_case_rows(),
        (60, " ".join(words[:12])),
        (61, " ".join(words[:14]).upper()),
        (70, "ONE"),
        (None, "one"),
    ]
    rows += [(80, " ".join(words[::-1][:11])), (81, " ".join(words[::-1][:13]))]
    actual = row_multiset(find_near_duplicate_groups(documents(spark, rows)))
    assert actual == brute_force_groups(rows)
    assert {
        (61, 10, 60),
        (81, 9, 81),
        (70, 1, 3),
        (None, 1, 3),
        (1, 0, 1),
        (None, 0, None),
    } <= actual.keys()


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verified = jaccard._verified

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verified)
    rows = [(doc_id, f"{generate_text(0, 120)} tail{doc_id}") for doc_id in range(1500)]
    assert row_multiset(
        find_near_duplicate_groups(documents(spark, rows)).select("component_id")
    ) == {(0,): 1500}
    assert sum(pair_counts) < 3 * 1500


def test_prefilter_prunes_most_false_candidates_from_shared_passages(
    spark, monkeypatch
):
    counts = []
    original_plausible = jaccard._plausible

    def spy_plausible(pairs, sets, percent):
        filtered_pairs = original_plausible(pairs, sets, percent)
        counts.extend(
            [
                pairs.count(),
                filtered_pairs.count(),
                jaccard._verified(filtered_pairs, sets, percent).count(),
            ]
        )
        return filtered_pairs

    monkeypatch.setattr(jaccard, "_plausible", spy_plausible)
    rng = random.Random(0)
    passages = [generate_text(seed, 64) for seed in range(12)]
    rows = [(doc_id, " ".join(rng.sample(passages, 5))) for doc_id in range(400)]
    assert row_multiset(
        find_near_duplicate_groups(documents(spark, rows))
    ) == brute_force_groups(rows)
    n_candidates, n_after_filter, n_verified = counts
    assert n_candidates > 5000 and n_after_filter <= 3 * n_verified + 20


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = documents(
        spark,
        [
            (3, generate_text(1)),
            (2, generate_text(1) + " more"),
            (2, generate_text(1) + " more"),
            (4, None),
            (None, "x"),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.schema == docs.schema
    assert row_multiset(deduplicated.select("doc_id")) == {(2,): 1, (4,): 1, (None,): 1}


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (701, None),
    ]
    roots = dict(
        connected_components(
            create_local_df(spark, edges, "left long, right long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
