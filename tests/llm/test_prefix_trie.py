"""Tests for the conversation prefix trie, using a dictionary of all prefixes as reference. All turns are synthetic."""

import hashlib
import random
from collections import Counter

import pytest

from creditmart.llm import prefix_trie
from creditmart.llm.prefix_trie import (
    TernaryTree,
    build_prefix_trie,
    with_ending_digests,
)
from creditmart.llm.queries import summarize_prefix_trie
from creditmart.session import create_local_df
from tests.builders import row_multiset
from tests.llm.corpus import documents
from tests.llm.plain import build_trie_nodes

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_nodes(conversations) -> Counter:
    return Counter(
        (*node[:-1], sha256(node[-1])) for node in build_trie_nodes(conversations)
    )


def make_trie(spark, conversations, **options):
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns = documents(spark, rows[::-1], TURNS_SCHEMA).selectExpr(
        "*", "0 as node", "0 as entry", "0 as turns", "0 as place"
    )
    return build_prefix_trie(
        turns,
        create_local_df(
            spark, ([conv_id] for conv_id in conversations), "conv_id long"
        ),
        **options,
    )


@pytest.mark.parametrize("shard_turns", [1, 7, 40, 10**6])
def test_nodes_are_independent_of_shard_size(spark, shard_turns):
    rng = random.Random(shard_turns)
    turns = [("user", "hé"), ("assistant", "hé"), ("user", "a longer text")]
    conversations = {
        conv_id: rng.choices(turns, (6, 2, 1), k=rng.randrange(7))
        for conv_id in rng.sample(range(-50, 5000), 300)
    }
    nodes = with_ending_digests(
        make_trie(spark, conversations, shard_turns=shard_turns)
    )
    assert row_multiset(nodes.drop("node", "parent")) == expected_nodes(conversations)


def test_heavily_duplicated_conversation_is_spread_across_shards(spark):
    greeting = [("user", "hello"), ("assistant", "hi")]
    conversations = {
        conv_id: greeting + [("user", str(conv_id))] * (conv_id % 3 == 0)
        for conv_id in range(3000)
    }
    trie = make_trie(spark, conversations, shard_turns=300)
    assert max(len(row.members) for row in trie.endings.collect()) <= 100
    nodes = with_ending_digests(trie).collect()
    assert Counter(tuple(row)[2:] for row in nodes) == expected_nodes(conversations)
    depths = {row.node: row.depth for row in nodes}
    assert len(depths) == len(nodes) and all(
        depths.get(row.parent, -1) == row.depth - 1 for row in nodes
    )


@pytest.mark.parametrize("band_turns, shard_turns", [(1, 30), (3, 7)])
def test_nodes_are_independent_of_band_size(spark, band_turns, shard_turns):
    rng = random.Random(band_turns)
    a = ("user", "hé")
    b = ("user", "a longer text")
    # The first four reuse the same bands in different orders and counts, so their prefixes must stay distinct.
    sequences = [[a] * 3 + [b] * 3 + [a], [b] * 3 + [a] * 4, [a] * 7, [b] * 6 + [a], []]
    while len(sequences) < 150:
        sequences.append(
            rng.choice(sequences)[: rng.randrange(15)]
            + rng.choices((a, b), k=len(sequences) % 5)
        )
    conversations = dict(zip(rng.sample(range(-50, 5000), len(sequences)), sequences))
    trie = make_trie(
        spark, conversations, shard_turns=shard_turns, band_turns=band_turns
    )
    nodes = with_ending_digests(trie).collect()
    assert Counter(tuple(row)[2:] for row in nodes) == expected_nodes(conversations)
    positions = {row.node: (row.conv_id, row.depth) for row in nodes}
    assert len(positions) == len(nodes)
    assert all(
        positions[row.parent] == (row.parent_conv_id, row.depth - 1)
        for row in nodes
        if row.depth
    )
    assert sorted(
        conv_id for row in trie.endings.collect() for conv_id in row.members
    ) == sorted(conversations)


def test_very_long_conversation_is_split_across_rows(spark, monkeypatch):
    max_turn_counts = []
    original_trie_of = prefix_trie._trie_of

    def spy_trie_of(pieces, **kwargs):
        max_turn_counts.append(pieces.selectExpr("max(size(turns))").first()[0])
        return original_trie_of(pieces, **kwargs)

    monkeypatch.setattr(prefix_trie, "_trie_of", spy_trie_of)
    # The same turn appears 20,000 times in conversation 0, 10,000 times in 1, and once in each of ten others.
    conv_id_expr = (
        "case when id < 20000 then 0 when id < 30000 then 1 else id end as conv_id"
    )
    turns = spark.range(30_010).selectExpr(
        conv_id_expr, "int(null) as turn", "'user' as role", "'ok' as text"
    )
    nodes = sorted(
        build_prefix_trie(turns, band_turns=500).nodes.collect(),
        key=lambda row: row.depth,
    )
    assert max(max_turn_counts) == 501 and [row.depth for row in nodes] == list(
        range(20_001)
    )
    assert [row.n_convs for row in nodes] == [12] * 2 + [2] * 9_999 + [1] * 10_000
    assert [row.saved_bytes for row in nodes] == [20_020] * 2 + list(
        range(19_998, 0, -2)
    ) + [0] * 10_000
    assert [(row.n_children, row.n_leaves) for row in nodes] == [(1, 1)] * 20_000 + [
        (0, 1)
    ]


def test_handles_nulls_duplicates_and_very_long_texts(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "a", "b"),
        (1, None, None, None),
        (2, -5, "", ""),
        (2, 3, "ab", ""),
        (None, 0, "lost", "lost"),
    ]
    rows += [
        (3, 1, "a", long_text),
        (3, 1, "a", long_text),
        (4, 1, "a", long_text),
        (5, 1, "a", long_text + "y"),
    ]
    conversations = {
        1: [("", ""), ("a", "b")],
        2: [("", ""), ("ab", "")],
        3: [("a", long_text)] * 2,
        4: [("a", long_text)],
        5: [("a", long_text + "y")],
    }
    assert row_multiset(
        summarize_prefix_trie(documents(spark, rows, TURNS_SCHEMA))
    ) == expected_nodes(conversations)


def test_tied_turn_numbers_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "ab"),
        (1, 0, "user", "cd"),
        (2, 0, "user", "cd"),
        (2, 0, "user", "ab"),
    ]
    conversations = dict.fromkeys((1, 2), [("user", "ab"), ("user", "cd")])
    assert row_multiset(
        summarize_prefix_trie(create_local_df(spark, rows, TURNS_SCHEMA))
    ) == expected_nodes(conversations)


def test_handles_conversations_deeper_than_recursion_limit(spark):
    turns = [("user", "ok")] * 5000
    nodes = make_trie(
        spark,
        {1: turns, 2: turns[:4000], 3: [*turns[:3000], ("user", "no")]},
        shard_turns=1,
    ).nodes
    root = nodes.where("depth = 0").first()
    assert (nodes.count(), root.n_leaves, root.saved_bytes) == (
        5002,
        2,
        2 * (2 * 3000 + 1000),
    )


def test_empty_conversations_yield_only_root_and_empty_input_yields_no_nodes(spark):
    nodes = with_ending_digests(make_trie(spark, {2: [], 10: []}, shard_turns=1))
    assert row_multiset(nodes.drop("node", "parent")) == {
        (2, 0, None, 2, 0, 1, 0, sha256("2,10")): 1
    }
    assert summarize_prefix_trie(documents(spark, [], TURNS_SCHEMA)).isEmpty()


def test_median_insertion_keeps_siblings_balanced():
    tree = TernaryTree([[turn] for turn in range(1023)])
    level, height = [tree.deeper[0]], 0
    while level:
        level, height = [
            child
            for node in level
            for child in (tree.lower[node], tree.higher[node])
            if child
        ], height + 1
    assert height == 10
