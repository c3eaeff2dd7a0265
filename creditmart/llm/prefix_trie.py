"""Build a prefix trie over conversation turns and measure the savings from deduplicating shared prefixes in training.

Conversations are sorted by their turns and split into shards, so those sharing a prefix are contiguous. Each shard is
built as a ternary search tree (Bentley and Sedgewick, 1997). Only the boundary nodes, on the paths to its first and
last conversation, can span shards and need merging. Skew just produces more shards, whether it comes from a very common
first turn, a heavily duplicated conversation or a single very long conversation: see :mod:`creditmart.llm.bands`.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from creditmart.llm import bands
from creditmart.llm.lookup import split_by_group_size
from creditmart.llm.workers import ship_package
from creditmart.scratch import materialize

SHARD_TURNS = 100_000
BAND_TURNS = 10_000

_ROOT = 0
_ROWS_AT_ONCE = 256
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_SHARD_NODES = pa.schema(
    {
        **dict.fromkeys(("node", "parent"), pa.binary()),
        **dict.fromkeys(
            ("shard", "depth", "conv_id", "parent_conv_id", "turn_bytes", *_SUMS),
            pa.int64(),
        ),
        **dict.fromkeys(("on_boundary", "parent_on_boundary"), pa.bool_()),
        "members": pa.list_(pa.int64()),
    }
)


class PrefixTrie(NamedTuple):
    """A prefix trie of conversations, stored as two DataFrames.

    ``nodes`` has one row per distinct prefix of turns, including the empty prefix. Its columns are ``node`` and
    ``parent`` (prefix digests); ``depth``; ``conv_id`` and ``parent_conv_id`` (the minimum conversation id with each
    prefix); ``n_convs`` (conversations with the prefix); ``n_children``; and the subtree totals ``n_leaves`` and
    ``saved_bytes`` (bytes of duplicated text).

    ``endings`` lists the conversations that end at each ``node`` as sorted ``members`` arrays. A node may have several
    rows, whose id ranges do not overlap.
    """

    nodes: DataFrame
    endings: DataFrame


class TernaryTree:
    """A trie in which each node's children form a binary search tree. Nodes are integer ids; 0 is the null link."""

    def __init__(self, sequences: list[list[int]]):
        """Insert sorted sequences median first to keep the sibling search trees balanced."""
        self.turn = [-1]
        self.lower = [0]
        self.higher = [0]
        self.deeper = [0]
        self.last_nodes = [_ROOT] * len(sequences)
        ranges = [(0, len(sequences))]
        while ranges:
            low, high = ranges.pop()
            if low < high:
                median = (low + high) // 2
                self.last_nodes[median] = self._insert(sequences[median])
                ranges += (low, median), (median + 1, high)

    def _insert(self, sequence: list[int]) -> int:
        node = _ROOT
        for turn in sequence:
            links, prev_node = self.deeper, node
            while (node := links[prev_node]) and self.turn[node] != turn:
                links = self.lower if turn < self.turn[node] else self.higher
                prev_node = node
            if not node:
                node = links[prev_node] = len(self.turn)
                self.turn.append(turn)
                for column in (self.lower, self.higher, self.deeper):
                    column.append(0)
        return node

    def walk(self) -> Iterator[tuple[int, int]]:
        """Traverse iteratively, yielding each non-root node with its trie parent, parents before children."""
        stack = [(self.deeper[_ROOT], _ROOT)]
        while stack:
            node, parent = stack.pop()
            if node:
                yield node, parent
                stack += (
                    (self.lower[node], parent),
                    (self.higher[node], parent),
                    (self.deeper[node], node),
                )


def _build_shard_nodes(conversations: list[dict]) -> pa.RecordBatch:
    """Build the trie nodes for one shard of sorted conversations, with shard-local counts."""
    bytes_by_turn = {
        turn: size
        for row in conversations
        for turn, size in zip(row["turns"], row["sizes"])
    }
    depth_offsets = {
        row["turns"][0]: row["above"] for row in conversations if row["turns"]
    }
    sorted_turns = sorted(bytes_by_turn)
    turn_ids = {turn: index for index, turn in enumerate(sorted_turns)}
    tree = TernaryTree(
        [[turn_ids[turn] for turn in row["turns"]] for row in conversations]
    )
    edges, size = list(tree.walk()), len(tree.turn)

    parents, digests, depths, turn_bytes = (
        [None] * size,
        [bands.ROOT_NODE_ID] * size,
        [0] * size,
        [0] * size,
    )
    for node, parent in edges:
        turn = sorted_turns[tree.turn[node]]
        digests[node] = hashlib.blake2b(
            digests[parent] + turn, digest_size=bands.NODE_ID_BYTES
        ).digest()
        parents[node], turn_bytes[node] = parent, bytes_by_turn[turn]
        depths[node] = 1 + (depth_offsets[turn] if parent == _ROOT else depths[parent])

    members = [[] for _ in range(size)]
    n_children = [0] * size
    n_leaves = [0] * size
    saved_bytes = [0] * size
    for row, node in zip(conversations, tree.last_nodes):
        members[node].append(row["conv_id"])
        n_leaves[node] += row["leaves_below"]
        saved_bytes[node] += row["saved_below"]
    min_conv_ids = [min(conv_ids, default=float("inf")) for conv_ids in members]
    n_convs = list(map(len, members))
    for node, parent in reversed([(_ROOT, None), *edges]):
        n_leaves[node] += not n_children[node]
        saved_bytes[node] += (n_convs[node] - 1) * turn_bytes[node]
        if parent is not None:
            min_conv_ids[parent] = min(min_conv_ids[parent], min_conv_ids[node])
            n_children[parent] += 1
            for column in (n_convs, n_leaves, saved_bytes):
                column[parent] += column[node]

    on_boundary = [False] * size
    for node in (tree.last_nodes[0], tree.last_nodes[-1]):
        while node is not None:
            on_boundary[node], node = True, parents[node]

    node_columns = {
        "node": digests,
        "conv_id": min_conv_ids,
        "on_boundary": on_boundary,
    }
    parents = pa.array(parents, pa.int32())
    parent_columns = zip(
        ("parent", "parent_conv_id", "parent_on_boundary"), node_columns.values()
    )
    columns = node_columns | {
        name: pa.array(values).take(parents) for name, values in parent_columns
    }
    columns |= dict(zip(_SUMS, (n_convs, n_children, n_leaves, saved_bytes)))
    columns |= {
        "shard": [conversations[0]["place"]] * size,
        "depth": depths,
        "turn_bytes": turn_bytes,
    }
    return pa.RecordBatch.from_pydict(columns | {"members": members}, _SHARD_NODES)


def _rows(batches: Iterator[pa.RecordBatch], chunk_size: int) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_turns: int
) -> Iterator[pa.RecordBatch]:
    shard, size = [], 0
    for row in _rows(batches, _ROWS_AT_ONCE):
        shard.append(row)
        size += len(row["turns"]) + 1
        if size >= shard_turns:
            yield _build_shard_nodes(shard)
            shard, size = [], 0
    if shard:
        yield _build_shard_nodes(shard)


def _build_turn_entries(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Reduce each turn to an ``entry`` struct of turn number, digest and size to avoid shuffling text.

    Rows from ``conv_ids`` get a null entry.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = bands.digest(octet_length(role), role, text)
    entry = struct("turn", digest.alias("digest"), octet_length(text).alias("size"))
    conv_id = col("conv_id").cast("long")
    entries = turns.select(conv_id, entry.alias("entry"))
    if conv_ids is not None:
        entries = entries.unionByName(
            conv_ids.select(conv_id), allowMissingColumns=True
        )
    return entries.where(col("conv_id").isNotNull()).withColumn("above", lit(0))


def _make_counts_additive(nodes: DataFrame) -> DataFrame:
    """Adjust per-shard boundary node counts so they sum to the global totals, and set the global minimum conv_id.

    Each shard counts all of its nodes as new. If the previous shard also has a node, it is not an additional child and
    its text is saved once more. If it was a leaf there, that leaf is either double-counted or not really a leaf. These
    shared nodes form a path from the root, so each subtree's correction is a running total from the deepest one.
    """
    node_window = Window.partitionBy("node")
    prev_n_children = lag("n_children").over(node_window.orderBy("shard"))
    nodes = nodes.withColumns(
        {
            "children_before": prev_n_children,
            "conv_id": F.min("conv_id").over(node_window),
        }
    )
    in_prev_shard = col("children_before").isNotNull()
    bottom_up_window = Window.partitionBy("shard", in_prev_shard).orderBy(desc("depth"))
    deltas = {
        "n_children": -(row_number().over(bottom_up_window) > 1).cast("long"),
        "n_leaves": -count_if(col("children_before") == 0).over(bottom_up_window),
        "saved_bytes": F.sum("turn_bytes").over(bottom_up_window),
    }
    return nodes.withColumns(
        {
            name: col(name) + in_prev_shard.cast("long") * delta
            for name, delta in deltas.items()
        }
    )


def _trie_of(pieces: DataFrame, shard_turns: int, band_turns: int) -> PrefixTrie:
    sort_keys = ("turns", "conv_id")
    sorted_pieces = pieces.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    indexed = sorted_pieces.withColumn("place", monotonically_increasing_id())
    # Range partition bounds are sampled, so materialize the shards to give every downstream branch the same ones.
    shards = indexed.mapInArrow(
        partial(_build_shards, shard_turns=shard_turns), from_arrow_schema(_SHARD_NODES)
    )
    shards, _ = materialize(shards)

    boundary, _ = materialize(
        _make_counts_additive(shards.where("on_boundary").drop("members")).drop(
            "children_before"
        )
    )
    interior = shards.where(~col("on_boundary")).drop("members")
    # Include the shard in the join key to avoid skew: otherwise all children of the root would land in one task.
    parents = boundary.select(
        "shard", col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
    )

    def join_parent(children: DataFrame) -> DataFrame:
        return children.drop("parent_conv_id").join(
            parents, ["shard", "parent"], "left"
        )

    group_keys = ("node", "parent", "conv_id", "depth", "parent_conv_id")
    merged = (
        join_parent(boundary)
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in _SUMS))
    )
    shard_local = join_parent(interior.where("parent_on_boundary")).unionByName(
        interior.where(~col("parent_on_boundary"))
    )
    endings = shards.where((F.size("members") > 0) & ~bands.is_stub(band_turns)).select(
        "node", "members"
    )
    return PrefixTrie(merged.union(shard_local.select(*merged.columns)), endings)


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
    band_turns: int = BAND_TURNS,
) -> PrefixTrie:
    """Build the prefix trie of the conversations in ``turns`` (one row per turn: conv_id, turn, role and text).

    Turns are compared by role and text, using 128 bits of SHA-256. ``conv_ids`` may list additional conversations;
    those without turns end at the root. ``shard_turns`` bounds task memory and ``band_turns`` bounds row length.
    Neither affects the metrics, but the ids of nodes deeper than one band depend on ``band_turns``.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. Duplicate rows count as separate turns. A
    null role or text is treated as empty, and rows with a null conv_id are dropped. Texts may be of any length, and
    conversations longer than one band are split across tasks. Other columns are ignored. If there are no
    conversations, the trie has no nodes, not even a root.
    """
    if shard_turns < 1 or band_turns < 1:
        raise ValueError("shard_turns and band_turns must be positive")
    ship_package(turns.sparkSession)
    build_trie = partial(_trie_of, shard_turns=shard_turns, band_turns=band_turns)
    entries, _ = materialize(_build_turn_entries(turns, conv_ids))
    short_convs, long_convs = split_by_group_size(
        entries, "conv_id", band_turns, counted="entry.size"
    )
    if long_convs is None:
        return build_trie(bands.collect_segments(short_convs))

    pieces = bands.split_into_bands(
        long_convs.where(col("entry").isNotNull()), band_turns
    )
    is_first = col("above") == 0
    band_roots = build_trie(pieces.where(~is_first)).nodes.where(bands.is_band_root())
    pieces, _ = materialize(bands.with_descendant_totals(pieces, band_roots))
    head = build_trie(
        bands.collect_segments(short_convs).unionByName(pieces.where(is_first))
    )
    tail = build_trie(pieces.where(~is_first))
    nodes, _ = materialize(head.nodes.union(tail.nodes.where(col("depth") > 0)))
    return PrefixTrie(
        bands.merge_bands(nodes, band_turns), head.endings.union(tail.endings)
    )


def _digest_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digests = {}
    for node, chunks in groupby(_rows(batches, _ROWS_AT_ONCE), itemgetter("node")):
        digest = hashlib.sha256(next(chunks)["listed"].encode())
        for chunk in chunks:
            digest.update(f",{chunk['listed']}".encode())
        digests[node] = digest.hexdigest()
        if len(digests) == SHARD_TURNS:
            yield pa.record_batch(
                {"node": list(digests), "ends_sha256": list(digests.values())}
            )
            digests = {}
    if digests:
        yield pa.record_batch(
            {"node": list(digests), "ends_sha256": list(digests.values())}
        )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-separated conv_ids ending at each node.

    Partial SHA-256 digests cannot be merged, so each node's ids are streamed through a single task, one shard's worth
    at a time, and are never all held in memory.
    """
    member_csv = concat_ws(",", col("members").cast("array<string>")).alias("listed")
    chunks = trie.endings.select("node", col("members")[0].alias("first"), member_csv)
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "first")
    digests = sorted_chunks.mapInArrow(
        _digest_endings, "node binary, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"]
    )
