"""Split very long conversations into bands of turns, so that no row or task has to hold an entire conversation.

A *segment* is the part of a conversation within one band, and is inserted into the trie as a separate conversation.
After the first band, its first turn, the *band root*, is identified by a hash of all turns up to it, so only segments
with the same prefix share a node. A segment that continues into the next band ends in a *stub*, which is identified by
a hash of the next turn but has no text. The stub's node is a leaf that acts as a placeholder for the next band root.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    asc,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    desc,
    lead,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    substring,
    transform,
    unhex,
    when,
)

from creditmart.operators.ranking import with_running_total
from creditmart.scratch import materialize

NODE_ID_BYTES = 16
ROOT_NODE_ID = b""

# A segment is keyed by its conversation and the number of preceding turns (``above``).
_SEGMENT_KEY = ["conv_id", "above"]
_HEX_DIGITS_IN_A_LONG = 15


def digest(*parts: Column) -> Column:
    """Return the first ``NODE_ID_BYTES`` bytes of the SHA-256 hash of the colon-separated parts."""
    return substring(unhex(sha2(concat_ws(":", *parts), 256)), 1, NODE_ID_BYTES)


def collect_segments(entries: DataFrame) -> DataFrame:
    """Return one row per segment with its turn digests (``turns``), text ``sizes`` and zeroed descendant totals."""
    segments = entries.groupBy(_SEGMENT_KEY).agg(
        sort_array(collect_list("entry")).alias("entries")
    )
    array_cols = col("entries.digest").alias("turns"), col("entries.size").alias(
        "sizes"
    )
    return segments.select(
        *_SEGMENT_KEY,
        *array_cols,
        lit(0).alias("leaves_below"),
        lit(0).alias("saved_below")
    )


def split_into_bands(entries: DataFrame, band_turns: int) -> DataFrame:
    """Split conversations of any length into segments (see :func:`collect_segments`) with band roots and stubs.

    Turns are numbered using range partitioning. A segment's prefix hash is the XOR of the digests of the preceding
    segments, so the only window over an entire conversation has one small row per band.
    """
    entries = entries.withColumn("tie", monotonically_increasing_id())
    order = [asc(name) for name in ("entry.turn", "entry.digest", "tie")]
    numbered = with_running_total(entries, ["conv_id"], order, lit(1), one_task_rows=0)
    turn_index = col("weight_before")
    segments, _ = materialize(
        collect_segments(
            numbered.withColumn("above", turn_index - turn_index % band_turns)
        )
    )

    content_hash = sha2(concat_ws(":", "above", transform("turns", F.hex)), 256).alias(
        "content"
    )
    window = Window.partitionBy("conv_id").orderBy("above")
    hash_parts = (
        conv(substring("content", pos, _HEX_DIGITS_IN_A_LONG), 16, 10).cast("long")
        for pos in (1, 33)
    )
    prefix_hash = (
        bit_xor(part).over(window.rowsBetween(Window.unboundedPreceding, -1))
        for part in hash_parts
    )
    root_id = when(
        col("above") > 0, digest(lit("top"), *prefix_hash, F.hex("first"))
    ).otherwise(col("first"))
    summaries = segments.select(
        *_SEGMENT_KEY, col("turns")[0].alias("first"), content_hash
    )
    stub_id = lead(digest(lit("stub"), F.hex("first"))).over(window)
    links = summaries.select(*_SEGMENT_KEY, root_id.alias("top"), stub_id.alias("next"))

    stub = array_compact(array("next"))
    updated_cols = {
        "turns": concat(array("top"), F.slice("turns", 2, band_turns), stub),
        "sizes": concat("sizes", array_repeat(lit(0), size(stub))),
    }
    return materialize(
        segments.join(links, _SEGMENT_KEY).withColumns(updated_cols).drop("top", "next")
    )[0]


def is_band_root() -> Column:
    """Return whether a node is the first node of any band after the first."""
    return col("parent").eqNullSafe(lit(ROOT_NODE_ID)) & (col("depth") > 1)


def is_stub(band_turns: int) -> Column:
    """Return whether a node is a placeholder for the band root with the same conv_id and depth."""
    has_parent_turn = coalesce(col("parent") != lit(ROOT_NODE_ID), lit(False))
    return has_parent_turn & ((col("depth") - 1) % band_turns == 0)


def with_descendant_totals(segments: DataFrame, band_roots: DataFrame) -> DataFrame:
    """Add to each segment the leaf count and saved bytes that later bands contribute to the nodes on its path.

    A band root's totals, which cover its own band, are attributed to its conversation with the smallest id. That
    conversation passes through exactly the band root's ancestors, so each ancestor receives the totals once. One leaf
    is subtracted because the stub already counts as a leaf.
    """
    extra_leaves = (col("n_leaves") - 1).alias("n_leaves")
    root_totals = band_roots.select(
        "conv_id", (col("depth") - 1).alias("above"), extra_leaves, "saved_bytes"
    )
    window = (
        Window.partitionBy("conv_id")
        .orderBy(desc("above"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = F.sum("n_leaves").over(window).alias("leaves_below"), F.sum(
        "saved_bytes"
    ).over(window).alias("saved_below")
    totals = (
        segments.select(_SEGMENT_KEY)
        .join(root_totals, _SEGMENT_KEY, "left")
        .select(*_SEGMENT_KEY, *sums)
        .fillna(0)
    )
    return segments.drop("leaves_below", "saved_below").join(totals, _SEGMENT_KEY)


def merge_bands(nodes: DataFrame, band_turns: int) -> DataFrame:
    """Merge the nodes of all bands into one trie by replacing each stub with its band root."""
    join_keys = ["conv_id", "depth"]
    parent_cols = ["parent", "parent_conv_id"]
    roots = (
        nodes.where(is_band_root())
        .drop(*parent_cols)
        .join(
            nodes.where(is_stub(band_turns)).select(*join_keys, *parent_cols), join_keys
        )
    )
    return nodes.where(~is_band_root() & ~is_stub(band_turns)).unionByName(roots)
