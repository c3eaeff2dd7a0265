"""Group near-duplicate documents using an exact Jaccard self-join on word shingles.

Candidates are generated from token-combination prefixes (Wang et al., 2016). Shingles are ordered by ascending
frequency. A rare shingle is a signature by itself; frequent ones would match too many sets, so they are indexed only in
pairs or triples. The prefix is extended until it is guaranteed to share a signature with every similar set. Candidates
are then verified.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from creditmart.llm.arrays import Ragged
from creditmart.llm.components import connected_components
from creditmart.llm.lookup import salted_join
from creditmart.llm.shingles import HOT_THRESHOLD, build_shingle_sets
from creditmart.scratch import materialize

# Shingles in up to 16 sets are indexed individually, those in up to 512 sets in pairs, and the rest in triples.
CLASS_LIMITS = (16, 512)

_SIGNATURE_MASK = (1 << 63) - 1
_MEMBERS_PER_SALT = 64
_SKETCH_WORDS = 16


def _min_overlap(percent: int, size: int) -> int:
    return -(-size * percent // 100)


def prefix_signatures(
    size: int, shingles: list[int], widths: list[int], percent: int, max_width: int
) -> dict[int, int]:
    """Map each of a set's signatures to the maximum size of a similar set for which it could be the first shared one.

    ``shingles`` holds the set's shared shingles in global order, and ``widths`` gives the number of shingles per
    signature for each one's frequency class. Classes are hash-partitioned into groups to limit the number of
    combinations. The group count depends on the size of the smaller set in a pair, and is low enough that two similar
    sets must share a full combination within one group.
    """
    min_overlap = _min_overlap(percent, size)
    overlap_bounds: dict[int, int] = {}
    for level in range(min_overlap.bit_length() - 1, size.bit_length()):
        n_groups = (_min_overlap(percent, 1 << level) - 1) // max(
            max_width * (max_width - 1) // 2, 1
        )
        groups = defaultdict(list)
        # Upper bound on the overlap with a set that has none of the signatures generated so far.
        max_overlap = len(shingles)
        for shingle, width in zip(shingles, widths):
            if max_overlap < min_overlap:
                break
            if width == 1 or not n_groups:
                width, group_shingles = 1, []
            else:
                group_shingles = groups[width, shingle % n_groups]
            for others in combinations(group_shingles, width - 1):
                signature = sum(others, shingle) & _SIGNATURE_MASK
                overlap_bounds[signature] = max(
                    max_overlap, overlap_bounds.get(signature, 0)
                )
            max_overlap -= len(group_shingles) >= width - 1
            group_shingles.append(shingle)
    return {
        signature: max_overlap * (100 + percent) // percent - size
        for signature, max_overlap in overlap_bounds.items()
    }


def _generate_signatures(
    batches: Iterator[pa.RecordBatch], percent: int, limits: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            sets = batch.slice(start, 256)
            list_cols = (
                Ragged.from_arrow(sets[name]).rows()
                for name in ("shingles", "frequencies")
            )
            signature_maps = [
                prefix_signatures(
                    size,
                    shingles.tolist(),
                    (np.searchsorted(limits, counts) + 1).tolist(),
                    percent,
                    len(limits) + 1,
                )
                for size, shingles, counts in zip(sets["size"].to_pylist(), *list_cols)
            ]
            repeated_sets = sets.select(["set_key", "size"]).take(
                np.repeat(
                    np.arange(len(signature_maps)), list(map(len, signature_maps))
                )
            )
            signatures = pa.array(
                [signature for mapping in signature_maps for signature in mapping],
                pa.int64(),
            )
            max_sizes = pa.array(
                [
                    max_size
                    for mapping in signature_maps
                    for max_size in mapping.values()
                ],
                pa.int64(),
            )
            yield repeated_sets.append_column("signature", signatures).append_column(
                "reach", max_sizes
            )


def _filter_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Return the distinct pairs that pass the length and position filter, with the ``other`` set as ``right``."""
    filtered = candidates.where(
        (col("set_key") != col("other.set_key"))
        & (col("size") <= col("other.reach"))
        & (col("other.size") <= col("reach"))
    )
    key_cols = ("set_key", "other.set_key")
    pairs = filtered.groupBy(
        least(*key_cols).alias("low"), greatest(*key_cols).alias("high")
    )
    pairs = pairs.agg(F.max("other.set_key").alias("right"))
    left = when(col("right") == col("low"), col("high")).otherwise(col("low"))
    return pairs.select(left.alias("left"), "right")


def _build_parity_sketches(shingles: pa.Array) -> pa.Array:
    """Build a fixed-size bitmap per set, where each bit is the parity of the number of shingles that hash to it."""
    sets = Ragged.from_arrow(shingles)
    words, bits = np.divmod(sets.values % (64 * _SKETCH_WORDS), 64)
    sketches = np.zeros(len(shingles) * _SKETCH_WORDS, np.int64)
    np.bitwise_xor.at(sketches, sets.owners() * _SKETCH_WORDS + words, 1 << bits)
    return Ragged(sketches, np.arange(len(shingles) + 1) * _SKETCH_WORDS).to_arrow()


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Prune pairs using parity sketches. Each differing bit implies a shingle that is in only one of the two sets."""
    sketch = struct(
        "size",
        F.size("shingles").alias("shared"),
        arrow_udf(_build_parity_sketches, "array<long>")("shingles"),
    )
    sketch = sketch.cast("struct<size: long, shared: long, bits: array<long>>")
    sketches, _ = materialize(sets.select("set_key", sketch.alias("sketch")))
    left, right = (sketches.toDF(side, f"{side}_set") for side in ("left", "right"))
    pairs = salted_join(materialize(pairs)[0], right, "right", "left").join(
        left, "left"
    )
    word_pairs = (
        (col("left_set.bits")[i], col("right_set.bits")[i])
        for i in range(_SKETCH_WORDS)
    )
    hamming_distance = sum(
        bit_count(left_word.bitwiseXOR(right_word))
        for left_word, right_word in word_pairs
    )
    twice_max_overlap = (
        col("left_set.shared") + col("right_set.shared") - hamming_distance
    )
    may_match = (100 + percent) * twice_max_overlap >= 2 * percent * (
        col("left_set.size") + col("right_set.size")
    )
    return materialize(pairs.where(may_match).select("left", "right"))[0]


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold. One ``right`` key may pair with a whole large group (skew)."""
    left, right = (
        sets.select(
            col("set_key").alias(side), struct("size", "shingles").alias(f"{side}_set")
        )
        for side in ("left", "right")
    )
    pairs = salted_join(pairs, right, "right", "left").join(left, "left")
    overlap = F.size(array_intersect("left_set.shingles", "right_set.shingles")).cast(
        "long"
    )
    is_similar = (100 + percent) * overlap >= percent * (
        col("left_set.size") + col("right_set.size")
    )
    return pairs.where(is_similar).select("left", "right")


def _with_root(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    return joined.withColumn("root", coalesce("root", "set_key"))


def _find_set_components(
    sets: DataFrame, percent: int, class_limits: Sequence[int]
) -> DataFrame:
    """Find the connected components of the similarity graph without comparing all pairs within a large group.

    The first pass compares the sets that share a signature with a single pivot, which connects most groups. The second
    pass compares every pair that could still merge two components, so no edge that affects the result is missed.
    """
    signatures = sets.mapInArrow(
        partial(_generate_signatures, percent=percent, limits=tuple(class_limits)),
        "set_key long, size long, signature long, reach long",
    )
    signatures, _ = materialize(signatures)
    other_set = struct("reach", "set_key", "size").alias("other")
    pivots = signatures.groupBy("signature").agg(
        count("*").alias("holders"),
        F.min("size").alias("least_size"),
        F.max(other_set).alias("other"),
    )
    members = salted_join(
        signatures, pivots.where(col("holders") > 1), "signature", "set_key"
    )
    members = members.where(
        (col("least_size") <= col("reach")) & (col("size") <= col("other.reach"))
    )
    members, _ = materialize(members.drop("least_size"))
    roots = connected_components(
        _verified(_filter_candidate_pairs(members), sets, percent)
    )

    # From here on, salt each signature in proportion to its number of sets, so that no task receives all of them.
    salted = members.where(col("holders") > 2).withColumn(
        "salts", ceil(col("holders") / _MEMBERS_PER_SALT)
    )
    with_roots = _with_root(salted.drop("holders", "other"), roots).withColumn(
        "salt", pmod("set_key", "salts")
    )
    all_salts = explode(sequence(lit(0), col("salts") - 1)).alias("salt")
    component_sizes = with_roots.groupBy("signature", "salts", "root").count()
    largest_root = F.max(struct("count", "root"))["root"].alias("largest")
    multi_component = (
        component_sizes.groupBy("signature", "salts")
        .agg(count("*").alias("parts"), largest_root)
        .where(col("parts") > 1)
    )
    multi_component = multi_component.select("signature", all_salts, "largest")
    unresolved, n_unresolved = materialize(
        with_roots.join(multi_component, ["signature", "salt"])
    )
    if not n_unresolved:
        return roots

    # Join the sets outside a signature's largest component to all sets with that signature.
    outside_largest = unresolved.where(col("root") != col("largest"))
    outside_largest = outside_largest.select(
        "signature", all_salts, other_set, col("root").alias("other_root")
    )
    candidates = unresolved.join(outside_largest, ["signature", "salt"]).where(
        col("root") != col("other_root")
    )
    # Texts built from the same passages produce many candidates, so prune by sketch before joining the full sets.
    return connected_components(
        _verified(
            _plausible(_filter_candidate_pairs(candidates), sets, percent),
            sets,
            percent,
        ).union(roots)
    )


def _group_documents(
    docs: DataFrame,
    width: int,
    percent: int,
    class_limits: Sequence[int],
    hot_from: int,
) -> DataFrame:
    """Return doc_id, text_hash, n_shingles and ``first``, a struct with the group representative's id and text hash."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    documents, shared_sets = build_shingle_sets(docs, width, percent, hot_from)
    is_empty = col("set_key").isNull()
    non_empty = documents.where(~is_empty)
    doc_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    sets = non_empty.groupBy("set_key").agg(F.min(doc_key).alias("first"))
    sets, _ = materialize(
        _with_root(sets, _find_set_components(shared_sets, percent, class_limits))
    )
    representatives = salted_join(
        sets.drop("first"),
        sets.groupBy("root").agg(F.min("first").alias("first")),
        "root",
        "set_key",
    )
    columns = ("doc_id", "text_hash", "n_shingles")
    empty_docs = documents.where(is_empty).select(*columns, doc_key.alias("first"))
    return (
        salted_join(non_empty, representatives, "set_key", "doc_id")
        .select(*columns, "first")
        .union(empty_docs)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    class_limits: Sequence[int] = CLASS_LIMITS,
    hot_from: int = HOT_THRESHOLD,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the minimum id in its component) for each row of ``docs``.

    A document's shingle set is its distinct sequences of ``width`` consecutive words, split on ASCII whitespace with
    A-Z lowercased. Two documents match if their intersection is at least ``percent`` of their union. Shingles and sets
    are compared by 64-bit hashes. ``class_limits`` and ``hot_from`` affect performance only, never the result.

    A text with fewer than ``width`` words is a single shingle, and long texts are not truncated. A null or blank text
    has no shingles and matches nothing. Duplicate rows are preserved. A row with a null id is matched like any other,
    but never supplies a component id. Columns other than doc_id and text are ignored. Empty input gives empty output.
    """
    grouped = _group_documents(docs, width, percent, class_limits, hot_from)
    return grouped.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``find_near_duplicate_groups``, with all its columns.

    Duplicate rows are reduced to one. Null and blank texts form their own groups, so they are all kept.
    """
    grouped = _group_documents(docs, width, percent, CLASS_LIMITS, HOT_THRESHOLD)
    join_key = f"row_{uuid.uuid4().hex}"
    representatives = grouped.select(
        struct("first.doc_id", "first.text_hash").alias(join_key)
    ).distinct()
    keyed = docs.withColumn(
        join_key,
        struct(col("doc_id").cast("long"), xxhash64("text").alias("text_hash")),
    )
    return (
        keyed.join(representatives, join_key, "semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )
