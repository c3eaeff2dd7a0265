"""Compute the word shingles of a corpus and find those shared by multiple texts.

A corpus has about as many shingles as words, and most occur only once. Shingles are therefore shuffled as arrays
rather than rows, and only the shared ones are retained, since the rest cannot appear in any set intersection.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from creditmart.llm.arrays import Ragged, Words, hash_ngrams, run_offsets
from creditmart.llm.workers import ship_package, slice_batches
from creditmart.scratch import materialize

BUCKET_SHINGLES = 1_000_000
MAX_HOT_SHINGLES = 250_000
HOT_THRESHOLD = 1_000

_SLICE_BYTES = 1 << 21
_MIN_SLICE_FREQUENCY = 3
_STATS_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_key long, shingle long, n_sets long"


class ShingleSets(NamedTuple):
    """Per-document shingle statistics and the shingles shared between sets.

    ``documents`` has doc_id, text_hash, n_shingles and set_key, which is equal for equal sets and null for empty ones.

    ``shared`` has one row per set with enough shared shingles to be a match candidate: set_key, size, its shared
    ``shingles`` in ascending frequency order, and ``frequencies``, the number of sets containing each shingle.
    """

    documents: DataFrame
    shared: DataFrame


def _read_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    """Yield each slice with its set sizes, set keys, and the shingles of sets this task has not seen before."""
    seen: set[int] = set()
    for batch in slice_batches(batches, _SLICE_BYTES):
        sets, _ = hash_ngrams(
            Words.find(batch["text"], lower=True).hashes(), width
        ).counted()
        sets = Ragged(sets.values.view(np.int64), sets.offsets)
        keys = sets.sums()
        is_new = np.zeros(len(keys), bool)
        for row, key in enumerate(keys.tolist()):
            is_new[row] = key not in seen
            seen.add(key)
        yield batch, sets.sizes, keys, sets.where(np.repeat(is_new, sets.sizes))


def _compute_shingle_stats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document, plus one row per shingle that is frequent within a slice."""
    column_names = [field.split()[0] for field in _STATS_SCHEMA.split(",")]
    for batch, sizes, keys, new_sets in _read_sets(batches, width):
        nulls = pa.nulls(batch.num_rows, pa.int64())
        columns = [
            batch["doc_id"],
            batch["text_hash"],
            sizes,
            pa.array(keys, mask=sizes == 0),
            nulls,
            nulls,
        ]
        yield pa.record_batch(columns, column_names)
        shingles, counts = np.unique(new_sets.values, return_counts=True)
        is_frequent = counts >= _MIN_SLICE_FREQUENCY
        nulls = pa.nulls(int(is_frequent.sum()), pa.int64())
        yield pa.record_batch(
            [nulls] * 4 + [shingles[is_frequent], counts[is_frequent]], column_names
        )


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Group by bucket, collecting each column's values into one array per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    list_columns = {
        name: Ragged(values[order], offsets).to_arrow()
        for name, values in columns.items()
    }
    return {"bucket": pa.array(buckets[order[offsets[:-1]]]), **list_columns}


def _hot_frequencies(shingles: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """Look up each shingle's precomputed frequency, returning 0 for shingles not in the first row of ``hot``."""
    if not hot.size:
        return np.zeros(len(shingles), np.int64)
    indices = np.minimum(np.searchsorted(hot[0], shingles), hot.shape[1] - 1)
    return np.where(hot[0][indices] == shingles, hot[1][indices], 0)


def _build_postings(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles into buckets. Hot shingles are salted with their set key to avoid skew."""
    for _, _, keys, sets in _read_sets(batches, width):
        set_keys = np.repeat(keys, sets.sizes)
        salted = np.where(
            _hot_frequencies(sets.values, hot.value) > 0,
            sets.values ^ set_keys,
            sets.values,
        )
        yield pa.record_batch(
            _pack_by_bucket(salted % n_buckets, shingles=sets.values, holders=set_keys)
        )


def _count_bucket(postings: pa.Table, n_buckets: int, hot: Broadcast) -> pa.Table:
    """Count the sets containing each shingle in a bucket, then re-bucket the shared shingles by set key."""
    shingles, set_keys = (
        Ragged.from_arrow(postings[name]).values for name in ("shingles", "holders")
    )
    order = np.lexsort((set_keys, shingles))
    order = order[run_offsets(shingles[order], set_keys[order])[:-1]]
    shingles = shingles[order]
    set_keys = set_keys[order]
    run_lengths = np.diff(run_offsets(shingles))
    hot_counts = _hot_frequencies(shingles, hot.value)
    frequencies = np.where(
        hot_counts > 0, hot_counts, np.repeat(run_lengths, run_lengths)
    )
    shared = np.flatnonzero(frequencies > 1)
    columns = {
        "holders": set_keys[shared],
        "shingles": shingles[shared],
        "frequencies": frequencies[shared],
    }
    return pa.table(_pack_by_bucket(set_keys[shared] % n_buckets, **columns))


def _assemble_sets(shared_postings: pa.Table, sizes: pa.Table) -> pa.Table:
    """Collect the shared shingles of each set in a bucket in ascending frequency order, and attach the set size."""
    set_keys, shingles, frequencies = (
        Ragged.from_arrow(shared_postings[name]).values
        for name in ("holders", "shingles", "frequencies")
    )
    order = np.lexsort((shingles, frequencies, set_keys))
    offsets = run_offsets(set_keys[order])
    distinct_keys = set_keys[order[offsets[:-1]]]
    sizes = sizes.sort_by("set_key")
    list_columns = [
        Ragged(values[order], offsets).to_arrow() for values in (shingles, frequencies)
    ]
    size = sizes["n_shingles"].take(
        np.searchsorted(sizes["set_key"].to_numpy(), distinct_keys)
    )
    return pa.table(
        [distinct_keys, *list_columns, size],
        ["set_key", "shingles", "frequencies", "size"],
    )


def build_shingle_sets(
    docs: DataFrame, width: int, percent: int, hot_threshold: int = HOT_THRESHOLD
) -> ShingleSets:
    """Summarize each document's shingle set, and select the sets that share at least ``percent`` of their shingles.

    Scans the texts twice and never shuffles them. Shingles in roughly ``hot_threshold`` or more sets are counted before
    the shuffle, and the top ``MAX_HOT_SHINGLES`` of those are broadcast; all others are counted after the shuffle.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    stats, _ = materialize(
        texts.mapInArrow(partial(_compute_shingle_stats, width=width), _STATS_SCHEMA)
    )
    documents = stats.where(col("shingle").isNull()).drop("shingle", "n_sets")

    frequent = (
        stats.groupBy("shingle")
        .agg(F.sum("n_sets").alias("n_sets"))
        .where(col("n_sets") >= hot_threshold)
    )
    hot_table = (
        frequent.orderBy(desc("n_sets"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    hot = spark.sparkContext.broadcast(
        np.array([column.to_numpy() for column in hot_table.columns])
    )
    total_shingles = documents.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        total_shingles // BUCKET_SHINGLES + 1, 4 * spark.sparkContext.defaultParallelism
    )

    schema = "bucket long, shingles array<long>, holders array<long>"
    postings = texts.select("text").mapInArrow(
        partial(_build_postings, width=width, n_buckets=n_buckets, hot=hot), schema
    )
    shared_postings = postings.groupBy("bucket").applyInArrow(
        lambda bucket: _count_bucket(bucket, n_buckets, hot),
        f"{schema}, frequencies array<long>",
    )
    sizes = (
        documents.where(col("set_key").isNotNull())
        .select("set_key", "n_shingles")
        .distinct()
    )
    sizes = sizes.withColumn("bucket", pmod("set_key", lit(n_buckets)))
    sets = shared_postings.groupBy("bucket").cogroup(sizes.groupBy("bucket"))
    sets = sets.applyInArrow(
        _assemble_sets,
        "set_key long, shingles array<long>, frequencies array<long>, size long",
    )
    shared, _ = materialize(
        sets.where(100 * F.size("shingles").cast("long") >= percent * col("size"))
    )
    return ShingleSets(documents, shared)
