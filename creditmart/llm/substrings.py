"""Exact substring deduplication: use recompression to remove every passage that occurs more than once in a corpus.

Recompression assigns each word window an anchor, a high-level symbol shared by all identical windows. Adjacent windows
with the same anchor form a segment. Three counting passes then classify all windows, each on less data than the last:

1. An anchor that occurs once proves its whole segment unique. This resolves most of a corpus.
2. The remaining segments are keyed by content hash. A repeated key confirms all their windows as duplicates.
3. One segment per key is counted window by window, to find the exact word at which a duplicate ends.

Each pass aggregates map-side before its shuffle and reports one location per key. Nothing is joined back to every
occurrence of a symbol, so a passage shared by a third of all documents costs no more than any other.

With billions of rows or trillions of windows, 64-bit hash collisions are expected. Rows, segments and windows are
therefore each keyed by two hashes. Anchors need only one, since a collision just defers them to the next pass.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    collect_list,
    count,
    flatten,
    struct,
    when,
    xxhash64,
)

from creditmart.llm.arrays import Ragged, Words, hash_ngrams, mix64
from creditmart.llm.recompression import NO_ANCHOR, segment_by_anchor, has_window
from creditmart.llm.spans import (
    spans_to_mask,
    join_words,
    mask_to_spans,
    expand_spans,
    positions_to_rows,
    build_span_lists,
)
from creditmart.llm.workers import ship_package, slice_batches
from creditmart.scratch import materialize

_SLICE_BYTES = 1 << 19
# A span of windows is packed into one integer: the start index in the high 32 bits, the length in the low 32.
_HALF_BITS = 32
_ROW_KEY = ("row", "row_check")
_LOCATION_SCHEMA = "row long, row_check int, span long"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, length: long>>, kept string"


def _encode_locations(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Encode each window span in a batch as its row key and a packed, row-relative ``span``."""
    rows = positions_to_rows(starts, words.offsets)
    spans = (starts - words.offsets[rows]) << _HALF_BITS | ends - starts
    return {column: batch[column].to_numpy()[rows] for column in _ROW_KEY} | {
        "span": spans
    }


def _decode_locations(
    batch: pa.RecordBatch, words: Words, column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column of packed span lists into starts and ends. Inverse of :func:`_encode_locations`."""
    spans = Ragged.from_arrow(batch[column])
    starts = words.offsets[spans.owners()] + (spans.values >> _HALF_BITS)
    return starts, starts + (spans.values & (1 << _HALF_BITS) - 1)


def _get_span_words(
    words: Words, starts: np.ndarray, ends: np.ndarray, window: int
) -> tuple[Ragged, np.ndarray]:
    """Return the hashes and indices of the words covered by each window span."""
    word_indices, offsets = expand_spans(starts, ends + window - 1)
    span_words = words._replace(
        starts=words.starts[word_indices],
        ends=words.ends[word_indices],
        offsets=offsets,
    )
    return span_words.hashes(), word_indices


def _find_duplicate_spans(
    batch: pa.RecordBatch, words: Words, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of windows not listed in the ``unique`` column."""
    is_unique = spans_to_mask(
        *_decode_locations(batch, words, "unique"), len(words.starts)
    )
    return mask_to_spans(has_window(words.offsets, window) & ~is_unique, words.offsets)


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = Words.find(batch["text"])
        starts, ends, anchors = segment_by_anchor(words.hashes(), window)
        yield pa.record_batch(
            {"name": anchors, **_encode_locations(batch, words, starts, ends)}
        )


def _extract_shared_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor, content hash and location of each segment not yet known to be unique.

    Anchors do not depend on a window's context, so only the unresolved spans are recompressed again.
    """
    for batch in slice_batches(batches, 4 * _SLICE_BYTES):
        words = Words.find(batch["text"])
        word_hashes, word_indices = _get_span_words(
            words, *_find_duplicate_spans(batch, words, window), window
        )
        starts, ends, anchors = segment_by_anchor(word_hashes, window)
        windows = Ragged(
            hash_ngrams(word_hashes, window).values.view(np.int64),
            expand_spans(starts, ends).offsets,
        )
        locations = _encode_locations(
            batch, words, word_indices[starts], word_indices[ends - 1] + 1
        )
        yield pa.record_batch(
            {"anchor": anchors, "windows": windows.sums(), **locations}
        )


def hash_windows(word_hashes: Ragged, window: int) -> dict[str, np.ndarray]:
    """Compute two hashes per window: a polynomial hash of its words and a sum of its adjacent word-pair hashes.

    Every row must contain at least one window.
    """
    starts = np.flatnonzero(has_window(word_hashes.offsets, window))
    pair_hashes = mix64(word_hashes.values[:-1] * np.uint64(3) + word_hashes.values[1:])
    prefix_sums = np.append(np.uint64(0), np.cumsum(pair_hashes))
    checksums = (prefix_sums[starts + window - 1] - prefix_sums[starts]).astype(
        np.int32
    )
    return {
        "name": hash_ngrams(word_hashes, window).values.view(np.int64),
        "name_check": checksums,
    }


def _extract_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the hashes and location of each window in the listed segments.

    Windows of verified duplicates only serve to detect matches elsewhere, so their locations are null.
    """
    for batch in slice_batches(batches, 4 * _SLICE_BYTES):
        words = Words.find(batch["text"])
        for column in ("verified", "doubtful"):
            spans = _decode_locations(batch, words, column)
            starts = expand_spans(*spans).values
            hashes = hash_windows(_get_span_words(words, *spans, window)[0], window)
            locations = _encode_locations(batch, words, starts, starts + 1)
            if column == "verified":
                locations = {
                    name: pa.array(values, mask=np.ones(len(starts), bool))
                    for name, values in locations.items()
                }
            yield pa.record_batch(hashes | locations)


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = Words.find(batch["text"])
        window_starts, ends = _find_duplicate_spans(batch, words, window)
        is_removed = spans_to_mask(window_starts, ends + window - 1, len(words.starts))
        starts, ends = mask_to_spans(is_removed, words.offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": Ragged(is_removed.astype(np.int64), words.offsets).sums(),
                "removed": build_span_lists(
                    words.offsets, starts, length=ends - starts
                ),
                "kept": join_words(words, ~is_removed),
            }
        )


def _filter_singletons(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the key, row and span for each key that occurs exactly once and has a non-null location."""
    counts = df.groupBy(*key_cols).agg(
        count("*").alias("n"), *(F.min(col).alias(col) for col in (*_ROW_KEY, "span"))
    )
    return counts.where((F.col("n") == 1) & F.col("row").isNotNull()).drop("n")


def _collect_unique_spans(locations: DataFrame) -> DataFrame:
    """Collect each row's spans into the ``unique`` column.

    Repartitions first: a row's spans are spread across all tasks, so map-side aggregation would only add overhead.
    """
    return (
        locations.select(*_ROW_KEY, "span")
        .repartition(*_ROW_KEY)
        .groupBy(*_ROW_KEY)
        .agg(collect_list("span").alias("unique"))
    )


def _join_to_texts(texts: DataFrame, span_lists: DataFrame, how: str) -> DataFrame:
    """Join each text to its span lists. All such joins in one query plan reuse a single shuffle of the texts.

    Only rows with the same id and text share a join key. Spark splits a skewed partition only if both sides come
    directly from a shuffle, so the join key deliberately differs from the columns the lists were grouped by.
    """
    join_key = bitwise_not("row").alias("key")
    keyed_lists = span_lists.select(join_key, *span_lists.drop("row").columns).hint(
        "shuffle_hash"
    )
    return (
        texts.select(join_key, "*")
        .join(keyed_lists, ["key", "row_check"], how)
        .drop("key")
    )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove duplicate passages within and across documents.

    Returns one row per input row: doc_id, n_words, n_removed, the ``removed`` spans and the ``kept`` text.

    Words are split on ASCII whitespace and are not normalized. A word is removed if it is in a sequence of ``window``
    words that also occurs at another position, in any text. All occurrences are removed, including the first, and
    duplicates are detected on the original input. Spans are listed in order as start and length in words, and the
    remaining words are joined with single spaces. Words are compared by 64-bit hashes, windows and rows by 96-bit ones.

    Null or blank texts have no words. Texts shorter than a window lose no words however often they occur, and long
    texts are searched in full. Duplicate rows count as repeats of each other; null or duplicate ids have no effect.
    Columns other than doc_id and text are ignored. Empty input produces empty output.
    """
    if window < 2:
        raise ValueError("a window must have two words at least")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts = texts.withColumns(
        {"row": xxhash64("doc_id", "text"), "row_check": F.hash("doc_id", "text")}
    )

    anchors = texts.mapInArrow(
        partial(_extract_anchors, window=window), f"name long, {_LOCATION_SCHEMA}"
    )
    unique_spans, _ = materialize(
        _collect_unique_spans(
            _filter_singletons(anchors, "name").where(F.col("name") != NO_ANCHOR)
        )
    )

    segments = _join_to_texts(texts, unique_spans, "left").mapInArrow(
        partial(_extract_shared_segments, window=window),
        f"anchor long, windows long, {_LOCATION_SCHEMA}",
    )
    distinct_segments = segments.groupBy("anchor", "windows").agg(
        (count("*") > 1).alias("repeats"),
        F.min(struct(*_ROW_KEY, "span")).alias("place"),
    )
    segments_by_row = (
        distinct_segments.select("repeats", "place.*")
        .groupBy(*_ROW_KEY)
        .agg(
            collect_list(when(F.col("repeats"), F.col("span"))).alias("verified"),
            collect_list(when(~F.col("repeats"), F.col("span"))).alias("doubtful"),
        )
    )

    windows = _join_to_texts(texts, segments_by_row, "inner").mapInArrow(
        partial(_extract_windows, window=window),
        f"name long, name_check int, {_LOCATION_SCHEMA}",
    )
    unique_spans = unique_spans.union(
        _collect_unique_spans(_filter_singletons(windows, "name", "name_check"))
    )
    unique_spans = unique_spans.groupBy(*_ROW_KEY).agg(
        flatten(collect_list("unique")).alias("unique")
    )
    return _join_to_texts(texts, unique_spans, "left").mapInArrow(
        partial(_remove_duplicate_spans, window=window), _RESULT_SCHEMA
    )
