"""Find and collapse periodic runs: spans of text in which the same word sequence repeats consecutively.

Periods are found by internal pattern matching (Kociumaka et al., 2015). A run of three periods contains an aligned
block of ``2 ** k`` words, where ``2 ** k`` is more than half the period, together with its next copy. Each such block
is therefore searched for in the window that follows it, and every candidate is extended maximally in both directions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditmart.llm.arrays import Ragged, Words, run_offsets
from creditmart.llm.spans import (
    spans_to_mask,
    join_words,
    positions_to_rows,
    build_span_lists,
    word_strings,
)
from creditmart.llm.suffixes import SuffixIndex
from creditmart.llm.workers import ship_package, slice_batches

# Sized so that a slice's index fits in the CPU cache. Longer texts are indexed individually, without splitting.
_SLICE_BYTES = 1 << 19
_RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _find_aligned_periods(
    index: SuffixIndex, blocks: np.ndarray, first: np.ndarray, step: np.ndarray
) -> list[np.ndarray]:
    """Return the two candidate periods from an arithmetic progression of occurrences of any length.

    The block and the progression each lie in a span with period ``step``. A run with a longer period must align either
    the starts or the ends of those two spans.
    """
    forward_shift = index.agree_after(first, first + step) - index.agree_after(
        blocks, blocks + step
    )
    backward_shift = index.agree_before(first, first + step) - index.agree_before(
        blocks, blocks + step
    )
    return [first - blocks + forward_shift, first - blocks - backward_shift]


def _generate_candidate_periods(
    index: SuffixIndex, min_level: int
) -> Iterator[np.ndarray]:
    """Yield [block starts, periods] arrays of candidates that include every run's smallest period at some block."""
    for level in range(min_level, len(index.names)):
        block_size = 1 << level
        blocks, ranges = index.repeated_blocks(level)
        if level == min_level:
            # A period shorter than the block equals the distance to the block's next occurrence.
            periods = index.next_occurrence(ranges, blocks + 1) - blocks
            yield np.array([blocks, periods])[:, periods < block_size]

        first = index.next_occurrence(ranges, blocks + block_size)
        in_window = first < blocks + 2 * block_size
        blocks = blocks[in_window]
        first = first[in_window]
        ranges = ranges[:, in_window]
        yield np.array([blocks, first - blocks])

        second = index.next_occurrence(ranges, first + 1)
        in_window = second < blocks + 2 * block_size
        blocks = blocks[in_window]
        first = first[in_window]
        second = second[in_window]
        if len(blocks):
            for periods in (
                second - blocks,
                *_find_aligned_periods(index, blocks, first, second - first),
            ):
                yield np.array([blocks, periods])[
                    :, (periods >> level == 1) & (blocks + periods < index.size)
                ]


def find_runs(ids: Ragged, min_length: int, min_periods: int) -> np.ndarray:
    """Return [starts, ends, smallest periods] for all runs within the rows of ``ids``, sorted by start and period."""
    # Give each row a disjoint token range and a unique trailing sentinel so matches cannot cross row boundaries.
    row_indices = np.arange(len(ids.offsets))
    tokens = ids.owners() * (int(ids.values.max(initial=0)) + 1) + ids.values
    index = SuffixIndex(np.insert(tokens, ids.offsets[1:], -row_indices[1:]))

    # Start at the largest block size that occurs twice in even the shortest run, regardless of alignment.
    min_level = ((min_length + 2) // 3).bit_length() - 1
    blocks, periods = np.hstack(
        [np.empty((2, 0), np.int64), *_generate_candidate_periods(index, min_level)]
    )
    starts = blocks - index.agree_before(blocks, blocks + periods)
    ends = blocks + periods + index.agree_after(blocks, blocks + periods)
    runs = np.array([starts, ends, periods])[
        :, ends - starts >= np.maximum(min_length, min_periods * periods)
    ]

    # Deduplicate by span, keeping the smallest period: its multiples cover the same words.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, run_offsets(runs[0], runs[1])[:-1]]
    runs[:2] -= positions_to_rows(runs[0], ids.offsets + row_indices)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _collapse_batches(
    batches: Iterator[pa.RecordBatch], min_length: int, min_periods: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = Words.find(batch["text"])
        ids = (
            word_strings(words, np.arange(len(words.starts)))
            .dictionary_encode()
            .indices.to_numpy()
        )
        starts, ends, periods = find_runs(
            Ragged(ids, words.offsets), min_length, min_periods
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "runs": build_span_lists(
                    words.offsets, starts, length=ends - starts, period=periods
                ),
                "collapsed": join_words(
                    words, ~spans_to_mask(starts + periods, ends, len(ids))
                ),
            }
        )


def collapse_periodic_runs(
    docs: DataFrame, min_length: int = 24, min_periods: int = 3
) -> DataFrame:
    """Return doc_id, n_words, periodic ``runs`` and the ``collapsed`` text for each document, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at least
    ``min_length`` words and at least ``min_periods`` times its smallest period. Runs may overlap or be nested; they are
    listed as start, length and period in words, ordered by start and then period. The collapsed text drops every word
    that lies in any run after its first period, and joins the remaining words with single spaces.

    A null or blank text has no words or runs and collapses to an empty string. Texts are searched in full regardless
    of length, using about 200 bytes of memory per word. Rows are processed independently, even with null or duplicate
    ids. Columns other than doc_id and text are ignored, and empty input produces empty output.
    """
    if min_length < 1 or min_periods < 3:
        raise ValueError("min_length must be positive, and min_periods at least 3")
    ship_package(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        partial(_collapse_batches, min_length=min_length, min_periods=min_periods),
        _RESULT,
    )
