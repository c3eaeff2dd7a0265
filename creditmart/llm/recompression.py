"""Recompression (Jeż, 2015): repeatedly replace runs and pairs of symbols with new symbols, consistently across texts.

A symbol's id is a hash of what it replaces, and its side (left or right) in each round of pairing is a hash of its id.
All tasks in a job therefore build the same grammar without sharing a dictionary. Identical word spans are parsed
identically except near their ends; a span's *interior* symbols are those that do not depend on the surrounding text.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from creditmart.llm.arrays import Ragged, run_offsets, mix64
from creditmart.llm.spans import spans_to_mask

NO_ANCHOR = 0

_PAIR_FACTOR = np.uint64(3)
_RUN_FACTOR = np.uint64(5)


class Symbols(NamedTuple):
    """Symbol ids with the word span each covers and the wider context span that determines the symbol."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray


class _Parse(NamedTuple):
    """A sequence of symbols and their boundaries, where boundary ``i`` precedes word ``cuts[i]``.

    As a symbol start, the boundary depends on left context back to word ``seen_from[i]``. As a symbol end, it depends
    on right context up to ``seen_to[i]``.
    """

    names: np.ndarray
    cuts: np.ndarray
    seen_from: np.ndarray
    seen_to: np.ndarray

    def merged(
        self,
        kept_idx: np.ndarray,
        ids: np.ndarray,
        needs_left: np.ndarray,
        needs_right: np.ndarray,
    ) -> "_Parse":
        """Return a parse with only the boundaries at ``kept_idx``.

        ``needs_left`` and ``needs_right`` flag the inner boundaries that depend on the whole symbol on that side.
        """
        left, right = kept_idx.copy(), kept_idx.copy()
        left[1:-1] -= needs_left
        right[1:-1] += needs_right
        return _Parse(
            ids,
            self.cuts.take(kept_idx),
            self.seen_from.take(left),
            self.seen_to.take(right),
        )

    def symbols(self, idx: np.ndarray) -> Symbols:
        return Symbols(
            self.names[idx],
            self.cuts[idx],
            self.cuts[idx + 1],
            self.seen_from[idx],
            self.seen_to[idx + 1],
        )


def _compress_runs(parse: _Parse, word_hashes: np.ndarray) -> tuple[_Parse, np.ndarray]:
    """Replace each run of identical symbols with one symbol. Return the new parse and the new symbols' indices."""
    kept_idx = run_offsets(parse.names)
    ids = parse.names.take(kept_idx[:-1])
    lengths = np.diff(kept_idx)
    new_idx = np.flatnonzero(lengths > 1)
    ids[new_idx] = mix64(
        mix64(ids[new_idx]) * _RUN_FACTOR + lengths[new_idx].astype(np.uint64)
    )

    # One word of context past a boundary is usually enough to show that the adjacent symbol differs.
    last = word_hashes.take(parse.cuts[1:] - 1)
    first = word_hashes.take(parse.cuts[:-1])
    inner = kept_idx[1:-1] - 1
    merged = parse.merged(
        kept_idx,
        ids,
        (last[1:] == last[:-1]).take(inner),
        (first[1:] == first[:-1]).take(inner),
    )
    np.minimum(merged.seen_from, merged.cuts - 1, out=merged.seen_from)
    np.maximum(merged.seen_to, merged.cuts + 1, out=merged.seen_to)
    return merged, new_idx


def _compress_pairs(parse: _Parse, round_number: int) -> tuple[_Parse, np.ndarray]:
    """Partition the alphabet into left and right symbols and replace each adjacent left-right pair with one symbol."""
    is_right = (parse.names & np.uint64(1 << round_number % 64)) > 0
    keep_mask = np.ones(len(parse.cuts), bool)
    keep_mask[1:-1] = is_right[:-1] | ~is_right[1:]
    kept_idx = np.flatnonzero(keep_mask)
    ids = parse.names.take(kept_idx[:-1])
    new_idx = np.flatnonzero(np.diff(kept_idx) > 1)
    ids[new_idx] = mix64(
        ids[new_idx] * _PAIR_FACTOR + parse.names.take(kept_idx[new_idx] + 1)
    )
    return (
        parse.merged(
            kept_idx,
            ids,
            is_right.take(kept_idx[1:-1]),
            ~is_right.take(kept_idx[1:-1] - 1),
        ),
        new_idx,
    )


def recompress(word_hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield the new symbols from each compression step until no symbol is interior to a span of ``window`` words."""
    boundaries = np.arange(len(word_hashes) + 1, dtype=np.int32)
    parse = _Parse(word_hashes, boundaries, boundaries, boundaries)
    for round_number in count():
        parse, new_idx = _compress_runs(parse, word_hashes)
        yield parse.symbols(new_idx)
        if not (
            parse.seen_to[1:] - parse.seen_from[:-1] <= min(window, len(word_hashes))
        ).any():
            return
        parse, new_idx = _compress_pairs(parse, round_number)
        yield parse.symbols(new_idx)


def _max_over_covering_spans(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value of the spans covering each of ``size`` positions, or 0 where there are none.

    Uses a reverse sparse table: each span is two overlapping power-of-two blocks, whose values propagate to their halves.
    """
    max_values = np.zeros(size, np.int64)
    levels = np.frexp(ends - starts)[1] - 1
    for level in reversed(range(levels.max(initial=0) + 1)):
        span_idx = np.flatnonzero(levels == level)
        for block_starts in (starts[span_idx], ends[span_idx] - (1 << level)):
            np.maximum.at(max_values, block_starts, values[span_idx])
        if half := (1 << level) // 2:
            max_values[half:] = np.maximum(max_values[half:], max_values[:-half])
    return max_values


def has_window(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the positions that start ``window`` words within one row. ``offsets`` delimits the rows."""
    return spans_to_mask(
        offsets[:-1], np.maximum(offsets[1:] - window + 1, offsets[:-1]), offsets[-1]
    )


def segment_by_anchor(
    word_hashes: Ragged, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows with the same anchor into segments. Return each segment's start, end and anchor id.

    A window's anchor is one of its interior symbols, chosen from its words alone, so identical windows share an anchor.
    Longer symbols take priority, up to a fifth of the window, because they rarely recur by chance. Ties go to symbols
    interior to the most windows, which reduces the segment count. Windows deep inside a run get ``NO_ANCHOR``.
    """
    n_words = len(word_hashes.values)
    symbols = Symbols(
        *map(np.concatenate, zip(*recompress(word_hashes.values, window)))
    )
    starts = symbols.context_ends - window
    ends = symbols.context_starts + 1
    priorities = np.minimum(symbols.ends - symbols.starts, window // 5).astype(
        np.int64
    ) * window + (ends - starts)
    starts = np.maximum(starts, 0)
    candidates = np.flatnonzero(starts < ends)
    ids = np.append(np.uint64(NO_ANCHOR), symbols.names[candidates])
    ranks = priorities[candidates] * len(ids) + np.arange(1, len(ids))

    best_ranks = _max_over_covering_spans(
        starts[candidates], ends[candidates], ranks, n_words
    )
    best_ranks[~has_window(word_hashes.offsets, window)] = -1
    offsets = run_offsets(best_ranks)
    segments = np.flatnonzero(best_ranks[offsets[:-1]] >= 0)
    return (
        offsets[segments],
        offsets[segments + 1],
        ids[best_ranks[offsets[segments]] % len(ids)].view(np.int64),
    )
