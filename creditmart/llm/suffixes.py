"""Find where substrings of a token sequence occur within it. All methods are vectorized over arrays of queries."""

from functools import cached_property

import numpy as np

from creditmart.llm.arrays import run_offsets

NOT_FOUND = np.int64(1 << 62)


class WaveletTree:
    """A wavelet tree over a permutation. Each level stores prefix counts of the values routed to a left child.

    Each node holds consecutive values, so its start offset equals its minimum value and no pointers are needed.
    """

    def __init__(self, permutation: np.ndarray):
        values = permutation.astype(np.int32)
        positions = np.arange(len(permutation), dtype=np.int32)
        self._levels: list[tuple[int, np.ndarray]] = []
        for bit in reversed(range(len(values).bit_length())):
            half = 1 << bit
            left_counts = np.zeros(len(values) + 1, np.int32)
            goes_right = (values & half) > 0
            np.cumsum(~goes_right, out=left_counts[1:])
            self._levels.append((half, left_counts))
            values[
                self._child_places(
                    positions, left_counts[:-1], values & -2 * half, half, goes_right
                )
            ] = values.copy()

    @staticmethod
    def _child_places(
        positions: np.ndarray,
        left_ranks: np.ndarray,
        node_starts: np.ndarray,
        half: int,
        goes_right: np.ndarray,
    ) -> np.ndarray:
        """Map positions in a node to positions in its child. Exactly half the values before a node are routed left."""
        local_ranks = left_ranks - (node_starts >> 1)
        return np.where(
            goes_right, positions - local_ranks + half, node_starts + local_ranks
        )

    def successor(self, ranges: np.ndarray, min_values: np.ndarray) -> np.ndarray:
        """Return the smallest value >= ``min_values`` in each position range, or ``NOT_FOUND``.

        ``ranges`` has one row of starts and one of ends. The first traversal counts the smaller values, and the second
        selects the next value in sorted order.
        """
        bounds = ranges
        n_smaller = np.zeros_like(min_values)
        for half, left_counts in self._levels:
            left_ranks = left_counts[bounds]
            goes_right = (min_values & half) > 0
            n_smaller += (left_ranks[1] - left_ranks[0]) * goes_right
            bounds = self._child_places(
                bounds, left_ranks, min_values & -2 * half, half, goes_right
            )

        sizes = ranges[1] - ranges[0]
        bounds = ranges
        skip = np.minimum(n_smaller, sizes - 1)
        successors = np.zeros_like(min_values)
        for half, left_counts in self._levels:
            left_ranks = left_counts[bounds]
            goes_right = skip >= left_ranks[1] - left_ranks[0]
            skip -= (left_ranks[1] - left_ranks[0]) * goes_right
            bounds = self._child_places(
                bounds, left_ranks, successors, half, goes_right
            )
            successors += half * goes_right
        return np.where(n_smaller < sizes, successors, NOT_FOUND)


class SuffixIndex:
    """A suffix array built by prefix doubling. The sequence must end with a unique sentinel token.

    ``names[level][i]`` is the lowest rank among suffixes that share their first ``2 ** level`` tokens with the suffix
    at ``i``. Levels are added while any prefix of that length repeats, and each sorts only the suffixes still tied.
    """

    def __init__(self, tokens: np.ndarray):
        self.size = len(tokens)
        self.names: list[np.ndarray] = []
        self._suffixes = np.argsort(tokens)
        prefix_ranks = np.empty(self.size, np.int32)
        ranks = np.arange(self.size)
        keys = tokens[self._suffixes]
        while True:
            offsets = run_offsets(keys)
            sizes = np.diff(offsets)
            prefix_ranks[self._suffixes[ranks]] = np.repeat(ranks[offsets[:-1]], sizes)
            ranks = ranks[np.repeat(sizes > 1, sizes)]
            if not len(ranks):
                return
            tied = self._suffixes[ranks]
            keys = (
                prefix_ranks[tied].astype(np.int64) * self.size
                + prefix_ranks[tied + (1 << len(self.names))]
            )
            self.names.append(prefix_ranks.copy())
            order = np.argsort(keys)
            self._suffixes[ranks], keys = tied[order], keys[order]

    @cached_property
    def _positions(self) -> WaveletTree:
        return WaveletTree(self._suffixes)

    def repeated_blocks(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and suffix array ranges of aligned ``2 ** level``-token blocks that occur elsewhere."""
        starts = np.arange(0, self.size, 1 << level)
        first_ranks = self.names[level][starts]
        counts = np.bincount(self.names[level])[first_ranks]
        return (
            starts[counts > 1],
            np.array([first_ranks, first_ranks + counts])[:, counts > 1],
        )

    def next_occurrence(
        self, ranges: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each substring's first occurrence at or after ``min_positions``, given its suffix array range."""
        return (
            self._positions.successor(ranges, min_positions)
            if len(min_positions)
            else min_positions
        )

    def agree_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes starting at two distinct positions."""
        length = np.zeros_like(left)
        for level, ranks in reversed(list(enumerate(self.names))):
            length += (ranks[left + length] == ranks[right + length]) * (1 << level)
        return length

    def agree_before(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length of the prefixes ending just before two positions."""
        length = np.zeros_like(earlier)
        for level, ranks in reversed(list(enumerate(self.names))):
            lookback = length + (1 << level)
            is_match = ranks.take(earlier - lookback, mode="clip") == ranks.take(
                later - lookback, mode="clip"
            )
            length = np.where(is_match & (lookback <= earlier), lookback, length)
        return length
