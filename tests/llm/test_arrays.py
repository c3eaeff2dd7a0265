"""Tests for the NumPy helpers against pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from creditmart.llm.arrays import Ragged, Words, hash_ngrams, slice_by_bytes

TEXTS = st.lists(
    st.none() | st.text("abAé \t\n\x00", max_size=60), min_size=1, max_size=12
)


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 5))
def test_ngram_hashes_match_iff_ngrams_match(texts, width):
    ngram_hashes = hash_ngrams(
        Words.find(pa.array([None, *texts], pa.string())[1:], lower=True).hashes(),
        width,
    )
    pairs = set()
    for text, hashes in zip(texts, ngram_hashes.rows(), strict=True):
        words = (text or "").encode().lower().split()
        ngrams = [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs |= set(zip(ngrams, hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@settings(max_examples=200)
@given(st.lists(st.lists(st.integers(0, 4), max_size=6), min_size=1))
def test_ragged_computes_sums_and_value_counts_per_row(rows):
    ragged = Ragged.from_arrow(pa.array(rows, pa.list_(pa.int64())))
    distinct, counts = ragged.counted()
    assert ragged.sums().tolist() == list(map(sum, rows))
    assert distinct.to_arrow().to_pylist() == [sorted(set(row)) for row in rows]
    assert counts.tolist() == [
        row.count(value) for row in rows for value in sorted(set(row))
    ]


def test_slice_by_bytes_covers_batch_without_splitting_texts():
    slices = slice_by_bytes(
        pa.array(["a" * 30, None, "b" * 500, "", "c" * 60, "d" * 60]), 100
    )
    assert np.concatenate(
        [np.arange(6)[row_slice] for row_slice in slices]
    ).tolist() == list(range(6))
    assert len(slices) == 3
