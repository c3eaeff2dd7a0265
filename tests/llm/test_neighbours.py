"""Tests for projection-based nearest neighbour search, using a brute-force reference."""

import math

import numpy as np
import pytest

from creditmart.llm import neighbours
from creditmart.llm.neighbours import (
    KdTree,
    chi_square_quantile,
    kd_leaves,
    nearest_neighbours,
)
from creditmart.session import create_local_df
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "vec_id long, embedding array<double>"
        ).repartition(3)
    )


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.99, 16) == pytest.approx(32.0, abs=1e-3)


def test_kd_tree_yields_each_point_once_in_distance_order():
    points = np.random.default_rng(0).standard_normal((700, 4)).round(1)
    indices, distances = map(
        np.concatenate,
        zip(*KdTree(points, kd_leaves(points, 8)).nearest_first(np.zeros(4))),
    )
    assert sorted(indices) == list(range(700))
    assert distances == pytest.approx(np.sort((points**2).sum(axis=1)))


@pytest.mark.parametrize(
    "shard_values", [1 << 20, 2000], ids=["one shard", "cells of several shards"]
)
def test_recall_is_high_and_scores_are_exact(spark, monkeypatch, shard_values):
    monkeypatch.setattr(neighbours, "MAX_CELLS", 4)
    vectors = (
        np.random.default_rng(1).standard_normal((1500, 32))
        * np.arange(1, 1501)[:, None]
    )
    embeddings = make_embeddings_df(spark, enumerate(vectors.tolist()))
    actual = nearest_neighbours(
        embeddings.where("vec_id % 20 = 0"), embeddings, shard_values=shard_values
    ).collect()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(1500)
    assert sorted(row[:2] for row in actual) == [
        (query_id, rank) for query_id in range(0, 1500, 20) for rank in range(1, 6)
    ]
    assert (
        max(abs(row.score - cosines[row.query_id, row.vec_id]) for row in actual)
        < 1e-12
    )
    assert (
        np.mean(
            [row.vec_id in np.argsort(-cosines[row.query_id])[:5] for row in actual]
        )
        >= 0.95
    )


def test_queries_on_clustered_vectors_probe_few_shards_regardless_of_shard_count(
    spark, monkeypatch
):
    probe_counts = []
    original_answers = neighbours._Index.answers
    monkeypatch.setattr(
        neighbours._Index,
        "answers",
        lambda *args: probe_counts.append(args[1].count()) or original_answers(*args),
    )
    rng = np.random.default_rng(2)
    for size in (2000, 8000):
        vectors = rng.standard_normal((size // 20, 16)).repeat(20, axis=0)
        vectors += 0.01 * rng.standard_normal(vectors.shape)
        embeddings = make_embeddings_df(spark, enumerate(vectors.tolist()))
        actual = nearest_neighbours(
            embeddings.where("vec_id % 20 = 0"), embeddings, shard_values=2048
        ).collect()
        assert len(actual) == size // 4 and all(
            row.vec_id // 20 == row.query_id // 20 for row in actual
        )
        # The index has 16 shards in the first iteration and 64 in the second.
        assert sum(probe_counts[-3:]) < 3 * size / 20


def test_ties_among_many_duplicates_are_broken_by_smallest_id(spark):
    embeddings = make_embeddings_df(
        spark, [(vec_id, [0.3, -1.7, 2.9]) for vec_id in range(900)]
    )
    actual = nearest_neighbours(
        embeddings.where("vec_id = 2"), embeddings, shard_values=1000
    ).orderBy("rank")
    assert [row.vec_id for row in actual.collect()] == [0, 1, 3, 4, 5]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(either_mode):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1.0]),
    ]
    rows.append((None, [1.0, 0.0]))
    embeddings = make_embeddings_df(
        either_mode, [*rows, *enumerate(invalid_vectors, 10)]
    )
    actual = nearest_neighbours(
        embeddings.where("vec_id = 0 or vec_id >= 10"), embeddings
    ).orderBy("rank")
    assert list(map(tuple, actual.collect())) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]
