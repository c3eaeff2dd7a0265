"""Approximate nearest neighbour search by cosine similarity, using a small Gaussian projection index (Sun et al., 2014).

A Gaussian projection is 2-stable: the ratio of projected to true squared distance is chi-square distributed.
Candidates are therefore read from a kd-tree in order of projected distance and scored exactly, until any candidate as
close as the current k-th best would have been found with the requested confidence.

The top levels of the tree partition the rows into cells, and each cell's subtree is built once, by one task. A query
searches its home cell first to establish a search radius, then probes only cells whose bounding box is within it.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc,
    coalesce,
    col,
    desc,
    exists,
    forall,
    inline,
    lit,
    pmod,
    xxhash64,
)

from creditmart.llm.arrays import Ragged, sizes_to_offsets, run_offsets
from creditmart.llm.spans import expand_spans
from creditmart.llm.workers import ship_package
from creditmart.operators.ranking import top_n_per_group
from creditmart.scratch import materialize

SHARD_VALUES = 1 << 20
LEAF_ROWS = 128
# The top levels of the tree are fitted on a sample and broadcast. Cells too large for one task are split into shards.
MAX_CELLS = 4096
SAMPLE_ROWS_PER_CELL = 64

_FIRST_VERIFIED = 64
_VISITS_AT_ONCE = 10_000
_CLOSEST_CELLS = 4
_ROUNDING = 1e-12
_VECTOR = "vec_id long, vector array<double>"


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile by bisection. The degrees of freedom, ``dof``, must be even."""

    def cdf(x: float) -> float:
        log_terms = (
            i * math.log(x / 2) - x / 2 - math.lgamma(i + 1) for i in range(dof // 2)
        )
        return 1 - sum(map(math.exp, log_terms))

    low, high = 0.0, 100.0 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def kd_leaves(points: np.ndarray, leaf_size: int = LEAF_ROWS) -> np.ndarray:
    """Return each point's kd-tree leaf id, splitting repeatedly at the median of the highest-variance dimension."""
    leaf_ids = np.empty(len(points), np.int64)
    stack = [(1, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if len(indices) <= leaf_size:
            leaf_ids[indices] = node
        else:
            subset = points[indices]
            stack += enumerate(
                np.array_split(
                    indices[np.argsort(subset[:, subset.var(axis=0).argmax()])], 2
                ),
                2 * node,
            )
    return leaf_ids


def _box_distances(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    gaps = np.maximum(lows - points, 0) + np.maximum(points - highs, 0)
    return np.einsum("...j,...j->...", gaps, gaps)


class TreeTop:
    """The top levels of a kd-tree, fitted on a sample. Node ``n`` has children ``2 * n`` and ``2 * n + 1``."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels = levels
        self.axes = np.zeros(1 << levels, np.intp)
        self.medians = np.zeros(1 << levels)
        points_by_node = {1: sample}
        for node in range(1, 1 << levels):
            if len(points := points_by_node.pop(node)):
                self.axes[node] = points.var(axis=0).argmax()
                self.medians[node] = np.median(points[:, self.axes[node]])
            above_median = points[:, self.axes[node]] > self.medians[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~above_median],
                points[above_median],
            )

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the cell containing each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.levels):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] > self.medians[nodes]
            )
        return nodes - (1 << self.levels)


class KdTree:
    """Points grouped by the leaf ids from :func:`kd_leaves`, with a bounding box per leaf."""

    def __init__(self, points: np.ndarray, leaf_ids: np.ndarray):
        order = np.argsort(leaf_ids, kind="stable")
        starts = run_offsets(leaf_ids[order])[:-1]
        self.points = points
        self.leaves = np.split(order, starts[1:])
        self.lows, self.highs = (
            ufunc.reduceat(points[order], starts) for ufunc in (np.minimum, np.maximum)
        )

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all row indices and their squared distances from ``point``, nearest first, in growing batches.

        Leaves are visited in order of bounding box distance. A row is yielded once no unvisited leaf can contain a
        closer one.
        """
        lower_bounds = _box_distances(point, self.lows, self.highs)
        queue = np.argsort(lower_bounds)
        indices = np.empty(0, np.intp)
        distances = np.empty(0)
        n_visited, batch_size = 0, _FIRST_VERIFIED
        while n_visited < len(queue):
            leaves = queue[n_visited : 2 * n_visited + 1]
            n_visited += len(leaves)
            new_indices = np.concatenate([self.leaves[leaf] for leaf in leaves])
            deltas = self.points.take(new_indices, axis=0) - point
            indices = np.concatenate([indices, new_indices])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", deltas, deltas)]
            )
            is_ready = distances <= (
                lower_bounds[queue[n_visited]] if n_visited < len(queue) else np.inf
            )
            ready = np.flatnonzero(is_ready)
            ready = ready[np.argsort(distances[ready])]
            while len(ready):
                yield indices[ready[:batch_size]], distances[ready[:batch_size]]
                ready = ready[batch_size:]
                batch_size = 2 * batch_size
            indices = indices[~is_ready]
            distances = distances[~is_ready]


def _normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        Ragged.from_arrow(embeddings)
        .values.reshape(len(embeddings), -1)
        .astype(np.float64)
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` highest-scoring distinct ids and their scores, breaking ties by smallest id."""
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], scores[order]


@cache
def _random_projection_matrix(
    dimensions: int, n_projections: int, seed: int
) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions, n_projections))


class _SearchConfig(NamedTuple):
    """Search parameters. ``stretch`` is the chi-square quantile for the requested confidence."""

    k: int
    projections: int
    stretch: float
    seed: int

    def points(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Normalize and project the embeddings, which may differ in dimensionality."""
        dims = Ragged.from_arrow(embeddings).sizes
        points = np.empty((len(embeddings), self.projections))
        for dim in np.unique(dims).tolist():
            mask = dims == dim
            points[mask] = _normalize_vectors(
                embeddings.filter(mask)
            ) @ _random_projection_matrix(dim, self.projections, self.seed)
        return points

    def horizon(self, least: np.ndarray | float) -> np.ndarray | float:
        """Return the projected squared distance beyond which a row is unlikely to reach cosine similarity ``least``."""
        return self.stretch * (2 - 2 * least + _ROUNDING)

    def in_shard(
        self, shard: pa.Table, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top k matches in the shard that meet its score threshold, and the updated ``least``."""
        ids = shard["vec_id"].to_numpy()
        vectors = _normalize_vectors(shard["vector"])
        tree = KdTree(self.points(shard["vector"]), shard["leaf"].to_numpy())

        def find_neighbours(
            query_id: int, least: float, query: np.ndarray, point: np.ndarray
        ) -> tuple:
            best = np.empty(0, np.int64), np.empty(0)
            for indices, distances in tree.nearest_first(point):
                if distances[0] > self.horizon(least):
                    break
                indices = indices[
                    (distances <= self.horizon(least)) & (ids[indices] != query_id)
                ]
                scores = np.einsum("ij,j->i", vectors.take(indices, axis=0), query)
                is_match = scores >= least
                best = _top_k(
                    np.append(best[0], ids[indices[is_match]]),
                    np.append(best[1], scores[is_match]),
                    self.k,
                )
                least = best[1][-1] if len(best[1]) == self.k else least
            return least, *best

        for batch in query_batches:
            query_args = (
                batch["vec_id"].to_pylist(),
                batch["least"].to_pylist(),
                _normalize_vectors(batch["vector"]),
            )
            yield _build_result_batch(
                batch,
                *zip(*map(find_neighbours, *query_args, self.points(batch["vector"]))),
            )


def _build_result_batch(
    queries: pa.RecordBatch, least: Sequence, ids: Sequence, scores: Sequence
) -> pa.RecordBatch:
    query_cols = {name: queries[name] for name in ("vec_id", "vector", "shard")}
    result_cols = {
        "ids": pa.array(ids, pa.list_(pa.int64())),
        "scores": pa.array(scores, pa.list_(pa.float64())),
    }
    return pa.record_batch({**query_cols, "least": pa.array(least), **result_cols})


def _search_shards(
    batches: Iterator[pa.RecordBatch], search: _SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Load each shard into memory and stream its queries against it. A shard's rows must precede its queries."""

    def split_batches_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [
                batch[name].to_numpy(False) for name in ("shard", "dimensions", "asks")
            ]
            for start, end in pairwise(run_offsets(*keys).tolist()):
                yield tuple(key[start] for key in keys), batch[start:end]

    loaded_key, shard = None, None
    for (*shard_key, is_query), group in groupby(split_batches_by_key(), itemgetter(0)):
        chunks = map(itemgetter(1), group)
        if not is_query:
            loaded_key = shard_key
            shard = pa.Table.from_batches(chunks)
        elif shard_key == loaded_key:
            yield from search.in_shard(shard, chunks)
        else:
            yield from (
                _build_result_batch(
                    chunk, chunk["least"], [[]] * len(chunk), [[]] * len(chunk)
                )
                for chunk in chunks
            )


class _Cells(NamedTuple):
    """Per-cell bounding boxes, and the offsets delimiting each cell's range of shard ids."""

    lows: np.ndarray
    highs: np.ndarray
    shards: np.ndarray


def _located(
    batches: Iterator[pa.RecordBatch], search: _SearchConfig, top: TreeTop
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = search.points(batch["vector"])
        point_col = Ragged(
            points.ravel(), np.arange(len(points) + 1) * search.projections
        ).to_arrow()
        yield batch.append_column("point", point_col).append_column(
            "cell", pa.array(top.cells(points))
        )


def _route_to_other_shards(
    batches: Iterator[pa.RecordBatch],
    search: _SearchConfig,
    cells: Broadcast,
    closest: bool,
) -> Iterator[pa.RecordBatch]:
    """Fan out each query to the shards of cells within its search radius, excluding its home shard.

    If ``closest`` is true, probe only the ``_CLOSEST_CELLS`` nearest cells; otherwise probe only the remaining cells.
    """
    lows, highs, shard_offsets = cells.value
    chunk_size = _VISITS_AT_ONCE // int(shard_offsets[-1]) + 1
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        distances = _box_distances(search.points(chunk["vector"])[:, None], lows, highs)
        is_eligible = (
            distances.argsort(kind="stable").argsort() < _CLOSEST_CELLS
        ) == closest
        query_indices, cell_ids = np.nonzero(
            is_eligible
            & (distances <= search.horizon(chunk["least"].to_numpy())[:, None])
        )
        target_shards = expand_spans(
            shard_offsets[cell_ids], shard_offsets[cell_ids + 1]
        )
        probes = chunk.take(query_indices[target_shards.owners()])
        is_other_shard = probes["shard"].to_numpy() != target_shards.values
        yield probes.drop_columns("shard").append_column(
            "shard", pa.array(target_shards.values)
        ).filter(is_other_shard)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_df = df.where(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_df.select(
        col("vec_id").cast("long"), vector.cast("array<double>").alias("vector")
    )


class _Index:
    """Candidate vectors, materialized with their shard and kd-tree leaf assignments."""

    def __init__(self, candidates: DataFrame, search: _SearchConfig, shard_values: int):
        # Ties go to the smaller id, so keep only the first k identical vectors, plus one in case of a self-match.
        pruned_df = top_n_per_group(
            candidates.distinct(), ["vector"], [asc("vec_id")], search.k + 1, "copy"
        )
        df, n_rows = materialize(pruned_df.drop("copy"))
        n_values = F.sum(F.size("vector")).alias("n_values")
        levels = min(
            (df.agg(n_values).first()[0] or 0) // shard_values, MAX_CELLS - 1
        ).bit_length()
        self._search = search
        self._top = TreeTop(np.empty((0, search.projections)), 0)
        is_sampled = (
            xxhash64("vector", "vec_id")
            % (n_rows // (SAMPLE_ROWS_PER_CELL << levels) + 1)
            == 0
        )
        sample = self._located(df.where(is_sampled)).select("point").toArrow()["point"]
        self._top = TreeTop(
            Ragged.from_arrow(sample).values.reshape(-1, search.projections), levels
        )

        bound_aggs = (
            array(*(agg(col("point")[i]) for i in range(search.projections)))
            for agg in (F.min, F.max)
        )
        (lows, highs), n_shards = np.full(
            (2, 1 << levels, search.projections), np.inf
        ), np.ones(1 << levels, np.int64)
        for cell, size, *bounds in (
            self._located(df).groupBy("cell").agg(n_values, *bound_aggs).collect()
        ):
            lows[cell], highs[cell], n_shards[cell] = (
                *bounds,
                size // (2 * shard_values) + 1,
            )
        self._cells = df.sparkSession.sparkContext.broadcast(
            _Cells(lows, highs, sizes_to_offsets(n_shards))
        )

        def with_leaf_ids(shard: pa.Table) -> pa.Table:
            return shard.append_column(
                "leaf", pa.array(kd_leaves(search.points(shard["vector"])))
            )

        shards = (
            self.at_home(df)
            .withColumn("dimensions", F.size("vector"))
            .groupBy("shard", "dimensions")
        )
        indexed_df = shards.applyInArrow(
            with_leaf_ids, f"{_VECTOR}, shard long, dimensions int, leaf long"
        )
        self._rows, _ = materialize(indexed_df)

    def _located(self, df: DataFrame) -> DataFrame:
        assign_cells = partial(_located, search=self._search, top=self._top)
        return df.mapInArrow(assign_cells, f"{_VECTOR}, point array<double>, cell long")

    def at_home(self, df: DataFrame) -> DataFrame:
        """Assign each row a home ``shard`` by hashing it across the shards of its cell."""
        offsets = lit(self._cells.value.shards)
        start = offsets[col("cell")]
        end = offsets[col("cell") + 1]
        shard = start + pmod(xxhash64("vec_id", "vector"), end - start)
        return self._located(df).select("vec_id", "vector", shard.alias("shard"))

    def further_visits(self, results: DataFrame, closest: bool) -> DataFrame:
        """Route each query to every other ``shard`` that could hold a row meeting its score threshold, ``least``."""
        route = partial(
            _route_to_other_shards,
            search=self._search,
            cells=self._cells,
            closest=closest,
        )
        return results.drop("ids", "scores").mapInArrow(
            route, f"{_VECTOR}, least double, shard long"
        )

    def answers(self, probes: DataFrame) -> DataFrame:
        """Search each probe's shard and add the matching ``ids`` and ``scores``."""
        queries = probes.withColumn("dimensions", F.size("vector"))
        combined = self._rows.unionByName(queries, allowMissingColumns=True).withColumn(
            "asks", col("leaf").isNull()
        )
        n_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = combined.repartitionById(n_partitions, col("shard").cast("int"))
        partitioned = partitioned.sortWithinPartitions(
            "shard", "dimensions", "asks", "vec_id"
        )
        schema = f"{_VECTOR}, shard long, least double, ids array<long>, scores array<double>"
        return partitioned.mapInArrow(
            partial(_search_shards, search=self._search), schema
        )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    n_projections: int = 16,
    confidence: float = 0.98,
    shard_values: int = SHARD_VALUES,
    seed: int = 0,
) -> DataFrame:
    """Find the top ``k`` candidates for each query by cosine similarity.

    Returns query_id, rank (1-based), vec_id and the exact score. Both inputs need vec_id and embedding; other columns
    are ignored. Each true neighbour is found with a probability of at least ``confidence``. All candidates are
    indexed, in shards of about ``shard_values`` vector elements. Only the cell boundaries are fitted on a sample, of
    about ``SAMPLE_ROWS_PER_CELL`` rows per cell for up to ``MAX_CELLS`` cells.

    A query never matches its own id, ties go to the smaller id, and repeated ids are deduplicated by best score. Rows
    are skipped if their id is null or their vector is null, all zeros, or contains a null or non-finite value.
    Vectors of different dimensionality are not compared. If there are fewer than ``k`` candidates, all are returned.
    The result is empty if either input is empty.
    """
    if k < 1 or n_projections < 2 or n_projections % 2 or not 0 < confidence < 1:
        raise ValueError(
            "k must be positive, projections positive and even, and confidence between 0 and 1"
        )
    ship_package(candidates.sparkSession)
    search = _SearchConfig(
        k, n_projections, chi_square_quantile(confidence, n_projections), seed
    )
    index = _Index(_select_valid_vectors(candidates), search, shard_values)
    home_results, _ = materialize(
        index.answers(
            index.at_home(_select_valid_vectors(queries)).withColumn(
                "least", lit(-math.inf)
            )
        )
    )
    # A query near a boundary may have no neighbours in its home cell. Probe nearby cells first to shrink its radius.
    nearby_results, _ = materialize(
        index.answers(index.further_visits(home_results, closest=True))
    )
    partial_results = home_results.unionByName(
        nearby_results.drop("shard"), allowMissingColumns=True
    )
    thresholds = partial_results.groupBy("vec_id", "vector").agg(
        *(F.max(name).alias(name) for name in ("shard", "least"))
    )
    results = partial_results.union(
        index.answers(index.further_visits(thresholds, closest=False))
    )
    matches = results.select("vec_id", inline(arrays_zip("ids", "scores"))).toDF(
        "query_id", "vec_id", "score"
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_n_per_group(
        deduplicated, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
