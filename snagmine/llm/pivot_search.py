"""Exact top-k search by integer inner product, using a pivot table to prune candidates.

Each shard stores the distances from its vectors to a few well-separated pivots. By the triangle inequality, the largest
difference between a vector's and a query's pivot distances is a lower bound on the distance between them, which gives
an upper bound on their inner product. Candidates are scored in descending bound order until no remaining candidate can
reach the k-th best score.

Pruning depends on the data: it skips nearly all scoring on clustered vectors and none on isotropic noise. Vectors whose
norms are large enough to risk overflow are excluded from the table and scored with arbitrary-precision integers.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmine.llm.vectors import (
    QUERY_BLOCK_SIZE,
    as_matrices,
    count_partitions,
    hash_partition_id,
    is_finite,
    deduplicate_by_id,
    search_shards,
)
from snagmine.scratch import materialize

# Up to this squared norm, every inner product fits in a 64-bit integer.
MAX_SQUARED_LENGTH = 9e18
# Every double of at least this magnitude is an integer.
FLOAT_INTEGER_THRESHOLD = 2.0**52
# Stored distances and the sort keys for bounds are quantized to 16 bits. Both round conservatively, so no true result
# is pruned.
N_STEPS = 2**15 - 1
ROUNDING_TOLERANCE = 1e-9
# Candidates are scored in batches: this many times k at first, then the total scored grows by up to this factor.
BATCH_GROWTH_FACTOR = 4


class PivotTable:
    """Distances from integer vectors to pivots selected by farthest-first traversal."""

    def __init__(self, points: np.ndarray, n_pivots: int):
        float_points = points.astype(np.float64)
        self._squares = (float_points**2).sum(axis=1)
        pivots = []
        distances = []
        min_distances = np.full(len(points), np.inf)
        while len(pivots) < n_pivots and min_distances.any():
            pivots.append(float_points[min_distances.argmax()])
            distances.append(np.linalg.norm(float_points - pivots[-1], axis=1))
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = np.array(pivots)
        self._step = (np.max(distances) or 1.0) / N_STEPS
        self._distances = self._in_steps(np.array(distances))

    def ceilings(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's inner product with `query`."""
        query = query.astype(np.float64)
        diffs = (
            self._distances
            - self._in_steps(np.linalg.norm(self._pivots - query, axis=1))[:, None]
        )
        max_abs_diff = np.maximum(diffs.max(axis=0), -diffs.min(axis=0))
        distance_lower_bound = np.maximum(max_abs_diff - 2, 0) * self._step
        return (
            (1 + ROUNDING_TOLERANCE) * (self._squares + query @ query)
            - distance_lower_bound**2
        ) / 2

    def _in_steps(self, distances: np.ndarray) -> np.ndarray:
        return np.minimum(distances / self._step, N_STEPS).astype(np.int16)


def score_in_bound_order(
    points: np.ndarray, query: np.ndarray, upper_bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the rows evaluated to determine the top `k`, including ties."""
    max_bound = upper_bounds.max()
    scale = N_STEPS / (np.ptp(upper_bounds) + 1)
    sort_keys = ((max_bound - upper_bounds) * scale).astype(np.int16)
    order = np.argsort(sort_keys, kind="stable")
    scores = np.empty(len(order), np.int64)
    n_scored, batch_end = 0, BATCH_GROWTH_FACTOR * k
    while n_scored < batch_end:
        scores[n_scored:batch_end] = (
            points.take(order[n_scored:batch_end], axis=0) @ query
        )
        n_scored = batch_end
        if n_scored < len(order):
            kth_score = np.partition(scores[:n_scored], -k)[-k]
            cutoff_key = int((max_bound - kth_score) * scale)
            batch_end = min(
                BATCH_GROWTH_FACTOR * n_scored,
                np.count_nonzero(sort_keys <= cutoff_key),
            )
    return order[:n_scored], scores[:n_scored]


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Return ``(vec_id, embedding)`` with each component quantized to ``floor(scale * x)`` and stored as a double.

    A vector is dropped only if it is null or has a null or non-finite component. Components that overflow when scaled
    are clamped to the finite double range. Other columns are ignored.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        clamped = F.signum(scaled) * F.least(F.abs(scaled), F.lit(sys.float_info.max))
        return F.when(
            F.abs(scaled) < FLOAT_INTEGER_THRESHOLD, F.floor(scaled).cast("double")
        ).otherwise(clamped)

    valid_vectors = vectors.filter(is_finite(F.col("embedding")))
    return valid_vectors.select(
        "vec_id",
        F.transform("embedding", lambda component: quantize_component(component)).alias(
            "embedding"
        ),
    )


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    n_pivots: int = 32,
    shard_rows: int = 8192,
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top `k` inner products, or all if there are fewer.

    Both ``(vec_id, embedding)`` and ``(query_id, embedding)`` must hold embeddings from `quantize`. Ties are broken by
    the smaller id, and a query never matches the vector with its own id. Rows with a null id are dropped, ids are
    deduplicated, and shorter or empty vectors are zero-padded. If either input is empty, the result is empty. Scores
    are exact for components of any magnitude, except that a score outside the int64 range is clamped to that range.
    """
    deduplicated = materialize(deduplicate_by_id(vectors, "vec_id"))
    n_shards = count_partitions(deduplicated.count(), shard_rows)
    return search_shards(
        deduplicated.withColumn("shard", hash_partition_id("vec_id", n_shards)),
        n_shards,
        deduplicate_by_id(queries, "query_id"),
        partial(_search_shard, k=k, n_pivots=n_pivots),
        k=k,
        score_type="bigint",
        query_block=query_block,
    )


def _fastest_exact_type(*matrices: np.ndarray) -> type:
    """Return the fastest dtype that computes the inner products exactly.

    No partial sum exceeds the largest squared norm, so a float type with enough precision for that value never rounds.
    """
    max_squared_norm = max(
        (matrix.astype(np.float64) ** 2).sum(axis=1).max(initial=0)
        for matrix in matrices
    )
    return (
        np.float32
        if max_squared_norm < 2**24
        else np.float64 if max_squared_norm < 2**52 else np.int64
    )


def _may_overflow(vectors: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (vectors**2).sum(axis=1) > MAX_SQUARED_LENGTH


def _to_python_ints(numbers: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(numbers)


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return scores.clip(np.iinfo(np.int64).min, np.iinfo(np.int64).max).astype(np.int64)


def _top_k_candidates(
    points: np.ndarray, queries: np.ndarray, k: int, n_pivots: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices and scores of a superset of each query's top `k`."""
    overflow_rows = np.flatnonzero(_may_overflow(points))
    safe_rows = np.flatnonzero(~_may_overflow(points))
    full_scan_mask = _may_overflow(queries) | (len(safe_rows) == 0)
    dtype = _fastest_exact_type(points[safe_rows], queries[~full_scan_mask])
    table = PivotTable(points[safe_rows], n_pivots) if len(safe_rows) else None
    safe_points = points[safe_rows].astype(dtype)
    overflow_points = _to_python_ints(points[overflow_rows])
    all_points = _to_python_ints(points) if full_scan_mask.any() else None
    for query, needs_full_scan in zip(queries, full_scan_mask):
        if needs_full_scan:
            yield np.arange(len(points)), _clip_to_int64(
                all_points @ _to_python_ints(query)
            )
        else:
            rows, scores = score_in_bound_order(
                safe_points, query.astype(dtype), table.ceilings(query), k
            )
            overflow_scores = (
                _clip_to_int64(overflow_points @ _to_python_ints(query))
                if len(overflow_rows)
                else scores[:0]
            )
            yield np.append(safe_rows[rows], overflow_rows), np.append(
                scores, overflow_scores
            )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, n_pivots: int
) -> tuple[np.ndarray, ...]:
    points, queries = as_matrices(shard["embedding"], block["query"], dtype=np.float64)
    ids, results = shard["vec_id"].to_numpy(), []
    for query_id, (rows, scores) in zip(
        block["query_id"].to_numpy(),
        _top_k_candidates(points, queries, k + 1, n_pivots),
    ):
        cutoff_index = max(len(scores) - (k + 1), 0)
        is_candidate = scores >= np.partition(scores, cutoff_index)[cutoff_index]
        candidate_ids = ids[rows[is_candidate]]
        scores = scores[is_candidate]
        order = np.lexsort((candidate_ids, -scores))
        order = order[candidate_ids[order] != query_id][:k]
        results.append(
            (np.full(len(order), query_id), candidate_ids[order], scores[order])
        )
    return tuple(map(np.concatenate, zip(*results)))
