"""Tests for pivot-based and graph-based vector search against brute-force search."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from snagmine.llm import graph_search, pivot_search, pruned_graph
from snagmine.scratch import create_local_df, materialize
from tests.llm.corpora import VECTORS_SCHEMA, with_conflicting_columns
from tests.support import assert_rows, assert_scalable_plan, rows

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def sample_queries(vectors, stride: int = 1):
    return vectors.filter(F.col("vec_id") % stride == 0).select(
        F.col("vec_id").alias("query_id"), "embedding"
    )


def brute_force_top_k(vectors: dict, stride: int, k: int) -> list[tuple]:
    top_k = []
    for query_id in (vec_id for vec_id in vectors if vec_id % stride == 0):
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        ranked = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        top_k += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return top_k


@pytest.mark.parametrize("magnitude", [0.03, 1.0, 1e4, 4e6])
def test_pivot_search_is_exact_with_ties_and_edge_case_vectors(spark, magnitude):
    rng = np.random.default_rng(8)
    valid_vectors = dict(enumerate((rng.normal(size=(300, 6)) * magnitude).tolist()))
    valid_vectors |= {vec_id: valid_vectors[0] for vec_id in range(300, 450)} | {
        450: [0.0] * 6,
        455: [],
        460: [magnitude],
    }
    input_rows = [*valid_vectors.items(), (7, valid_vectors[7]), *INVALID_VECTORS]
    vectors_df = pivot_search.quantize(
        with_conflicting_columns(create_local_df(spark, input_rows, VECTORS_SCHEMA)), 64
    )

    result_df = pivot_search.exact_top_k(
        vectors_df, sample_queries(vectors_df, 5), 7, shard_rows=160, query_block=40
    )
    assert_scalable_plan(result_df)
    quantized = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert rows(result_df) == brute_force_top_k(quantized, 5, 7)


@pytest.mark.parametrize("shard_rows", [1, 100])
def test_pivot_search_accepts_any_finite_magnitude_and_saturates_only_on_int64_overflow(
    spark, shard_rows
):
    embeddings = [
        [1.0, 0.0],
        [5e7, 0.0],
        [0.5, 0.5],
        [1e30, -1e30, 3.0],
        [2.0, 2.0, 1.0],
        [-1e308, 0.0],
        [2e15, 0.015625],
    ]
    vectors_df = pivot_search.quantize(
        create_local_df(spark, enumerate(embeddings), VECTORS_SCHEMA), 64
    )
    actual = rows(
        pivot_search.exact_top_k(
            vectors_df, sample_queries(vectors_df), 10, shard_rows=shard_rows
        )
    )

    def score(query_id: int, vec_id: int) -> int:
        inner_product = sum(
            int(Fraction(a) * 64) * int(Fraction(b) * 64)
            for a, b in zip(embeddings[query_id], embeddings[vec_id])
        )
        return max(-(2**63), min(inner_product, 2**63 - 1))

    ranked = {
        query_id: sorted(
            (-score(query_id, vec_id), vec_id)
            for vec_id in range(7)
            if vec_id != query_id
        )
        for query_id in range(7)
    }
    assert actual == [
        (query_id, rank, vec_id, -neg_score)
        for query_id in ranked
        for rank, (neg_score, vec_id) in enumerate(ranked[query_id], 1)
    ]
    assert (score(0, 1), score(3, 4), score(0, 3)) == (
        204_800_000_000,
        3 * 64**2,
        2**63 - 1,
    )


def test_pivots_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(9)
    points = (
        rng.normal(0, 100, (20, 32))[rng.integers(0, 20, 4000)]
        + rng.normal(0, 3, (4000, 32))
    ).astype(np.int64)
    pivot_table = pivot_search.PivotTable(points, 32)
    for query in points[:20]:
        assert (pivot_table.ceilings(query) >= points @ query).all()
        scored_candidates, scores = pivot_search.score_in_bound_order(
            points, query, pivot_table.ceilings(query), 10
        )
        assert len(scored_candidates) < len(points) / 8
        assert (np.sort(scores)[-10:] == np.sort(points @ query)[-10:]).all()


def test_graph_search_reaches_90_percent_recall_with_exact_scores(spark):
    rng = np.random.default_rng(10)
    points = rng.normal(size=(3000, 32)) * rng.lognormal(0, 0.4, (3000, 1))
    points[::3] = points[0]
    points[1:600:3] = points[1] + rng.normal(0, 0.01, (200, 32))
    vectors_df = create_local_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index_df = graph_search.build_graph_index(vectors_df, shard_rows=1500)
    queries_df = sample_queries(vectors_df, 50)
    result_df = materialize(
        graph_search.search_graph_index(
            index_df, queries_df, 20, beam_width=64, query_block=25
        )
    )

    assert rows(index_df.select(F.explode("vec_ids"))) == list(zip(range(3000)))
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(
            dict(enumerate(points.tolist())), 50, 20
        )
    }
    recall = len(expected & set(rows(result_df.select("query_id", "vec_id")))) / len(
        expected
    )
    assert recall >= 0.9 and graph_search.measure_recall(
        index_df, queries_df, result_df, 20
    ) == pytest.approx(recall)
    assert all(
        score == pytest.approx(points[query_id] @ points[vec_id], rel=1e-12)
        for query_id, _, vec_id, score in rows(result_df)
    )


def test_default_settings_reach_90_percent_recall_without_exhaustive_search(
    spark, monkeypatch
):
    monkeypatch.setattr(graph_search, "FEW_SHARDS", 1)
    points = np.random.default_rng(29).normal(size=(12_000, 64))
    vectors_df = create_local_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index_df = graph_search.build_graph_index(vectors_df)
    actual = rows(
        graph_search.search_graph_index(
            index_df, sample_queries(vectors_df, 100), 20
        ).select("query_id", "vec_id")
    )

    assert rows(index_df.groupBy("shard").count()) == [(0, len(points))]
    ranked = {
        query_id: np.argsort(-points @ points[query_id])
        for query_id in range(0, len(points), 100)
    }
    expected = {
        (query_id, vec_id)
        for query_id, vec_ids in ranked.items()
        for vec_id in vec_ids[vec_ids != query_id][:20]
    }
    assert 0.9 <= len(expected & set(actual)) / len(expected) < 1


def test_small_graph_returns_all_valid_candidates_in_order(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [2.0, 0.0],
        4: [-1e30, 1e-30],
        5: [0.5],
        6: [0.0, 1.0, 1.0],
    }
    input_rows = [
        *valid_vectors.items(),
        (3, valid_vectors[3]),
        *INVALID_VECTORS,
        (7, [0.0, -0.0]),
        (8, []),
    ]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, input_rows, VECTORS_SCHEMA)
    )
    result_df = graph_search.search_graph_index(
        graph_search.build_graph_index(vectors_df), sample_queries(vectors_df), 20
    )
    assert_rows(result_df, brute_force_top_k(valid_vectors, 1, 20))


def test_pruning_drops_occluded_neighbours_unless_relaxed():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [12, 0]], np.float32)
    candidates = np.tile(np.arange(5, dtype=np.int32), (5, 1))
    assert pruned_graph.robust_prune(points, candidates, 4, 1.0)[0].tolist() == [
        1,
        3,
        0,
        0,
    ]
    assert pruned_graph.robust_prune(points, candidates, 4, 1.2)[0].tolist() == [
        1,
        3,
        4,
        0,
    ]


@pytest.mark.parametrize("given", [[], INVALID_VECTORS, [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, given):
    vectors_df = create_local_df(spark, given, VECTORS_SCHEMA)
    quantized_df = pivot_search.quantize(vectors_df, 64)
    assert (
        rows(pivot_search.exact_top_k(quantized_df, sample_queries(quantized_df), 3))
        == []
    )
    assert (
        rows(
            graph_search.search_graph_index(
                graph_search.build_graph_index(vectors_df),
                sample_queries(vectors_df),
                3,
            )
        )
        == []
    )
