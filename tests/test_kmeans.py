"""Test k-means against an unweighted reference implementation that processes every bug."""

import numpy as np
import pytest

from snagmine.operators import kmeans
from snagmine.scratch import create_local_df
from tests.support import assert_rows, rows, squared_distances


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return points on a coarse grid to force distance ties, with a third at one location and one outlier."""
    grid = np.random.default_rng(6).integers(0, 14, size=(400, 2)) * 10.0
    return np.vstack([grid, np.full((200, 2), 50.0), [[0.0, 9000.0]]])


def make_weighted_points(spark, points):
    return kmeans.build_weighted_points(
        create_local_df(spark, np.asarray(points, float).tolist(), "x double, y double")
    )


@pytest.fixture(scope="module")
def sites(spark, points):
    return make_weighted_points(spark, points)


def reference_initial_centroids(points: np.ndarray, k: int) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = unique_points[:1]
    while len(centroids) < k:
        centroids = np.vstack(
            [
                centroids,
                unique_points[
                    squared_distances(unique_points, centroids).min(axis=1).argmax()
                ],
            ]
        )
    return centroids


@pytest.mark.parametrize("shortlist", [1, 20, 2000])
def test_initial_centroids_are_independent_of_shortlist_size(points, sites, shortlist):
    assert (
        kmeans.farthest_first(sites, 12, shortlist).points
        == reference_initial_centroids(points, 12).tolist()
    )


def test_deterministic_fit_matches_reference_lloyd_iterations(points, sites):
    centroids = reference_initial_centroids(points, 12)
    for _ in range(6):
        distances = squared_distances(points, centroids)
        assignments = (distances <= distances.min(axis=1, keepdims=True) + 1e-9).argmax(
            axis=1
        )
        for cluster_id in set(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    assert (
        kmeans.fit_deterministic(sites.repartition(3), k=12, iterations=6).points
        == centroids.tolist()
    )


def test_empty_cluster_keeps_centroid_and_near_ties_use_lowest_cluster_id(spark):
    weighted_points_df = make_weighted_points(spark, [[1, 0], [1, 0]])
    centroids = kmeans.Centres(kmeans.PLANE, [[2 + 1e-11, 0.0], [0.0, 0.0]])
    assert kmeans.refine_centres(weighted_points_df, centroids, 5).points == [
        [1, 0],
        [0, 0],
    ]
    assert_rows(
        centroids.costs(weighted_points_df).select("cluster_id", "n_bugs", "cost"),
        [(0, 2, 2.0), (1, 0, 0.0)],
    )


@pytest.mark.parametrize("distinct", [[], [[7, 7]], [[0, 0], [3, 4]]])
def test_centroid_count_is_capped_at_distinct_point_count(spark, distinct):
    weighted_points_df = make_weighted_points(spark, distinct * 2)
    assert kmeans.fit_deterministic(weighted_points_df).points == distinct
    assert kmeans.fit_seeded(weighted_points_df, seed=1).points == distinct


def test_seeded_fit_is_comparable_to_deterministic_fit_and_round_trips(
    spark, points, sites, tmp_path
):
    centroids = kmeans.fit_seeded(sites, seed=1)
    cost = centroids.total_cost(sites)
    assert cost == pytest.approx(
        squared_distances(points, centroids.points).min(axis=1).sum()
    )
    assert cost <= 1.5 * kmeans.fit_deterministic(sites).total_cost(sites)
    assert sum(n for (n,) in rows(centroids.costs(sites).select("n_bugs"))) == len(
        points
    )
    centroids.save(spark, str(tmp_path))
    assert kmeans.Centres.load(spark, str(tmp_path)) == centroids


@pytest.mark.parametrize("threshold, tried", [(5.0, [2, 4]), (0.0, [2, 4, 6, 8])])
def test_sweep_stops_below_threshold_or_at_max_k(spark, threshold, tried):
    weighted_points_df = make_weighted_points(
        spark, [[1000 * group, y] for group in range(4) for y in (0, 1)]
    )
    trials = kmeans.sweep_cluster_count(
        weighted_points_df,
        seed=1,
        start=2,
        step=2,
        max_k=8,
        threshold=threshold,
        parallelism=3,
    )
    assert [trial.k for trial in trials] == tried
    assert trials[1].cost == 2.0
