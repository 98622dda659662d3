"""Test the invariants and error bounds of randomly initialised and approximate queries."""

from bisect import bisect_left, bisect_right
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from snagmine.parallel import run_in_parallel
from snagmine.queries import (
    arrivals,
    arrivals_sql,
    clusters,
    clusters_sql,
    points,
    points_sql,
    similarity,
    similarity_sql,
    terms,
    terms_sql,
    topics,
)
from snagmine.sources.tables import read_output
from tests.support import (
    assert_clusters_converged,
    rows,
    run_sql,
    get_sample_tables_dir,
    squared_distances,
)


def test_vocabulary_estimates_are_within_five_percent(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    exact = rows(run_sql(terms_sql.EXACT_VOCABULARY_SIZES, tables_dir))
    estimated = rows(terms.approx_vocabulary_sizes(spark, tables_dir))
    for (*counts, estimate), (*exact_counts, exact_size) in zip(
        estimated, exact, strict=True
    ):
        assert counts == exact_counts
        assert abs(estimate - exact_size) <= max(2, 0.05 * exact_size)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, messy_tables
):
    exact = run_sql(points_sql.RULE_POINTS, messy_tables).to_pydict()
    estimates = rows(points.approx_point_quantiles(spark, messy_tables))
    assert len(estimates) == 10
    for axis, percentile, estimate, n in estimates:
        values = sorted(exact[axis])
        tolerance = 0.005 * n + 1
        assert n == len(values) and estimate in values
        assert (
            bisect_left(values, estimate) + 1 - tolerance
            <= n * percentile / 100
            <= bisect_right(values, estimate) + tolerance
        )


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            similarity.nearest_resolved_bug,
            similarity_sql.BEST_RESOLVED_BUGS,
            id="messages",
        ),
        pytest.param(
            similarity.open_bug_duplicates,
            similarity_sql.BEST_DUPLICATES,
            id="open bugs",
        ),
    ],
)
def test_each_document_matches_a_top_scoring_resolved_bug(
    spark, messy_tables, query, statement
):
    best_scores = {
        tuple(pair): cosine for *pair, cosine in rows(run_sql(statement, messy_tables))
    }
    matches = rows(query(spark, messy_tables))
    assert (
        [row[:-2] for row in matches]
        == sorted({pair[:-1] for pair in best_scores})
        != []
    )
    assert all(
        cosine == pytest.approx(best_scores[tuple(pair)]) for *pair, cosine in matches
    )


def test_topics_are_distinct_and_filter_term_occurrences(spark, messy_tables, tmp_path):
    occurrences = rows(
        topics.topic_term_occurrences(spark, messy_tables, str(tmp_path))
    )
    saved_terms = rows(
        read_output(spark, str(tmp_path), "topic_terms").select("topic", "term")
    )
    term_sets = [
        {term for term_topic, term in saved_terms if term_topic == topic}
        for topic in range(5)
    ]
    assert {len(term_set) for term_set in term_sets} == {
        len({term for _, bug_terms, _ in occurrences for term in bug_terms}) // 5
    }
    assert all(
        len(left & right) < len(left) / 2 for left, right in combinations(term_sets, 2)
    )
    topic_terms = set().union(*term_sets)
    assert all(
        filtered_terms == [term for term in bug_terms if term in topic_terms]
        for _, bug_terms, filtered_terms in occurrences
    )


def test_multidimensional_clustering_uses_scaled_features(spark, messy_tables):
    raw_features = np.array(
        [row[1:] for row in rows(run_sql(points_sql.UNSCALED_SIGNALS, messy_tables))],
        float,
    )
    _, features, cluster_ids, centroids = zip(
        *rows(clusters.cluster_many_dimensions(spark, messy_tables))
    )
    assert np.array_equal(features, raw_features / raw_features.max(axis=0))
    assert len(set(cluster_ids)) >= 20
    assert_clusters_converged(features, cluster_ids, centroids)


def test_sweep_fits_are_comparable_to_deterministic_fit_and_last_is_saved(
    spark, messy_tables, tmp_path
):
    coordinates = rows(run_sql(points_sql.RULE_POINTS, messy_tables).drop_columns("id"))
    deterministic_cost = run_sql(clusters_sql.CLUSTER_COSTS, messy_tables)[
        "total_cost"
    ][0].as_py()
    trials = rows(clusters.sweep_cluster_count(spark, messy_tables, str(tmp_path)))
    assert [(k, is_selected) for k, _, _, is_selected in trials] == [
        (k, k == 50) for k in range(25, 51, 5)
    ]
    for _, centroids, cost, _ in trials:
        assert cost == pytest.approx(
            squared_distances(coordinates, centroids).min(axis=1).sum()
        )
        assert cost <= 1.5 * deterministic_cost
    assert trials[-1][2] < trials[0][2]
    assert [
        list(centroid[1:])
        for centroid in rows(read_output(spark, str(tmp_path), "centres"))
    ] == trials[-1][1]


def test_heavy_hitter_estimates_are_within_error_bound(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    exact = dict(rows(run_sql(arrivals_sql.EXACT_ARRIVAL_COUNTS, tables_dir)))
    total = sum(exact.values())
    heavy_hitters = rows(arrivals.approx_heavy_terms(spark, tables_dir))
    assert {term for term, *_ in heavy_hitters} >= {
        term for term, n in exact.items() if n >= total / 500
    }
    for term, estimate, n_total in heavy_hitters:
        assert n_total == total
        assert abs(estimate - exact[term]) <= total / 1000 <= exact[term]


@pytest.fixture(scope="module")
def topic_results(spark, messy_tables) -> dict[str, list[tuple]]:
    """Return topic query results by query name. Each query refits the topic model with the same seed."""
    queries = (
        topics.topic_model,
        topics.bug_topic_shares,
        topics.topic_perplexity,
        arrivals.stream_topic_update,
    )
    results = run_in_parallel(
        spark, *(partial(query, spark, messy_tables) for query in queries)
    )
    return {query.__name__: rows(result) for query, result in zip(queries, results)}


def test_five_topics_have_lower_perplexity_than_single_topic(
    topic_results, messy_tables
):
    weights = {
        (topic, term): weight for topic, term, _, weight in topic_results["topic_model"]
    }
    topic_distributions = {
        bug_id: distribution
        for bug_id, _, distribution, _ in topic_results["bug_topic_shares"]
    }
    entries = rows(run_sql(terms_sql.TERM_WEIGHTS, messy_tables))
    probabilities = [
        sum(
            share * weights[topic, term]
            for topic, share in enumerate(topic_distributions[bug_id])
        )
        for bug_id, term, *_ in entries
    ]
    ((perplexity, _, ratio),) = topic_results["topic_perplexity"]
    assert perplexity == pytest.approx(
        np.exp(
            -np.average(np.log(probabilities), weights=[entry[3] for entry in entries])
        )
    )
    assert ratio <= 0.8


def test_streaming_update_starts_from_fitted_topics_and_adds_terms(topic_results):
    updated_rows = topic_results["stream_topic_update"]
    initial_weights = {
        (topic, term): weight
        for topic, term, _, weight in updated_rows
        if weight is not None
    }
    assert initial_weights == pytest.approx(
        {
            (topic, term): weight
            for topic, term, _, weight in topic_results["topic_model"]
        }
    )
    assert len(updated_rows) > len(initial_weights)
    assert sum(weight for _, _, weight, _ in updated_rows) == pytest.approx(5)


def test_y_coordinate_equals_sum_of_components(spark, small_tables):
    bug_points = rows(points.bug_points(spark, small_tables))
    assert [row[:5] for row in bug_points][:2] == [(1, 3, 200, 5, 5), (2, 5, 100, 3, 1)]
    for _, _, triage_score, n_terms, n_frequent, n_topic, y in bug_points:
        assert (
            0 <= n_topic <= n_terms
            and y == triage_score + 10 * n_topic + 10 * n_frequent
        )


def test_seeded_fit_reports_correct_cluster_sizes_and_costs(spark, messy_tables):
    _, xs, ys, sizes, costs = zip(
        *rows(clusters.fit_cluster_centres(spark, messy_tables))
    )
    coordinates = rows(run_sql(points_sql.RULE_POINTS, messy_tables).drop_columns("id"))
    distances = squared_distances(coordinates, list(zip(xs, ys)))
    assert list(sizes) == np.bincount(distances.argmin(axis=1), minlength=25).tolist()
    assert costs == pytest.approx(
        np.bincount(distances.argmin(axis=1), distances.min(axis=1), 25)
    )


def test_every_pair_that_shares_a_term_is_aligned(spark, messy_tables):
    aligned_pairs = rows(similarity.template_aligned_similarity(spark, messy_tables))
    expected_pairs = rows(run_sql(similarity_sql.TEMPLATE_MATCHES, messy_tables))
    assert [pair[:2] for pair in aligned_pairs] == [pair[:2] for pair in expected_pairs]
    assert all(0 < pair[-1] <= 1 for pair in aligned_pairs)
