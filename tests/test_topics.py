"""Tests for the topic model, using bugs sampled from three disjoint vocabularies."""

import random
from collections import defaultdict
from functools import partial
from unittest.mock import patch

import numpy as np
import pytest

from snagmine.operators import topics
from snagmine.plans.topics import learn_topics
from snagmine.scratch import create_local_df, materialize
from tests.support import assert_rows, collect_plan_metrics, rows

CORPUS_SCHEMA = "id bigint, short_desc string, resolution string, terms array<string>"
THEMES = ("net", "gui", "sql")
ZERO_WEIGHT_BUGS = [(-1, None, None, []), (-2, "LOUD", None, ["loud"])]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    rng = random.Random(5)
    documents = [
        [f"{THEMES[bug_id % 3]}{rng.randrange(10)}" for _ in range(8)]
        for bug_id in range(150)
    ]
    bugs = [
        (bug_id, " ".join(terms), None, terms) for bug_id, terms in enumerate(documents)
    ]
    corpus = materialize(create_local_df(spark, bugs + ZERO_WEIGHT_BUGS, CORPUS_SCHEMA))
    return learn_topics(corpus, str(tmp_path_factory.mktemp("topics")), n_topics=3)


def get_probability_matrix(model: topics.TopicModel) -> np.ndarray:
    weights = [
        weight
        for *_, weight in rows(model.weights().select("topic", "term_id", "weight"))
    ]
    return np.reshape(weights, (model.n_topics, model.vocab_size))


def test_each_topic_is_a_distribution_over_the_whole_vocabulary(run):
    matrix = get_probability_matrix(run.model)
    assert matrix.shape == (3, 31) and matrix.min() > 0
    assert matrix.sum(axis=1) == pytest.approx(1)


def test_top_terms_recover_vocabularies_in_descending_weight_order(run):
    top_terms_by_topic = defaultdict(list)
    for topic, *entry in rows(run.write_topic_terms()):
        top_terms_by_topic[topic].append(entry)
    for entries in top_terms_by_topic.values():
        ranks, terms, weights = zip(*entries)
        assert ranks == tuple(range(1, 11))
        assert list(weights) == sorted(weights, reverse=True)
        assert len({term[:3] for term in terms}) == 1
    assert {entries[0][1][:3] for entries in top_terms_by_topic.values()} == set(THEMES)


def test_top_topic_is_consistent_per_theme_and_null_for_zero_weight_bugs(run):
    shares = rows(topics.bug_topic_shares(run.corpus, run.vectors, run.model))
    assert shares[:2] == [(-2, 0.0, [1 / 3] * 3, None), (-1, 0.0, [1 / 3] * 3, None)]
    assert len({(bug_id % 3, top_topic) for bug_id, _, _, top_topic in shares[2:]}) == 3
    assert all(
        sum(mixture) == pytest.approx(1) and mixture[top_topic] > 0.9
        for _, _, mixture, top_topic in shares[2:]
    )


def test_training_pass_matches_reference_expectation_maximisation(run):
    fit = partial(topics.fit_topics, run.vectors, run.model.terms, seed=1, n_topics=3)
    prev_probs = get_probability_matrix(fit(max_passes=1))
    counts = np.zeros((3, 31))
    for _, indices, weights in rows(run.vectors):
        mixture = np.ones(3)
        for _ in range(topics.FITTING_STEPS):
            soft_counts = [
                weight * mixture * prev_probs[:, i] / np.dot(mixture, prev_probs[:, i])
                for i, weight in zip(indices, weights)
            ]
            mixture = sum(soft_counts) + 50 / 3
        counts[:, indices] += np.transpose(soft_counts)
    smoothed = counts + 200 / 31
    assert get_probability_matrix(fit(max_passes=2)) == pytest.approx(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )


def test_vocabulary_over_broadcast_limit_produces_same_model(run):
    fit = partial(topics.fit_topics, vocabulary=run.model.terms, seed=1, n_topics=3)
    with patch.object(
        topics._SplitTopics, "of", wraps=topics._SplitTopics.of
    ) as split_spy:
        broadcast_model = fit(run.vectors)
        assert split_spy.call_count == 30
        split_model = fit(run.vectors.repartition(3), broadcast_values=6)
        assert split_spy.call_count == 60
    assert_rows(split_model.weights(), rows(broadcast_model.weights()))
    assert_rows(
        broadcast_model.with_shares(run.vectors, broadcast_values=60),
        rows(broadcast_model.with_shares(run.vectors)),
    )


def test_total_broadcast_size_across_passes_stays_within_limit(spark, run):
    with patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast_spy:
        topics.fit_topics(
            run.vectors,
            run.model.terms,
            seed=1,
            n_topics=3,
            max_passes=3,
            broadcast_values=100,
        )
    assert broadcast_spy.call_count == 3
    assert sum(call.args[0].size for call in broadcast_spy.call_args_list) <= 100


def test_small_vocabulary_tail_is_not_broadcast(run):
    shares = run.model.with_shares(run.vectors, broadcast_values=60)
    assert collect_plan_metrics(shares, "BroadcastExchange", "numOutputRows") == []


def test_perplexity_matches_reference_formula(run):
    matrix = get_probability_matrix(run.model)
    totals = np.zeros(31)
    log_likelihood = 0.0
    for indices, weights, shares in rows(
        run.model.with_shares(run.vectors).select("indices", "weights", "shares")
    ):
        totals[indices] += weights
        log_likelihood += np.dot(weights, np.log(np.dot(shares, matrix[:, indices])))
    unigram_probs = totals[totals > 0] / totals.sum()
    fitted = np.exp(-log_likelihood / totals.sum())
    baseline = np.exp(-np.dot(unigram_probs, np.log(unigram_probs)))
    assert_rows(
        topics.perplexity(run.vectors, run.model),
        [(fitted, baseline, fitted / baseline)],
    )
    assert fitted / baseline < 0.35


def test_saved_model_loads_unchanged(spark, run):
    loaded_model = topics.TopicModel.load(spark, f"{run.output_dir}/topic_model")
    assert rows(loaded_model.weights()) == rows(run.model.weights())


def test_zero_weight_corpus_produces_no_topics(spark, tmp_path):
    run = learn_topics(
        create_local_df(spark, ZERO_WEIGHT_BUGS, CORPUS_SCHEMA), str(tmp_path)
    )
    assert rows(run.write_topic_terms()) == []
    expected = [(bug_id, 0.0, [0.2] * 5, None) for bug_id in (-1, -2)]
    assert_rows(topics.bug_topic_shares(run.corpus, run.vectors, run.model), expected)
