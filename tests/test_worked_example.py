"""Tests against hand-computed results for the small tracker dataset."""

from math import sqrt

import pytest
from pyspark.ml.linalg import SparseVector

from snagmine.operators import (
    clusters,
    hashing,
    history,
    kmeans,
    patterns,
    scores,
    templates,
    vocabulary,
    weights,
)
from snagmine.operators.corpus import (
    build_term_counts,
    compute_cleaning_stats,
    tokenize_texts,
    count_word_list_matches,
)
from snagmine.operators.topics import corpus_priors
from snagmine.plans.clustering import SCORED_ATTRIBUTES, score_bugs
from snagmine.plans.inputs import Tracker
from snagmine.schemas import HISTORY_SCHEMA, TEXT_ATTRIBUTES, WORDS_SCHEMA
from snagmine.scratch import create_local_df, materialize
from tests.support import assert_rows, get_physical_plan
from tests.trackers import COLLIDING_TERMS

EXPECTED_TERMS = [
    (1, ["npe", "lsp", "npe", "npe", "npe"]),
    (2, ["lsp", "classpath", "wontfix"]),
    (4, ["gfx", "leak"]),
    (6, []),
    (7, ["gfx", "npe", "lsp", "invalid"]),
]


@pytest.fixture(scope="module")
def tracker(spark, small_tables):
    return Tracker.from_tables(spark, small_tables)


@pytest.fixture(scope="module")
def corpus(tracker):
    return tracker.stored_corpus(*TEXT_ATTRIBUTES, *SCORED_ATTRIBUTES)


@pytest.fixture(scope="module")
def numbered(tracker):
    return vocabulary.build_vocabulary(tracker.bags())


@pytest.fixture(scope="module")
def points(spark, tracker, corpus):
    topic_terms = create_local_df(spark, [("npe",), ("leak",), ("npe",)], "term string")
    scored_bugs = score_bugs(
        corpus,
        scores.category_codes(tracker.history),
        patterns.frequent_terms(corpus),
        topic_terms,
    )
    return materialize(scored_bugs.select("id", "x", "y"))


def test_corpus_uses_first_values_and_requires_exact_resolved_status(corpus):
    assert_rows(corpus.select("id", "terms"), EXPECTED_TERMS)


def test_field_bonus_requires_exact_match_with_cleaned_term(corpus):
    expected = {
        1: {"npe": 1010, "lsp": 1000},
        2: {"lsp": 1000, "classpath": 1100, "wontfix": 10000},
        4: {"gfx": 0, "leak": 1000},
        7: {"gfx": 1000, "npe": 1000, "lsp": 1000, "invalid": 0},
    }
    assert_rows(
        weights.term_weights(corpus).drop("tf"),
        [
            (bug_id, term, weight)
            for bug_id, terms in expected.items()
            for term, weight in terms.items()
        ],
    )


def test_vocabulary_is_ordered_by_count_and_encoding_round_trips(corpus, numbered):
    assert_rows(
        numbered.select("term_id", "term"),
        enumerate(["npe", "lsp", "gfx", "classpath", "invalid", "leak", "wontfix"]),
    )
    encoded = vocabulary.encode_terms(corpus, numbered).select("id", "term_ids")
    assert_rows(
        vocabulary.decode_terms(encoded, numbered).select("id", "terms"), EXPECTED_TERMS
    )


def test_vectors_omit_zero_weights_and_convert_to_spark_ml(corpus, numbered):
    vectors = dict(
        weights.as_ml_vectors(weights.bug_vectors(corpus, numbered)).collect()
    )
    assert vectors[2] == SparseVector(7, [1, 3, 6], [1000, 1100, 10000])
    assert vectors[4].indices.tolist() == [5]
    assert vectors[6] == SparseVector(7, [], [])


def test_priors_use_floating_point_division(corpus):
    assert_rows(corpus_priors(corpus), [(5, 7, 11.0, 200 / 7 + 1)])


def test_itemset_support_denominator_includes_bugs_without_terms(corpus):
    assert_rows(
        patterns.frequent_itemsets(corpus),
        [("lsp", 1, 3), ("npe", 1, 2), ("gfx", 1, 2), ("lsp npe", 2, 2)],
    )


def test_point_coordinates_sum_triage_scores_and_word_scores(points):
    assert_rows(points, [(1, 3, 290), (2, 5, 110), (4, 4, 120), (6, 0, 0), (7, 2, 40)])


def test_cluster_report_excludes_singleton_clusters(points):
    centres = kmeans.Centres(kmeans.PLANE, [[1, 20], [4.5, 115], [3, 290]])
    assignments = centres.assign(points)
    assert centres.total_cost(kmeans.build_weighted_points(points)) == 852.5
    assert_rows(
        clusters.cluster_members(assignments),
        [(0, [6, 7], 2), (1, [2, 4], 2), (2, [1], 1)],
    )
    assert_rows(
        clusters.cluster_report(assignments).select("id", "cluster_id"),
        [(6, 0), (7, 0), (2, 1), (4, 1)],
    )


def test_member_blocks_contain_each_bug_exactly_once(points):
    assignments = kmeans.Centres(kmeans.PLANE, [[0, 0], [3, 290]]).assign(points)
    assert_rows(
        clusters.member_blocks(assignments, block_bits=1),
        [(0, 1, [2]), (0, 2, [4]), (0, 3, [6, 7]), (1, 0, [1])],
    )


def test_decoded_vectors_order_terms_by_descending_weight(corpus, numbered):
    expected = [
        (1, ["npe", "lsp"]),
        (2, ["wontfix", "classpath", "lsp"]),
        (4, ["leak"]),
        (7, ["npe", "lsp", "gfx"]),
    ]
    decoded = vocabulary.decode_vectors(weights.bug_vectors(corpus, numbered), numbered)
    assert_rows(decoded.select("id", "terms"), [*expected, (6, [])])


def test_history_checks_report_first_value_drift_and_coverage(spark, tracker):
    events = [
        (1, 1, "P1"),
        (1, 1, "P1"),
        (1, 2, "P2"),
        (1, 3, "P1"),
        (2, 1, "P3"),
        (2, 2, "P4"),
        (4, 1, None),
    ]
    events += [(7, 1, "P5"), (3, 1, "P1"), (3, 2, "P2"), (99, 1, "P1")]
    history_df = create_local_df(
        spark,
        [(bug_id, "priority", ts, value, None) for bug_id, ts, value in events],
        HISTORY_SCHEMA,
    )
    assert_rows(
        history.first_value_drift(tracker.reports, history_df), [("priority", 3, 2, 1)]
    )
    assert_rows(
        history.history_coverage(tracker.reports, history_df),
        [("priority", 11, 1, 1, 1, 4, 2)],
    )


def test_removed_tokens_are_counted_per_cleaning_rule_and_listed_word(spark):
    texts = [(1, "The npe, the running lsp"), (2, "the npe http://x.example")]
    tokens = tokenize_texts(create_local_df(spark, texts, "id bigint, raw_text string"))
    dictionary = create_local_df(spark, zip(["the", "the", "The"]), WORDS_SCHEMA)
    stop_words = create_local_df(spark, [["npe"]], WORDS_SCHEMA)
    expected_stats = [
        ("dictionary", 3, 1, 2),
        ("kept", 3, 2, 2),
        ("inflected", 1, 1, 1),
        ("link", 1, 1, 1),
    ]
    assert_rows(
        compute_cleaning_stats(tokens, dictionary),
        [(*row, row[1] / 8) for row in expected_stats],
    )
    expected_matches = [
        ("dictionary", "the", 3),
        ("dictionary", "The", 0),
        ("stop", "npe", 2),
    ]
    assert_rows(
        count_word_list_matches(tokens, dictionary, stop_words), expected_matches
    )


def test_colliding_terms_share_a_hash_and_are_reported(spark):
    bugs = [(1, [*COLLIDING_TERMS, "abc"]), (2, [COLLIDING_TERMS[0]] * 3), (3, ["abc"])]
    corpus = create_local_df(spark, bugs, "id bigint, terms array<string>")
    hashed = hashing.hash_terms(build_term_counts(corpus, "id")).selectExpr(
        "id", f"term_hash = {0x90015098}", "tf"
    )
    assert_rows(hashed, [(1, False, 2), (1, True, 1), (2, False, 3), (3, True, 1)])
    assert_rows(hashing.hash_collisions(corpus), [(3, 2, 2, 5, 2)])


def test_templates_match_by_cosine_similarity_and_coverage_counts_best_matches(
    spark, corpus
):
    template_rows = [(1, ["npe", "lsp"]), (2, ["gfx"]), (3, ["unheard"])]
    templates_df = create_local_df(
        spark, template_rows, "template_id bigint, terms array<string>"
    )
    matches = [
        (1, 1, 5, 17, 2),
        (2, 1, 1, 3, 2),
        (7, 1, 2, 4, 2),
        (4, 2, 1, 2, 1),
        (7, 2, 1, 4, 1),
    ]
    expected = [
        (
            bug_id,
            template_id,
            dot,
            sqrt(bug_norm2 + template_norm2),
            dot / sqrt(bug_norm2 * template_norm2),
        )
        for bug_id, template_id, dot, bug_norm2, template_norm2 in matches
    ]
    assert_rows(templates.template_matches(corpus, templates_df), expected)
    coverage = [
        (1, 2, 3, 3, 5 / sqrt(34)),
        (2, 1, 2, 1, 1 / sqrt(2)),
        (3, 1, 0, 0, None),
    ]
    assert_rows(templates.template_coverage(corpus, templates_df), coverage)


def test_term_weights_shuffle_each_table_once_and_push_down_filters(tracker):
    plan = get_physical_plan(weights.term_weights(tracker.corpus(*TEXT_ATTRIBUTES)))
    assert plan.count("Arguments: hashpartitioning") == 2
    assert "EqualTo(current_status,RESOLVED)" in plan
    assert "In(attr, [resolution,short_desc])" in plan
    assert "who:string" not in plan
