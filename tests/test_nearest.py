"""Test the nearest-neighbour bug search against a brute-force comparison of all pairs."""

import math
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from snagmine.operators import direction_filters, direction_search, nearest
from snagmine.operators.nearest import nearest_bugs
from snagmine.scratch import create_local_df
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_plan_metrics,
    rows,
    temporary_settings,
)

DOCUMENTS_SCHEMA = "id bigint, terms array<string>"


def cosine(a: Counter, b: Counter) -> float:
    dot = sum(count * b[term] for term, count in a.items())
    return dot and dot / math.hypot(*a.values()) / math.hypot(*b.values())


def generate_documents(rng: random.Random, n_docs: int) -> list[tuple[int, list[str]]]:
    """Generate documents dominated by a few repeated terms. A third are duplicates, and some are empty or long."""

    def sample_terms() -> list[str]:
        common_terms = rng.choices("abcdefg", k=rng.randrange(9))
        rare_terms = [
            f"r{rng.randrange(300)}" for _ in range(rng.choice([0, 0, 1, 2, 30]))
        ]
        return common_terms * (4 if len(rare_terms) == 30 else 1) + rare_terms

    return [
        (doc_id, list("abcd") if doc_id % 3 == 0 else sample_terms())
        for doc_id in range(n_docs)
    ]


@pytest.mark.parametrize(
    "min_cosine, width, split_up_to", [(0.8, 2, 24), (0.6, 8, 4), (1.0, 128, 24)]
)
def test_returns_best_match_for_each_probe(spark, min_cosine, width, split_up_to):
    rng = random.Random(9)
    bugs = generate_documents(rng, 400)
    probes = generate_documents(rng, 300) + bugs[300:]
    term_counts = {bug_id: Counter(terms) for bug_id, terms in bugs}
    similarities = {
        probe_id: {
            bug_id: cosine(Counter(terms), counts)
            for bug_id, counts in term_counts.items()
            if bug_id != probe_id
        }
        for probe_id, terms in probes
    }

    input_dfs = (
        create_local_df(spark, docs, DOCUMENTS_SCHEMA) for docs in (probes, bugs)
    )
    matches = rows(
        nearest_bugs(
            *input_dfs, min_cosine=min_cosine, width=width, split_up_to=split_up_to
        )
    )

    expected_ids = [
        probe_id
        for probe_id, scores in similarities.items()
        if max(scores.values()) >= min_cosine - 1e-9
    ]
    assert [probe_id for probe_id, *_ in matches] == expected_ids
    for probe_id, bug_id, score in matches:
        assert (
            score
            == pytest.approx(similarities[probe_id][bug_id])
            == max(similarities[probe_id].values())
        )


def search_with_metrics(
    spark, probes: list[tuple], bugs: list[tuple], **options
) -> tuple[list[tuple], int, int]:
    """Return the matches, the number of path or filter collisions, and the number of scored pairs."""
    with (
        patch.object(nearest, "_promising", wraps=nearest._promising) as path_spy,
        patch.object(
            direction_search, "_close_pairs", wraps=direction_search._close_pairs
        ) as filter_spy,
        patch.object(
            nearest, "_best_matches", wraps=nearest._best_matches
        ) as score_spy,
    ):
        matches = rows(
            nearest_bugs(
                *(
                    create_local_df(spark, docs, DOCUMENTS_SCHEMA)
                    for docs in (probes, bugs)
                ),
                **options,
            )
        )
    n_collisions = sum(
        call.args[0].count()
        for call in path_spy.call_args_list + filter_spy.call_args_list
    )
    return (
        matches,
        n_collisions,
        sum(
            call.args[0].select("doc", "bug").distinct().count()
            for call in score_spy.call_args_list
        ),
    )


def compute_top1_recall(
    matches: list[tuple], probes: list[tuple], bugs: list[tuple]
) -> float:
    """Compute top-1 recall against brute-force cosine similarity. IDs must be indices into ``bugs + probes``."""
    term_index = {
        term: i
        for i, term in enumerate({term for _, terms in bugs + probes for term in terms})
    }
    counts = np.array(
        [
            np.bincount([*map(term_index.get, terms)], minlength=len(term_index))
            for _, terms in bugs + probes
        ]
    )
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    best_scores = dict(
        enumerate(
            (unit_vectors[len(bugs) :] @ unit_vectors[: len(bugs)].T).max(axis=1),
            len(bugs),
        )
    )
    assert all(
        score == pytest.approx(unit_vectors[probe_id] @ unit_vectors[bug_id])
        and score > 0.8 - 1e-9
        for probe_id, bug_id, score in matches
    )
    return sum(
        score > best_scores[probe_id] - 1e-9 for probe_id, _, score in matches
    ) / sum(best > 0.8 - 1e-9 for best in best_scores.values())


def make_skewed_frequency_corpus(
    n_bugs: int, n_probes: int
) -> tuple[list[tuple], list[tuple]]:
    """Build bugs with 30 of 60 terms, repeating the first 13, and probes that copy a bug but repeat its last 13."""
    rng = random.Random(n_bugs)
    term_lists = [
        rng.sample([f"frame{number}" for number in range(60)], 30)
        for _ in range(n_bugs)
    ]
    probes = [
        (n_bugs + i, terms + terms[-13:])
        for i, terms in enumerate(rng.sample(term_lists, n_probes))
    ]
    return probes, [
        (bug_id, terms + terms[:13]) for bug_id, terms in enumerate(term_lists)
    ]


def test_collision_count_scales_near_linearly_for_long_documents(spark):
    def count_collisions(n_bugs: int) -> int:
        rng = random.Random(n_bugs)
        vocabulary = [f"frame{number}" for number in range(200)]
        bugs = [(bug_id, rng.sample(vocabulary, 40)) for bug_id in range(n_bugs)]
        # Every fourth probe shares exactly 32 of a bug's 40 terms, so its similarity equals the threshold.
        unused_terms = [
            [term for term in vocabulary if term not in terms] for _, terms in bugs
        ]
        probes = [
            (
                n_bugs + bug_id,
                terms[: 0 if bug_id % 4 else 32] + rng.sample(unused_terms[bug_id], 40),
            )
            for bug_id, terms in bugs
        ]
        matches, n_collisions, _ = search_with_metrics(
            spark, [(probe_id, terms[:40]) for probe_id, terms in probes], bugs, width=2
        )
        assert all(
            probe_id == n_bugs + bug_id and score == pytest.approx(0.8)
            for probe_id, bug_id, score in matches
        )
        assert len(matches) >= 0.95 * n_bugs / 4
        return n_collisions

    assert count_collisions(1000) < 2.3 * count_collisions(500) < 0.1 * 1000**2


@pytest.mark.parametrize("n_bugs", [6000, 12_000])
def test_long_documents_with_skewed_term_frequencies_need_few_candidates(spark, n_bugs):
    probes, bugs = make_skewed_frequency_corpus(n_bugs, 200)
    matches, n_collisions, n_scored = search_with_metrics(spark, probes, bugs)
    assert compute_top1_recall(matches, probes, bugs) >= 0.97
    assert n_collisions < 0.2 * len(probes) * len(bugs) and n_scored < 0.01 * len(
        probes
    ) * len(bugs)


def test_hot_bucket_of_near_duplicates_is_split_to_avoid_all_pairs_comparison(spark):
    rng = random.Random(25)
    trace = [f"frame{number}" for number in range(40)]
    optional_terms = [f"caller{number}" for number in range(30)]
    variants = [rng.sample(optional_terms, 10) for _ in range(2000)]
    bugs = [(bug_id, trace + variant) for bug_id, variant in enumerate(variants)]
    probes = [
        (len(bugs) + bug_id, trace + variant[1:])
        for bug_id, variant in enumerate(variants)
    ]
    matches, n_collisions, n_scored = search_with_metrics(spark, probes, bugs, width=2)
    assert compute_top1_recall(matches, probes, bugs) >= 0.97
    assert n_collisions < 0.4 * len(probes) * len(bugs) and n_scored < 0.03 * len(
        probes
    ) * len(bugs)


@pytest.mark.parametrize(
    "counts",
    [
        ([1] * 25 + [0] * 5, [0] * 5 + [1] * 25),
        ([5, 0], [4, 3]),
        ([2, 1] * 99, [1, 2] * 99),
    ],
)
def test_filter_collision_probability_depends_only_on_cosine_similarity(counts):
    assert cosine(
        *(Counter(dict(enumerate(vector))) for vector in counts)
    ) == pytest.approx(0.8)
    n_tables = direction_filters.tables_needed(2, 0.8, miss_chance=0.1)
    n_pairs = 600
    terms = (
        np.random.default_rng(26)
        .integers(2**63, size=(n_pairs, len(counts[0])))
        .repeat(2, axis=0)
    )
    batch = pa.record_batch(
        {
            "terms": list(terms),
            "tfs": [*counts] * n_pairs,
            "n_tables": [n_tables] * len(terms),
        }
    )
    (output_batch,) = direction_filters.take_filters([batch], 2, n_tables)
    keys = (
        output_batch["filters"].flatten().to_numpy().reshape(n_pairs, 2, n_tables, -1)
    )
    assert (
        0.89
        < (keys[:, 0, :, :, None] == keys[:, 1, :, None]).any(axis=(1, 2, 3)).mean()
        < 0.99
    )


def make_mixed_length_corpus() -> tuple[list[tuple], list[tuple]]:
    """Build probes and bugs, each with 150 short documents of 4 terms and 20 long documents.

    Each long document repeats the terms of a short document from the other side and adds 30 random terms.
    """
    rng = random.Random(27)
    vocabulary = [f"frame{number}" for number in range(40)]
    short_docs = [[rng.sample(vocabulary, 4) for _ in range(150)] for _ in range(2)]
    long_docs = [
        [terms * 8 + rng.sample(vocabulary, 30) for terms in docs[-20:]]
        for docs in short_docs
    ]
    return list(enumerate(short_docs[0] + long_docs[1], 170)), list(
        enumerate(short_docs[1] + long_docs[0])
    )


@pytest.mark.parametrize("in_crowds", [False, True])
def test_short_documents_match_long_ones_and_use_filters_only_in_hot_buckets(
    spark, monkeypatch, in_crowds
):
    if in_crowds:
        monkeypatch.setattr(nearest, "DIRECT_MEETINGS", 15)
    probes, bugs = make_mixed_length_corpus()
    with patch.object(
        nearest, "search_by_direction", wraps=nearest.search_by_direction
    ) as search_spy:
        matches = rows(
            nearest_bugs(
                *(
                    create_local_df(spark, docs, DOCUMENTS_SCHEMA)
                    for docs in (probes, bugs)
                ),
                width=2,
            )
        )
    assert compute_top1_recall(matches, probes, bugs) == 1
    assert search_spy.call_args.args[0].filter("NOT is_long").isEmpty() != in_crowds


def test_bug_terms_are_not_shuffled_per_candidate_pair(spark):
    rng = random.Random(28)
    vocabulary = [f"frame{number}" for number in range(320)]
    corpus = list(enumerate(rng.sample(vocabulary, 300) for _ in range(115)))
    probes, bugs = corpus[15:], corpus[:15]
    with patch.object(
        nearest, "_best_matches", wraps=nearest._best_matches
    ) as score_spy:
        matches = rows(
            nearest_bugs(
                *(
                    create_local_df(spark, docs, DOCUMENTS_SCHEMA)
                    for docs in (probes, bugs)
                )
            )
        )
    assert compute_top1_recall(matches, probes, bugs) == 1
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        shuffle_bytes = sum(
            collect_plan_metrics(
                nearest._best_matches(*score_spy.call_args_list[0].args),
                "Exchange",
                "dataSize",
            )
        )
    term_bytes = 16 * 300 * len(corpus)
    assert shuffle_bytes < 4 * term_bytes


def test_empty_corpus_returns_no_matches(spark):
    assert (
        rows(
            nearest_bugs(
                create_local_df(spark, [(1, ["a"])], DOCUMENTS_SCHEMA),
                create_local_df(spark, [], DOCUMENTS_SCHEMA),
            )
        )
        == []
    )
