"""Tests for quality scoring on synthetic sites. Low-quality text is deliberately corrupted prose."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from snagmine.llm import quality
from snagmine.scratch import create_local_df
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, assert_rows, rows, temporary_settings

PAGES_SCHEMA = "doc_id bigint, text string, url string"
LABELS_SCHEMA = "doc_id bigint, quality int"
SITE_FEATURES = {
    "host": lambda: quality.url_host(F.col("url")),
    "path": lambda: quality.url_section(F.col("url")),
}


def score(spark, pages, labels):
    pages_df = with_conflicting_columns(create_local_df(spark, pages, PAGES_SCHEMA))
    site_columns = {
        level: make_column() for level, make_column in SITE_FEATURES.items()
    }
    return quality.score_quality(
        pages_df, create_local_df(spark, labels, LABELS_SCHEMA), **site_columns
    )


def make_low_quality_text(rng: random.Random) -> str:
    words = prose(rng, rng.randrange(30, 200)).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(sorted(words[:9] * 9))]
    )


def test_rejects_unlabelled_low_quality_text_and_keeps_prose_of_any_length(spark):
    rng = random.Random(12)
    texts = [
        prose(rng, rng.randrange(5, 300)) if i % 5 else make_low_quality_text(rng)
        for i in range(599)
    ] + [prose(rng, 50_000)]
    pages = [(i, text, f"http://site{i % 7}.example/") for i, text in enumerate(texts)]
    scores_df = score(spark, pages, [(i, int(i % 5 > 0)) for i in range(300)])
    assert_rows(
        scores_df.select("doc_id", "keep"), [(i, i % 5 > 0) for i in range(600)]
    )


def test_uninformative_text_uses_site_prior_with_shrinkage_for_sparse_sites(spark):
    label_counts = {
        "good.example/a": (60, 0),
        "good.example/b": (60, 0),
        "good.example/spam": (1, 40),
    }
    label_counts |= {
        "bad.example/a": (1, 70),
        "bad.example/b": (0, 30),
        "tiny.example/a": (0, 1),
    }
    labelled = [
        (url, label)
        for url, (n_good, n_bad) in label_counts.items()
        for label in [1] * n_good + [0] * n_bad
    ]
    test_urls = [
        "good.example/a",
        "good.example/new",
        "new.example/a",
        "tiny.example/b",
        "bad.example/new",
    ]
    test_urls.append("WWW.good.example/spam")
    urls = [*test_urls, *(url for url, _ in labelled)]
    pages = [(i, "the same words", f"https://{url}/page") for i, url in enumerate(urls)]
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        scores_df = score(
            spark,
            pages,
            [(i, label) for i, (_, label) in enumerate(labelled, len(test_urls))],
        )
        *scores, spam_score = (
            value
            for _, value in rows(scores_df.select("doc_id", "score"))[: len(test_urls)]
        )
    assert scores == sorted(scores, reverse=True)
    assert (
        scores[0] > 0.95
        and scores[2] == pytest.approx(122 / 263, abs=0.02)
        and scores[3] > 0.15
    )
    assert scores[4] < 0.05 and spam_score < 0.1


def reference_posteriors(
    sites: list[tuple], soft_labels: list[float], odds_ratios: list[float]
) -> list[tuple]:
    """Compute each document's leave-one-out ``(host_rate, path_rate, score)`` by brute force."""
    global_rate = (sum(soft_labels) + 1) / (len(soft_labels) + 2)

    def get_labels(group: tuple, exclude: int | None = None) -> list[float]:
        return [
            label
            for i, (site, label) in enumerate(zip(sites, soft_labels))
            if site[: len(group)] == group and i != exclude
        ]

    def estimate_prior_strength(level: int) -> float:
        groups = {
            site[:level]: (get_labels(site[:level]), get_labels(site[: level - 1]))
            for site in set(sites)
        }
        deviations = [
            (
                len(child),
                np.mean(child) - (np.mean(parent) if level > 1 else global_rate),
            )
            for child, parent in groups.values()
        ]
        sum_of_squares = sum(n * deviation**2 for n, deviation in deviations)
        excess_dispersion = (
            sum_of_squares / (global_rate * (1 - global_rate))
            - len(groups)
            + len({group[:-1] for group in groups})
        )
        return max(
            sum(
                len(child) * (1 - len(child) / len(parent))
                for child, parent in groups.values()
            )
            / excess_dispersion
            - 1,
            1,
        )

    prior_strengths = {level: estimate_prior_strength(level) for level in (1, 2)}
    posteriors = []
    for i, (site, odds_ratio) in enumerate(zip(sites, odds_ratios)):
        rates = [global_rate]
        for level, weight in prior_strengths.items():
            other_labels = get_labels(site[:level], exclude=i)
            rates.append(
                (sum(other_labels) + weight * rates[-1]) / (len(other_labels) + weight)
            )
        odds = odds_ratio * rates[-1] / (1 - rates[-1])
        posteriors.append((*rates[1:], odds / (1 + odds)))
    return posteriors


def test_posteriors_match_hierarchical_reference_with_null_ids(spark):
    rng = random.Random(30)
    true_rates = {
        (host, path): min(host / 8 + path / 6, 1)
        for host in range(7)
        for path in range(3)
    }
    sites = rng.choices(list(true_rates), range(1, 22), k=450)
    labels = {i: int(rng.random() < true_rates[sites[i]]) for i in range(270)}
    pages = [
        (
            i if i < 300 else None,
            prose(rng, 40),
            "http://h{}.example/p{}/".format(*sites[i]),
        )
        for i in range(450)
    ]
    with temporary_settings(spark, LARGE_DATA_SETTINGS), patch.object(
        quality, "_updated", wraps=quality._updated
    ) as update_spy:
        scores_df = score(spark, pages, labels.items())
        rows_by_key = {row.text_key: row for row in scores_df.collect()}
    base_rate = spark.range(1).select(update_spy.call_args_list[0].args[0]).first()[0]
    actual = [
        rows_by_key[key]
        for (key,) in create_local_df(spark, pages, PAGES_SCHEMA)
        .select(F.xxhash64("text"))
        .collect()
    ]

    soft_labels = [labels.get(i, row.text_score) for i, row in enumerate(actual)]
    odds_ratios = [
        row.text_score / (1 - row.text_score) * (1 - base_rate) / base_rate
        for row in actual
    ]
    expected = reference_posteriors(sites, soft_labels, odds_ratios)
    assert np.array(
        [(row.host_rate, row.path_rate, row.score) for row in actual]
    ) == pytest.approx(np.array(expected))


def test_recovers_prior_strength_from_group_counts(spark):
    rng = np.random.default_rng(13)
    sizes = rng.integers(1, 80, 4000)
    good_counts = rng.binomial(sizes, rng.beta(14, 6, len(sizes)))
    rate = good_counts.sum() / sizes.sum()
    groups = [
        (int(n), float(k), int(sizes.sum()), rate) for n, k in zip(sizes, good_counts)
    ]
    groups_df = create_local_df(
        spark, groups, "n bigint, good double, parent_n bigint, parent_rate double"
    )
    assert quality.prior_strength(groups_df, 1, rate) == pytest.approx(20, rel=0.1)


def test_handles_edge_case_rows_without_usable_labels(spark):
    pages = [
        (1, None, None),
        (2, " \n", "not a url"),
        (3, "word", None),
        (3, "word", None),
        (None, "word", ""),
    ]
    scores_df = score(spark, pages, [(3, None), (None, 0), (99, 1), (1, 1)])
    assert_rows(
        scores_df.select("doc_id", "score"),
        [(1, 0.0), (2, 0.0), (3, 0.5), (3, 0.5), (None, 0.5)],
    )

    pages_df = with_conflicting_columns(create_local_df(spark, pages, PAGES_SCHEMA))
    filtered_df = quality.drop_low_quality(pages_df, scores_df)
    assert filtered_df.columns == pages_df.columns
    assert_rows(
        filtered_df.select("doc_id", "keep"), [(3, "mine"), (3, "mine"), (None, "mine")]
    )


def test_drops_only_low_quality_text_when_ids_are_duplicate_or_null(spark):
    rng = random.Random(14)
    labelled = [
        (
            i,
            prose(rng, rng.randrange(30, 200)) if i % 3 else make_low_quality_text(rng),
            None,
        )
        for i in range(150)
    ]
    good_pages = [(doc_id, prose(rng, 100), None) for doc_id in (None, -1)]
    bad_pages = [
        (doc_id, text, None)
        for doc_id in (None, -1)
        for text in (make_low_quality_text(rng), None)
    ]
    pages = labelled + good_pages + bad_pages
    scores_df = score(spark, pages, [(i, int(i % 3 > 0)) for i in range(150)])
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        filtered_df = quality.drop_low_quality(
            create_local_df(spark, pages, PAGES_SCHEMA), scores_df
        )
        assert_rows(
            filtered_df, [page for page in labelled if page[0] % 3] + good_pages
        )


def test_duplicate_labels_do_not_duplicate_documents(spark):
    assert rows(
        score(spark, [(1, "word", None)], [(1, 1), (1, 1), (1, 0)]).select(
            "doc_id", "keep"
        )
    ) == [(1, True)]


def test_empty_input_returns_no_scores(spark):
    assert rows(score(spark, [], [])) == []
