"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random
from unittest.mock import patch

import pytest
import xxhash

from snagmine.llm import simhash
from snagmine.llm.components import connected_components
from snagmine.scratch import create_local_df, materialize
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    collect_plan_metrics,
    rows,
    temporary_settings,
)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_distance(a: int, b: int, max_distance: int = 3) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def test_groups_match_brute_force_including_edge_case_texts(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n\x0b",
        "one",
        "ONE\x0c",
        "Two words",
        "É é\xa0x \x1c y",
        "a b c d",
        prose(rng, 70_000),
    ]
    for _ in range(8):
        words = prose(rng, 400).split()
        for _ in range(12):
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
            words[rng.randrange(400)] = "edited"
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    component_ids = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if is_within_hamming_distance(fingerprints[a], fingerprints[b])
        ],
    )
    assert any(
        not is_within_hamming_distance(fingerprints[doc_id], fingerprints[component_id])
        for doc_id, component_id in component_ids.items()
    )

    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        groups_df = simhash.near_duplicate_groups(
            with_conflicting_columns(documents(spark, texts))
        )
        assert_rows(
            groups_df,
            [
                (doc_id, fingerprints[doc_id], component_ids[doc_id])
                for doc_id in fingerprints
            ],
        )


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_spanning_links_connect_all_close_pairs_with_skewed_segment(spark, distance):
    rng = random.Random(distance)
    fingerprints = {rng.getrandbits(20) for _ in range(200)}
    for _ in range(100):
        original = rng.getrandbits(64)
        fingerprints |= {
            original,
            original
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 7))),
        }
    fingerprints = sorted(
        map(signed, fingerprints | {2**63, 2**63 + 1, 2**63 + 2**31 + 1, 0})
    )
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")

    edges = rows(simhash.spanning_links(fingerprints_df, distance, block_size=16))
    close_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if is_within_hamming_distance(a, b, distance)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs)


def test_fingerprint_variants_are_not_broadcast_even_for_small_files(spark):
    fingerprints_df = spark.range(2000).selectExpr("xxhash64(id) AS fingerprint")
    assert (
        collect_plan_metrics(
            simhash.spanning_links(fingerprints_df, 3),
            "BroadcastExchange",
            "numOutputRows",
        )
        == []
    )


def test_documents_without_a_near_duplicate_are_not_broadcast(spark):
    rng = random.Random(4)
    texts = [prose(rng, 20) for _ in range(50)]
    groups_df = simhash.near_duplicate_groups(documents(spark, [*texts, texts[7]]))
    assert collect_plan_metrics(groups_df, "BroadcastExchange", "numOutputRows") == [1]
    assert rows(groups_df.select("doc_id", "component_id")) == [
        *((doc_id, doc_id) for doc_id in range(50)),
        (50, 7),
    ]


def test_connected_components_handles_more_edges_than_task_limit(spark):
    edges = (
        [(i, i + 1) for i in range(120)]
        + [(-1, leaf) for leaf in range(1000, 1200)]
        + [(500, 501)]
    )
    actual = rows(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), task_links=4
        )
    )
    nodes = {node for edge in edges for node in edge}
    assert (
        len(actual) == len(nodes) and len({component for _, component in actual}) == 3
    )
    assert reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, edges)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    input_rows = [
        (5, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (None, "a b c"),
        (7, None),
        (8, ""),
        (9, "something else"),
    ]
    docs_df = with_conflicting_columns(documents(spark, input_rows))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text", "row"),
        [(*input_rows[i], "mine") for i in (1, 4, 6)],
    )


@pytest.mark.parametrize("session_settings", [{}, LARGE_DATA_SETTINGS])
def test_deduplication_keeps_unrelated_texts_with_duplicate_or_null_ids(
    spark, session_settings
):
    rng = random.Random(2)
    unrelated = [(doc_id, prose(rng, 40)) for doc_id in (None, None, None, 1, 1, 1)]
    duplicates = [
        (None, unrelated[0][1]),
        (None, unrelated[3][1]),
        (4, unrelated[4][1]),
        *[unrelated[5]] * 30,
    ]
    with temporary_settings(spark, session_settings):
        docs_df = with_conflicting_columns(documents(spark, unrelated + duplicates))
        assert_rows(
            simhash.drop_near_duplicates(docs_df).select("doc_id", "text"), unrelated
        )


def test_deduplication_breaks_ties_on_remaining_columns(spark):
    input_rows = [(1, "a b c", source) for source in "zxy"]
    docs_df = create_local_df(
        spark, input_rows, "doc_id bigint, text string, source string"
    ).repartition(3)
    assert rows(simhash.drop_near_duplicates(docs_df)) == [(1, "a b c", "x")]


def test_deduplication_broadcasts_at_most_one_row_per_document(spark):
    rng = random.Random(3)
    texts = [prose(rng, 20) for _ in range(50)]

    def check_and_materialize(df):
        assert all(
            n_rows <= len(texts)
            for n_rows in collect_plan_metrics(df, "BroadcastExchange", "numOutputRows")
        )
        return materialize(df)

    with patch.object(simhash, "materialize", check_and_materialize):
        assert simhash.drop_near_duplicates(documents(spark, texts)).count() == len(
            texts
        )


def test_empty_input_returns_no_rows(spark):
    assert rows(simhash.drop_near_duplicates(documents(spark, []))) == []
