"""Tests for spelling groups against a brute-force pairwise comparison. All test data is synthetic."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from snagmine.llm import spelling
from snagmine.llm.letter_trees import KdTree, code_points
from snagmine.scratch import create_local_df
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    assert_scalable_plan,
    rows,
    temporary_settings,
)


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(map(str.__ne__, a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_spelling_groups(
    counts: dict[str, int], min_ratio: int = 5
) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbours = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: other
        for word, other in top_neighbours.items()
        if counts[other] >= min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def make_occurrences_df(spark, counts: dict[str, int]):
    return create_local_df(
        spark, zip(Counter(counts).elements()), "word string"
    ).repartition(3)


@pytest.mark.parametrize("may_raise", [False, True])
def test_kd_tree_finds_all_vectors_in_range_and_prunes_most_others(may_raise):
    points = np.unique(
        np.random.default_rng(23).multinomial(9, np.full(14, 1 / 14), 4000), axis=0
    ).astype(np.int8)
    tree, leaf_ids = KdTree.build(points, leaf_size=1)
    matches = tree.leaves_near(points[::40], may_raise)
    deltas = points[None] - points[::40, None]
    query_indices, point_indices = np.nonzero(
        (deltas.clip(max=0).sum(axis=2) >= -1)
        & (deltas.clip(min=0).sum(axis=2) <= may_raise)
    )
    assert set(zip(query_indices, leaf_ids[point_indices])) <= set(
        zip(matches.query, matches.found)
    )
    assert len(matches.query) < 0.02 * deltas[..., 0].size


@pytest.mark.parametrize(
    "cell_words, options", [(65_536, {}), (24, LARGE_DATA_SETTINGS), (150, {})]
)
def test_groups_match_brute_force_for_any_cell_size(spark, cell_words, options):
    rng = random.Random(24)
    words = [
        "".join(rng.choices("aabcéÉ𝔷", k=rng.randrange(1, 8))) for _ in range(1200)
    ]
    words += map("".join, permutations("abcéÉ"))
    counts = {word: rng.choice([1, 1, 1, 2, 2, 4, 8, 16, 32]) for word in words}
    expected = reference_spelling_groups(counts, min_ratio=2)
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
    with temporary_settings(spark, options):
        occurrences_df = make_occurrences_df(spark, counts)
        groups_df = spelling.group_spellings(
            occurrences_df,
            min_length=1,
            min_count=1,
            min_ratio=2,
            cell_words=cell_words,
        )
        assert_scalable_plan(groups_df)
        assert_rows(groups_df, expected)


def test_large_anagram_group_is_partitioned_into_bounded_tiles():
    anagrams = [*map("".join, permutations("abcdef"))]
    partitioner = spelling.CellPartitioner.fit(anagrams, [], per_cell=40)
    salts = np.arange(len(anagrams))
    for side, max_tile_size in (
        (spelling.HELD, 40),
        (spelling.AS_LONG, 40 * spelling.QUERIES_PER_WORD),
    ):
        _, tiles = partitioner.tiles(code_points(anagrams), salts, side)
        assert np.bincount(tiles).max() <= max_tile_size


def test_extracts_words_from_long_texts_and_edge_case_rows(spark):
    long_word = "ab" * 30_000
    input_rows = [
        (1, None),
        (2, ""),
        (None, "Colour, COLOURS; École short " * 5),
        *[(3, "colour9" * 10)] * 2,
    ]
    input_rows += [
        (4, f"{long_word} {long_word}b " * 5 + "rarely " * 4 + "Écoles écoles " * 5)
    ]
    words_df = spelling.extract_words(
        with_conflicting_columns(documents(spark, input_rows))
    )
    assert_rows(
        spelling.group_spellings(with_conflicting_columns(words_df)),
        [
            ("colour", None, "colour", 25, 1, None),
            ("colours", "colour", "colour", 5, 1, 25),
            *(
                (word, None, word, 5, 1, None)
                for word in (long_word, f"{long_word}b", "Écoles", "écoles")
            ),
        ],
    )


@pytest.mark.parametrize("given", [[], [(None,), ("",)]])
def test_input_without_words_returns_no_groups(spark, given):
    assert (
        rows(
            spelling.group_spellings(
                create_local_df(spark, given, "word string"), min_length=0, min_count=1
            )
        )
        == []
    )
