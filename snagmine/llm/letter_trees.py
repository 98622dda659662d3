"""K-d trees over the letter-count vectors of words, with batched search.

A substitution decrements one count and increments another, while a deletion only decrements one. Words within one edit
are therefore within L1 distance 2, and a search needs at most one decrement and one increment to cross cell boundaries.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from snagmine.llm.tasks import local_indices, batch_slices

NONE = -1
# Batch sizes for count-vector searches and letter comparisons. Both limit memory usage.
SEARCHES_AT_ONCE, LETTERS_AT_ONCE = 4096, 2 << 20


class SearchMatches(NamedTuple):
    """Parallel arrays of query index, matched node, and the decremented and incremented dimensions, if any."""

    query: np.ndarray
    found: np.ndarray
    lowered: np.ndarray
    raised: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Self:
        return SearchMatches(*(column[rows] for column in self))


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored in level order. Counts above a node's threshold go right; a leaf's `first_child` is `NONE`."""

    dimension: np.ndarray
    threshold: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int) -> tuple[Self, np.ndarray]:
        """Build the tree and return it with each point's leaf index.

        Nodes larger than `leaf_size` split at the mean of their highest-variance dimension, unless all points are equal.
        """
        levels = []
        leaf_ids = np.zeros(len(points), np.int64)
        point_idx = np.arange(len(points))
        sizes = np.array([len(points)])
        level_start = 0
        while len(sizes):
            level_points = points[point_idx].astype(np.float64)
            starts = np.cumsum(sizes) - sizes
            node = np.repeat(np.arange(len(sizes)), sizes)
            means = np.add.reduceat(level_points, starts) / sizes[:, None]
            sum_squares = np.add.reduceat((level_points - means[node]) ** 2, starts)
            dimension = sum_squares.argmax(axis=1)
            threshold = means[np.arange(len(sizes)), dimension].astype(np.int64)
            should_split = (sizes > leaf_size) & sum_squares.any(axis=1)
            child_offset = 2 * (np.cumsum(should_split) - 1)
            leaf_ids[point_idx] = level_start + node
            level_start += len(sizes)
            levels.append(
                (
                    dimension,
                    threshold,
                    np.where(should_split, level_start + child_offset, NONE),
                )
            )

            point_idx = point_idx[should_split[node]]
            node = node[should_split[node]]
            next_node = child_offset[node] + (
                points[point_idx, dimension[node]] > threshold[node]
            )
            point_idx = point_idx[np.argsort(next_node, kind="stable")]
            sizes = np.bincount(next_node)
        return cls(*map(np.concatenate, zip(*levels))), leaf_ids

    def leaves_near(self, queries: np.ndarray, may_raise: bool) -> SearchMatches:
        """Find the leaves each query can reach with at most one decrement and, if `may_raise`, at most one increment."""
        unset = np.full(len(queries), NONE)
        frontier = SearchMatches(
            np.arange(len(queries)), np.zeros_like(unset), unset, unset
        )
        leaf_matches = []
        while True:
            is_leaf = self.first_child[frontier.found] == NONE
            leaf_matches.append(frontier.take(is_leaf))
            if is_leaf.all():
                return _concat_matches(leaf_matches)
            query_idx, node, dec_dim, inc_dim = frontier.take(~is_leaf)
            dimension = self.dimension[node]
            child = self.first_child[node]
            # Signed distance from the split threshold, measured at the cell's closest point to the query.
            margin = (
                queries[query_idx, dimension]
                - self.threshold[node]
                - (dec_dim == dimension)
                + (inc_dim == dimension)
            )
            same_side = SearchMatches(query_idx, child + (margin > 0), dec_dim, inc_dim)
            cross_left = SearchMatches(query_idx, child, dimension, inc_dim).take(
                (margin == 1) & (dec_dim == NONE)
            )
            cross_right = SearchMatches(query_idx, child + 1, dec_dim, dimension).take(
                (margin == 0) & (inc_dim == NONE) & may_raise
            )
            frontier = _concat_matches([same_side, cross_left, cross_right])


def _concat_matches(parts: list[SearchMatches]) -> SearchMatches:
    return SearchMatches(*map(np.concatenate, zip(*parts)))


def code_points(words: list[str]) -> np.ndarray:
    """Convert a non-empty list of equal-length words to a matrix of code points, one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(
        len(words), -1
    )


def letter_counts(words: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Count the occurrences of each letter of the sorted `alphabet` in each row of code points."""
    letter_idx = np.minimum(np.searchsorted(alphabet, words), len(alphabet) - 1)
    flat_idx = (np.arange(len(words))[:, None] * len(alphabet) + letter_idx)[
        alphabet[letter_idx] == words
    ]
    counts = np.zeros(
        len(words) * len(alphabet), np.min_scalar_type(-words.shape[1] - 1)
    )
    np.add.at(counts, flat_idx, counts.dtype.type(1))
    return counts.reshape(len(words), -1)


class AnagramGroups:
    """Equal-length words grouped by letter counts. `vectors` holds one count vector per group."""

    def __init__(self, words: np.ndarray, alphabet: np.ndarray):
        counts = letter_counts(words, alphabet)
        row_bytes = counts.view(f"V{counts.strides[0]}").ravel()
        _, first_idx, group_ids, self.sizes = np.unique(row_bytes, True, True, True)
        self.vectors = counts[first_idx]
        self._by_vector = np.argsort(group_ids, kind="stable")
        self._starts = np.cumsum(self.sizes) - self.sizes

    def members(self, vectors: np.ndarray) -> np.ndarray:
        """Return the concatenated word indices of the groups indexed by `vectors`."""
        sizes = self.sizes[vectors]
        return self._by_vector[
            np.repeat(self._starts[vectors], sizes) + local_indices(sizes)
        ]


class WordTree:
    """An index of distinct equal-length words for single-edit search. Queries are the same length or one letter longer."""

    def __init__(self, words: np.ndarray, alphabet: np.ndarray):
        self._words, self._alphabet = words, alphabet
        vectors = AnagramGroups(words, alphabet).vectors
        self._tree, leaf_ids = KdTree.build(vectors, leaf_size=1)
        self._vector_at = np.zeros(
            (len(self._tree.dimension), len(alphabet)), vectors.dtype
        )
        self._vector_at[leaf_ids] = vectors
        self._place_values = np.random.default_rng(0).integers(
            2**64, size=words.shape[1], dtype=np.uint64
        )
        keys = words @ self._place_values
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def near_pairs(self, query_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the (query word, indexed word) pairs that are one edit apart.

        A substitution only matches if the query has the smaller letter, which avoids duplicate pairs.
        """
        groups = AnagramGroups(query_words, self._alphabet)
        pairs = [np.zeros((2, 0), np.int64)]
        keys = self._keys_without_each_letter(query_words)
        for start in range(0, len(groups.vectors), SEARCHES_AT_ONCE):
            matches = self._near_vectors(
                groups.vectors[start : start + SEARCHES_AT_ONCE],
                self._is_as_long(query_words),
            )
            matches = matches._replace(query=matches.query + start)
            for rows in batch_slices(
                groups.sizes[matches.query] * query_words.shape[1], LETTERS_AT_ONCE
            ):
                pairs.append(
                    self._in_letter_order(query_words, keys, groups, matches.take(rows))
                )
        return tuple(np.hstack(pairs))

    def _is_as_long(self, query_words: np.ndarray) -> bool:
        return query_words.shape[1] == self._words.shape[1]

    def _near_vectors(
        self, queries: np.ndarray, is_substitution: bool
    ) -> SearchMatches:
        query_idx, leaf, _, _ = self._tree.leaves_near(
            queries, may_raise=is_substitution
        )
        deltas = self._vector_at[leaf] - queries[query_idx]
        in_range = np.abs(deltas).sum(axis=1) == 1 + is_substitution
        matches = SearchMatches(
            query_idx[in_range],
            leaf[in_range],
            deltas[in_range].argmin(axis=1),
            deltas[in_range].argmax(axis=1),
        )
        return (
            matches.take(matches.lowered < matches.raised)
            if is_substitution
            else matches
        )

    def _keys_without_each_letter(self, query_words: np.ndarray) -> np.ndarray:
        """Compute a hash key per word and position, with that letter zeroed out or, for longer words, deleted."""
        if self._is_as_long(query_words):
            return (query_words @ self._place_values)[
                :, None
            ] - query_words * self._place_values
        keys = np.zeros(query_words.shape, np.uint64)
        keys[:, 1:] = np.cumsum(query_words[:, :-1] * self._place_values, axis=1)
        keys[:, :-1] += np.cumsum(
            (query_words[:, 1:] * self._place_values)[:, ::-1], axis=1
        )[:, ::-1]
        return keys

    def _in_letter_order(
        self,
        query_words: np.ndarray,
        keys: np.ndarray,
        groups: AnagramGroups,
        matches: SearchMatches,
    ) -> np.ndarray:
        """Verify count-vector matches against the actual letter order.

        Each match identifies the removed and added letters, leaving only a few candidate spellings to look up. This
        avoids comparing a word with every anagram that shares a vector.
        """
        query_idx = groups.members(matches.query)
        removed, added = (
            np.repeat(self._alphabet[letter_idx], groups.sizes[matches.query])
            for letter_idx in matches[2:]
        )
        edit_mask = query_words[query_idx] == removed[:, None]
        if not self._is_as_long(query_words):
            edit_mask[:, 1:] &= ~edit_mask[:, :-1]
            added = np.zeros_like(added)
        match_idx, edit_pos = np.nonzero(edit_mask)
        probe_idx, target_idx = self._with_key(
            keys[query_idx[match_idx], edit_pos]
            + added[match_idx] * self._value_at(edit_pos)
        )
        query_idx = query_idx[match_idx[probe_idx]]
        edit_pos = edit_pos[probe_idx, None]
        added = added[match_idx[probe_idx], None]

        positions = np.arange(self._words.shape[1])
        if self._is_as_long(query_words):
            edited = np.where(positions == edit_pos, added, query_words[query_idx])
        else:
            edited = np.where(
                positions < edit_pos,
                query_words[query_idx, :-1],
                query_words[query_idx, 1:],
            )
        return np.stack([query_idx, target_idx])[
            :, (edited == self._words[target_idx]).all(axis=1)
        ]

    def _value_at(self, positions: np.ndarray) -> np.ndarray:
        return self._place_values.take(positions, mode="clip")

    def _with_key(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up hash `keys` and return the key index and word index of every match."""
        starts = np.searchsorted(self._keys, keys)
        hits = np.flatnonzero(self._keys.take(starts, mode="clip") == keys)
        sizes = np.searchsorted(self._keys, keys[hits], "right") - starts[hits]
        return (
            np.repeat(hits, sizes),
            self._by_key[np.repeat(starts[hits], sizes) + local_indices(sizes)],
        )
