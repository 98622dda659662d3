"""Byte-pair encoding by dynamic programming over prefixes, without applying any merges.

Every prefix of a valid encoding is itself valid, and a token sequence is valid if and only if all adjacent pairs are
compatible. So of the tokens ending at a position, found by an Aho-Corasick automaton, exactly one is compatible with
the last token of the preceding prefix. Storing that token for every position gives back-pointers to the full encoding.

Tokens are identified by rank here: the 256 bytes first, then one token per merge, in merge order.
"""

from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from snagmine.llm.tasks import binary_array_to_numpy

N_BYTES = 256
NONE = -1
# Run vectorized, one byte per step, while at least this many words remain. The rest are finished individually.
MIN_WORDS_IN_STEP = 128


class _IntLookupTable:
    """An integer-to-integer map with vectorized lookup, plus a dict for scalar lookup."""

    def __init__(self, keys: Sequence[int], first_value: int):
        self._keys = pd.Index(keys, dtype=np.int64)
        self._first_value = first_value

    def find(self, keys: np.ndarray) -> np.ndarray:
        indices = self._keys.get_indexer(keys)
        return np.where(indices < 0, NONE, indices + self._first_value)

    @cached_property
    def entries(self) -> dict[int, int]:
        return {
            key: value
            for value, key in enumerate(self._keys.tolist(), self._first_value)
        }


class SuffixMatcher:
    """An Aho-Corasick automaton. `longest` gives a state's longest suffix token, and `shorter` the next shorter one."""

    def __init__(self, tokens: dict[int, bytes]):
        edges: dict[int, int] = {}
        longest, fail_links = [NONE], [0]
        self.shorter = np.full(max(tokens) + 1, NONE)
        frontier = [(token, text, 0) for token, text in tokens.items()]
        depth = 0
        while frontier:
            next_frontier = []
            for token, text, parent in frontier:
                state = edges.get(parent << 8 | text[depth])
                if state is None:
                    fail_links.append(
                        _next_state(edges, fail_links, fail_links[parent], text[depth])
                        if parent
                        else 0
                    )
                    longest.append(longest[fail_links[-1]])
                    state = edges[parent << 8 | text[depth]] = len(edges) + 1
                if len(text) > depth + 1:
                    next_frontier.append((token, text, state))
                else:
                    self.shorter[token], longest[state] = longest[state], token
            frontier, depth = next_frontier, depth + 1
        self.edges = _IntLookupTable(list(edges), 1)
        self.fallback = np.array(fail_links)
        self.longest = np.array(longest)

    def step(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        next_states = self.edges.find(states << 8 | next_bytes)
        unmatched = np.flatnonzero(next_states == NONE)
        if len(unmatched):
            next_states[unmatched] = self.step(
                self.fallback[states[unmatched]], next_bytes[unmatched]
            )
        return next_states


def _next_state(
    edges: dict[int, int], fail_links: Sequence[int], state: int, byte: int
) -> int:
    while (next_state := edges.get(state << 8 | byte)) is None:
        state = int(fail_links[state])
    return next_state


class PrefixEncoder:
    """A word encoder equivalent to applying `merges` in order, where each merge is a pair of earlier tokens."""

    def __init__(self, merges: Sequence[tuple[int, int]]):
        self.texts = [bytes([byte]) for byte in range(N_BYTES)]
        for left, right in merges:
            self.texts.append(self.texts[left] + self.texts[right])
        self.lengths = np.array([len(text) for text in self.texts])
        self.left, self.right = np.array(
            [*((byte, byte) for byte in range(N_BYTES)), *merges]
        ).T.copy()
        self.merged = _IntLookupTable((self.left << 32 | self.right)[N_BYTES:], N_BYTES)

        # A token is unreachable if an earlier merge crosses the boundary between its two halves.
        reachable = self._compatible(
            self.left, self.right, np.arange(len(self.texts))
        ).tolist()
        for token, (left, right) in enumerate(merges, N_BYTES):
            reachable[token] &= reachable[left] and reachable[right]
        self.matcher = SuffixMatcher(
            {token: text for token, text in enumerate(self.texts) if reachable[token]}
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the tokens for each word. Words must be non-empty."""
        data, offsets = binary_array_to_numpy(words)
        last_tokens = self._last_tokens(data, offsets[:-1], offsets[1:])
        is_token_end = np.zeros(len(data), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self.lengths[last_tokens[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        token_ends = np.flatnonzero(is_token_end)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets).astype(np.int32),
            last_tokens[token_ends],
        )

    def _last_tokens(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the last token of the prefix ending at each byte. Shared prefixes are computed once."""
        last_tokens = np.empty(len(data), np.int64)
        prefix_ids = np.zeros(len(starts), np.int64)
        states = np.zeros(1, np.int64)
        depth = 0
        while len(starts) >= MIN_WORDS_IN_STEP:
            positions = starts + depth
            prefix_ids, prefix_keys = pd.factorize(prefix_ids << 8 | data[positions])
            states = self.matcher.step(states[prefix_keys >> 8], prefix_keys & 0xFF)
            prefix_ends = np.empty(len(prefix_keys), np.int64)
            prefix_ends[prefix_ids] = positions
            depth += 1
            last_tokens[positions] = self._choose(
                self.matcher.longest[states], last_tokens, prefix_ends, depth
            )[prefix_ids]
            active = ends - starts > depth
            starts = starts[active]
            ends = ends[active]
            prefix_ids = prefix_ids[active]
        for start, end, state in zip(starts, ends, states[prefix_ids].tolist()):
            last_tokens[start:end] = self._finish(
                data[start + depth : end].tobytes(),
                last_tokens[start : start + depth],
                state,
            )
        return last_tokens

    def _choose(
        self,
        candidates: np.ndarray,
        last_tokens: np.ndarray,
        positions: np.ndarray,
        depth: int,
    ) -> np.ndarray:
        """Fall back to shorter suffix tokens until each candidate is compatible with the preceding token."""
        pending = np.flatnonzero(self.lengths[candidates] < depth)
        while len(pending := pending[candidates[pending] >= N_BYTES]):
            prev_tokens = last_tokens[
                positions[pending] - self.lengths[candidates[pending]]
            ]
            pending = pending[
                ~self._compatible(
                    prev_tokens,
                    candidates[pending],
                    np.full(len(pending), len(self.texts)),
                )
            ]
            candidates[pending] = self.matcher.shorter[candidates[pending]]
        return candidates

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose boundary is not crossed by any merge with rank less than `rank_limit`.

        Repeatedly undo the later of the two tokens' merges. At each step, the tokens adjacent to the boundary must
        not merge earlier than the merge just undone. If the ranks are equal, the leftmost merge takes precedence.
        """
        is_compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        while len(rows):
            merge_ranks = self.merged.find(left << 32 | right)
            has_conflict = (merge_ranks != NONE) & (merge_ranks < rank_limit)
            is_compatible[rows[has_conflict]] = False
            active = np.flatnonzero(
                ~has_conflict & (np.maximum(left, right) >= N_BYTES)
            )
            rows = rows[active]
            left = left[active]
            right = right[active]
            split_left = left > right
            rank_limit = np.maximum(left, right + 1)
            left = np.where(split_left, self.right[left], left)
            right = np.where(split_left, right, self.left[right])
        return is_compatible

    def _finish(
        self, remaining_bytes: bytes, prefix_last_tokens: np.ndarray, state: int
    ) -> list[int]:
        """Finish one long word with a scalar version of the recurrence, as vectorizing is not worth the overhead."""
        matcher = self.matcher
        merge_ranks = self.merged.entries

        @lru_cache(1 << 16)
        def is_compatible(left: int, right: int) -> bool:
            rank_limit = len(self.texts)
            while merge_ranks.get(left << 32 | right, rank_limit) >= rank_limit:
                if max(left, right) < N_BYTES:
                    return True
                rank_limit = max(left, right + 1)
                left, right = (
                    (self.right.item(left), right)
                    if left > right
                    else (left, self.left.item(right))
                )
            return False

        last_tokens = prefix_last_tokens.tolist()
        for byte in remaining_bytes:
            state = _next_state(matcher.edges.entries, matcher.fallback, state, byte)
            token = matcher.longest.item(state)
            while (length := len(self.texts[token])) <= len(
                last_tokens
            ) and not is_compatible(last_tokens[-length], token):
                token = matcher.shorter.item(token)
            last_tokens.append(token)
        return last_tokens
