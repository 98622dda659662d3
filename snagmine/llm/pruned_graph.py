"""Batched construction and search of a single shard's proximity graph.

A graph is a matrix with one row of neighbour ids per node. Unused slots are padded with the node's own id.
"""

from collections.abc import Iterator

import numpy as np

N_ENTRY_NODES = 32
# Limits the size of the (query, node) visited table, and therefore the number of searches per batch.
SEEN_BYTES, MAX_SEARCHES_AT_ONCE = 32 << 20, 256
EXPANSIONS_PER_STEP = 4
# A beam entry packs a cost, a node id and an expanded flag into one sortable integer. This sentinel marks an empty slot.
EMPTY_SLOT = np.iinfo(np.int64).max


def build_graph(
    points: np.ndarray, degree: int, width: int, alpha: float, n_passes: int
) -> np.ndarray:
    """Build a proximity graph over unit vectors by iteratively refining a random graph.

    Each pass runs a beam search for every point and prunes the results, then adds reverse edges and prunes again.
    """
    nodes = np.arange(len(points), dtype=np.int32)
    offsets = np.random.default_rng(0).permutation(len(points))[:degree]
    graph = ((nodes[:, None] + offsets) % len(points)).astype(np.int32)
    for _ in range(n_passes):
        candidates = beam_search(points, graph, nodes[:N_ENTRY_NODES], points, width)
        graph = robust_prune(
            points,
            np.hstack([np.where(candidates < 0, nodes[:, None], candidates), graph]),
            degree,
            alpha,
        )
        graph = robust_prune(
            points,
            np.hstack([graph, _reverse_neighbours(graph, degree)]),
            degree,
            alpha,
        )
    return graph


def entry_nodes(graph: np.ndarray, preferred: np.ndarray) -> np.ndarray:
    """Return a mask of entry nodes: the first `preferred` nodes, plus enough others to make every node reachable."""
    is_entry = np.zeros(len(graph), bool)
    visited = np.zeros(len(graph), bool)
    frontier = preferred[:N_ENTRY_NODES]
    while len(frontier):
        is_entry[frontier] = True
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(graph[frontier])
            frontier = frontier[~visited[frontier]]
        frontier = preferred[~visited[preferred]][:1]
    return is_entry


def beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_ids: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the `width` nodes with the largest inner products found for each query, padded with -1 if there are fewer.

    The search repeatedly adds the neighbours of the best unexpanded node to the beam, until the whole beam is expanded.
    Every vector must have a norm of at most 1.
    """
    beam = np.vstack(
        [
            _search(points, graph, entry_ids, queries[rows], width)
            for rows in _batches(queries, points)
        ]
    )
    return np.where(beam == EMPTY_SLOT, -1, _decode_node_ids(beam)).astype(np.int32)


def robust_prune(
    points: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select up to `degree` diverse neighbours for each node from its row of `candidates`, nearest first.

    A candidate is skipped if it is closer to an already selected neighbour than to the node. Remaining slots are filled
    with candidates that are not `alpha` times closer to a selected neighbour, which preserves some long-range edges.
    """
    nodes = np.arange(len(points), dtype=np.int32)
    return np.vstack(
        [
            _prune(points, nodes[rows], candidates[rows], degree, alpha)
            for rows in _batches(nodes, points)
        ]
    )


def _batches(queries: np.ndarray, points: np.ndarray) -> Iterator[slice]:
    batch_size = max(1, min(MAX_SEARCHES_AT_ONCE, SEEN_BYTES // len(points)))
    return (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    )


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_ids: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    visited = np.zeros(len(queries) * len(points), bool)

    def visit(query_indices: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Mark each query's `nodes` as visited and return packed beam entries for those not visited before.

        The packing relies on positive floats sorting in the same order as their bit patterns.
        """
        costs = (
            2 - (points.take(nodes, axis=0) @ queries[query_indices, :, None])[:, :, 0]
        )
        flat_indices = query_indices[:, None] * len(points) + nodes
        packed = np.where(
            visited.take(flat_indices),
            EMPTY_SLOT,
            costs.view(np.int32).astype(np.int64) << 32 | nodes << 1,
        )
        visited[flat_indices] = True
        return packed

    active_queries = np.arange(len(queries))
    initial_entries = visit(active_queries, np.tile(entry_ids, (len(queries), 1)))
    beams = np.sort(
        np.hstack([initial_entries, np.full((len(queries), width), EMPTY_SLOT)])
    )[:, :width]
    while len(active_queries):
        beam = beams[active_queries]
        rows = np.arange(len(active_queries))
        parts = [beam]
        for _ in range(EXPANSIONS_PER_STEP):
            best_unexpanded = (beam & 1).argmin(axis=1)
            beam[rows, best_unexpanded] |= 1
            parts.append(
                visit(
                    active_queries,
                    graph.take(_decode_node_ids(beam[rows, best_unexpanded]), axis=0),
                )
            )
        beams[active_queries] = np.sort(np.hstack(parts))[:, :width]
        active_queries = active_queries[~(beams[active_queries] & 1).all(axis=1)]
    return beams


def _prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    candidates = np.sort(candidates)
    offsets = points.take(candidates, axis=0) - points[nodes, None]
    sq_dists = np.einsum("ncd,ncd->nc", offsets, offsets)
    is_invalid = (candidates == nodes[:, None]) | (np.diff(candidates, prepend=-1) == 0)
    neighbour_sq_dists = np.where(is_invalid, -np.inf, np.inf).astype(np.float32)
    neighbours = np.tile(nodes[:, None], degree)
    rows = np.arange(len(nodes))
    for slot in range(degree):
        strictly_eligible = neighbour_sq_dists > sq_dists
        eligible = np.where(
            strictly_eligible.any(axis=1, keepdims=True),
            strictly_eligible,
            alpha**2 * neighbour_sq_dists > sq_dists,
        )
        selected = np.where(eligible, sq_dists, np.inf).argmin(axis=1)
        neighbours[:, slot] = np.where(
            eligible[rows, selected], candidates[rows, selected], nodes
        )
        selected_sq_dists = (
            sq_dists
            + sq_dists[rows, selected, None]
            - 2 * (offsets @ offsets[rows, selected, :, None])[:, :, 0]
        )
        neighbour_sq_dists = np.minimum(neighbour_sq_dists, selected_sq_dists)
        neighbour_sq_dists[rows, selected] = -np.inf
    return neighbours


def _reverse_neighbours(graph: np.ndarray, degree: int) -> np.ndarray:
    """Return up to `degree` in-neighbours of each node, starting with those that rank it highest."""
    nodes = np.arange(len(graph), dtype=np.int32)
    sources = np.tile(nodes, graph.shape[1])
    targets = graph.T.ravel()
    order = np.argsort(targets, kind="stable")
    order = order[sources[order] != targets[order]]
    sources, targets = sources[order], targets[order]
    slots = np.arange(len(targets)) - np.searchsorted(targets, targets)
    incoming = np.tile(nodes[:, None], degree)
    incoming[targets[slots < degree], slots[slots < degree]] = sources[slots < degree]
    return incoming
