"""Approximate nearest neighbour search by inner product, using one robust-pruned directed graph per shard.

Edges connect vectors with high cosine similarity. Queries traverse the graph by true inner product, starting from the
largest-norm vectors, so they also find large vectors that are less closely aligned. The index is an ordinary table.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmine.llm.pruned_graph import (
    MAX_SEARCHES_AT_ONCE,
    beam_search,
    build_graph,
    entry_nodes,
)
from snagmine.llm.tasks import list_array, local_indices
from snagmine.llm.vectors import (
    QUERY_BLOCK_SIZE,
    as_matrices,
    count_partitions,
    hash_partition_id,
    is_finite,
    deduplicate_by_id,
    group_by_partition,
    search_shards,
)
from snagmine.scratch import materialize

# The larger a shard, the smaller the fraction a search visits. Small tables are still split into up to FEW_SHARDS
# shards, down to about LEAST_SHARD_ROWS rows each, so that no single shard has to find all of the nearest neighbours.
FEW_SHARDS, LEAST_SHARD_ROWS = 8, 512
NODES = "shard int, node int, is_entry boolean, neighbours array<int>, vec_ids array<bigint>"


def build_graph_index(
    vectors: DataFrame,
    *,
    degree: int = 32,
    build_width: int = 64,
    alpha: float = 1.2,
    passes: int = 2,
    shard_rows: int = 32_768,
) -> DataFrame:
    """Index the valid rows of ``(vec_id, embedding)`` and return the materialized `NODES` table with its embeddings.

    Identical vectors in a shard share a node, so duplicates cannot fill a neighbour list. A vector is skipped if it is
    null, empty or all zeros, contains a null or non-finite component, or has a null id. Rows are deduplicated by id,
    shorter vectors are treated as zero-padded, and extra columns are ignored.
    """
    valid_vectors = materialize(_filter_valid_vectors(vectors, "vec_id"))
    n_rows = valid_vectors.count()
    n_shards = max(
        count_partitions(n_rows, shard_rows),
        min(count_partitions(n_rows, LEAST_SHARD_ROWS), FEW_SHARDS),
    )
    shards = group_by_partition(
        valid_vectors.withColumn("shard", hash_partition_id("vec_id", n_shards)),
        "shard",
        n_shards,
    )
    schema = f"{NODES}, embedding {valid_vectors.schema['embedding'].dataType.simpleString()}"
    return materialize(
        shards.applyInArrow(
            lambda rows: _index_shard(rows, degree, build_width, alpha, passes), schema
        )
    )


def search_graph_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    beam_width: int = 192,
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Run a beam search on every shard and return each query's top `k` as ``(query_id, rank, vec_id, score)``.

    ``score`` is the double-precision inner product, with ties broken by the smaller id. A query never matches the
    vector with its own id. `queries` is ``(query_id, embedding)``, and is validated and deduplicated in the same way
    as the indexed vectors. The result is empty if either input is empty.
    """
    n_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    search = partial(_search_shard, k=k, width=max(beam_width, k + 1))
    valid_queries = _filter_valid_vectors(queries, "query_id")
    return search_shards(
        index,
        n_shards,
        valid_queries,
        search,
        k=k,
        score_type="double",
        query_block=query_block,
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, results: DataFrame, k: int
) -> float:
    """Return the recall@k of `results` against a brute-force search, or 1 if there are no true neighbours."""
    n_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    search = partial(_search_shard, k=k, width=None)
    exact = search_shards(
        index,
        n_shards,
        _filter_valid_vectors(queries, "query_id"),
        search,
        k=k,
        score_type="double",
    )
    hits = exact.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]


def _filter_valid_vectors(vectors: DataFrame, key: str) -> DataFrame:
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return deduplicate_by_id(
        vectors.filter(is_finite(F.col("embedding")) & is_nonzero), key
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors into the unit ball by a common factor, clipping outlier norms so the rest keep their precision."""
    scaled = vectors / np.abs(vectors).max()
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return (
        scaled / np.maximum(norms, min(norms.max(), 100 * np.median(norms)) or 1)
    ).astype(np.float32)


def _index_shard(
    rows: pa.Table, degree: int, width: int, alpha: float, passes: int
) -> pa.Table:
    rows = rows.sort_by("vec_id")
    (vectors,) = as_matrices(rows["embedding"], dtype=np.float64)
    _, first_index, inverse = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    node_rows, row_to_node, n_copies = np.unique(
        first_index[inverse], return_inverse=True, return_counts=True
    )
    graph = build_graph(_l2_normalize(vectors[node_rows]), degree, width, alpha, passes)
    by_norm_desc = np.argsort(
        -np.linalg.norm(_scale_to_unit_ball(vectors[node_rows]), axis=1), kind="stable"
    )
    return pa.table(
        {
            "shard": rows["shard"].take(node_rows),
            "node": np.arange(len(node_rows), dtype=np.int32),
            "is_entry": entry_nodes(graph, by_norm_desc),
            "neighbours": list_array(
                graph.ravel(), np.full(len(graph), graph.shape[1])
            ),
            "vec_ids": list_array(
                rows["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")],
                n_copies,
            ),
            "embedding": rows["embedding"].take(node_rows),
        }
    )


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, width: int | None
) -> tuple[np.ndarray, ...]:
    """Find candidates by beam search, or by brute force if `width` is None, and return the top `k` by exact score."""
    nodes = nodes.sort_by("node")
    vectors, queries = as_matrices(nodes["embedding"], block["query"], dtype=np.float64)
    (graph,) = as_matrices(nodes["neighbours"], dtype=np.int32)
    scaled_vectors = _scale_to_unit_ball(vectors)
    entry_points = np.flatnonzero(nodes["is_entry"])
    ids_by_node = nodes["vec_ids"].combine_chunks()
    ids = ids_by_node.values.to_numpy()
    id_offsets = ids_by_node.offsets.to_numpy()
    n_ids = np.minimum(np.diff(id_offsets), k + 1)

    results = []
    for start in range(0, len(queries), MAX_SEARCHES_AT_ONCE):
        query_batch = queries[start : start + MAX_SEARCHES_AT_ONCE]
        if width:
            beams = beam_search(
                scaled_vectors, graph, entry_points, _l2_normalize(query_batch), width
            )
        else:
            beams = np.argsort(-query_batch @ vectors.T)[:, : 2 * k + 1]
        for query_id, query, beam in zip(
            block["query_id"][start:].to_numpy(), query_batch, beams
        ):
            beam = beam[beam >= 0]
            scores = np.repeat((vectors[beam] * query).sum(axis=1), n_ids[beam])
            candidate_ids = ids[
                np.repeat(id_offsets[beam], n_ids[beam]) + local_indices(n_ids[beam])
            ]
            ranking = np.lexsort((candidate_ids, -scores))
            ranking = ranking[candidate_ids[ranking] != query_id][:k]
            results.append(
                (
                    np.full(len(ranking), query_id),
                    candidate_ids[ranking],
                    scores[ranking],
                )
            )
    return tuple(map(np.concatenate, zip(*results)))
