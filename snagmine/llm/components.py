"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmine.operators.lookup import lookup_join
from snagmine.scratch import materialize

# Maximum number of edges that a single task processes in memory.
MAX_EDGES_PER_TASK = 1_000_000


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges ``(a[i], b[i])`` and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[a] != parent[b]).any():
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    return nodes, nodes[parent]


def connected_components(
    links: DataFrame, *, task_links: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``(node, component)`` for every node in the materialized edge list ``(a, b)``.

    A component is identified by one of its nodes. Each node merges into the neighbour that comes first in a random
    order, and the contracted graph is solved recursively in a logarithmic number of levels. Once at most `task_links`
    edges remain, a single task solves them in memory. Partial aggregation and salted joins handle the skew from
    high-degree nodes.
    """
    leaders = materialize(_select_leaders(links, seed))
    contracted = links
    for side in ("a", "b"):
        joined = lookup_join(
            contracted,
            leaders.toDF(side, "leader"),
            side,
            frequencies=links.groupBy(side).count(),
        )
        contracted = joined.withColumn(side, F.col("leader")).drop("leader")
    contracted = materialize(
        contracted.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    if contracted.count() > task_links:
        components = connected_components(
            contracted, task_links=task_links, seed=seed + 1
        )
    else:
        components = contracted.groupBy().applyInArrow(
            _finish, "node bigint, component bigint"
        )
    return lookup_join(
        leaders, materialize(components.toDF("leader", "component")), "leader", "left"
    ).select("node", F.coalesce("component", "leader").alias("component"))


def _select_leaders(links: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed))

    edge_leader = F.when(priority("a") < priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = links.select(
        F.explode(F.array("a", "b")).alias("node"), edge_leader.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", priority("offer")).alias("leader")
    )


def _finish(links: pa.Table) -> pa.Table:
    return pa.table(
        local_connected_components(links["a"].to_numpy(), links["b"].to_numpy()),
        names=["node", "component"],
    )
