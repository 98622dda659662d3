"""Locality-sensitive filters for term count vectors, whose collision probability depends only on cosine similarity.

Vectors are projected onto Gaussian directions. The projections of two vectors are jointly normal with the cosine as
their correlation, regardless of text length or term frequency skew. A filter of a given *depth* combines one signed
direction from each of that many sets, and in each *table* a vector is assigned the filters with the largest sums of
projections (Becker et al., "New directions in nearest neighbor searching", 2016). Deeper filters produce fewer
collisions between unrelated vectors, but need more tables for similar vectors to collide.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIRECTIONS_PER_SET = 512
FILTERS_PER_TABLE = 8
# Number of extra projections whose signs form a SimHash sketch, used to estimate the cosine without the terms.
SKETCH_BITS = 512
# A term's coordinates are a slice of a shared pool of normal samples, starting at an offset with this many bits.
POOL_BITS = 22
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Limits the number of values that a task holds in memory at a time.
MAX_BATCH_VALUES = 1 << 20
# Monte Carlo trials run in batches until the success target or the trial limit is reached.
TRIALS_AT_ONCE = 100
ENOUGH_SUCCESSES = 600
MAX_TRIALS = 4000


def best_filters(projections: np.ndarray) -> np.ndarray:
    """Return the keys of each table's top filters, given projections of shape ``(tables, depth, directions)``."""
    top_directions = np.argpartition(np.abs(projections), -FILTERS_PER_TABLE)[
        ..., -FILTERS_PER_TABLE:
    ]
    values = np.take_along_axis(projections, top_directions, axis=2)
    direction_ids = (2 * top_directions + (values < 0)).astype(np.uint64)
    totals, keys = np.abs(values[:, 0]), direction_ids[:, 0]
    for level in range(1, projections.shape[1]):
        totals = (totals[:, :, None] + np.abs(values[:, None, level])).reshape(
            len(values), -1
        )
        keys = (keys[:, :, None] * MULTIPLIER + direction_ids[:, None, level]).reshape(
            len(values), -1
        )
        top_indices = np.argpartition(totals, -FILTERS_PER_TABLE)[
            :, -FILTERS_PER_TABLE:
        ]
        totals, keys = (
            np.take_along_axis(array, top_indices, axis=1) for array in (totals, keys)
        )
    return keys


def tables_needed(depth: int, cosine: float, miss_chance: float) -> float:
    """Return the number of tables needed for vectors with this cosine to collide with probability 1 - `miss_chance`.

    The per-table collision probability has no closed form, so it is estimated by seeded Monte Carlo trials and
    reduced by two standard errors. Returns infinity if that lower bound is not positive.
    """
    rng = np.random.default_rng(0)
    n_collisions = 0
    n_trials = 0
    while n_collisions < ENOUGH_SUCCESSES and n_trials < MAX_TRIALS:
        left, noise = rng.standard_normal(
            (2, TRIALS_AT_ONCE, depth, DIRECTIONS_PER_SET), np.float32
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        n_collisions += (
            (best_filters(left)[:, :, None] == best_filters(right)[:, None])
            .any(axis=(1, 2))
            .sum()
        )
        n_trials += TRIALS_AT_ONCE
    rate = n_collisions / (n_trials + 1)
    lower_bound = rate - 2 * math.sqrt(rate * (1 - rate) / n_trials)
    return (
        math.ceil(math.log(miss_chance) / math.log1p(-lower_bound))
        if lower_bound > 0
        else math.inf
    )


def take_filters(
    batches: Iterator[pa.RecordBatch], depth: int, max_tables: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``terms``, ``tfs`` and ``n_tables`` with each row's ``sketch`` and its ``filters`` in those tables."""
    table_size = depth * DIRECTIONS_PER_SET
    width = SKETCH_BITS + max_tables * table_size
    pool = np.random.default_rng(depth).standard_normal(
        (1 << POOL_BITS) + width, np.float32
    )
    coordinates = sliding_window_view(pool, width)
    chunk_size = max(1, MAX_BATCH_VALUES // width)

    def hash_document(
        terms: pa.ListScalar, tfs: pa.ListScalar, n_tables: int
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = (terms.values.to_numpy().view(np.uint64) * MULTIPLIER) >> (
            64 - POOL_BITS
        )
        counts = tfs.values.to_numpy().astype(np.float32)
        n_projections = SKETCH_BITS + n_tables * table_size
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(offsets), chunk_size)
        )
        projections = sum(
            counts[chunk] @ coordinates[offsets[chunk], :n_projections]
            for chunk in chunks
        )
        filters = best_filters(projections[SKETCH_BITS:].reshape(n_tables, depth, -1))
        return np.packbits(projections[:SKETCH_BITS] > 0).view(
            np.int64
        ), filters.ravel().view(np.int64)

    for batch in filter(len, batches):
        hashed_columns = zip(
            *map(
                hash_document,
                batch["terms"],
                batch["tfs"],
                batch["n_tables"].to_pylist(),
            )
        )
        sketches, filters = (
            pa.array(column, pa.list_(pa.int64())) for column in hashed_columns
        )
        passthrough = batch.drop_columns(["terms", "tfs", "n_tables"])
        yield passthrough.append_column("sketch", sketches).append_column(
            "filters", filters
        )
