"""The per-document E-step of topic modelling, vectorised over the Arrow batches of one task.

A document is a row with a non-empty list of ``weights``. Matrices have one row per topic.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def as_matrix(lists: pa.ListArray, n_topics: int) -> np.ndarray:
    """Convert lists made up of blocks of `n_topics` values to a matrix with one row per topic."""
    return lists.flatten().to_numpy().reshape(-1, n_topics).T


def _as_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32), matrix.T.ravel()
    )


def _lookup_probabilities(
    batch: pa.RecordBatch, head: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ``indices`` and their probabilities, from `head` for head terms and ``tail`` otherwise."""
    indices = batch["indices"].flatten().to_numpy()
    probabilities = head.take(indices, axis=1, mode="clip")
    probabilities[:, indices >= head.shape[1]] = as_matrix(batch["tail"], len(head))
    return indices, probabilities


def _infer_topic_weights(
    batch: pa.RecordBatch, probabilities: np.ndarray, alpha: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Infer each document's topic distribution and the expected per-topic counts of each of its terms."""
    lengths = batch["weights"].value_lengths().to_numpy()
    weights = batch["weights"].flatten().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    topic_weights = np.ones((len(probabilities), len(lengths)))
    for _ in range(steps):
        expected_counts = np.repeat(topic_weights, lengths, axis=1)
        expected_counts *= probabilities
        expected_counts *= weights / expected_counts.sum(axis=0)
        topic_weights = np.add.reduceat(expected_counts, offsets, axis=1) + (alpha - 1)
    return topic_weights / topic_weights.sum(axis=0), expected_counts


def counts_by_id(
    batches: Batches, head: np.ndarray, alpha: float, steps: int
) -> Batches:
    """Yield expected per-topic counts as ``(term_id, counts)``. Head terms are pre-aggregated within each task."""
    head_counts = np.zeros_like(head)
    for batch in batches:
        indices, probabilities = _lookup_probabilities(batch, head)
        _, expected_counts = _infer_topic_weights(batch, probabilities, alpha, steps)
        in_head = indices < head.shape[1]
        for topic_counts, batch_counts in zip(head_counts, expected_counts):
            np.add.at(topic_counts, indices[in_head], batch_counts[in_head])
        yield pa.record_batch(
            {
                "term_id": indices[~in_head],
                "counts": _as_lists(expected_counts[:, ~in_head]),
            }
        )
    nonzero_ids = np.flatnonzero(head_counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {"term_id": nonzero_ids, "counts": _as_lists(head_counts[:, nonzero_ids])}
    )


def counts_by_term(
    batches: Batches, n_topics: int, alpha: float, steps: int
) -> Batches:
    """Yield ``(term, counts)`` for documents whose rows include their ``terms`` and all their ``probabilities``."""
    for batch in batches:
        _, expected_counts = _infer_topic_weights(
            batch, as_matrix(batch["probabilities"], n_topics), alpha, steps
        )
        yield pa.record_batch(
            {"term": batch["terms"].flatten(), "counts": _as_lists(expected_counts)}
        )


def topic_shares(
    batches: Batches, head: np.ndarray, alpha: float, steps: int
) -> Batches:
    """Add each document's topic distribution ``shares`` and the resulting ``log_likelihood``, and drop ``tail``."""
    for batch in batches:
        _, probabilities = _lookup_probabilities(batch, head)
        shares, _ = _infer_topic_weights(batch, probabilities, alpha, steps)
        doc_idx = batch["weights"].value_parent_indices().to_numpy()
        log_probs = batch["weights"].flatten().to_numpy() * np.log(
            (shares[:, doc_idx] * probabilities).sum(axis=0)
        )
        with_shares = batch.drop_columns("tail").append_column(
            "shares", _as_lists(shares)
        )
        yield with_shares.append_column(
            "log_likelihood", pa.array(np.bincount(doc_idx, log_probs))
        )
