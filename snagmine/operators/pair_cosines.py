"""Exact cosine similarity for candidate pairs. Each task buffers a block of probes and streams the candidate bugs."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from snagmine.functions.ragged import iter_element_batches

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Counts:
    """Sparse term-frequency matrix built from ``terms`` and ``tfs``, restricted to a sorted `vocabulary`."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: np.ndarray):
        terms = batch["terms"].flatten().to_numpy()
        row_indices = batch["terms"].value_parent_indices().to_numpy()
        col_indices = np.searchsorted(vocabulary, terms)
        in_vocab = vocabulary.take(col_indices, mode="clip") == terms
        cells = (row_indices * len(vocabulary) + col_indices)[in_vocab]
        order = np.argsort(cells)
        self.vocabulary = vocabulary
        self.lengths = np.bincount(row_indices[in_vocab], minlength=len(batch))
        self.cells = cells[order]
        self.tfs = batch["tfs"].flatten().to_numpy()[in_vocab][order]

    def dots(
        self, rows: np.ndarray, other: "_Counts", other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the dot product of each of `rows` with the corresponding row in `other_rows`.

        The cost depends on the number of non-zero entries in `rows`.
        """
        dots = np.zeros(len(rows))
        n_cols = len(self.vocabulary)
        for pair_idx, entry_idx in iter_element_batches(self.lengths, rows):
            targets = other_rows[pair_idx] * n_cols + self.cells[entry_idx] % n_cols
            pos = np.minimum(
                np.searchsorted(other.cells, targets), len(other.cells) - 1
            )
            np.add.at(
                dots,
                pair_idx,
                np.where(
                    other.cells[pos] == targets,
                    self.tfs[entry_idx] * other.tfs[pos],
                    0.0,
                ),
            )
        return dots


def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(doc, bug, cosine)`` for pairs whose cosine similarity is at least the probe's ``floor``.

    All rows have ``norm2``, ``terms`` and ``tfs``. Probe rows must come first, with ``doc`` and ``floor``. Bug rows
    follow, with ``bug`` and ``docs``, the ids of the probes to compare against.
    """
    probe_batches, probes = [], None
    for batch in batches:
        bugs = batch.filter(batch["docs"].is_valid())
        if probes is None:
            probe_batches.append(batch.filter(batch["docs"].is_null()))
            if not len(bugs):
                continue
            probes = pa.concat_batches(probe_batches)
            probe_batches = None
            probe_counts = _Counts(
                probes, np.sort(pc.unique(probes["terms"].flatten()))
            )

        bug_counts = _Counts(bugs, probe_counts.vocabulary)
        bug = bugs["docs"].value_parent_indices().to_numpy()
        probe = (
            pc.index_in(bugs["docs"].flatten(), probes["doc"])
            .to_numpy()
            .astype(np.int64)
        )
        probe_is_shorter = probe_counts.lengths[probe] <= bug_counts.lengths[bug]
        dots = np.empty(len(bug))
        dots[probe_is_shorter] = probe_counts.dots(
            probe[probe_is_shorter], bug_counts, bug[probe_is_shorter]
        )
        dots[~probe_is_shorter] = bug_counts.dots(
            bug[~probe_is_shorter], probe_counts, probe[~probe_is_shorter]
        )
        cosines = dots / np.sqrt(
            probes["norm2"].to_numpy()[probe].astype(float)
            * bugs["norm2"].to_numpy()[bug]
        )
        scored = pa.record_batch(
            {
                "doc": probes["doc"].take(probe),
                "bug": bugs["bug"].take(bug),
                "cosine": cosines,
            }
        )
        yield scored.filter(cosines >= probes["floor"].to_numpy()[probe])
