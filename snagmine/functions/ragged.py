"""Iterate over ragged arrays inside a task with bounded memory."""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BATCH_ELEMENTS = 1 << 16


def iter_element_batches(
    lengths: np.ndarray, row_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate in bounded batches over the elements of selected rows of a ragged array with the given row `lengths`.

    Each batch is a pair of arrays giving, per element, its row's position in `row_indices` and its flat index.
    """
    starts = (np.cumsum(lengths) - lengths)[row_indices]
    sizes = lengths[row_indices]
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // MAX_BATCH_ELEMENTS)) + 1
    for batch in np.split(np.arange(len(row_indices)), split_points):
        row_sizes = sizes[batch]
        offsets = starts[batch] - (np.cumsum(row_sizes) - row_sizes)
        yield np.repeat(batch, row_sizes), np.repeat(offsets, row_sizes) + np.arange(
            row_sizes.sum()
        )
