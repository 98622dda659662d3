"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Number of text bytes or list elements that a task processes at a time.
SLICE_SIZE = 4 << 20


def batch_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices whose total cost is about `budget` each. An item is never split."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(costs, dtype=np.int64) // budget)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(costs)])
        if end > start
    )


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. length - 1`` for each length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` into consecutive lists of the given `lengths`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting `data` at `offsets`, which include both the start and the end."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_array_to_numpy(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array without nulls. Inverse of `binary_array`."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def map_column_batches(
    df: DataFrame, input_col: str, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Replace the text or list column `input_col` with the columns defined by `schema`.

    `func` is called on each size-bounded slice of the column and returns one sequence of values per new column.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_nested(batch[input_col].type)
                else pc.binary_length
            )
            for rows in batch_slices(
                length_func(batch[input_col]).fill_null(0).to_numpy(), SLICE_SIZE
            ):
                chunk = batch[rows]
                for field, values in zip(
                    arrow_schema, func(chunk[input_col]), strict=True
                ):
                    chunk = chunk.append_column(field, pa.array(values, field.type))
                yield chunk.remove_column(batch.schema.get_field_index(input_col))

    return df.mapInArrow(
        process_batches, StructType([*df.drop(input_col).schema, *result_schema])
    )


class _PickleByValue:
    """Unpickles as the wrapped object, even in a process that cannot import its class."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size does not depend on the number of rows."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
