"""Serialization and batching utilities for the NumPy and Arrow code that runs on executors."""

import pickle
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def pickle_by_value[T: Callable](func: T) -> T:
    """Register this package for pickling by value, so executors can run `func` without installing it."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return func


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition. Each Python worker deserializes it once for all of its tasks."""
    pickle_by_value(type(value))
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


class _Pickled:
    def __init__(self, content: bytes):
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._content,)


def bounded_slices(sizes: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield row slices whose `sizes` sum to at most `max_size`. An oversized row gets its own slice, unsplit."""
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = max_size + (end_offsets[start - 1] if start else 0)
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def delimited(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying `content`. Inverse of `flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
