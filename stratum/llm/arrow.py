"""Small helpers for passing columns between Spark and numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def binary_column(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per count: that many of ``values``, as little-endian bytes."""
    width = values.dtype.itemsize
    offsets = np.append(0, np.cumsum(counts)) * width
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(counts),
        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))],
    ).cast(pa.binary())


def row_groups(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that ``column`` holds about ``most_bytes`` in each."""
    for batch in batches:
        size = max(1, int(batch.num_rows * most_bytes / max(1, batch[column].nbytes)))
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)
