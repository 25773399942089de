"""Helpers to process texts with NumPy in size-bounded slices and return Arrow results to Spark."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MEGABYTE = 1 << 20


def iter_slices(texts: pa.Array, slice_bytes: int = MEGABYTE) -> Iterator[slice]:
    """Yield consecutive row slices of about `slice_bytes` of text each, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(flag_run_starts((np.cumsum(sizes) - sizes) // slice_bytes))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def make_text_udf(
    prepare: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    slice_bytes: int = MEGABYTE,
) -> Callable[..., Column]:
    """Build an Arrow UDF that processes a text column and any extra columns one slice at a time.

    `prepare` runs once per task and returns the function to apply to each slice's arrays.
    """

    @F.arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_slice = prepare()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0], slice_bytes):
                yield process_slice(*(column[row_slice] for column in columns))

    return lambda *columns: map_slices(F.struct(*columns))


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build a list array whose i-th element is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a binary array whose i-th element holds `values[offsets[i]:offsets[i + 1]]`."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(offsets * row_bytes, pa.int32()).buffers()[1]
    data = pa.py_buffer(values.ravel())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start
