"""Array helpers for tasks, which work through their texts in blocks small enough for the processor's cache.

A ragged array is kept flat, with ``bounds``: the values of row i are ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**19

# The 64-bit golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``block_bytes`` in ``column``, which has no nulls."""
    for batch in batches:
        starts = lengths_to_bounds(pc.binary_length(batch[column]).to_numpy())[:-1]
        for first, end in pairwise(find_run_bounds(starts // block_bytes)):
            yield batch.slice(first, end - first)


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which none of the columns changes."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the ranges with these starts and lengths, one after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array; 0 for an empty row. Booleans are counted."""
    sums = np.zeros(len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype)
    filled = bounds[1:] > bounds[:-1]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The raw bytes of each row of a ragged array, as an Arrow column."""
    values = np.ascontiguousarray(values)
    offsets = pa.array(bounds * values.strides[0], pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.reshape(-1))]
    )


def replace_text_column(
    block: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """A block's rows, with the given columns instead of their text."""
    return pa.record_batch(
        {
            **{name: block[name] for name in block.column_names if name != "text"},
            **columns,
        }
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values. Different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """The eight bytes that start at each position of ``data``, as little-endian numbers. Nothing is copied."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
