"""Size-limited broadcast sets and lookup tables with 64-bit keys, for vectorised lookups on executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, floor, log2

from outlay.sources.workspace import checkpoint_counted

# Maximum number of 64-bit words in the Bloom filter and of hashes in the sorted array: 16 MB each.
MOST_CELLS = 2**21
MOST_LISTED = 2**21

_MIN_CELLS = 2**14
# Each hash sets three bits in one word, selected by the six-bit fields at these offsets.
_BIT_FIELDS = (46, 52, 58)


def broadcast_hash_set(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a column of well-mixed bigint hashes and return a vectorised membership test for executors.

    The returned function gives the indices of array values that are in the set, with no false negatives. A Bloom
    filter rejects most non-members, and a binary search of the sorted hashes rejects the rest. Above ``MOST_LISTED``
    hashes only the filter is broadcast, so false positives are possible and callers must verify matches.
    """
    checkpointed_df, count = checkpoint_counted(hashes.toDF("hash"))
    n_words = min(max(1 << count.bit_length(), _MIN_CELLS), MOST_CELLS)
    bit_mask = reduce(
        Column.bitwiseOR,
        (expr(f"shiftleft(1L, int((hash >> {shift}) & 63))") for shift in _BIT_FIELDS),
    )
    word_index = col("hash").bitwiseAND(n_words - 1).alias("cell")
    nonzero_words = (
        checkpointed_df.groupBy(word_index)
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    sorted_hashes = (
        np.sort(checkpointed_df.toArrow()["hash"].to_numpy())
        if count <= MOST_LISTED
        else None
    )
    broadcast_var = hashes.sparkSession.sparkContext.broadcast(
        (bloom_filter, sorted_hashes)
    )

    def find_member_indices(values: np.ndarray) -> np.ndarray:
        bloom_filter, sorted_hashes = broadcast_var.value
        masks = reduce(
            np.bitwise_or, (1 << (values >> shift & 63) for shift in _BIT_FIELDS)
        )
        candidates = np.flatnonzero(
            bloom_filter[values & len(bloom_filter) - 1] & masks == masks
        )
        if sorted_hashes is None:
            return candidates
        return candidates[
            sorted_hashes.take(
                np.searchsorted(sorted_hashes, values[candidates]), mode="clip"
            )
            == values[candidates]
        ]

    return find_member_indices


def broadcast_table(
    rows: DataFrame, defaults: Sequence[float], max_rows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a table with a unique bigint key and numeric columns, and return a lookup function for executors.

    The returned function gives one row of values per key, using ``defaults`` for missing keys. A table with more than
    ``max_rows`` rows raises ``ValueError`` before any rows are collected to the driver.
    """
    checkpointed_df, count = checkpoint_counted(rows)
    if count > max_rows:
        raise ValueError(
            f"{count} rows are too many to broadcast; the bound is {max_rows}"
        )
    keys, *columns = (column.to_numpy() for column in checkpointed_df.toArrow().columns)
    values = np.vstack([np.column_stack(columns), defaults]).astype(np.float64)
    broadcast_var = rows.sparkSession.sparkContext.broadcast((pd.Index(keys), values))

    def lookup_values(query_keys: np.ndarray) -> np.ndarray:
        index, values = broadcast_var.value
        return values.take(index.get_indexer(query_keys), axis=0)

    return lookup_values


def top_rows_by_weight(rows: DataFrame, weight_col: str, max_rows: int) -> DataFrame:
    """Keep at most ``max_rows`` materialised rows, using a power-of-two cutoff on positive weights to avoid a sort."""
    magnitude = floor(log2(weight_col))
    total = 0
    for bucket, count in sorted(
        rows.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (total := total + count) > max_rows:
            return rows.where(magnitude > bucket)
    return rows
