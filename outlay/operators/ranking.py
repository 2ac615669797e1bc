"""Top-N selection and deduplication per group.

Spark applies a row-number limit both before and after the shuffle, so each task emits at most N rows per group and a
heavily skewed group costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number

POSITION_COLUMN = "sort_position"


def sort_in_single_partition(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a low-cardinality aggregate in a single partition to avoid a sampling job and a shuffle."""
    return df.coalesce(1).orderBy(*order)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number within each group. Intended for groups of bounded size, such as dimension labels."""
    return df.withColumn(
        POSITION_COLUMN, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based row numbers."""
    return with_row_number(df, keys, order).filter(col(POSITION_COLUMN) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1).drop(POSITION_COLUMN)


def dedup_latest(df: DataFrame, key: str, recency_col: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``recency_col`` (nulls last).

    Ties are broken by the other columns in schema order (ascending, nulls last), so the result is independent of
    partitioning.
    """
    tiebreakers = [
        asc_nulls_last(name) for name in df.columns if name not in (key, recency_col)
    ]
    return first_per_group(df, [key], [desc_nulls_last(recency_col), *tiebreakers])
