"""Join helpers that broadcast based on measured size and mitigate skew from hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from outlay.operators.shaping import union_by_name, top_level
from outlay.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

BROADCAST_BYTES = 32 * 2**20
# Target rows per salt bucket in a salted join. A key gets at most one bucket per shuffle partition.
ROWS_PER_SALT_BUCKET = 256

_BYTES_PER_VALUE = 16


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the threshold; otherwise leave ``rows`` to a shuffle join."""
    return broadcast(rows) if fits_broadcast(size_bytes) else rows


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            content_bytes = octet_length(value)
        case ArrayType() | MapType() | StructType():
            content_bytes = octet_length(value.cast("string")) * 2
        case _:
            content_bytes = lit(0)
    return zeroifnull(content_bytes).cast("bigint") + _BYTES_PER_VALUE


def checkpoint_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and estimate its broadcast size in bytes in the same pass."""
    row_bytes = sum(
        _estimate_value_bytes(top_level(field.name), field.dataType)
        for field in rows.schema
    )
    checkpointed_df, metrics = checkpoint_with_metrics(rows, size=F.sum(row_bytes))
    return checkpointed_df, metrics["size"] or 0


def select_distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of ``rows`` for filtering a much larger table, with a broadcast hint if they fit."""
    return broadcast_if_small(*checkpoint_with_size(rows.select(key).distinct()))


def merge_changes(
    rows: DataFrame,
    changes: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert ``changes`` into the already merged ``rows``, using ``merge_fn`` to combine each key's rows.

    If the changed keys are small enough to broadcast, unaffected rows pass through without a shuffle.
    """
    changed_keys, size = checkpoint_with_size(changes.select(key).distinct())
    if not fits_broadcast(size):
        return merge_fn(rows.unionByName(changes))
    matched_df, unmatched_df = (
        rows.join(broadcast(changed_keys), key, how)
        for how in ("left_semi", "left_anti")
    )
    return union_by_name([merge_fn(changes.unionByName(matched_df)), unmatched_df])


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``rows`` on ``keys`` using null-safe equality, dropping the lookup's key columns."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the N most frequent keys with their counts in ``_rows``, where N is the number of shuffle partitions.

    No other key has enough rows to fill an average partition.
    """
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    return checkpoint(
        key_counts.orderBy(desc("_rows"), *keys).limit(
            get_shuffle_partitions(rows.sparkSession)
        )
    )


def flag_hot_keys(rows: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking the most frequent keys. Unflagged rows can be shuffled by key without skew."""
    joined_df = null_safe_join(rows, broadcast(_find_hot_keys(rows, keys)), keys)
    return joined_df.withColumn(flag_col, col("_rows").isNotNull()).drop("_rows")


def skew_safe_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`null_safe_join` without shuffling a hot key to a single task. ``lookup`` must have one row per key.

    A small lookup is broadcast in full. Otherwise only the rows for the N most frequent keys are broadcast, where N is
    the number of shuffle partitions. The remaining keys cannot exceed an average partition and use a shuffle join.
    That path scans ``rows`` more than once, so it should be materialized first.
    """
    return look_up_sized(rows, *checkpoint_with_size(lookup), keys, how)


def look_up_sized(
    rows: DataFrame,
    lookup: DataFrame,
    size: int,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Like :func:`skew_safe_lookup`, for an already materialized ``lookup`` with a known ``size`` in bytes."""
    if fits_broadcast(size):
        return null_safe_join(rows, broadcast(lookup), keys, how)

    hot_keys = broadcast(_find_hot_keys(rows, keys).select(*keys))
    hot_lookup = broadcast(null_safe_join(lookup, hot_keys, keys, "left_semi"))
    hot_joined_df = null_safe_join(
        null_safe_join(rows, hot_keys, keys, "left_semi"), hot_lookup, keys, how
    )
    return hot_joined_df.unionByName(
        null_safe_join(
            null_safe_join(rows, hot_keys, keys, "left_anti"), lookup, keys, how
        )
    )


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], spread_by: Column
) -> DataFrame:
    """Inner join with salting for hot keys in ``rows``. ``other`` should have few rows per key, which may be wide.

    Each hot key's rows are assigned to salt buckets by a hash of ``spread_by``, and the matching rows of ``other`` are
    replicated to every bucket. Only the list of hot keys is broadcast. ``rows`` is scanned twice.
    """
    hot_key_buckets = least(
        ceil(col("_rows") / ROWS_PER_SALT_BUCKET),
        lit(get_shuffle_partitions(rows.sparkSession)),
    )
    hot_keys = broadcast(
        _find_hot_keys(rows, keys).select(*keys, hot_key_buckets.alias("_slices"))
    )
    num_buckets = coalesce("_slices", lit(1))
    salted_df = null_safe_join(rows, hot_keys, keys).withColumn(
        "_salt", pmod(xxhash64(spread_by), num_buckets)
    )
    replicated_df = null_safe_join(other, hot_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted_df.drop("_slices")
        .join(replicated_df.drop("_slices"), [*keys, "_salt"])
        .drop("_salt")
    )
