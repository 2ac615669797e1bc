"""Token sequence packing into fixed-capacity windows using the minimum bin slack heuristic.

Each document is split into full-window pieces and a remainder. The packing plan is built from the histogram of piece
lengths, which has at most ``capacity`` rows regardless of corpus size. For the longest remaining piece, a bitset
subset-sum search picks the multiset of remaining lengths that best fills its window (Gupta and Ho, 1999;
Fleszar and Hindi, 2002), and that pattern is repeated as often as the counts allow. Each piece's position is then
computed from its length and its rank among pieces of that length, without a global sort or collect of the pieces.

Pieces whose best pattern leaves more than ``max_slack`` tokens unused are instead concatenated and split at window
boundaries. Every sequence except the last is therefore within ``max_slack`` of capacity for any length distribution.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from outlay.llm.blocks import (
    to_binary_array,
    lengths_to_bounds,
    concat_ranges,
    find_run_bounds,
    iter_text_blocks,
)
from outlay.llm.rows import select_utf8_texts
from outlay.llm.tokenization import TOKEN_DTYPE, Encoder
from outlay.operators.joins import skew_safe_lookup
from outlay.sources.workspace import materialize

CAPACITY = 2048
MAX_SLACK = 8

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, rank long"
)


class PackingPattern(NamedTuple):
    """The piece counts by length for one window, and the number of windows that use this pattern."""

    pieces: Counter[int]
    repeats: int


class _Slot(NamedTuple):
    """Placement of same-length pieces starting at ``first_rank``: groups of ``abreast``, ``stride`` tokens apart."""

    length: int
    first_rank: int
    end_rank: int
    position: int
    abreast: int
    stride: int


def solve_subset_sum(counts: Mapping[int, int], target: int) -> Counter[int]:
    """Return the multiset of available lengths whose sum is closest to ``target`` without exceeding it.

    Bit s of ``reachable`` is set if the sum s is achievable. Lengths are added longest first, in batches of 1, 2, 4 and
    so on, until the target is reachable exactly. This saves short pieces for the windows that need them.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for length in sorted(
        (length for length in counts if length <= target), reverse=True
    ):
        remaining = min(counts[length], target // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            steps.append((length, batch_size, reachable))
            reachable |= reachable << length * batch_size & mask
            remaining = remaining - batch_size
            batch_size = batch_size * 2
        if reachable >> target:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, batch_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            selected[length] += batch_size
            total -= length * batch_size
    return selected


def plan_windows(
    histogram: Mapping[int, int], capacity: int = CAPACITY, max_slack: int = MAX_SLACK
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return packing patterns for a length histogram, and counts of the pieces not packed within ``max_slack``."""
    remaining = {length: count for length, count in sorted(histogram.items()) if count}
    patterns = []
    leftovers = {}
    while remaining:
        longest = next(reversed(remaining))
        pieces = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pieces[longest] += 1
        if capacity - sum(pieces.elements()) > max_slack:
            leftovers[longest] = remaining.pop(longest)
            continue
        repeats = min(remaining[length] // count for length, count in pieces.items())
        patterns.append(PackingPattern(pieces, repeats))
        for length, count in pieces.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
    return patterns, leftovers


def _slots(
    patterns: list[PackingPattern], leftovers: Mapping[int, int], capacity: int
) -> Iterator[_Slot]:
    """Yield the plan's slots with global token positions, where sequence s starts at ``s * capacity``."""
    next_rank, position = Counter(), 0
    for pieces, repeats in patterns:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            yield _Slot(
                length,
                next_rank[length],
                next_rank[length] + count * repeats,
                position + offset,
                count,
                capacity,
            )
            next_rank[length] += count * repeats
            offset += count * length
        position += repeats * capacity
    for length, count in leftovers.items():
        yield _Slot(
            length, next_rank[length], next_rank[length] + count, position, 1, length
        )
        position += count * length


def _split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    """Encode (doc_id, content) rows, split them into pieces, and rank the pieces per length and partition (``task``)."""

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_rank = np.zeros(capacity + 1, np.int64)
        for block in iter_text_blocks(batches, "content"):
            tokens, bounds = encoder(block["content"])
            doc_lengths = np.diff(bounds)
            piece_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            start = concat_ranges(np.zeros_like(doc_lengths), piece_counts) * capacity
            length = np.minimum(doc_lengths[doc_index] - start, capacity)

            sort_order = np.argsort(length, kind="stable")
            run_bounds = find_run_bounds(length[sort_order])
            unique_lengths = length[sort_order[run_bounds[:-1]]]
            rank = np.empty_like(length)
            rank[sort_order] = concat_ranges(
                next_rank[unique_lengths], np.diff(run_bounds)
            )
            next_rank[unique_lengths] += np.diff(run_bounds)

            ids = to_binary_array(tokens, lengths_to_bounds(length))
            columns = [
                block["doc_id"].take(doc_index),
                start,
                length,
                doc_lengths[doc_index],
                ids,
                rank,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids", "rank"]
            )

    return documents.mapInArrow(split_documents, _PIECE_SCHEMA).withColumn(
        "task", spark_partition_id()
    )


def _split_at_window_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    """Convert each piece's global ``position`` to a sequence id and offset. A leftover piece may be split in two."""
    head_length = least("length", capacity - col("position") % capacity)
    parts = array(
        struct(lit(0).cast("bigint").alias("skip"), head_length.alias("part")),
        struct(head_length.alias("skip"), (col("length") - head_length).alias("part")),
    )
    part_offset = col("skip")
    part_length = col("part")
    token_bytes = TOKEN_DTYPE.itemsize
    return (
        pieces.select("*", inline(parts))
        .filter(part_length > 0)
        .select(
            "doc_id",
            (col("start") + part_offset).alias("start"),
            part_length.alias("length"),
            col("ids")
            .substr(part_offset * token_bytes + 1, part_length * token_bytes)
            .alias("ids"),
            "doc_tokens",
            expr(f"(position + skip) div {capacity}").alias("sequence_id"),
            ((col("position") + part_offset) % capacity).alias("offset"),
        )
    )


def _pack(
    documents: DataFrame, encoder: Encoder, capacity: int, max_slack: int
) -> DataFrame:
    if capacity < 1:
        raise ValueError("a window holds at least one token")
    spark = documents.sparkSession
    pieces = materialize(_split_into_pieces(documents, encoder, capacity)).rows
    counts = materialize(pieces.groupBy("length", "task").count()).rows
    histogram = dict(counts.groupBy("length").agg(F.sum("count")).collect())
    slots = np.array(
        list(_slots(*plan_windows(histogram, capacity, max_slack), capacity)), np.int64
    )
    plan = spark.createDataFrame(
        pa.table(list(slots.reshape(-1, len(_Slot._fields)).T), _Slot._fields)
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    ranked = skew_safe_lookup(
        pieces,
        counts.select("length", "task", rank_offset.alias("earlier")),
        ["length", "task"],
    )
    ranked = ranked.withColumn("rank", col("rank") + col("earlier"))
    # Safe to broadcast: each pattern nearly exhausts one of its lengths, so the plan size depends only on the capacity.
    with_slots = ranked.join(broadcast(plan), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    position = expr(
        "position + (rank - first_rank) div abreast * stride + (rank - first_rank) % abreast * length"
    )
    return _split_at_window_boundaries(
        with_slots.withColumn("position", position), capacity
    )


def _deserialize_token_ids(rows: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    contents = rows.to_pylist()
    return (
        np.frombuffer(b"".join(contents), TOKEN_DTYPE),
        lengths_to_bounds(list(map(len, contents))) // TOKEN_DTYPE.itemsize,
    )


def pack_tokens(
    tokens: DataFrame, capacity: int = CAPACITY, max_slack: int = MAX_SLACK
) -> DataFrame:
    """Pack (doc_id, ids) rows. Return (doc_id, start, length, ids, doc_tokens, sequence_id, offset) per piece.

    Each token belongs to exactly one piece, and each sequence is filled contiguously from offset 0. Sequence ids start
    at 0. Duplicate rows are packed separately, and rows with null or empty ids produce no pieces. Pieces of equal
    length are assigned to slots in input order.
    """
    documents = tokens.select(
        col("doc_id").cast("bigint"), coalesce("ids", lit(b"")).alias("content")
    )
    return _pack(documents, _deserialize_token_ids, capacity, max_slack)


def pack_texts(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = CAPACITY,
    max_slack: int = MAX_SLACK,
) -> DataFrame:
    """Tokenize and pack documents in one pass (see :func:`pack_tokens`). Null or empty text yields only the end token."""
    return _pack(
        select_utf8_texts(docs).select("doc_id", col("text").alias("content")),
        encoder,
        capacity,
        max_slack,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Assemble :func:`pack_tokens` output into training sequences (sequence_id, ids, n_tokens, offsets, doc_ids).

    A sequence is padded to ``capacity`` unless its length is a power of two. ``offsets`` holds each piece's start.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    padded_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
        * TOKEN_DTYPE.itemsize
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return grouped.select(
        "sequence_id",
        rpad(
            token_ids,
            padded_bytes.cast("int"),
            lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
        ).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
    )
