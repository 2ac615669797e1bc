"""Byte-level prediction by partial matching (PPM), pretrained on a corpus (Cleary and Witten, 1984; Moffat, 1990).

Each byte is coded in the longest context in which it was observed. Every longer observed context emits an escape,
whose count is the number of distinct bytes that followed that context (method C). Those bytes are then excluded from
shorter contexts, since they would already have been coded. The empty context falls back to a uniform distribution
over the remaining bytes.

The trie is stored as two Spark tables, edges and contexts. A context has at most 256 edges and 256 child contexts, so
there are no hot keys when building them. Texts are UTF-8 with A-Z lowercased. The byte 0xFF, which never occurs in
UTF-8, pads the start of each text and is coded as its end-of-text symbol.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    log10,
    sequence,
    shiftright,
    try_divide,
    when,
)

from outlay.llm.blocks import lengths_to_bounds, sliding_uint64_view
from outlay.llm.likelihood import CountModel, count_events
from outlay.operators.joins import checkpoint_with_size, look_up_sized

ORDER = 4
ALPHABET_SIZE = 256

_BOUNDARY = b"\xff"
_MAX_ORDER = 6


def validate_order(order: int) -> None:
    """Raise ``ValueError`` unless a context of ``order`` bytes and its symbol fit in a single key."""
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order is between 0 and {_MAX_ORDER}")


def byte_events(texts: pa.BinaryArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode each symbol and its context as a little-endian key, with the oldest byte lowest and the symbol highest."""
    contents = texts.to_pylist()
    ngrams = [
        sliding_uint64_view(_BOUNDARY * order + text.lower() + _BOUNDARY * (8 - order))
        for text in contents
    ]
    keys = np.concatenate(ngrams).view(np.int64)
    keys &= ALPHABET_SIZE ** (order + 1) - 1
    return keys, lengths_to_bounds([len(text) + 1 for text in contents])


def _explode_context_depths(keys: DataFrame, order: int, min_depth: int) -> DataFrame:
    """Explode each row into one row per context ``depth``, with ``edge`` and ``context`` truncated to that depth."""
    by_depth = keys.withColumn("depth", explode(sequence(lit(min_depth), lit(order))))
    edges = by_depth.withColumn("edge", expr(f"shiftright(key, 8 * ({order} - depth))"))
    return edges.withColumn(
        "context", expr("edge & (shiftleft(1L, 8 * greatest(depth, 0)) - 1)")
    )


def _aggregate_contexts(edges: DataFrame) -> DataFrame:
    """Aggregate edges into (depth, context, total, escapes, excludes).

    ``excludes`` is the total count of the context's symbols in the next shorter context.
    """
    lower_order = edges.selectExpr(
        "depth + 1 AS depth", "edge AS shorter_edge", "count AS shorter_count"
    )
    joined = edges.withColumn("shorter_edge", shiftright("edge", 8)).join(
        lower_order, ["depth", "shorter_edge"], "left"
    )
    return joined.groupBy("depth", "context").agg(
        F.sum("count").alias("total"),
        count("*").alias("escapes"),
        F.sum(coalesce("shorter_count", lit(1))).alias("excludes"),
    )


def fit_ppm(docs: DataFrame, order: int = ORDER) -> CountModel:
    """Fit a PPM model with contexts of up to ``order`` bytes. With an empty corpus, every byte costs 8 bits.

    Score with :func:`outlay.llm.likelihood.log_likelihoods`; a text's code length in bits is -log10p / log10(2).
    """
    validate_order(order)
    extract_events = partial(byte_events, order=order)
    counts, _, total = count_events(docs, extract_events)
    edge_counts = (
        _explode_context_depths(counts, order, 0)
        .groupBy("depth", "context", "edge")
        .agg(F.sum("count").alias("count"))
    )
    edges, edges_size = checkpoint_with_size(edge_counts)
    contexts, contexts_size = checkpoint_with_size(_aggregate_contexts(edges))

    def score_keys(keys: DataFrame) -> DataFrame:
        steps = look_up_sized(
            _explode_context_depths(keys, order, -1),
            edges.drop("context"),
            edges_size,
            ["depth", "edge"],
        )
        steps = look_up_sized(steps, contexts, contexts_size, ["depth", "context"])
        # Depth -1 is the uniform fallback: every symbol has a count of 1 and there is no escape.
        steps = steps.filter("depth < 0 OR total IS NOT NULL").fillna(
            {"total": ALPHABET_SIZE, "escapes": 0}
        )
        depth_window = Window.partitionBy("key").orderBy(desc("depth"))
        weight = when(col("depth") < 0, 1).otherwise(coalesce("count", "escapes"))
        total_weight = (
            col("total") - lag("excludes", 1, 0).over(depth_window) + col("escapes")
        )
        is_reached = lag("count").over(depth_window).isNull()
        return (
            steps.withColumn(
                "log10p", when(is_reached, log10(try_divide(weight, total_weight)))
            )
            .groupBy("key")
            .agg(
                F.sum("log10p").alias("log10p"),
                (count("count") > order).alias("is_known"),
            )
        )

    return CountModel(extract_events, counts, total, score_keys)
