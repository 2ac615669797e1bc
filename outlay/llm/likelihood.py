"""Corpus scoring with count-based models that are too large to broadcast.

A model converts a text into events, each a 64-bit key. A text's log probability is the sum of its events' log
probabilities. Scores for the most frequent keys are broadcast and summed map-side. All other events are scored by a
join with the full model, so nothing is pruned and hot keys are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    log10,
    struct,
    zeroifnull,
)

from outlay.llm.blocks import (
    replace_text_column,
    to_list_array,
    row_sums,
    iter_text_blocks,
)
from outlay.llm.broadcasts import broadcast_table, top_rows_by_weight
from outlay.llm.rows import checkpoint_with_serial, select_utf8_texts
from outlay.llm.words import WHITESPACE_TABLE, split_words
from outlay.operators.joins import skew_safe_lookup
from outlay.sources.workspace import materialize

MAX_BROADCAST_KEYS = 2**20

_EVENTS_PER_COUNT = 2**22
_END_OF_TEXT = 0
_PARTIAL_SCORE_SCHEMA = "struct<n_events long, log10p double, unpriced array<long>>"

# Maps a block of texts to a flat array of event keys and the bounds of each text in that array.
EventExtractor = Callable[[pa.BinaryArray], tuple[np.ndarray, np.ndarray]]


class CountModel(NamedTuple):
    """An event extractor, materialized (key, count) training counts, the total event count and a scoring function.

    ``price`` scores a DataFrame of distinct keys, returning (key, log10p, is_known).
    """

    events: EventExtractor
    counts: DataFrame
    total: int
    price: Callable[[DataFrame], DataFrame]


def count_events(
    docs: DataFrame, extract_events: EventExtractor
) -> tuple[DataFrame, int, int]:
    """Count the events in ``docs``. Return materialized (key, count) rows, the distinct key count and the total."""

    def count_keys(keys: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(keys), return_counts=True)), ["key", "count"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_buffer = []
        for block in iter_text_blocks(batches):
            key_buffer.append(extract_events(block["text"])[0])
            if sum(map(len, key_buffer)) >= _EVENTS_PER_COUNT:
                yield count_keys(key_buffer)
                key_buffer = []
        if key_buffer:
            yield count_keys(key_buffer)

    partial_counts = (
        select_utf8_texts(docs)
        .select("text")
        .mapInArrow(count_partition, "key long, count long")
    )
    counts, key_count = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    return counts, key_count, counts.agg(zeroifnull(F.sum("count"))).first()[0]


def _extract_word_events(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, WHITESPACE_TABLE)
    bounds = words.bounds
    return np.insert(
        words.hashes().view(np.int64), bounds[1:], _END_OF_TEXT
    ), bounds + np.arange(len(bounds))


def fit_unigram(docs: DataFrame, smoothing: float = 0.1) -> CountModel:
    """Fit a baseline unigram model with add-k smoothing, an end-of-text event and one out-of-vocabulary bucket.

    Words are split on ASCII whitespace, lowercased (A-Z only) and identified by 64-bit hashes.
    """
    counts, vocab_size, total = count_events(docs, _extract_word_events)

    def score_keys(keys: DataFrame) -> DataFrame:
        probability = (zeroifnull("count") + smoothing) / (
            total + smoothing * (vocab_size + 1)
        )
        with_counts = keys.join(counts, "key", "left")
        return with_counts.select(
            "key",
            log10(probability).alias("log10p"),
            isnotnull("count").alias("is_known"),
        )

    return CountModel(_extract_word_events, counts, total, score_keys)


def _build_broadcast_scorer(
    model: CountModel, max_keys: int
) -> Callable[[pa.BinaryArray], pa.StructArray]:
    """Build an executor-side function that sums each text's frequent-event scores and lists its unscored keys."""
    frequent_scores = model.price(
        top_rows_by_weight(model.counts, "count", max_keys).select("key")
    )
    lookup_log_probs = broadcast_table(
        frequent_scores.select("key", "log10p"), [np.nan], max_keys
    )
    extract_events = model.events

    def score_texts(texts: pa.BinaryArray) -> pa.StructArray:
        keys, bounds = extract_events(texts)
        log_probs = lookup_log_probs(keys)[:, 0]
        unscored = np.flatnonzero(np.isnan(log_probs))
        log_probs[unscored] = 0
        return pa.StructArray.from_arrays(
            [
                np.diff(bounds),
                row_sums(log_probs, bounds),
                to_list_array(keys[unscored], np.searchsorted(unscored, bounds)),
            ],
            ["n_events", "log10p", "unpriced"],
        )

    return score_texts


def _score_remaining_events(
    partial_scores: DataFrame, column: str, model: CountModel
) -> DataFrame:
    """Return (serial, rest_log10p, n_unknown) for rows with events that are missing from the broadcast table."""
    unscored = partial_scores.select(
        "serial", explode(f"{column}.unpriced").alias("key")
    )
    scored = skew_safe_lookup(
        unscored, model.price(unscored.select("key").distinct()), ["key"]
    )
    return scored.groupBy("serial").agg(
        F.sum("log10p").alias("rest_log10p"),
        count_if(~col("is_known")).alias("n_unknown"),
    )


def log_likelihoods(
    docs: DataFrame,
    models: Mapping[str, CountModel],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score all rows in one scan. Return ``doc_id`` and a struct (n_events, n_known, log10p) named after each model.

    ``n_known`` counts the events seen in training. A null or empty text has only the end-of-text event.
    """
    models_by_column = {
        f"model_{index}": model for index, model in enumerate(models.values())
    }
    scorers = {
        column: _build_broadcast_scorer(model, max_broadcast_keys)
        for column, model in models_by_column.items()
    }

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield replace_text_column(
                block,
                **{column: scorer(block["text"]) for column, scorer in scorers.items()},
            )

    schema = ", ".join(
        [
            "doc_id long",
            *(f"{column} {_PARTIAL_SCORE_SCHEMA}" for column in models_by_column),
        ]
    )
    scored = partial_scores = checkpoint_with_serial(
        select_utf8_texts(docs).drop("text_hash").mapInArrow(score_partition, schema)
    )
    for column, model in models_by_column.items():
        partial_score = col(column)
        total_score = struct(
            partial_score["n_events"].alias("n_events"),
            (partial_score["n_events"] - zeroifnull("n_unknown")).alias("n_known"),
            (partial_score["log10p"] + zeroifnull("rest_log10p")).alias("log10p"),
        )
        joined = scored.join(
            _score_remaining_events(partial_scores, column, model), "serial", "left"
        )
        scored = joined.withColumn(column, total_score).drop("rest_log10p", "n_unknown")
    return scored.select("doc_id", *models_by_column).toDF("doc_id", *models)
