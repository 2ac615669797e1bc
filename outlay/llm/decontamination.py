"""Detect and remove benchmark contamination in training documents.

Texts are tokenised into words: A-Z is lower-cased, and every non-alphanumeric ASCII character is a delimiter. A window
is an n-gram of ``width`` words from a benchmark item, or all the words of a shorter item. The window hashes are
broadcast, every document n-gram is looked up in them, and each candidate match is then verified against the actual
window text. Only candidate matches are shuffled.

An item with null text or no words has no windows. An item with a null id is still matched, but its id is not reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    inline,
    length,
    lit,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from outlay.llm.blocks import replace_text_column, to_list_array, iter_text_blocks
from outlay.llm.broadcasts import broadcast_hash_set
from outlay.llm.rows import (
    ROW_KEY,
    checkpoint_with_serial,
    text_or_empty,
    select_utf8_texts,
    unwrap_with_text,
    drop_rejected,
    wrap_documents,
)
from outlay.llm.words import ALPHANUMERIC_TABLE, split_words, window_hashes
from outlay.operators.joins import skew_safe_lookup
from outlay.sources.workspace import materialize

WINDOW_WORDS = 10

_CANDIDATE_SCHEMA = (
    "struct<window binary, first_word long, end_word long, start long, end long>"
)
_SPANS_SCHEMA = "array<struct<start long, end long>>"


def build_benchmark_windows(
    benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return (item_id, window, n_words, hash) for each window of the (item_id, text) rows. Words are space-joined."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = split_words(block["text"], ALPHANUMERIC_TABLE)
            hashes, bounds = words.hashes(), words.bounds
            windows = []
            for item_idx in np.flatnonzero(np.diff(bounds)):
                item_slice = slice(bounds[item_idx], bounds[item_idx + 1])
                item_id, tokens = block["item_id"][item_idx].as_py(), words.spelt(
                    item_slice
                )
                size = min(width, len(tokens))
                windows += [
                    {
                        "item_id": item_id,
                        "window": b" ".join(tokens[i : i + size]),
                        "n_words": size,
                        "hash": value,
                    }
                    for i, value in enumerate(
                        window_hashes(hashes[item_slice], size).tolist()
                    )
                ]
            if windows:
                yield pa.RecordBatch.from_pylist(windows)

    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    return items.mapInArrow(
        extract_windows, "item_id string, window binary, n_words long, hash long"
    )


def _scan(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each document's word count and the candidate n-grams whose hash matches a benchmark window."""
    widths = [row.n_words for row in windows.select("n_words").distinct().collect()]
    find_matches = broadcast_hash_set(windows.select("hash").distinct())

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = split_words(block["text"], ALPHANUMERIC_TABLE)
            hashes, bounds = words.hashes(), words.bounds
            word_ranges = [
                np.add.outer(find_matches(window_hashes(hashes, width)), [0, width])
                for width in widths
            ]
            first, end = np.unique(
                np.concatenate([np.empty((0, 2), np.int64), *word_ranges]), axis=0
            ).T
            within_doc = end <= bounds[np.searchsorted(bounds, first, "right")]
            first, end = first[within_doc], end[within_doc]
            doc_offsets = words.origins[np.searchsorted(bounds, first, "right") - 1]
            ngrams = pa.array(
                [b" ".join(words.spelt(span)) for span in map(slice, first, end)],
                pa.binary(),
            )
            candidates = pa.StructArray.from_arrays(
                [
                    ngrams,
                    first,
                    end,
                    words.starts[first] - doc_offsets,
                    words.ends[end - 1] - doc_offsets,
                ],
                ["window", "first_word", "end_word", "start", "end"],
            )
            candidates_per_doc = to_list_array(
                candidates, np.searchsorted(first, bounds)
            )
            yield replace_text_column(
                block, n_words=np.diff(bounds), suspects=candidates_per_doc
            )

    return select_utf8_texts(docs).mapInArrow(
        find_candidates,
        f"doc_id long, text_hash long, n_words long, suspects array<{_CANDIDATE_SCHEMA}>",
    )


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent verified hits, returning (serial, n_hit, items, spans)."""
    doc_window = Window.partitionBy("serial").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_hits = hits.withColumn(
        "opens", coalesce(col("first_word") > prev_max_end, lit(True))
    )
    all_items = array_distinct(flatten(collect_set("items"))).alias("items")
    passages = (
        flagged_hits.withColumn("passage", count_if("opens").over(doc_window))
        .groupBy("serial", "passage")
        .agg(
            (F.max("end_word") - F.min("first_word")).alias("n_hit"),
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            ),
            all_items,
        )
    )
    spans = sort_array(collect_list("span")).alias("spans")
    return passages.groupBy("serial").agg(
        F.sum("n_hit").alias("n_hit"), all_items, spans
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, items, spans, text_hash) for every row.

    ``n_hit`` counts the words covered by any matched window, and ``spans`` are the merged matches as UTF-8 byte
    offsets, end exclusive. ``items`` are the ids of the matched benchmark items, sorted as strings.
    """
    if width < 1:
        raise ValueError("a window has at least one word")
    windows = materialize(build_benchmark_windows(benchmark, width)).compact()
    scanned = checkpoint_with_serial(_scan(docs, windows))
    items_by_window = windows.groupBy("window").agg(
        collect_set("item_id").alias("items")
    )
    hits = skew_safe_lookup(
        scanned.select("serial", inline("suspects")),
        items_by_window,
        ["window"],
        "inner",
    )
    return scanned.join(_merge_hits(hits), "serial", "left").select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        sort_array(coalesce("items", array())).alias("items"),
        coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans"),
        "text_hash",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window."""
    return drop_rejected(
        docs, find_contamination(docs, benchmark, width).filter("n_hit > 0")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows of ``docs`` with the contaminated spans removed from their text."""
    contaminated = find_contamination(docs, benchmark, width).filter("n_hit > 0")
    joined = skew_safe_lookup(
        wrap_documents(docs), contaminated.select(*ROW_KEY, "spans").distinct(), ROW_KEY
    )
    text_bytes = col("document.text").cast("binary")
    gap_ends = array_append(col("spans.start"), length(text_bytes).cast("bigint"))
    gap_starts = array_prepend(col("spans.end"), lit(0).cast("bigint"))
    # Bind the bytes to a lambda variable so the text is cast once instead of once per gap.
    clean_segments = transform(
        array(text_bytes),
        lambda text: zip_with(
            gap_starts, gap_ends, lambda start, end: text.substr(start + 1, end - start)
        ),
    )[0]
    return unwrap_with_text(
        joined.withColumn(
            "clean", array_join(clean_segments.cast("array<string>"), "")
        ),
        "clean",
    )
