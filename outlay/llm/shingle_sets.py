"""Build each document's shingle set and count the distinct sets in the corpus that contain each shingle.

Shingles are 64-bit hashes, called tokens here. There is roughly one per word, too many to shuffle as individual rows.
Each task packs its postings into one array per destination bucket. Each bucket counts its tokens, drops those that
occur in only one set, and repartitions the rest by set. The number of buckets scales with the corpus.

Hot tokens would skew their buckets. They are detected in the first scan from how often they repeat within blocks of
documents. Their postings are salted across all buckets, and they rank above every exactly counted frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, least, lit, zeroifnull

from outlay.llm.blocks import (
    to_binary_array,
    lengths_to_bounds,
    replace_text_column,
    to_list_array,
    row_sums,
    find_run_bounds,
    iter_text_blocks,
)
from outlay.llm.broadcasts import broadcast_table, top_rows_by_weight
from outlay.llm.rows import checkpoint_with_serial, select_utf8_texts
from outlay.llm.words import WHITESPACE_TABLE, shingle_hashes, split_words
from outlay.sources.workspace import materialize, get_shuffle_partitions

POSTINGS_PER_BUCKET = 2_500_000
MAX_HOT_TOKENS = 2**20
MIN_HOT_REPEATS = 512
HOT_FREQUENCY = 2**30

_BLOCK_BYTES = 2**21
_MAX_CACHED_SETS = 2**18
_PACKED_DTYPES = {"set_key": "V16", "run": "<i4", "token": "<i8", "frequency": "<i4"}
_TOKEN_COUNT_SCHEMA = "struct<token long, count long>"


class SharedSet(NamedTuple):
    """A set's key, its size and the tokens it shares with other sets, in ascending frequency order."""

    key: bytes
    size: int
    tokens: np.ndarray
    frequencies: np.ndarray


class _ShingleSets(NamedTuple):
    """The token sets for a block of texts. Each key is a 96-bit hash of the set followed by its 32-bit size."""

    keys: list[bytes]
    sizes: np.ndarray
    tokens: np.ndarray

    def unseen(self, seen_keys: set[bytes]) -> _ShingleSets:
        """Return the distinct sets not yet in ``seen_keys``, and add their keys to it."""
        is_new = np.zeros(len(self.keys), bool)
        for index, key in enumerate(self.keys):
            is_new[index] = key not in seen_keys
            seen_keys.add(key)
        keys = [self.keys[index] for index in np.flatnonzero(is_new)]
        return _ShingleSets(
            keys, self.sizes[is_new], self.tokens[np.repeat(is_new, self.sizes)]
        )


def _build_shingle_sets(texts: pa.BinaryArray, width: int) -> _ShingleSets:
    tokens, bounds = shingle_hashes(split_words(texts, WHITESPACE_TABLE), width)
    for start, end in pairwise(bounds.tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[bounds] = True
    sizes, tokens = row_sums(is_first[:-1], bounds), tokens[is_first[:-1]]
    keys = [
        xxhash.xxh3_128_digest(tokens[start:end])[:12]
        + (end - start).to_bytes(4, "little")
        for start, end in pairwise(lengths_to_bounds(sizes).tolist())
    ]
    return _ShingleSets(keys, sizes, tokens)


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """Materialize (doc_id, text_hash, set_key, n_shingles, repeats, serial) for each row. Equal sets have equal keys.

    In the first row of each block of documents, ``repeats`` lists the tokens found in more than one of its sets.
    """
    if width < 1:
        raise ValueError("a shingle has at least one word")

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes=_BLOCK_BYTES):
            sets = _build_shingle_sets(block["text"], width)
            tokens, counts = np.unique(sets.unseen(set()).tokens, return_counts=True)
            repeats = pa.StructArray.from_arrays(
                [tokens, counts], ["token", "count"]
            ).filter(counts > 1)
            repeats_column = to_list_array(
                repeats, np.array([0] + [len(repeats)] * len(block))
            )
            yield replace_text_column(
                block,
                set_key=pa.array(sets.keys),
                n_shingles=sets.sizes,
                repeats=repeats_column,
            )

    schema = f"doc_id long, text_hash long, set_key binary, n_shingles long, repeats array<{_TOKEN_COUNT_SCHEMA}>"
    return checkpoint_with_serial(
        select_utf8_texts(docs).mapInArrow(summarize_batches, schema)
    )


def _build_hot_token_lookup(
    set_summaries: DataFrame,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an executor-side lookup that maps hot tokens to their rank and all other tokens to 0."""
    repeats = (
        set_summaries.select(inline("repeats"))
        .groupBy("token")
        .agg(F.sum("count").alias("repeats"))
    )
    hot_tokens = top_rows_by_weight(
        materialize(repeats.where(col("repeats") >= MIN_HOT_REPEATS)).rows,
        "repeats",
        MAX_HOT_TOKENS,
    )
    rank = HOT_FREQUENCY + least("repeats", lit(HOT_FREQUENCY - 1))
    lookup_ranks = broadcast_table(
        hot_tokens.select("token", rank), [0], MAX_HOT_TOKENS
    )
    return lambda tokens: lookup_ranks(tokens)[:, 0].astype(np.int32)


class _Postings(NamedTuple):
    """Posting rows (owner, token, ...), each recording that the set with key ``keys[owner]`` contains the token."""

    keys: np.ndarray
    rows: pd.DataFrame

    def hash_of_owners(self) -> np.ndarray:
        """Return a hash of the set that each posting belongs to."""
        return self.keys.view(np.int64)[::2][self.rows["owner"]]

    def deal(self, hashes: np.ndarray, bucket_count: int) -> pa.RecordBatch:
        """Hash-partition postings into one row of packed binary columns per bucket. Set keys are run-length encoded."""
        buckets = ((hashes >> 32 & 2**32 - 1) * bucket_count >> 32).astype(
            np.min_scalar_type(bucket_count)
        )
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        columns = {name: column.to_numpy()[order] for name, column in self.rows.items()}
        set_ids = columns.pop("owner")
        bounds = find_run_bounds(buckets)
        run_bounds = find_run_bounds(buckets, set_ids)
        run_columns = {
            "set_key": self.keys[set_ids[run_bounds[:-1]]],
            "run": np.diff(run_bounds).astype(_PACKED_DTYPES["run"]),
        }
        packed = {
            name: to_binary_array(column, np.searchsorted(run_bounds, bounds))
            for name, column in run_columns.items()
        }
        packed |= {
            name: to_binary_array(column.astype(_PACKED_DTYPES[name]), bounds)
            for name, column in columns.items()
        }
        return pa.record_batch(
            {"bucket": buckets[bounds[:-1]].astype(np.int32), **packed}
        )


def _read_postings(batches: Iterable[pa.RecordBatch], *column_names: str) -> _Postings:
    """Unpack the postings in this task's bucket. Equal sets get the same ``owner`` index."""
    buffers = {name: bytearray() for name in ("set_key", "run", *column_names)}
    for batch in batches:
        for name, buffer in buffers.items():
            buffer += b"".join(batch[name].to_pylist())
    columns = {
        name: np.frombuffer(buffer, _PACKED_DTYPES[name])
        for name, buffer in buffers.items()
    }
    run_keys = columns.pop("set_key")
    run_lengths = columns.pop("run")
    set_ids = (
        to_binary_array(run_keys, np.arange(len(run_keys) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    keys = np.zeros_like(run_keys)
    keys[set_ids] = run_keys
    return _Postings(
        keys,
        pd.DataFrame({"owner": np.repeat(set_ids, run_lengths), **columns}, copy=False),
    )


def _is_repeated(tokens: np.ndarray) -> np.ndarray:
    """Return a mask of duplicated tokens. Duplicates are rare, so sorting takes less time and memory than hashing."""
    sorted_tokens = np.sort(tokens)
    return (
        pd.Index(
            np.unique(sorted_tokens[1:][sorted_tokens[1:] == sorted_tokens[:-1]])
        ).get_indexer(tokens)
        >= 0
    )


def build_shared_postings(
    docs: DataFrame, set_summaries: DataFrame, width: int
) -> DataFrame:
    """Build packed postings for all shared tokens, partitioned by set. Read them with :func:`iter_shared_sets`."""
    lookup_hot_ranks = _build_hot_token_lookup(set_summaries)
    posting_count = set_summaries.agg(zeroifnull(F.sum("n_shingles"))).first()[0]
    bucket_count = max(
        -(-posting_count // POSTINGS_PER_BUCKET),
        get_shuffle_partitions(docs.sparkSession),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_keys = set()
        for block in iter_text_blocks(batches, block_bytes=_BLOCK_BYTES):
            if len(seen_keys) > _MAX_CACHED_SETS:
                seen_keys.clear()
            keys, sizes, tokens = _build_shingle_sets(block["text"], width).unseen(
                seen_keys
            )
            rows = pd.DataFrame(
                {"owner": np.repeat(np.arange(len(keys)), sizes), "token": tokens},
                copy=False,
            )
            postings = _Postings(
                np.frombuffer(b"".join(keys), _PACKED_DTYPES["set_key"]), rows
            )
            salts = np.where(lookup_hot_ranks(tokens), postings.hash_of_owners(), 0)
            yield postings.deal(tokens ^ salts, bucket_count)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows = _read_postings(batches, "token")
        rows["frequency"] = lookup_hot_ranks(rows["token"].to_numpy())
        rows = rows[
            _is_repeated(rows["token"].to_numpy()) | (rows["frequency"] > 0)
        ].drop_duplicates()
        frequencies = np.maximum(
            rows["frequency"],
            rows.groupby("token", sort=False)["owner"].transform("size"),
        )
        shared_postings = _Postings(
            keys, rows.assign(frequency=frequencies)[frequencies > 1]
        )
        yield shared_postings.deal(shared_postings.hash_of_owners(), bucket_count)

    schema = "bucket int, set_key binary, run binary, token binary"
    by_token = (
        select_utf8_texts(docs)
        .select("text")
        .mapInArrow(emit_postings, schema)
        .repartitionById(bucket_count, "bucket")
    )
    return by_token.mapInArrow(
        count_tokens, f"{schema}, frequency binary"
    ).repartitionById(bucket_count, "bucket")


def iter_shared_sets(
    batches: Iterable[pa.RecordBatch], min_overlap: Callable[[int], int]
) -> Iterator[SharedSet]:
    """Yield the sets in a :func:`build_shared_postings` partition with at least ``min_overlap(size)`` shared tokens.

    All tasks use the same token order: by frequency, then by value.
    """
    keys, rows = _read_postings(batches, "token", "frequency")
    tokens = rows["token"].to_numpy()
    frequencies = rows["frequency"].to_numpy()
    for set_id, indices in rows.groupby("owner").indices.items():
        key = keys[set_id].tobytes()
        size = int.from_bytes(key[12:], "little")
        if len(indices) >= min_overlap(size):
            sorted_indices = indices[
                np.lexsort((tokens[indices], frequencies[indices]))
            ]
            yield SharedSet(
                key, size, tokens[sorted_indices], frequencies[sorted_indices]
            )
