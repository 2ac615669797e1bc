"""Encode documents as token ids using a pretrained tokenizer."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from outlay.llm.blocks import (
    to_binary_array,
    lengths_to_bounds,
    replace_text_column,
    concat_ranges,
    iter_text_blocks,
)
from outlay.llm.rows import select_utf8_texts
from outlay.llm.words import Words, build_translation_table, split_words

TOKEN_DTYPE = np.dtype("<u4")

CACHED_WORDS = 2**21
CACHED_TOKENS = 2**23

_CASE_PRESERVING_TABLE = build_translation_table(rb"[\x09-\x0D]", lower_case=False)
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_IS_CLAUSE_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_TEXTS_PER_CALL = 512

# Maps a block of texts to a flat array of token ids and the bounds of each text within it.
Encoder = Callable[[pa.BinaryArray], tuple[np.ndarray, np.ndarray]]


def _encode(tokenizer: Tokenizer, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the bounds of each text."""
    ids = [
        encoding.ids
        for batch in batched(
            (text.decode(errors="replace") for text in texts), _TEXTS_PER_CALL
        )
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), lengths_to_bounds(
        list(map(len, ids))
    )


def _detach_punctuation(words: Words) -> Words:
    """Split trailing punctuation that follows a letter into its own word, which greatly reduces cache misses."""
    data = np.frombuffer(words.data, np.uint8)
    word_indices = np.flatnonzero(
        _IS_CLAUSE_PUNCTUATION[data[words.ends - 1]] & _IS_LETTER[data[words.ends - 2]]
    )
    split_offsets = words.ends[word_indices] - 1
    starts = np.insert(words.starts, word_indices + 1, split_offsets)
    ends = np.insert(words.ends, word_indices, split_offsets)
    return words._replace(starts=starts, ends=ends)


class _WordCache:
    """Encodes texts word by word, calling the tokenizer only on cache misses.

    The cache is direct-mapped by word hash. Token ids are stored in a pool that is reset when it fills up.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._slots = np.zeros(
            CACHED_WORDS, [("hash", "u8"), ("start", "i4"), ("length", "i4")]
        )
        self._pool = np.empty(CACHED_TOKENS, TOKEN_DTYPE)
        self._used = 0

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the bounds of each text."""
        if self._used > CACHED_TOKENS:
            self._slots.fill(0)
            self._used = 0
        words = _detach_punctuation(split_words(texts, _CASE_PRESERVING_TABLE))
        hashes = words.hashes()
        slot_indices = hashes.view(np.int64) & CACHED_WORDS - 1
        entries = self._slots.take(slot_indices)
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        self._slots[slot_indices[unique_misses]] = new_entries = self._learn(
            hashes[unique_misses], words.spelt(unique_misses)
        )
        entries[misses] = new_entries[inverse]
        return (
            self._pool[concat_ranges(entries["start"], entries["length"])],
            lengths_to_bounds(entries["length"])[words.bounds],
        )

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        ids, bounds = _encode(self._tokenizer, words)
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return np.rec.fromarrays(
            [hashes, start + bounds[:-1], np.diff(bounds)], self._slots.dtype
        )


def _load_encoder(definition: str, word_by_word: bool) -> Encoder:
    # Each task has one core, but by default the tokenizer starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _WordCache(tokenizer).encode
        if word_by_word
        else lambda texts: _encode(tokenizer, texts.to_pylist())
    )


def build_text_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int, word_by_word: bool = False
) -> Encoder:
    """Build an executor-side encoder that returns each text's token ids followed by ``end_id``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that only the driver needs to read. Set ``word_by_word`` if the
    tokenizer drops whitespace and splits letters from punctuation. This enables per-word caching, which produces the
    same ids several times faster.
    """
    # Python workers reuse broadcast values across tasks, so the encoder stored by the first task stays cached.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        state = broadcast_state.value
        if "encode" not in state:
            state["encode"] = _load_encoder(state["definition"], word_by_word)
        ids, bounds = state["encode"](texts)
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    return encode


def tokenize(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return (doc_id, ids) per row, with ids packed as little-endian uint32. Null or empty text has only the end id."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield replace_text_column(
                block, ids=to_binary_array(*encoder(block["text"]))
            )

    return (
        select_utf8_texts(docs)
        .drop("text_hash")
        .mapInArrow(encode_batches, "doc_id long, ids binary")
    )
