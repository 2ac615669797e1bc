"""Vectorized tokenization that represents words as byte offsets and 64-bit hashes instead of Python strings."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from outlay.llm.blocks import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    sliding_uint64_view,
    concat_ranges,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
# Words up to this length use vectorized hashing, eight bytes at a time; the rare longer ones are hashed individually.
_SHORT_WORD_BYTES = 32


def build_translation_table(separator_pattern: bytes, lower_case: bool = True) -> bytes:
    """Build a ``bytes.translate`` table that maps separator bytes to spaces and optionally lowercases A-Z."""
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if lower_case else table


# Words are delimited by ASCII whitespace.
WHITESPACE_TABLE = build_translation_table(rb"[\x09-\x0D]")
# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC_TABLE = build_translation_table(rb"[^A-Za-z0-9\x80-\xFF]")


class Words(NamedTuple):
    """Tokenized texts. Word i is ``data[starts[i]:ends[i]]``.

    Text t starts at byte offset ``origins[t]`` and spans word indices ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.origins)

    def spelt(self, indices: np.ndarray | slice) -> list[bytes]:
        """Return the selected words as byte strings."""
        spans = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return [self.data[start:end] for start, end in spans]

    def beginnings(self, length: int) -> np.ndarray:
        """Return each word's prefix of ``length`` bytes (at most eight), packed into a uint64."""
        return (
            sliding_uint64_view(self.data)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, length)]
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.beginnings(8) + lengths.view(np.uint64) * GOLDEN_GAMMA)
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            suffixes = self._replace(
                starts=self.starts[pending_indices] + offset,
                ends=self.ends[pending_indices],
            )
            hashes[pending_indices] = mix64(
                hashes[pending_indices] ^ suffixes.beginnings(8)
            )
            pending_indices = pending_indices[lengths[pending_indices] > offset + 8]
        hashes[pending_indices] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spelt(pending_indices)), np.uint64
        )
        return hashes


def split_words(texts: pa.BinaryArray, translation_table: bytes) -> Words:
    """Tokenize UTF-8 texts using a table from :func:`build_translation_table`."""
    raw_texts = texts.to_pylist()
    data = b" ".join([b"", *raw_texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    return Words(
        data,
        boundaries[::2],
        boundaries[1::2],
        lengths_to_bounds([len(text) + 1 for text in raw_texts]) + 1,
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit hash of each sliding window of ``width`` words. Trailing zeros do not affect the hash."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = np.zeros(num_windows, np.uint64)
    for offset in reversed(range(width)):
        windows *= GOLDEN_GAMMA
        windows += hashes[offset : offset + num_windows]
    return mix64(windows).view(np.int64)


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width``-word shingle hashes and their per-text bounds. A shorter text with any words is one shingle."""
    bounds = words.bounds
    word_counts = np.diff(bounds)
    starts = bounds[:-1] + np.arange(len(word_counts)) * width
    padded_hashes = np.zeros(bounds[-1] + len(word_counts) * width, np.uint64)
    padded_hashes[concat_ranges(starts, word_counts)] = words.hashes()
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    return window_hashes(padded_hashes, width)[
        concat_ranges(starts, shingle_counts)
    ], lengths_to_bounds(shingle_counts)
