"""Adaptive prediction by partial matching (PPM), which learns as it encodes each text and needs no training corpus.

Escapes and exclusion work as in :mod:`outlay.llm.ppm`, but every text starts with an empty trie, and each byte is
counted in all its contexts after it is encoded. Spam and filler cost far fewer bits per byte than prose, and noise far
more. The trie's state at any byte depends only on earlier positions with the same context, so all bytes in a block are
scored together, one depth at a time. Task memory grows only with the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from outlay.llm.blocks import replace_text_column, row_sums, iter_text_blocks
from outlay.llm.ppm import ORDER, ALPHABET_SIZE, byte_events, validate_order
from outlay.llm.rows import select_utf8_texts


class _PositionIndex:
    """Inverted index from each key to its positions in ascending order. All positions must be less than ``size``."""

    def __init__(self, keys: np.ndarray, positions: np.ndarray, size: int) -> None:
        key_ids, unique_keys = pd.factorize(keys)
        self._keys = pd.Index(unique_keys)
        self._size = size
        self._entries = np.sort(key_ids * size + positions)

    @property
    def positions(self) -> np.ndarray:
        """All positions, grouped by key."""
        return self._entries % self._size

    def before(
        self, keys: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's occurrence count before its limit, and its start offset in :attr:`positions`."""
        key_bases = self._keys.get_indexer(keys) * self._size
        starts = np.searchsorted(self._entries, key_bases)
        return np.searchsorted(self._entries, key_bases + limits) - starts, starts


def _build_trie_nodes(
    events: np.ndarray, bounds: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the node id of every event's context at each depth. Each text has its own root."""
    nodes = [np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))]
    for depth in range(1, order + 1):
        nodes.append(
            pd.factorize(
                nodes[-1] * ALPHABET_SIZE
                + (events >> 8 * (order - depth)) % ALPHABET_SIZE
            )[0]
        )
    return nodes


def _compute_code_lengths(
    events: np.ndarray, bounds: np.ndarray, order: int
) -> np.ndarray:
    """Compute each event's code length in bits, given the earlier events in the same text."""
    size, symbols = len(events), events >> 8 * order
    bits = np.zeros(size)
    all_positions = np.arange(size)
    # For each pending event, the next longer context excludes ``n_excluded`` of the ``successors``, from ``starts``.
    pending, successors = all_positions, symbols[:0]
    starts = n_excluded = np.zeros(size, np.int64)
    for nodes in reversed(_build_trie_nodes(events, bounds, order)):
        edges = _PositionIndex(nodes * ALPHABET_SIZE + symbols, all_positions, size)
        count, _ = edges.before(
            nodes[pending] * ALPHABET_SIZE + symbols[pending], pending
        )
        total, _ = _PositionIndex(nodes, all_positions, size).before(
            nodes[pending], pending
        )
        for rank in range(n_excluded.max()):
            rows = np.flatnonzero(n_excluded > rank)
            excluded = (
                nodes[pending[rows]] * ALPHABET_SIZE + successors[starts[rows] + rank]
            )
            total[rows] -= edges.before(excluded, pending[rows])[0]

        is_new = count == 0
        first_occurrences = _PositionIndex(
            nodes[pending[is_new]], pending[is_new], size
        )
        escapes, starts = first_occurrences.before(nodes[pending], pending)
        context_seen = escapes > 0
        bits[pending[context_seen]] += np.log2(
            (total + escapes)[context_seen]
            / np.where(is_new, escapes, count)[context_seen]
        )
        pending = pending[is_new]
        successors = symbols[first_occurrences.positions]
        starts = starts[is_new]
        n_excluded = escapes[is_new]
    bits[pending] += np.log2(ALPHABET_SIZE - n_excluded)
    return bits


def adaptive_code_lengths(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Return (doc_id, n_events, bits) for every row, in a single scan with no shuffle.

    The events are a text's bytes plus an end marker. Null or empty text has only the end marker, which costs 8 bits.
    """
    validate_order(order)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            events, bounds = byte_events(block["text"], order)
            bits = row_sums(_compute_code_lengths(events, bounds, order), bounds)
            yield replace_text_column(block, n_events=np.diff(bounds), bits=bits)

    return (
        select_utf8_texts(docs)
        .drop("text_hash")
        .mapInArrow(score_batches, "doc_id long, n_events long, bits double")
    )
