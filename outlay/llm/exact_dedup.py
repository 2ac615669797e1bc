"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, and each chunk is identified by a digest. The text is then
represented by its recipe, the ordered list of its chunk identifiers, which is about 1% of its size. To detect hash
collisions, all chunks that share an identifier are compared byte by byte, so equal recipes guarantee equal texts.
Whole documents are never shuffled, and each task shuffles a repeated chunk at most once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, xxhash64

from outlay.llm.blocks import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    replace_text_column,
    sliding_uint64_view,
    iter_text_blocks,
)
from outlay.llm.broadcasts import broadcast_hash_set
from outlay.llm.rows import (
    mark_survivors,
    filter_survivors,
    checkpoint_with_serial,
    select_utf8_texts,
)

_WINDOW_BYTES = 8
_DIGEST_BYTES = 32
# Seed used by Spark's xxhash64, so Python workers can compute the same hash for an identifier.
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class Chunker:
    """Splits text after each eight-byte window whose hash is below a threshold, on average once per ``mean_bytes``.

    A boundary within ``min_bytes`` of the previous candidate boundary is skipped, and no chunk exceeds ``max_bytes``.
    """

    mean_bytes: int = 2048
    min_bytes: int = 256
    max_bytes: int = 16384
    identifier_bytes: int = 16

    def chunks(self, texts: list[bytes]) -> Iterator[list[bytes]]:
        """Yield the chunks of each text. Chunk boundaries are independent of the other texts in the batch."""
        hits = np.flatnonzero(
            sliding_uint64_view(b"".join(texts)) * GOLDEN_GAMMA
            < np.uint64(2**64 // self.mean_bytes)
        )
        offsets = lengths_to_bounds([len(text) for text in texts])
        hit_ranges = pairwise(np.searchsorted(hits, offsets).tolist())
        for text, offset, (first, end) in zip(
            texts, offsets.tolist(), hit_ranges, strict=False
        ):
            window_ends = [0, *(hits[first:end] + (_WINDOW_BYTES - offset)).tolist()]
            boundaries = [
                pos
                for prev, pos in pairwise(window_ends)
                if pos - prev >= self.min_bytes and pos < len(text)
            ]
            yield [
                text[start : min(start + self.max_bytes, stop)]
                for boundary, stop in pairwise([0, *boundaries, len(text)])
                for start in range(boundary, stop, self.max_bytes)
            ]

    def identifier(self, chunk: bytes) -> bytes:
        """Return the chunk's SHA-256 digest, truncated to ``identifier_bytes``."""
        return hashlib.sha256(chunk).digest()[: self.identifier_bytes]


def _compute_recipes(texts: DataFrame, chunker: Chunker) -> DataFrame:
    def fingerprint_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            contents = block["text"].to_pylist()
            recipes = [
                list(map(chunker.identifier, chunks))
                for chunks in chunker.chunks(contents)
            ]
            digests = pa.array([hashlib.sha256(text).hexdigest() for text in contents])
            yield replace_text_column(
                block,
                text_sha256=digests,
                recipe=pa.array(recipes, pa.list_(pa.binary())),
            )

    return texts.mapInArrow(
        fingerprint_texts,
        "doc_id long, text_hash long, text_sha256 string, recipe array<binary>",
    )


def _is_collision_free(texts: DataFrame, recipes: DataFrame, chunker: Chunker) -> bool:
    """Return whether each identifier maps to one distinct chunk. Chunks that occur only once need not be shuffled."""
    id_counts = (
        recipes.select(explode("recipe").alias("identifier"))
        .groupBy(xxhash64("identifier"))
        .count()
    )
    find_repeated = broadcast_hash_set(id_counts.filter("count > 1").drop("count"))

    def extract_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            chunks = [
                chunk
                for chunks in chunker.chunks(block["text"].to_pylist())
                for chunk in chunks
            ]
            chunk_ids = list(map(chunker.identifier, chunks))
            hashes = np.array(
                [
                    xxhash.xxh64_intdigest(chunk_id, _SPARK_HASH_SEED)
                    for chunk_id in chunk_ids
                ],
                np.uint64,
            )
            columns = {
                "identifier": pa.array(chunk_ids, pa.binary()),
                "chunk": pa.array(chunks, pa.binary()),
            }
            yield pa.record_batch(columns).take(find_repeated(hashes.view(np.int64)))

    distinct_chunks = (
        texts.select("text")
        .mapInArrow(extract_repeated, "identifier binary, chunk binary")
        .distinct()
    )
    return distinct_chunks.groupBy("identifier").count().filter("count > 1").isEmpty()


def build_chunk_recipes(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return (doc_id, text_hash, text_sha256, recipe, serial) for every row, with collision-free chunk identifiers.

    An empty text has an empty recipe. On a collision, all identifiers are recomputed at twice the length and rechecked.
    """
    texts = select_utf8_texts(docs)
    while True:
        recipes = checkpoint_with_serial(_compute_recipes(texts, chunker))
        if _is_collision_free(texts, recipes, chunker):
            return recipes
        if chunker.identifier_bytes >= _DIGEST_BYTES:
            raise ValueError("two different chunks have the same SHA-256 digest")
        chunker = replace(chunker, identifier_bytes=2 * chunker.identifier_bytes)


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256, text_hash) for every row.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per duplicate group is kept: the one
    with the largest id, with ties broken arbitrarily. Null ids rank last.
    """
    marked = mark_survivors(
        build_chunk_recipes(docs, chunker), ["recipe"], largest_id=True
    )
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_hash"
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that :func:`find_exact_duplicates` marks as kept."""
    return filter_survivors(docs, find_exact_duplicates(docs, chunker))
