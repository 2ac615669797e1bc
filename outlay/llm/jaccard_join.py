"""Exact Jaccard self-join on word shingles, and near-duplicate clustering by connected components.

Documents with identical shingle sets share one node. A set is considered only if enough of its tokens occur elsewhere;
it is then indexed by token-combination prefixes, and candidate pairs are verified on their full sets. A component
needs only enough links to stay connected, so clustering avoids an all-pairs comparison of near duplicates:

1. Each set is verified against one pivot, the most promising set that shares a signature with it.
2. Only sets that share a signature but are still in different components are then paired, in tiles of bounded size.

Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle width has one shingle; a
text that is null or has no words has none and matches nothing. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from outlay.llm.prefix_signatures import PrefixScheme
from outlay.llm.rows import mark_survivors, filter_survivors, checkpoint_with_serial
from outlay.llm.shingle_sets import (
    describe_sets,
    build_shared_postings,
    iter_shared_sets,
)
from outlay.operators.components import connected_components
from outlay.operators.joins import skew_safe_lookup, salted_join
from outlay.session import temporary_settings
from outlay.sources.workspace import checkpoint_with_metrics, materialize

SHINGLE_WORDS = 5
# Number of sets per tile side when pairing the sets that share a signature.
TILE_SIDE = 256
# Approximate total token count per group of pairs during verification.
TOKENS_PER_GROUP = 250_000

_SETS_PER_BATCH = 256
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class SimilarSets(NamedTuple):
    """Join result: ``members`` (doc_id, set_key, n_shingles) and ``links`` (set_a, set_b, similarity) between sets."""

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return (doc_id, n_links) per row, counting other similar rows, duplicates included; 0 if it has no words."""
        doc_counts = materialize(
            self.members.filter("n_shingles > 0").groupBy("set_key").count()
        ).rows
        directed_links = self.links.selectExpr(
            "stack(2, set_a, set_b, set_b, set_a) AS (own_key, set_key)"
        )
        neighbour_counts = skew_safe_lookup(
            directed_links, doc_counts, ["set_key"]
        ).select("own_key", "count")
        match_counts = (
            doc_counts.selectExpr("set_key", "count - 1 AS count")
            .filter("count > 0")
            .union(neighbour_counts)
        )
        joined = skew_safe_lookup(
            self.members,
            match_counts.groupBy("set_key").agg(F.sum("count").alias("n_links")),
            ["set_key"],
        )
        return joined.select("doc_id", zeroifnull("n_links").alias("n_links"))


def _build_signature_index(postings: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return (node, set_key, size, tokens, signature, reach) for sets that could match. The last three are arrays."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sets in batched(
            iter_shared_sets(batches, scheme.least_overlap), _SETS_PER_BATCH
        ):
            keys, sizes, tokens, frequencies = zip(*sets, strict=True)
            signature_maps = list(map(scheme.signatures, sizes, tokens, frequencies))
            arrays = (
                tokens,
                [list(sigs) for sigs in signature_maps],
                [list(sigs.values()) for sigs in signature_maps],
            )
            columns = [
                pa.array(keys),
                pa.array(sizes),
                *(pa.array(rows, pa.list_(pa.int64())) for rows in arrays),
            ]
            yield pa.record_batch(
                columns, ["set_key", "size", "tokens", "signature", "reach"]
            )

    schema = "set_key binary, size long, tokens array<long>, signature array<long>, reach array<long>"
    # The postings are by far the largest shuffle, and their files can be deleted once the index is checkpointed.
    with temporary_settings(postings.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint_with_serial(
            postings.mapInArrow(compute_signatures, schema)
        ).withColumnRenamed("serial", "node")


def _filter_candidate_entries(index: DataFrame) -> DataFrame:
    """Materialize the index entries that could match another set on their signature, with that signature's pivot."""
    entries = index.select("node", "size", inline(arrays_zip("signature", "reach")))
    signature_stats = entries.groupBy("signature").agg(
        count("*").alias("sets"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("pivot_reach"),
        max_by("node", "reach").alias("pivot"),
    )
    shared_signatures = signature_stats.filter(
        "sets > 1 AND least_size <= pivot_reach"
    ).drop("sets")
    candidates = skew_safe_lookup(entries, shared_signatures, ["signature"], "inner")
    return materialize(
        candidates.filter("reach >= least_size AND size <= pivot_reach").drop(
            "least_size"
        )
    ).rows


def _generate_pivot_pairs(entries: DataFrame) -> DataFrame:
    """Return (a, b, size), pairing each set with the pivot that has the largest ``reach`` among its signatures."""
    non_pivots = entries.filter("node != pivot").groupBy(col("node").alias("a"))
    return non_pivots.agg(
        max_by("pivot", "pivot_reach").alias("b"), F.max("size").alias("size")
    )


def _generate_cross_component_pairs(
    entries: DataFrame, components: DataFrame
) -> DataFrame:
    """Return (a, b, size) for all pairs in different components that share a signature and pass the size filter.

    Each set's size must be at most the other's ``reach``. One set is always outside the signature's largest component,
    so members of that component are never joined with each other.
    """
    entries = skew_safe_lookup(entries, components, ["node"]).select(
        "signature",
        "node",
        "size",
        "reach",
        coalesce("component", "node").alias("component"),
    )
    component_counts = entries.groupBy("signature", "component").count()
    signature_stats = component_counts.groupBy("signature").agg(
        max_by("component", "count").alias("largest"),
        ceil((F.sum("count") - F.max("count")) / TILE_SIDE).alias("rows"),
        ceil(F.sum("count") / TILE_SIDE).alias("columns"),
    )
    candidates = materialize(
        skew_safe_lookup(
            entries, signature_stats.filter("rows > 0"), ["signature"], "inner"
        )
    ).rows

    def assign_tiles(df: DataFrame, salt_col: str, replicate_col: str) -> DataFrame:
        salted = df.withColumn(salt_col, pmod(xxhash64("node"), salt_col))
        return salted.withColumn(
            replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
        )

    left = assign_tiles(
        candidates.filter("component != largest"), "rows", "columns"
    ).alias("x")
    pairs = left.join(
        assign_tiles(candidates, "columns", "rows").alias("y"),
        ["signature", "rows", "columns"],
    ).filter(
        "(y.component = y.largest OR x.component < y.component) AND x.size <= y.reach AND y.size <= x.reach"
    )
    node_exprs = "least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b"
    return pairs.selectExpr(*node_exprs, "greatest(x.size, y.size) AS size").distinct()


def _assign_grid_cells(pairs: DataFrame, token_count: int) -> DataFrame:
    """Return (a, b, cell), hashing materialized pairs onto a square grid so each set is replicated to few cells.

    Cells skewed by a pivot with very many pairs are split further by salting.
    """
    side = lit(math.ceil(math.sqrt(token_count / TOKENS_PER_GROUP)))
    cell_pairs = pairs.withColumn(
        "cell", pmod(xxhash64("a"), side) * side + pmod(xxhash64("b"), side)
    )
    splits = cell_pairs.groupBy("cell").agg(
        floor(F.sum("size") * 2 / TOKENS_PER_GROUP).alias("parts")
    )
    salted_cell = xxhash64("cell", pmod(xxhash64("a", "b"), "parts"))
    return skew_safe_lookup(cell_pairs, splits.filter("parts > 1"), ["cell"]).select(
        "a", "b", salted_cell.alias("cell")
    )


def _verify(pairs: DataFrame, index: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return (a, b, similarity) for pairs that meet the threshold. Each set is shuffled once per cell that uses it."""
    pairs, metrics = checkpoint_with_metrics(pairs, tokens=F.sum("size") * 2)
    if not metrics["tokens"]:
        return pairs.selectExpr("a", "b", "double(NULL) AS similarity")

    def verify_cell(cell_pairs: pa.Table, cell_sets: pa.Table) -> pa.Table:
        nodes = cell_sets["node"].to_pylist()
        sizes = dict(zip(nodes, cell_sets["size"].to_pylist(), strict=True))
        tokens = {
            node: token_list.values.to_numpy()
            for node, token_list in zip(nodes, cell_sets["tokens"], strict=True)
        }
        similarities = [
            scheme.similarity(
                len(np.intersect1d(tokens[a], tokens[b], assume_unique=True)),
                sizes[a],
                sizes[b],
            )
            for a, b in zip(
                cell_pairs["a"].to_pylist(), cell_pairs["b"].to_pylist(), strict=True
            )
        ]
        return (
            cell_pairs.select(["a", "b"])
            .append_column("similarity", pa.array(similarities, "double"))
            .drop_null()
        )

    grid_pairs = _assign_grid_cells(pairs, metrics["tokens"])
    cell_nodes = grid_pairs.select(
        col("cell").alias("needed_in"), explode(array("a", "b")).alias("node")
    ).distinct()
    sets = salted_join(
        cell_nodes,
        index.select("node", "size", "tokens"),
        ["node"],
        spread_by=col("needed_in"),
    )
    cells = grid_pairs.groupBy("cell").cogroup(sets.groupBy("needed_in"))
    return cells.applyInArrow(verify_cell, "a long, b long, similarity double")


def _find_components(index: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return (node, component) for every indexed set with at least one link."""
    entries = _filter_candidate_entries(index)
    components = connected_components(
        _verify(_generate_pivot_pairs(entries), index, scheme)
    )
    cross_links = materialize(
        _verify(
            _generate_cross_component_pairs(entries, components), index, scheme
        ).select("a", "b")
    )
    return (
        connected_components(components.toDF("a", "b").union(cross_links.rows))
        if cross_links.row_count
        else components
    )


def find_similar_sets(
    docs: DataFrame, width: int = SHINGLE_WORDS, scheme: PrefixScheme = PrefixScheme()
) -> SimilarSets:
    """Run the full similarity join, returning each row's set and one link per pair of distinct, similar sets.

    Identical sets are not expanded into pairs, but n distinct near duplicates can still produce O(n^2) links. To
    deduplicate, use :func:`find_near_duplicates`, which needs only about n.
    """
    doc_sets = describe_sets(docs, width)
    index = _build_signature_index(build_shared_postings(docs, doc_sets, width), scheme)
    empty_components = index.selectExpr("node", "node AS component").limit(0)
    links = materialize(
        _verify(
            _generate_cross_component_pairs(
                _filter_candidate_entries(index), empty_components
            ),
            index,
            scheme,
        )
    ).rows
    for node_col in ("a", "b"):
        links = skew_safe_lookup(
            links,
            index.select("node", "set_key").toDF(node_col, f"set_{node_col}"),
            [node_col],
        )
    members = doc_sets.select("doc_id", "set_key", "n_shingles")
    return SimilarSets(members, links.select("set_a", "set_b", "similarity"))


def find_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, scheme: PrefixScheme = PrefixScheme()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, component_size, kept, text_hash) for every row.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null. Exactly
    one row per component is kept: the one with the smallest id, with ties broken arbitrarily.
    """
    doc_sets = describe_sets(docs, width)
    index = _build_signature_index(build_shared_postings(docs, doc_sets, width), scheme)
    set_components = (
        index.select("set_key", "node")
        .join(_find_components(index, scheme), "node")
        .drop("node")
    )
    # Group rows by component, falling back to the set key. Each row without shingles forms its own group.
    members = skew_safe_lookup(
        doc_sets.drop("repeats"), set_components, ["set_key"]
    ).withColumns(
        {
            "set_key": when(isnull("component"), col("set_key")),
            "alone": when(col("n_shingles") == 0, col("serial")),
        }
    )
    return mark_survivors(
        members, ["component", "set_key", "alone"], largest_id=False
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "keep_id AS component_id",
        "group_size AS component_size",
        "kept",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, scheme: PrefixScheme = PrefixScheme()
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that :func:`find_near_duplicates` marks as kept."""
    return filter_survivors(docs, find_near_duplicates(docs, width, scheme))
