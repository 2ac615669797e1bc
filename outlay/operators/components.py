"""Connected components by randomized contraction.

Each iteration merges every node into the neighbor with the smallest hash and rewrites the edges between the merged
nodes (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). The graph shrinks by a constant
factor per iteration regardless of topology, so a chain of n nodes takes O(log n) iterations and the total cost is a
small multiple of the first. To avoid skew, the edges of high-degree nodes are reduced by partial aggregation and
relabeled with a broadcast join, so they are never shuffled to a single task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from outlay.operators.joins import checkpoint_with_size, look_up_sized
from outlay.sources.workspace import materialize


class _NodeMapping(NamedTuple):
    """A checkpointed (node, target) mapping and its size in bytes. A target is always in its node's component."""

    rows: DataFrame
    size: int

    def apply(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace the nodes in ``column`` with their targets, leaving unmapped nodes unchanged."""
        joined_df = look_up_sized(
            rows, self.rows.toDF(column, "_target"), self.size, [column]
        )
        return joined_df.withColumn(column, coalesce("_target", column)).drop("_target")

    def then(self, next_mapping: _NodeMapping) -> _NodeMapping:
        """Compose two mappings by applying ``next_mapping`` to this mapping's targets."""
        return _NodeMapping(
            *checkpoint_with_size(next_mapping.apply(self.rows, "target"))
        )


def _choose_merge_targets(edges: DataFrame, seed: int) -> _NodeMapping:
    """Map each node to its lowest-hash neighbor (or itself), then apply one step of pointer jumping."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("target"),
        least(hash_a, hash_b).alias("hash"),
    )
    mapping = _NodeMapping(
        *checkpoint_with_size(
            candidates.groupBy("node").agg(min_by("target", "hash").alias("target"))
        )
    )
    return mapping.then(mapping)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node in the undirected edges (a, b) of bigint IDs, ignoring self-loops.

    A component's ID is one of its node IDs, so an isolated node can safely use its own ID as its component.
    """
    mappings: list[_NodeMapping] = []
    remaining_edges = materialize(edges.filter(col("a") != col("b")).select("a", "b"))
    if not remaining_edges.row_count:
        return remaining_edges.rows.toDF("node", "component")
    while remaining_edges.row_count:
        edges = remaining_edges.compact()
        mapping = _choose_merge_targets(edges, seed=len(mappings))
        mappings.append(mapping)
        contracted_edges = mapping.apply(mapping.apply(edges, "a"), "b").filter(
            col("a") != col("b")
        )
        remaining_edges = materialize(
            contracted_edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )

    # Compose the mappings in reverse so that each join is only as large as its own iteration's mapping.
    root_mapping = mappings.pop()
    while mappings:
        root_mapping = mappings.pop().then(root_mapping)
    return materialize(root_mapping.rows.toDF("node", "component")).rows
