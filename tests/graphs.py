"""In-memory reference implementations used to verify the distributed graph algorithms."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np

AdjacencyMap = dict[int, dict[int, int]]


def build_adjacency_map(
    nodes: Iterable[int], weights: Mapping[tuple[int, int], int]
) -> AdjacencyMap:
    adjacency = {node: {} for node in nodes}
    for (a, b), weight in weights.items():
        adjacency[a][b] = adjacency[b][a] = weight
    return adjacency


def compute_hop_distances(adjacency: AdjacencyMap, source: int) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node].keys() - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def compute_page_ranks(
    adjacency: AdjacencyMap, damping: float = 0.85
) -> dict[int, float]:
    n_nodes = len(adjacency)
    weights = np.array(
        [
            [edges.get(target, 0) if edges else 1 for target in adjacency]
            for edges in adjacency.values()
        ]
    )
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    ranks = np.linalg.solve(
        np.eye(n_nodes) - damping * transition_matrix,
        np.full(n_nodes, (1 - damping) / n_nodes),
    )
    return dict(zip(adjacency, ranks, strict=True))


def compute_core_stats(adjacency: AdjacencyMap) -> dict[int, tuple[int, int, int]]:
    """Return each node's degree, k-core number, and count of neighbours with an equal or higher core number."""
    core_numbers, remaining, k = {}, set(adjacency), 0
    while remaining:
        degree, node = min(
            (len(remaining & adjacency[node].keys()), node) for node in remaining
        )
        core_numbers[node] = k = max(k, degree)
        remaining.remove(node)
    return {
        node: (
            len(edges),
            core_numbers[node],
            sum(core_numbers[neighbour] >= core_numbers[node] for neighbour in edges),
        )
        for node, edges in adjacency.items()
    }


def group_keys_by_label(labels: Mapping) -> set[frozenset]:
    return {
        frozenset(key for key in labels if labels[key] == label)
        for label in set(labels.values())
    }
