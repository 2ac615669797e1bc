import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from outlay.operators import components, joins
from outlay.operators.components import connected_components
from outlay.sources import workspace
from tests import graphs
from tests.builders import index_by_key, column, table

NODES = range(60)
TEAMS_SCHEMA = "members array<bigint>, weight bigint"


@pytest.fixture(scope="module")
def teams():
    """Return (members, weight) pairs that define the test graph.

    The graph has a star with a path and overlapping cliques attached, a random
    subgraph, an isolated edge and some isolated nodes.
    """
    rng = random.Random(3)
    members = [(0, leaf) for leaf in range(1, 20)] + [
        (19, 20),
        (20, 21),
        (21, 22),
        (5, 30),
        (55, 56),
    ]
    members += [
        (30, 31, 32, 33, 34),
        (27, 28, 33, 34),
        (25, 26, 27),
        (31, 32),
        (28, 31),
        (28, 34),
    ]
    members += rng.sample(list(combinations(range(36, 52), 2)), 28) + [
        (node,) for node in NODES
    ]
    return [(list(team), rng.randint(1, 9)) for team in members]


@pytest.fixture(scope="module")
def weights(teams):
    return Counter(
        pair
        for members, weight in teams
        for pair in list(combinations(members, 2)) * weight
    )


def test_components_ignore_self_loops_duplicate_edges_and_direction(spark, weights):
    edges = [*weights, *[(b, a) for a, b in weights], (58, 58)]
    component_by_node = index_by_key(
        connected_components(table(spark, edges, "a bigint, b bigint")),
        "node",
        "component",
    )
    neighbours = graphs.build_adjacency_map(NODES, weights)
    expected = {
        frozenset(graphs.compute_hop_distances(neighbours, node))
        for node in NODES
        if neighbours[node]
    }
    assert graphs.group_keys_by_label(component_by_node) == expected
    assert all(
        component_by_node[label] == label for label in component_by_node.values()
    )


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(2000).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    assert connected_components(chain_df).groupBy("component").count().select(
        "count"
    ).collect() == [(2001,)]


def test_empty_edge_list_has_no_components(spark):
    assert connected_components(table(spark, [], "a bigint, b bigint")).collect() == []


def test_hub_relabelling_avoids_partition_skew_without_broadcast(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(workspace, "ROWS_FOR_ONE_TASK", 0)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    partition_sizes = []

    def lookup_spy(*args):
        joined_df = joins.look_up_sized(*args)
        partition_sizes.extend(
            column(joined_df.groupBy(spark_partition_id()).count(), "count")
        )
        return joined_df

    monkeypatch.setattr(components, "look_up_sized", lookup_spy)
    star_df = spark.range(1, 8001, 1, 8).select(
        lit(0).cast("bigint").alias("a"), col("id").alias("b")
    )
    assert connected_components(star_df).groupBy("component").count().select(
        "count"
    ).collect() == [(8001,)]
    assert max(partition_sizes) <= 4000
