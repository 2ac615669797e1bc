import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from outlay.operators import joins
from outlay.operators.ranking import dedup_latest, top_per_group
from tests.builders import index_by_key, column, table


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "split"]
)
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_returns_same_rows_above_and_below_broadcast_threshold(
    spark, monkeypatch, limit, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    keys = [0] * 50 + [None] * 20 + [1] * 10 + list(range(2, 40))
    values = {key: f"value of {key}" for key in [None, *range(0, 50, 2)]}
    df = table(spark, enumerate(keys), "id int, key int")
    lookup_df = table(spark, values.items(), "key int, v string")
    expected = {
        n: values.get(key)
        for n, key in enumerate(keys)
        if how == "left" or key in values
    }
    assert (
        index_by_key(joins.skew_safe_lookup(df, lookup_df, ["key"], how), "id", "v")
        == expected
    )


def test_hot_key_does_not_skew_partitions_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(0, 9000, 1, 8).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    joined_df = joins.skew_safe_lookup(
        skewed_df,
        spark.range(9000).select(col("id").alias("key"), "id"),
        ["key"],
        "inner",
    )
    partition_sizes = column(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 1000


def test_size_estimate_includes_string_and_array_lengths(spark):
    df = table(
        spark,
        [("x" * 1000, ["y" * 1000]), (None, None)],
        "text string, list array<string>",
    )
    assert 2000 < joins.checkpoint_with_size(df)[1] < 4000


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_keeps_latest_row_and_breaks_ties_independently_of_partitioning(
    spark, partitions
):
    versions = [
        ("a", None, "x"),
        ("a", 1, "y"),
        ("b", 2, None),
        ("b", 2, "z"),
        ("b", 2, "y"),
        ("b", 1, "a"),
    ]
    df = table(spark, versions * 2, "key string, day int, note string").repartition(
        partitions
    )
    assert index_by_key(dedup_latest(df, "key", "day"), "key", "day", "note") == {
        "a": (1, "y"),
        "b": (2, "y"),
    }


def test_top_per_group_returns_up_to_n_rows_per_group(spark):
    df = table(spark, [("a", 1), ("a", 3), ("a", 2), (None, 9)], "key string, n int")
    assert index_by_key(
        top_per_group(df, ["key"], [desc("n")], 2), "n", "sort_position"
    ) == {3: 1, 2: 2, 9: 1}


def test_salted_join_distributes_hot_key_across_partitions_and_preserves_matches(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    left_df = spark.range(9000).select(
        "id", when(col("id") < 8990, 0).otherwise(col("id")).alias("key")
    )
    right_df = table(
        spark, [(0, "a"), (0, "b"), (8999, "c"), (-1, "d")], "key bigint, value string"
    )
    joined_df = joins.salted_join(left_df, right_df, ["key"], spread_by=col("id"))
    assert index_by_key(joined_df.groupBy("value").count(), "value", "count") == {
        "a": 8990,
        "b": 8990,
        "c": 1,
    }
    assert max(column(joined_df.groupBy(spark_partition_id()).count(), "count")) < 9000
