import pytest
from pyspark.sql.functions import col, when

from outlay.operators.approximate import find_heavy_hitters, poisson_sample
from tests.builders import index_by_key, table


def test_heavy_hitters_include_keys_at_threshold_and_exclude_keys_below(spark):
    rows = (
        [("hot", 1.0)] * 300 + [("just", 0.1)] * 100 + [("almost", 9.5), ("rest", 0.5)]
    )
    rows += [(f"small {n}", 0.125) for n in range(680 * 8)]
    heavy_hitters_df = find_heavy_hitters(
        table(spark, rows, "key string, weight double"), "key", "weight", share=0.01
    )
    assert index_by_key(heavy_hitters_df, "key", "key_weight", "total_weight") == {
        "hot": pytest.approx((300, 1000)),
        "just": pytest.approx((10, 1000)),
    }


def test_empty_table_has_no_heavy_hitters(spark):
    assert (
        find_heavy_hitters(
            table(spark, [], "key string, weight double"), "key", "weight", share=0.01
        ).collect()
        == []
    )


def test_poisson_sample_is_independent_of_partitioning_and_weights_estimate_row_count(
    spark,
):
    df = spark.range(20_000)
    sampling_rate = when(col("id") < 10, 7.0).otherwise(0.1)
    weights = index_by_key(poisson_sample(df, "id", sampling_rate), "id", "weight")
    assert (
        index_by_key(
            poisson_sample(df.repartition(3), "id", sampling_rate), "id", "weight"
        )
        == weights
    )
    assert [weights[always_sampled_id] for always_sampled_id in range(10)] == [1.0] * 10
    assert sum(weights.values()) == pytest.approx(20_000, rel=0.1)
