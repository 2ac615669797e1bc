"""Fixed-memory heavy hitter detection and weighted sampling that is independent of row order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

HASH_ROWS = 3
BUCKETS_PER_HEAVY_KEY = 32
# Allow for floating-point rounding in sums, so that a key exactly at the threshold is never dropped.
_TOLERANCE_FACTOR = 1 - 1e-9
# Sentinel bucket that accumulates the total weight of all rows.
_GRAND_TOTAL_ID = -1


def find_heavy_hitters(
    df: DataFrame, key: str, weight_col: str, share: float
) -> DataFrame:
    """Return (key, ``key_weight``, ``total_weight``) for keys with at least ``share`` of the total weight.

    Weights must be positive. The first pass builds a count-min sketch (Cormode and Muthukrishnan, 2005) whose size
    depends only on ``share``. All of a heavy hitter's buckets reach the threshold, and at most 1 / share buckets per
    hash row can. The second pass aggregates only keys whose buckets all reach it, so the returned weights are exact.
    """
    width = math.ceil(BUCKETS_PER_HEAVY_KEY / share)
    buckets = [
        pmod(xxhash64(lit(row), key), lit(width)) + row * width
        for row in range(HASH_ROWS)
    ]
    total_bucket = lit(_GRAND_TOTAL_ID).cast("bigint")
    sketch = (
        df.select(explode(array(total_bucket, *buckets)).alias("bucket"), weight_col)
        .groupBy("bucket")
        .agg(F.sum(weight_col).alias("load"))
    )
    top_buckets = dict(
        sketch.orderBy(desc("load"), "bucket").take(
            HASH_ROWS * math.ceil(1 / share + 1) + 1
        )
    )
    total_weight = top_buckets.pop(_GRAND_TOTAL_ID, 0.0)
    threshold = total_weight * share * _TOLERANCE_FACTOR
    # A SQL string sends the IN list to the JVM in one call. The sentinel matches no key and keeps the list non-empty.
    heavy_buckets_sql = ", ".join(
        map(
            str,
            [
                _GRAND_TOTAL_ID,
                *[
                    bucket
                    for bucket, weight in top_buckets.items()
                    if weight >= threshold
                ],
            ],
        )
    )
    for bucket in buckets:
        df = df.withColumn("_bucket", bucket).filter(
            f"_bucket IN ({heavy_buckets_sql})"
        )
    key_weights = df.groupBy(key).agg(
        F.sum(weight_col).alias("key_weight"), lit(total_weight).alias("total_weight")
    )
    return key_weights.filter(col("key_weight") >= threshold)


def poisson_sample(df: DataFrame, key: str, probability: Column) -> DataFrame:
    """Sample each row with its own ``probability`` and add an inverse-probability ``weight`` column.

    Sampling is based on a hash of the key, so it is deterministic across task retries and input orderings.
    """
    capped_probability = least(probability, lit(1.0))
    uniform_hash = shiftrightunsigned(xxhash64(key), 11) / 2.0**53
    return df.filter(uniform_hash < capped_probability).withColumn(
        "weight", 1 / capped_probability
    )
