"""Checkpoint and materialize intermediate results so that they survive executor loss.

Results are stored under the shared folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from outlay.session import temporary_settings
from outlay.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8
# Up to this many narrow rows, a single task is faster than a shuffle.
ROWS_FOR_ONE_TASK = 50_000
# A task can group or sort this many narrow rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000

Item = TypeVar("Item")
Result = TypeVar("Result")


class MaterializedDataset(NamedTuple):
    """A DataFrame materialized in the shared folder, with its row count."""

    rows: DataFrame
    row_count: int

    def compact(self) -> DataFrame:
        """Coalesce a small dataset to one partition so that Spark can group and join it without a shuffle."""
        return (
            self.rows.coalesce(1) if self.row_count <= ROWS_FOR_ONE_TASK else self.rows
        )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="outlay-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before adaptive query execution coalesces small partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_workload(
    rows: DataFrame, estimated_rows: int, *keys: str
) -> DataFrame:
    """Repartition ``rows`` by ``keys``, sized for the ``estimated_rows`` they expand to before the next shuffle.

    Spark sizes tasks by compressed input bytes, which is a poor estimate of memory use when rows fan out and are then
    grouped or sorted. Sizing by row count means that more input produces more tasks rather than larger ones.
    Workloads that fit in a single task use Spark's default sizing.
    """
    if estimated_rows <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    min_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        estimated_rows // ROWS_FOR_ONE_TASK,
    )
    return rows.repartition(
        max(estimated_rows // ROWS_PER_TASK + 1, min_partitions), *keys
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted on application exit, and return its path."""
    folder = files.join(
        get_shared_folder(spark), f"outlay-{purpose}-{uuid.uuid4().hex}"
    )
    files.create_temporary_folder(spark, folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute table-level aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return checkpointed_df, observation.get


def checkpoint_counted(rows: DataFrame) -> MaterializedDataset:
    """Checkpoint ``rows`` and count them in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(rows, row_count=count("*"))
    return MaterializedDataset(checkpointed_df, metrics["row_count"])


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` ``rows`` and compute table-level aggregate metrics in the same pass."""
    spark = rows.sparkSession
    observation = Observation()
    path = files.join(create_scratch_folder(spark, "rows"), "rows.parquet")
    rows.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    ).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), observation.get


def materialize(rows: DataFrame) -> MaterializedDataset:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    A checkpoint inherits the planner's size estimate, which every join inflates. Files provide accurate size
    statistics, so Spark can choose correctly between broadcast and shuffle joins, even in iterative self-joins.
    """
    materialized_df, metrics = materialize_with_metrics(rows, row_count=count("*"))
    return MaterializedDataset(materialized_df, metrics["row_count"])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    # Without this setting, small shuffle partitions in a cached plan are not coalesced, and each becomes a file.
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item in a thread pool, so that small jobs do not queue up."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
