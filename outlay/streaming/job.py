"""Shared components for streaming jobs: a file source, a checkpointed query and backfill from stored tables.

No job uses a watermark, because reports can arrive months late and none may be dropped. Each job keeps only the state
needed to produce the same result regardless of arrival order and micro-batch boundaries.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from outlay.session import temporary_settings
from outlay.sources import files
from outlay.sources.batch_table import BatchTable, CombineFn
from outlay.sources.tables import read_table
from outlay.sources.workspace import (
    cached,
    create_scratch_folder,
    get_shuffle_partitions,
)
from outlay.streaming.copies import collapse_copies, with_running_counts

# The version that holds a job's initial state. Batch n is stored as version n + 1.
STARTING_VERSION = 0
# Superseded folders are retained for this many batches, to support batch replays and in-flight readers.
RETAINED_VERSIONS = 8
FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
MIN_REPLAY_FILE_ROWS = 20_000
ROWS_PER_STATE_PARTITION = 250_000

# State grows with the feed, so keep it on disk rather than on the JVM heap unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``folder``, reading at most ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(
    df: DataFrame, row_count: int, folder: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Write a table of ``row_count`` rows to a new ``folder`` and stream it in about ``num_batches`` micro-batches."""
    spark = df.sparkSession
    batch_size = math.ceil(row_count / num_batches)
    rows_per_file = min(
        batch_size,
        max(MIN_REPLAY_FILE_ROWS, batch_size // spark.sparkContext.defaultParallelism),
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    file_count = sum(
        name.endswith(".parquet") for name in files.list_names(spark, folder)
    )
    return read_file_stream(
        spark, folder, df.schema, max(1, math.ceil(file_count / num_batches))
    )


def _state_settings(spark: SparkSession, partitions: int | None) -> dict[str, str]:
    """Return the state store settings to apply at query startup, when the query copies the session config."""
    settings = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    return settings | {
        "spark.sql.shuffle.partitions": str(partitions or get_shuffle_partitions(spark))
    }


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables in one folder.

    When restarted with the same folder, the job resumes from its checkpoint. Spark may then replay the last
    micro-batch, so :meth:`store` must be idempotent for a given version.
    """

    source_table = "contract_updates"
    output_mode = "update"
    # Deduplication key columns. If set, duplicates are collapsed before each batch is passed to store().
    identity: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @classmethod
    def from_data_dir(
        cls, spark: SparkSession, folder: str, data_dir: str
    ) -> StreamJob:
        """Create the job, loading any initial state from ``data_dir``."""
        return cls(spark, folder)

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch of :meth:`transform`'s output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from storage, as of the last completed micro-batch."""

    def table(
        self,
        name: str,
        schema: StructType | str,
        combine: CombineFn | None = None,
        key: str | None = None,
        searched_by: str | None = None,
    ) -> BatchTable:
        """Return the :class:`BatchTable` called ``name`` in the job's folder."""
        return BatchTable(
            self.spark,
            files.join(self.folder, name),
            schema,
            combine,
            key,
            searched_by,
            RETAINED_VERSIONS,
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.identity:
            batch = collapse_copies(batch, self.identity)
        # Spark commits state only after all rows are computed, so force evaluation even if a replay writes nothing.
        with cached(batch):
            batch.write.format("noop").mode("append").save()
            self.store(batch, batch_id + 1)

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "1 minute". Without one, process available data and stop.

        The number of state ``partitions`` defaults to the session's and cannot change after the first start.
        """
        df = self.transform(stream)
        if self.identity:
            df = with_running_counts(df, self.identity)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        writer = writer.option(
            "checkpointLocation", files.join(self.folder, "checkpoint")
        ).trigger(**trigger)
        with temporary_settings(self.spark, _state_settings(self.spark, partitions)):
            return writer.start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream, partitions=partitions).awaitTermination()
        return self.result()

    @classmethod
    def backfill(
        cls, spark: SparkSession, data_dir: str, initial_state_dir: str | None = None
    ) -> DataFrame:
        """Run a new job over the source table in ``data_dir``, replayed as a stream.

        Initial state is loaded from ``initial_state_dir``, which defaults to ``data_dir``.
        Spark cannot coalesce small state partitions, so the partition count is derived from the table's size.
        """
        folder = create_scratch_folder(spark, "stream")
        source_df = read_table(spark, data_dir, cls.source_table)
        row_count = source_df.count()
        target_partitions = max(
            spark.sparkContext.defaultParallelism, row_count // ROWS_PER_STATE_PARTITION
        )
        stream = replay_as_stream(source_df, row_count, files.join(folder, "arrivals"))
        job = cls.from_data_dir(spark, folder, initial_state_dir or data_dir)
        return job.catch_up(
            stream, min(target_partitions, get_shuffle_partitions(spark))
        )
