"""A versioned Parquet table for ``foreachBatch`` sinks and merge jobs, with update cost proportional to batch size."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from outlay.operators.joins import merge_changes
from outlay.sources import files
from outlay.sources.tables import write_dataset
from outlay.sources.workspace import cached

CombineFn = Callable[[DataFrame], DataFrame]
CheckFn = Callable[[DataFrame], None]

COMMIT_MARKER = "_COMMITTED"
# Number of folders in the same tier (spanning the same number of versions) that are compacted into one.
COMPACTION_THRESHOLD = 16
# Approximate maximum number of rows that a single-key lookup reads per folder in a bucketed table.
ROWS_PER_BUCKET = 250_000

_BUCKET_COLUMN = "_bucket"
_PART_NAME_PATTERN = re.compile(r"versions-([0-9]+)-([0-9]+)")


class _Part(NamedTuple):
    first: int
    last: int
    path: str


class BatchTable:
    """A versioned table in which each ``versions-A-B`` folder stores the changes from versions A through B.

    A folder starting at version 0 is a full snapshot. Reads apply ``combine``, such as "latest row per key" or
    "sum per key", to the latest snapshot and all later changes. A folder is visible only once it has a commit marker,
    so readers never see a partial batch. Rewriting a committed version is a no-op, so replaying a batch after a
    restart is idempotent.

    Folders are compacted in tiers. After n versions, a reader opens O(log n) folders and each row has been rewritten
    at most O(log n) times.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        combine: CombineFn | None = None,
        key: str | None = None,
        searched_by: str | None = None,
        versions_kept: int | None = None,
    ) -> None:
        """Configure the table's merging, bucketing and retention.

        If ``combine`` operates per key, pass ``key`` to recombine only the keys that changed. ``searched_by`` names a
        lookup column to hash-bucket the table by; see :meth:`rows_near`. If ``versions_kept`` is set, folders written
        by this instance are deleted that many versions after they are superseded.
        """
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.combine = combine
        self.key = key
        self.searched_by = searched_by
        self.versions_kept = versions_kept
        self._own_parts: list[_Part] = []

    def _committed(self, before: int | None = None) -> list[_Part]:
        """Return the minimal set of committed folders that covers the table, newest first."""
        matches = filter(
            None,
            map(
                _PART_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.folder)
            ),
        )
        all_parts = [
            _Part(int(match[1]), int(match[2]), files.join(self.folder, match[0]))
            for match in matches
        ]
        parts = []
        for part in sorted(all_parts, key=lambda part: (-part.last, part.first)):
            if (before is None or part.last < before) and self._is_committed(part.path):
                parts.append(part)
                before = part.first
        return parts

    def _is_committed(self, path: str) -> bool:
        return files.exists(self.spark, files.join(path, COMMIT_MARKER))

    def _write(
        self,
        first_version: int,
        last_version: int,
        df: DataFrame,
        check: CheckFn | None = None,
    ) -> None:
        path = files.join(
            self.folder, f"versions-{first_version:08d}-{last_version:08d}"
        )
        if self._is_committed(path):
            return
        is_new = not files.exists(self.spark, path)
        written_df = (
            self._write_buckets(df, path)
            if self.searched_by
            else write_dataset(df, path)
        )
        if check:
            check(written_df)
        files.touch(self.spark, files.join(path, COMMIT_MARKER))
        if is_new:
            self._own_parts.append(_Part(first_version, last_version, path))

    def _remainder(self, bucket_count: int) -> Column:
        return pmod(xxhash64(self.searched_by), lit(bucket_count))

    def _write_buckets(self, df: DataFrame, path: str) -> DataFrame:
        """Write a power-of-two number of hash buckets. IDs start at the bucket count, so it can be derived from any ID."""
        with cached(df):
            bucket_count = 2 ** (df.count() // ROWS_PER_BUCKET).bit_length()
            bucketed_df = df.withColumn(
                _BUCKET_COLUMN, bucket_count + self._remainder(bucket_count)
            )
            rebalanced_df = (
                bucketed_df.hint("rebalance", _BUCKET_COLUMN)
                if bucket_count > 1
                else bucketed_df
            )
            return write_dataset(rebalanced_df, path, folders_by=_BUCKET_COLUMN).drop(
                _BUCKET_COLUMN
            )

    def _scan_folders(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return self._scan_folders([part.path for part in parts])

    def _retire(self, version: int) -> None:
        """Delete folders written by this instance that no retained version needs. Always keeps the version 0 snapshot."""
        if self.versions_kept is None:
            return
        min_retained_version = version - self.versions_kept
        if candidate_parts := [
            part for part in self._own_parts if 0 < part.last <= min_retained_version
        ]:
            for part in set(candidate_parts) - set(
                self._committed(before=min_retained_version + 1)
            ):
                files.remove_own_folder(self.spark, part.path)
                self._own_parts.remove(part)

    def _compact(self, version: int) -> None:
        """Compact the largest tier that ends at this version, if any."""
        span = 1
        while version % (span * COMPACTION_THRESHOLD) == 0:
            span *= COMPACTION_THRESHOLD
        if span == 1:
            return
        if span == version:
            self.replace(version, self.read(before=version + 1))
        else:
            self._write(
                version - span + 1,
                version,
                self.stored_rows(before=version + 1, after=version - span),
            )

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed."""
        return max((part.last for part in self._committed()), default=None)

    def stored_rows(self, before: int | None = None, after: int = -1) -> DataFrame:
        """Read the folders that end strictly between two versions. Skips ``combine`` so that callers can filter first."""
        return self._scan(
            [part for part in self._committed(before) if part.last > after]
        )

    def rows_near(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return :meth:`stored_rows` pruned to the buckets that the keys in ``keys_df`` hash to. No other files are read."""
        buckets = [
            (files.join(part.path, name), int(name.removeprefix(f"{_BUCKET_COLUMN}=")))
            for part in self._committed(before)
            for name in files.list_names(self.spark, part.path)
            if name.startswith(f"{_BUCKET_COLUMN}=")
        ]
        bucket_counts = {2 ** (bucket_id.bit_length() - 1) for _, bucket_id in buckets}
        max_bucket_count = max(bucket_counts, default=1)
        remainders = (
            keys_df.select(self._remainder(max_bucket_count)).distinct().collect()
            if max_bucket_count > 1
            else [(0,)]
        )
        matching_bucket_ids = {
            count + remainder % count
            for (remainder,) in remainders
            for count in bucket_counts
        }
        return self._scan_folders(
            [
                folder
                for folder, bucket_id in buckets
                if bucket_id in matching_bucket_ids
            ]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state ``before`` the given version."""
        parts = self._committed(before)
        snapshot_parts = [part for part in parts if part.first == 0]
        change_parts = [part for part in parts if part.first > 0]
        if not self.combine or not change_parts:
            return self._scan(parts)
        if self.key and snapshot_parts:
            return merge_changes(
                self._scan(snapshot_parts),
                self._scan(change_parts),
                self.key,
                self.combine,
            )
        return self.combine(self._scan(parts))

    def append(
        self, version: int, changes_df: DataFrame, check: CheckFn | None = None
    ) -> None:
        """Append changes as ``version`` (1 or higher). ``check`` validates the written rows and raises to abort the commit."""
        if version < 1:
            raise ValueError(
                "version 0 is reserved for the state that a table starts from"
            )
        self._write(version, version, changes_df, check)
        self._compact(version)
        self._retire(version)

    def replace(
        self, version: int, snapshot_df: DataFrame, check: CheckFn | None = None
    ) -> None:
        """Replace the table's contents with ``snapshot_df`` as of ``version``."""
        self._write(0, version, snapshot_df, check)
        self._retire(version)
