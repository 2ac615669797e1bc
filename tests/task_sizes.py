"""Helpers for inspecting how a job's work is distributed across tasks."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def max_rows_per_file(stored_df: DataFrame) -> int:
    """Return the largest per-file row count in a dataset, i.e. the most rows written by a single task."""
    return (
        stored_df.groupBy(col("_metadata.file_path"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def get_repartition_count(df: DataFrame, first_key: str) -> int:
    """Return the largest explicit partition count among the plan's hash repartitions with leading key `first_key`.

    Return 0 if there is none, e.g. when AQE derives the count from the shuffle size.
    """
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    partition_counts = re.findall(
        rf"hashpartitioning\({first_key}#.*, (\d+)\), REPARTITION_BY_NUM",
        plan.getvalue(),
    )
    return max(map(int, partition_counts), default=0)
