"""Export the published table for browser clients as small per-region Parquet files with a manifest of file statistics.

A client reads the manifest and downloads only the extracts whose region, categories, budgets and dates can match its
selection. The manifest is written last, so an export without one is incomplete.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    expr,
    lit,
    struct,
    zeroifnull,
)

from outlay.functions.numbers import sum_money
from outlay.operators import gates
from outlay.operators.joins import skew_safe_lookup
from outlay.operators.ordered import running_sum, scan_in_order
from outlay.operators.ranking import POSITION_COLUMN, with_row_number
from outlay.plans.published import CORE_COLUMNS, load_published_from_parquet
from outlay.plans.selections import GLOBAL, MILLION, Selection
from outlay.registry import query
from outlay.schemas import PUBLISHED_SCHEMA
from outlay.sources import files
from outlay.sources.tables import dataset_path, scan_parquet, write_dataset
from outlay.sources.workspace import (
    checkpoint_with_metrics,
    create_scratch_folder,
    get_shuffle_partitions,
)

ROWS_PER_EXTRACT = 10_000
EXTRACTS_FOLDER = "extracts"
MANIFEST_DATASET = "manifest"

_SORT_COLUMNS = ("category", "contract_id")


def _write_extracts(contracts_df: DataFrame, folder: str, rows_per_extract: int) -> int:
    """Write one file per extract to a new folder and return the number of contracts.

    Each region's extracts are assigned to tasks round-robin, and a task starts a new file every ``rows_per_extract``
    rows. Only a region's last extract can be partial, so each of those goes to a different task and is written last.
    """
    region_counts_df = with_row_number(
        contracts_df.groupBy("region").count(), [], ["region"]
    )
    regions_df, metrics = checkpoint_with_metrics(
        region_counts_df, regions=count("*"), contracts=zeroifnull(F.sum("count"))
    )
    numbered_df = scan_in_order(
        contracts_df.select("region", *_SORT_COLUMNS),
        ["region"],
        _SORT_COLUMNS,
        place=running_sum(lit(1)),
    )
    extracts_after = expr(
        f"(count - 1) div {rows_per_extract} - (place - 1) div {rows_per_extract}"
    )
    num_partitions = max(
        metrics["regions"], get_shuffle_partitions(contracts_df.sparkSession)
    )
    assignments_df = skew_safe_lookup(numbered_df, regions_df, ["region"]).select(
        "contract_id",
        extracts_after.alias("extracts_after"),
        ((col(POSITION_COLUMN) - 1 + extracts_after) % num_partitions)
        .cast("int")
        .alias("task"),
    )
    partitioned_df = (
        contracts_df.select(*PUBLISHED_SCHEMA.names)
        .join(assignments_df, "contract_id")
        .repartitionById(num_partitions, "task")
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        desc("extracts_after"), *_SORT_COLUMNS
    ).select(*PUBLISHED_SCHEMA.names)
    sorted_df.write.option("maxRecordsPerFile", rows_per_extract).parquet(
        folder, compression="snappy"
    )
    return metrics["contracts"]


def _build_manifest(extracts_df: DataFrame) -> DataFrame:
    """Build a manifest with one row of statistics per scanned file."""
    file_name = concat(
        lit(f"{EXTRACTS_FOLDER}/"), extracts_df.metadataColumn("_metadata")["file_name"]
    )
    min_sort_key = F.min(struct(*_SORT_COLUMNS))
    max_sort_key = F.max(struct(*_SORT_COLUMNS))
    file_stats_df = extracts_df.groupBy("region", file_name.alias("file_name")).agg(
        count("*").alias("row_count"),
        sum_money("budget").alias("total_budget"),
        *[min_sort_key[name].alias(f"first_{name}") for name in _SORT_COLUMNS],
        *[max_sort_key[name].alias(f"last_{name}") for name in _SORT_COLUMNS],
        F.min("budget").alias("min_budget"),
        F.max("budget").alias("max_budget"),
        F.max("start_date").alias("latest_start"),
    )
    numbered_df = scan_in_order(
        file_stats_df,
        ["region"],
        [f"first_{name}" for name in _SORT_COLUMNS],
        place=running_sum(lit(1)),
    )
    return numbered_df.select(
        "region",
        col("place").cast("int").alias("extract_no"),
        *file_stats_df.columns[1:],
    )


def export_extracts(
    contracts_df: DataFrame, export_dir: str, rows_per_extract: int = ROWS_PER_EXTRACT
) -> DataFrame:
    """Split each region into files of up to ``rows_per_extract`` rows, sorted by category and ID; return the manifest.

    Raises ``GateFailure`` without writing a manifest if the written files are missing rows or core values. Fails if
    the folder already contains extracts, because a client may still be reading them.
    """
    if rows_per_extract < 1:
        raise ValueError("an extract holds at least one contract")
    folder = files.join(export_dir, EXTRACTS_FOLDER)
    row_count = _write_extracts(contracts_df, folder, rows_per_extract)
    written_df = scan_parquet(contracts_df.sparkSession, folder, PUBLISHED_SCHEMA)
    gates.check_export(written_df, CORE_COLUMNS, row_count)
    return write_dataset(
        _build_manifest(written_df), dataset_path(export_dir, MANIFEST_DATASET)
    )


def prune_manifest(manifest_df: DataFrame, selection: Selection) -> DataFrame:
    """Filter the manifest to files that may match the selection. Pruned files never contain a matching contract."""
    if selection.region is not None:
        manifest_df = manifest_df.filter(col("region") == selection.region)
    if selection.category is not None:
        manifest_df = manifest_df.filter(
            lit(selection.category).between(col("first_category"), col("last_category"))
        )
    if selection.scope == GLOBAL:
        return manifest_df
    if selection.budget_max is not None:
        manifest_df = manifest_df.filter(
            col("min_budget") <= Decimal(str(selection.budget_max)) * MILLION
        )
    if selection.date_from is not None:
        manifest_df = manifest_df.filter(col("latest_start") >= selection.date_from)
    return manifest_df.filter(
        col("max_budget") >= Decimal(str(selection.budget_min)) * MILLION
    )


@query
def export_browser_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the published contracts as small per-region files for browser download and return the manifest."""
    return export_extracts(
        load_published_from_parquet(spark, data_dir),
        output_dir or create_scratch_folder(spark, "extracts"),
    )
