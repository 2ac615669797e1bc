"""Storage layout, quality gates and readers for a data folder's published contracts.

Each publish creates a new *edition* under ``cleaned_dataset``. A single commit marker makes it current once it has
been written and validated, so a failure at any point leaves the previous edition in use. Merging deliveries into an
edition creates new *releases* of it.

If the folder has a published table, it is read directly with predicate pushdown and column pruning. If it has only
raw data, the same rows are derived on the fly, and any unpublishable row fails the query.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outlay.operators import gates
from outlay.plans.cleaning import clean_strict, latest_versions, read_raw_for_cleaning
from outlay.schemas import PUBLISHED_SCHEMA, UNKNOWN_CONTRACTOR
from outlay.sources import files
from outlay.sources.batch_table import BatchTable
from outlay.sources.workspace import checkpoint

PUBLISHED_DATASET = "cleaned_dataset"
FIRST_RELEASE = 0
# The published columns that must never be null.
CORE_COLUMNS = (
    "contract_id",
    "category",
    "status",
    "region",
    "province",
    "contractor",
    "budget",
    "amount_paid",
    "progress",
)

_EDITION_NAME_PATTERN = re.compile(r"edition-([0-9]{8})-[0-9a-f]+")


def contract_gates() -> list[gates.Gate]:
    """Return the quality gates that every release must pass."""
    return [
        *gates.check_not_null(CORE_COLUMNS),
        gates.check_positive("budget"),
        gates.check_unique("contract_id"),
    ]


def publishing_gates(source_row_count: int) -> list[gates.Gate]:
    """Return the quality gates that a table built from ``source_row_count`` rows must pass before it is published."""
    return [gates.check_row_bounds(source_row_count), *contract_gates()]


def _list_edition_names(spark: SparkSession, data_dir: str) -> list[re.Match]:
    """Return the regex matches for all edition folder names, including uncommitted ones, newest first."""
    names = files.list_names(spark, files.join(data_dir, PUBLISHED_DATASET))
    return list(filter(None, map(_EDITION_NAME_PATTERN.fullmatch, reversed(names))))


def _open_edition(spark: SparkSession, data_dir: str, name: str) -> BatchTable:
    folder = files.join(data_dir, PUBLISHED_DATASET, name)
    return BatchTable(
        spark, folder, PUBLISHED_SCHEMA, latest_versions, key="contract_id"
    )


def get_current_edition(spark: SparkSession, data_dir: str) -> BatchTable | None:
    """Return the latest committed edition, or None if nothing is published."""
    editions = (
        _open_edition(spark, data_dir, match[0])
        for match in _list_edition_names(spark, data_dir)
    )
    return next(
        (edition for edition in editions if edition.latest_version() is not None), None
    )


def create_next_edition(spark: SparkSession, data_dir: str) -> BatchTable:
    """Create a new edition, which becomes current as soon as its first release is committed."""
    edition_number = (
        max(
            (int(match[1]) for match in _list_edition_names(spark, data_dir)), default=0
        )
        + 1
    )
    return _open_edition(
        spark, data_dir, f"edition-{edition_number:08d}-{uuid.uuid4().hex[:12]}"
    )


def _require_current_edition(spark: SparkSession, data_dir: str) -> BatchTable:
    if (edition := get_current_edition(spark, data_dir)) is None:
        raise FileNotFoundError(
            f"{data_dir} holds no complete {PUBLISHED_DATASET}; publish the contracts first"
        )
    return edition


def read_current_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current release from its files. Raises if nothing is published."""
    return _require_current_edition(spark, data_dir).read()


def get_current_release_name(spark: SparkSession, data_dir: str) -> str:
    """Return a unique name for the current release. Raises if nothing is published."""
    edition = _require_current_edition(spark, data_dir)
    return f"{edition.folder.rpartition('/')[2]}-release-{edition.latest_version()}"


def get_release_folder(edition: BatchTable, release: int) -> str:
    """Return the folder for the datasets that are published together with the given release."""
    return files.join(edition.folder, f"release-{release}")


def get_current_release_folder(spark: SparkSession, data_dir: str) -> str:
    """Return :func:`get_release_folder` for the current release. Raises if nothing is published."""
    edition = _require_current_edition(spark, data_dir)
    return get_release_folder(edition, edition.latest_version())


def load_published_contracts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the given columns of the published contracts, or all columns by default."""
    columns = columns or PUBLISHED_SCHEMA.names
    if edition := get_current_edition(spark, data_dir):
        return edition.read().select(*columns)
    # Cleaning already satisfies every quality gate except those on the two amount columns.
    required_columns = list(dict.fromkeys([*columns, "budget", "amount_paid"]))
    contracts_df = clean_strict(
        read_raw_for_cleaning(spark, data_dir), required_columns
    )
    valid_condition = "budget > 0 AND amount_paid IS NOT NULL"
    error_message = "a contract has a budget or payment that cannot be published; see quality_gate_report"
    return contracts_df.filter(
        f"assert_true({valid_condition}, '{error_message}') IS NULL"
    ).select(*columns)


def load_published_for_reuse(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Like :func:`load_published_contracts`, but checkpoint rows derived from raw data for multi-pass jobs."""
    contracts_df = load_published_contracts(spark, data_dir, *columns)
    return (
        contracts_df
        if get_current_edition(spark, data_dir)
        else checkpoint(contracts_df)
    )


def load_published_from_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published table from Parquet files, as the dashboard does.

    If nothing is published, the cleaned rows are staged in scratch space and must pass the same quality gates, except
    that an empty table is returned rather than treated as an error.
    """
    if edition := get_current_edition(spark, data_dir):
        return edition.read()
    (staged_df, row_count), gate_results = gates.stage(
        clean_strict(read_raw_for_cleaning(spark, data_dir)), contract_gates()
    )
    if row_count:
        gates.raise_on_failure(gate_results)
    return staged_df


def filter_known_contractor(contracts_df: DataFrame) -> DataFrame:
    """Keep contracts with a known contractor."""
    return contracts_df.filter(col("contractor") != UNKNOWN_CONTRACTOR)


def filter_valid_working_period(contracts_df: DataFrame) -> DataFrame:
    """Keep contracts where both dates are non-null and the start date is on or before the completion date."""
    return contracts_df.filter(col("start_date") <= col("completion_date"))
