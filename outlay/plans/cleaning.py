"""Light and strict cleaning of raw contracts, and cleaning of progress reports.

*Light* cleaning normalizes values and keeps duplicate contracts; it feeds the summary tables. *Strict* cleaning fills
missing values and deduplicates by contract; it feeds the published table. Their totals differ by design.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache
from types import MappingProxyType

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, when
from pyspark.sql.types import StringType, StructField

from outlay.functions.numbers import (
    is_finite,
    is_positive_money,
    parse_year,
    round_or_zero,
    to_money,
    to_whole_amount,
    year_with_fallback,
)
from outlay.functions.text import (
    blank_to_null,
    normalize_label,
    fill_label,
    is_missing,
    strip_suffix,
    trim_spaces,
)
from outlay.operators.ranking import dedup_latest
from outlay.operators.shaping import filter_positive, filter_valid_key, flatten_rename
from outlay.registry import query
from outlay.schemas import (
    ENVELOPE_SCHEMA,
    LOCATION_SCHEMA,
    PUBLISHED_SCHEMA,
    RAW_CONTRACTS_SCHEMA,
    UNKNOWN,
    UNKNOWN_CONTRACTOR,
    UNKNOWN_LABEL,
)
from outlay.sources.tables import read_table, repartition_if_unsplittable

# Maps each cleaned column to its source field in a raw record.
RAW_COLUMN_MAPPING = {
    "contract_id": "contractid",
    "description": "description",
    "category": "category",
    "status": "status",
    "budget": "budget",
    "amount_paid": "amountpaid",
    "progress": "progress",
    "region": "location.region",
    "province": "location.province",
    "contractor": "contractor",
    "start_date": "startdate",
    "completion_date": "completiondate",
    "infra_year": "infrayear",
    "program_name": "programname",
    "source_of_funds": "sourceoffunds",
    "latitude": "latitude",
    "longitude": "longitude",
}

# Raw province values name a district engineering office and end with this abbreviation.
OFFICE_SUFFIX = "DEO"
PROGRESS_DECIMALS = 2


def require_contract_columns(source_df: DataFrame) -> None:
    """Raise ``ValueError`` if any raw contract column is missing. Names are matched case-insensitively."""
    if missing_columns := [
        name
        for name in RAW_CONTRACTS_SCHEMA.names
        if name not in map(str.lower, source_df.columns)
    ]:
        raise ValueError(f"the source lacks the contract columns {missing_columns}")


def conform_to_raw_schema(source_df: DataFrame) -> DataFrame:
    """Cast a source to the raw schema. Names are case-insensitive, and ``location`` may be a JSON string, as in CSV."""
    require_contract_columns(source_df)
    source_types = {field.name.lower(): field.dataType for field in source_df.schema}

    def conform_column(field: StructField) -> Column:
        column = col(field.name)
        if field.dataType != LOCATION_SCHEMA:
            return column.cast(field.dataType)
        return (
            from_json(column, LOCATION_SCHEMA)
            if isinstance(source_types[field.name], StringType)
            else column
        )

    return source_df.select(
        *[conform_column(field).alias(field.name) for field in RAW_CONTRACTS_SCHEMA]
    )


def clean_light(raw: DataFrame) -> DataFrame:
    """Flatten and normalize rows with a positive budget. Requires no shuffle, so it also works on streams."""
    label_columns = (
        "category",
        "status",
        "contractor",
        "program_name",
        "source_of_funds",
    )
    cleaned_exprs = {name: blank_to_null(col(name)) for name in label_columns} | {
        "infra_year": parse_year(col("infra_year"))
    }
    return flatten_rename(
        filter_positive(raw, "budget"), RAW_COLUMN_MAPPING
    ).withColumns(cleaned_exprs)


def normalized_contract_id() -> Column:
    """Return the trimmed ``contractid`` as the published ``contract_id``, or an empty string if it is missing."""
    return coalesce(trim_spaces(col("contractid")), lit("")).alias("contract_id")


def published_column_exprs() -> Mapping[str, Column]:
    """Return the raw-to-published column expressions. Amounts that cannot be cast become null and fail a quality gate."""
    return _cached_published_column_exprs(SparkSession.active().sparkContext)


@lru_cache(maxsize=1)
def _cached_published_column_exprs(_context: SparkContext) -> Mapping[str, Column]:
    """Build the expressions once per SparkContext, since constructing them takes hundreds of JVM calls."""
    raw_columns = {name: col(source) for name, source in RAW_COLUMN_MAPPING.items()}
    cleaned_exprs = raw_columns | {
        "contract_id": normalized_contract_id(),
        "description": blank_to_null(raw_columns["description"]),
        "category": normalize_label(raw_columns["category"], UNKNOWN_LABEL),
        "status": normalize_label(raw_columns["status"], UNKNOWN_LABEL),
        "budget": to_money(raw_columns["budget"]),
        "amount_paid": to_whole_amount(raw_columns["amount_paid"]),
        "progress": round_or_zero(raw_columns["progress"], PROGRESS_DECIMALS),
        "region": fill_label(raw_columns["region"], UNKNOWN),
        "province": strip_suffix(raw_columns["province"], OFFICE_SUFFIX, UNKNOWN),
        "contractor": normalize_label(raw_columns["contractor"], UNKNOWN_CONTRACTOR),
        "infra_year": year_with_fallback(
            raw_columns["infra_year"],
            raw_columns["start_date"],
            raw_columns["completion_date"],
        ),
        "program_name": fill_label(raw_columns["program_name"], UNKNOWN),
        "source_of_funds": fill_label(raw_columns["source_of_funds"], UNKNOWN),
    }
    return MappingProxyType(
        {name: column.alias(name) for name, column in cleaned_exprs.items()}
    )


def filter_publishable_versions(raw: DataFrame) -> DataFrame:
    """Keep rows with a positive budget and a valid key.

    Runs before deduplication so that a newer invalid version cannot replace an older valid one.
    """
    return filter_valid_key(filter_positive(raw, "budget"), "contractid")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate cleaned contracts, keeping the version with the latest completion date."""
    return dedup_latest(versions, "contract_id", "completion_date")


def clean_strict(raw: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return one fully cleaned row per contract in the published schema. Requires one shuffle.

    Passing only the required ``columns`` gives the same values at a lower cost. Ties between versions are broken in
    column order, so columns after the last requested one cannot affect the result and are pruned.
    """
    columns = list(columns) or PUBLISHED_SCHEMA.names
    last_column_index = max(map(PUBLISHED_SCHEMA.names.index, columns))
    dedup_columns = dict.fromkeys(
        [*PUBLISHED_SCHEMA.names[: last_column_index + 1], "completion_date"]
    )
    versions_df = filter_publishable_versions(raw).select(
        *map(published_column_exprs().get, dedup_columns)
    )
    return latest_versions(versions_df).select(*columns)


def _report_rejection_reason() -> Column:
    """Return the rejection reason for a feed row, or null if the row is valid."""
    return (
        when(is_missing(col("contractid")), "missing_key")
        .when(col("budget").isNull(), "missing_budget")
        .when(~is_positive_money(col("budget")), "unusable_budget")
        .when(to_whole_amount(col("amountpaid")).isNull(), "unusable_amount_paid")
        .when(~is_finite(col("progress") * 10**PROGRESS_DECIMALS), "unusable_progress")
    )


def valid_reports(updates: DataFrame) -> DataFrame:
    """Return valid feed rows, cleaned like published contracts. Redelivered rows are not deduplicated."""
    return updates.filter(_report_rejection_reason().isNull()).select(
        *ENVELOPE_SCHEMA.names, *published_column_exprs().values()
    )


def get_invalid_reports(updates: DataFrame) -> DataFrame:
    """Return invalid feed rows with their original values and a rejection ``reason`` column."""
    return updates.withColumn("reason", _report_rejection_reason()).filter(
        col("reason").isNotNull()
    )


def deduplicate_valid_reports(updates: DataFrame, *columns: str) -> DataFrame:
    """Select ``update_id`` and ``columns`` from valid reports and drop duplicates. Supports batch and streaming."""
    return valid_reports(updates).select("update_id", *columns).distinct()


def read_raw_for_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw contracts, repartitioning unsplittable input so that cleaning can use all cores."""
    return repartition_if_unsplittable(read_table(spark, data_dir, "raw_contracts"))


@query
def clean_light_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lightly cleaned rows that feed the summary tables, including duplicates."""
    return clean_light(read_table(spark, data_dir, "raw_contracts"))


@query
def clean_strict_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that would be published, without running quality gates or writing output."""
    return clean_strict(read_raw_for_cleaning(spark, data_dir))
