"""Data quality audits of raw sources before cleaning. Findings are reported and never fail the job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, element_at, lit

from outlay.operators import profiling
from outlay.operators.shaping import combine_single_row_tables, union_by_name
from outlay.plans.landing import raw_candidates
from outlay.plans.publishing import lay_out_csv_export
from outlay.registry import query
from outlay.schemas import RAW_CONTRACTS_SCHEMA
from outlay.sources import csv
from outlay.sources.tables import (
    choose_source,
    dataset_path,
    read_table,
    scan_parquet,
    scan_unconverted,
)

BUSINESS_KEY = "contractid"
AUXILIARY_TABLES = (
    "contract_details",
    "contract_updates",
    "lineitem",
    "documents",
    "embeddings",
)

_MISSING_VALUE_METRICS = ("null_count", "blank_count")
_DUPLICATE_METRICS = ("duplicate_rows", "duplicate_keys")


def audit_csv(csv_df: DataFrame, key: str = BUSINESS_KEY) -> DataFrame:
    """Audit CSV records as strings and report the narrowest type that fits all values of each column.

    A numeric or date column inferred as ``string`` contains at least one unparseable value. Records with malformed
    quoting or the wrong number of fields are counted only in ``skipped_records``.
    """
    well_formed_df = csv.filter_well_formed_records(csv_df)
    inferred_types = lit(
        [
            profiling.type_name(field.dataType)
            for field in csv.infer_schema(well_formed_df)
        ]
    )
    return profiling.audit(well_formed_df, key).withColumns(
        {
            "column_type": element_at(inferred_types, col("column_position")),
            "skipped_records": csv_df.agg(count(csv.MALFORMED_COLUMN)).scalar(),
        }
    )


def audit_source(
    spark: SparkSession,
    raw_dir: str,
    source: str | None = None,
    key: str = BUSINESS_KEY,
) -> DataFrame:
    """Audit ``source``, defaulting to the CSV in ``raw_dir`` if present and to its Parquet dataset otherwise."""
    source_df = scan_unconverted(
        spark, choose_source(spark, source, raw_candidates(raw_dir))
    )
    return (
        audit_csv(source_df, key)
        if csv.is_raw_csv(source_df)
        else profiling.audit(source_df, key)
    )


def audit_tables(tables: Mapping[str, DataFrame], key: str = BUSINESS_KEY) -> DataFrame:
    """Audit multiple tables of any schema and union the results, labeled by ``table_name``."""
    return union_by_name(
        profiling.audit(df, key).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )


@query
def audit_raw_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type and missing values of each raw column, plus duplicate row and key counts."""
    report_df = audit_source(spark, data_dir)
    return report_df.select(
        "column_name",
        "column_type",
        *_MISSING_VALUE_METRICS,
        "null_pct",
        "total_rows",
        *_DUPLICATE_METRICS,
    )


@query
def audit_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the data folder's CSV export, inferring types from all of its records."""
    path, rejected_df = lay_out_csv_export(spark, data_dir)
    skipped_count = (
        col("skipped_records") + rejected_df.agg(count("*")).scalar()
    ).alias("skipped_records")
    report_df = audit_csv(csv.scan_fields(spark, path, RAW_CONTRACTS_SCHEMA.names))
    return report_df.select(
        "column_name",
        "column_type",
        *_MISSING_VALUE_METRICS,
        "total_rows",
        skipped_count,
        *_DUPLICATE_METRICS,
    )


@query
def audit_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five auxiliary tables, which contain arrays, structs, timestamps and long strings."""
    report_df = audit_tables(
        {
            name: scan_parquet(spark, dataset_path(data_dir, name))
            for name in AUXILIARY_TABLES
        }
    )
    return report_df.select(
        "table_name",
        "column_name",
        "column_position",
        *_MISSING_VALUE_METRICS,
        "total_rows",
        *_DUPLICATE_METRICS,
    )


@query
def raw_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report only the raw columns with nulls or blanks. This part of the audit does not shuffle input rows."""
    return profiling.profile_missing(read_table(spark, data_dir, "raw_contracts"))


@query
def raw_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the raw table's row count and its counts of distinct and duplicate rows and keys."""
    raw_df = read_table(spark, data_dir, "raw_contracts")
    return combine_single_row_tables(
        profiling.profile_row_count(raw_df),
        profiling.profile_duplicate_rows(raw_df),
        profiling.profile_duplicate_keys(raw_df, BUSINESS_KEY),
    )


@query
def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column in a single pass, without shuffling input rows."""
    return profiling.estimate_cardinalities(
        read_table(spark, data_dir, "raw_contracts")
    )
