"""Projections, row filters and small reshaping helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, first, inline, lit
from pyspark.sql.types import StructType

from outlay.functions.text import is_missing


def top_level(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def flatten_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select columns using a target-to-source mapping. A source such as ``location.region`` extracts a struct field."""
    return df.select(
        *[col(source).alias(name) for name, source in column_mapping.items()]
    )


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is greater than 0. Drops nulls but keeps NaN, which Spark orders above all numbers."""
    return df.filter(col(column) > 0)


def filter_valid_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null or blank."""
    return df.filter(~is_missing(col(key)))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null."""
    return df.filter(col(column).isNotNull())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_row_tables(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row. Inputs run in parallel, without a join."""
    unioned_df = union_by_name(dfs)
    return unioned_df.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned_df.columns]
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, evaluating it needs no Python worker."""
    structs = [F.struct(*map(lit, row)) for row in rows]
    if not structs:
        return spark.createDataFrame([], schema)
    row_type = StructType.fromDDL(schema)
    return spark.range(0, 1, 1, 1).select(
        inline(array(*[struct.cast(row_type) for struct in structs]))
    )
