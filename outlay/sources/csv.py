"""Read and write CSV files with a header, where double-quoted fields may contain delimiters, quotes and line breaks.

Fields are read as strings and cast afterwards, because Spark's built-in parsing is too lenient for an audit:
it parses ``1d`` and ``NaN`` as numbers and ``2023-1-5`` as a date, and it accepts invalid quoting.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    assert_true,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from outlay.functions.numbers import DECIMAL_PATTERN
from outlay.functions.text import is_json_object, concat_matching_names
from outlay.operators.shaping import top_level
from outlay.sources.csv_records import Grammar, scan_records

DELIMITERS = (",", ";", "\t", "|")
# Holds (csv_text, reason) for records with invalid quoting or the wrong field count; null otherwise.
MALFORMED_COLUMN = "_malformed"
# Candidate types for schema inference, in order of preference. The fallback is string.
INFERRED_TYPES = (LongType(), DoubleType(), DateType())

_BYTE_ORDER_MARK = "﻿"
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def write_records(
    df: DataFrame, text_col: str, header: Sequence[str], output_dir: str
) -> DataFrame:
    """Write preformatted records as CSV files with a header, one per partition, and return the skipped rows.

    Malformed records are written too, unless a reader could not determine their boundaries: empty records, and
    records with invalid quoting that contain an unclosed quote or a line break.
    """
    record, grammar = col(text_col), Grammar()
    is_writable = (record != "") & (
        grammar.is_sound(record) | ~(record.rlike(r"[\r\n]") | grammar.opens(record))
    )
    is_first_row = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    lines_df = df.filter(is_writable).select(
        concat_ws("\n", when(is_first_row, ",".join(header)), text_col)
    )
    lines_df.write.option("maxRecordsPerFile", 0).text(output_dir)
    return df.filter(~is_writable)


def _detect_delimiter(spark: SparkSession, path: str) -> str:
    """Return the most frequent of :data:`DELIMITERS` in the header, ignoring quoted text."""
    first_line = spark.read.text(path).first()
    header = re.sub(r'"[^"]*"', "", first_line.value) if first_line else ""
    return max(DELIMITERS, key=header.count)


def scan_fields(
    spark: SparkSession, path: str, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Read all fields as strings and add :data:`MALFORMED_COLUMN`. The result is materialized to avoid reparsing.

    Column names and the delimiter come from the header. If ``column_names`` is given, the header is skipped and the
    delimiter is assumed to be a comma.
    """
    grammar = Grammar() if column_names else Grammar(_detect_delimiter(spark, path))
    if not column_names:
        header_df = spark.read.csv(
            path, sep=grammar.delimiter, header=True, multiLine=True, escape='"'
        )
        column_names = [
            name.removeprefix(_BYTE_ORDER_MARK) for name in header_df.columns
        ]
    field_cols = [
        col("fields")[position].alias(name)
        for position, name in enumerate(column_names)
    ]
    malformed_col = when(isnotnull("reason"), struct("csv_text", "reason")).alias(
        MALFORMED_COLUMN
    )
    return scan_records(spark, path, grammar, len(column_names)).select(
        *field_cols, malformed_col
    )


def is_raw_csv(df: DataFrame) -> bool:
    """Return whether ``df`` holds untyped CSV records, as produced by :func:`scan_fields`."""
    return MALFORMED_COLUMN in df.columns


def filter_well_formed_records(raw_df: DataFrame) -> DataFrame:
    """Return the records from :func:`scan_fields` that have valid quoting and the expected field count."""
    return raw_df.filter(col(MALFORMED_COLUMN).isNull()).drop(MALFORMED_COLUMN)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null unless it strictly matches that type's format."""
    match data_type:
        case LongType():
            return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))
        case DoubleType():
            return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast(data_type))
        case DateType():
            return when(
                text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                text.try_cast(data_type),
            )
        case StructType():
            return when(is_json_object(text), from_json(text, data_type))
    return text.try_cast(data_type)


def _type_mismatch_conditions(schema: StructType) -> dict[str, Column]:
    """Map each non-string column to a condition that is true when a non-null value fails to parse."""
    return {
        field.name: top_level(field.name).isNotNull()
        & parse_field(top_level(field.name), field.dataType).isNull()
        for field in schema
        if field.dataType != StringType()
    }


def infer_schema(df: DataFrame) -> StructType:
    """Infer each string column's type as the first of :data:`INFERRED_TYPES` that parses all its non-null values."""
    values_df = df.select(
        posexplode(array(*map(top_level, df.columns))).alias("position", "value")
    )
    checks = [
        bool_and(parse_field(col("value"), data_type).isNotNull())
        for data_type in INFERRED_TYPES
    ]
    checks_df = (
        values_df.filter(col("value").isNotNull())
        .groupBy("position")
        .agg(array(*checks).alias("fits"))
    )
    inferred = {
        row.position: INFERRED_TYPES[row.fits.index(True)]
        for row in checks_df.collect()
        if any(row.fits)
    }
    return StructType(
        [
            StructField(name, inferred.get(i, StringType()))
            for i, name in enumerate(df.columns)
        ]
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *[
            parse_field(top_level(field.name), field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _to_csv_text(raw_df: DataFrame) -> Column:
    """Serialize a record from :func:`scan_fields` back to CSV text."""

    def quote_if_needed(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'(?U)[",\r\n]|\A\s|\s\z'), quoted).otherwise(
            coalesce(text, lit(""))
        )

    values = array(
        *[top_level(name) for name in raw_df.columns if name != MALFORMED_COLUMN]
    )
    return coalesce(
        col(MALFORMED_COLUMN)["csv_text"],
        array_join(transform(values, quote_if_needed), ","),
    )


def split_malformed(
    raw_df: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Split :func:`scan_fields` output into valid records cast to ``schema`` and invalid ones as (csv_text, reason)."""
    bad_cols = concat_matching_names(_type_mismatch_conditions(schema))
    reason = coalesce(
        col(MALFORMED_COLUMN)["reason"],
        concat(lit("unreadable "), nullif(bad_cols, lit(""))),
    )
    invalid_df = raw_df.filter(reason.isNotNull()).select(
        _to_csv_text(raw_df).alias("csv_text"), reason.alias("reason")
    )
    return _cast_to_schema(raw_df.filter(reason.isNull()), schema), invalid_df


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the columns in ``schema`` by header name or, without a schema, infer all column types from every record.

    A malformed record fails the read to prevent silent data loss; use :func:`split_malformed` to quarantine it instead.
    """
    raw_df = scan_fields(spark, path)
    type_mismatches = _type_mismatch_conditions(schema or StructType()).values()
    is_malformed = array_contains(
        array(col(MALFORMED_COLUMN).isNotNull(), *type_mismatches), True
    )
    schema = schema or infer_schema(filter_well_formed_records(raw_df))
    error_message = concat(lit("malformed CSV record: "), _to_csv_text(raw_df))
    return _cast_to_schema(
        raw_df.filter(assert_true(~is_malformed, error_message).isNull()), schema
    )
