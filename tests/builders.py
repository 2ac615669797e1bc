"""Test data builders. Each row builder returns a synthetic row with typical defaults that tests can override."""

from __future__ import annotations

import datetime
import json
from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outlay.schemas import (
    CONTRACT_UPDATES_SCHEMA,
    PUBLISHED_SCHEMA,
    RAW_CONTRACTS_SCHEMA,
    SOURCE_TABLE_SCHEMAS,
)

FEED_START = datetime.datetime(2025, 7, 1)


def raw_contract(contractid: str | None = "A", **changes: object) -> dict:
    return {
        "contractid": contractid,
        "description": "Repair of bypass road",
        "category": "Roads",
        "status": "On-Going",
        "budget": 1_000_000.0,
        "amountpaid": 400_000.0,
        "progress": 40.0,
        "location": {"region": "North", "province": "Upland 1st DEO"},
        "contractor": "Acme Works (1)",
        "startdate": datetime.date(2021, 3, 1),
        "completiondate": datetime.date(2022, 3, 1),
        "infrayear": "2021",
        "programname": "Core Plan",
        "sourceoffunds": "General Budget",
        "latitude": 15.0,
        "longitude": 150.0,
    } | changes


def contract(
    contract_id: str = "A", budget: int | str = 1_000_000, **changes: object
) -> dict:
    """Build the published equivalent of a :func:`raw_contract` row."""
    return {
        "contract_id": contract_id,
        "description": "Repair of bypass road",
        "category": "ROADS",
        "status": "ON-GOING",
        "budget": Decimal(budget),
        "amount_paid": 400_000,
        "progress": 40.0,
        "region": "North",
        "province": "Upland 1st",
        "contractor": "ACME WORKS (1)",
        "start_date": datetime.date(2021, 3, 1),
        "completion_date": datetime.date(2022, 3, 1),
        "infra_year": 2021,
        "program_name": "Core Plan",
        "source_of_funds": "General Budget",
        "latitude": 15.0,
        "longitude": 150.0,
    } | changes


def feed_timestamp(day: float) -> datetime.datetime:
    return FEED_START + datetime.timedelta(days=day)


def update(update_id: int, day: float = 0, delay: float = 0, **changes: object) -> dict:
    """Build a contract update reported ``day`` days after ``FEED_START`` and published ``delay`` days later."""
    envelope = {
        "update_id": update_id,
        "reported_at": feed_timestamp(day),
        "published_at": feed_timestamp(day + delay),
    }
    return envelope | raw_contract(**changes)


def saved_filter(filter_id: int, **changes: object) -> dict:
    return {
        "filter_id": filter_id,
        "filter_scope": "global",
        "region": "All",
        "category": "All",
        "budget_min": 0,
        "budget_max": 1000,
        "progress_min": 0,
        "progress_max": 100,
        "date_from": None,
    } | changes


def square(west: float, south: float, side: float) -> list[list[float]]:
    east, north = west + side, south + side
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def feature(
    feature_id: int, region: str | None, prov: str | None, *polygons: list
) -> dict:
    """Build a GeoJSON feature row. The geometry is a Polygon for one polygon, a MultiPolygon for several, else null."""
    geometry = {"type": "MultiPolygon", "coordinates": polygons} if polygons else None
    if len(polygons) == 1:
        geometry = {"type": "Polygon", "coordinates": polygons[0]}
    properties = {"region": region, "prov": prov, "psgc": 9_000_000_000 + feature_id}
    feature_json = json.dumps(
        {"type": "Feature", "properties": properties, "geometry": geometry}
    )
    return {"feature_id": feature_id, "feature_json": feature_json}


def csv_line(record: Mapping[str, object], delimiter: str = ",") -> str:
    def format_field(value: object) -> str:
        text = (
            json.dumps(value)
            if isinstance(value, dict)
            else "" if value is None else str(value)
        )
        needs_quotes = any(character in text for character in f'{delimiter}"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return delimiter.join(map(format_field, record.values()))


def _arrow_table(
    rows: Iterable[Mapping | tuple], schema: StructType | None
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema and to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(rows, schema), schema)


def raw_table(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, rows, RAW_CONTRACTS_SCHEMA)


def published_table(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, rows, PUBLISHED_SCHEMA)


def feed_table(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, rows, CONTRACT_UPDATES_SCHEMA)


def detail_table(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, rows, SOURCE_TABLE_SCHEMAS["contract_details"])


def write_parquet(
    path: Path,
    rows: Iterable[Mapping],
    schema: StructType | None = RAW_CONTRACTS_SCHEMA,
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(rows, schema), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table to ``<name>.parquet`` in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        write_parquet(
            data_dir / f"{name}.parquet", rows, SOURCE_TABLE_SCHEMAS.get(name)
        )
    return str(data_dir)


def get_compression_codecs(dataset: Path) -> set[str]:
    """Return the compression codecs used by the non-empty part files of a Parquet dataset."""
    footers = map(pq.read_metadata, dataset.rglob("part-*"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def column(df: DataFrame, col: Column | str) -> list:
    """Collect a column's values into a list, preserving row order."""
    return [row[0] for row in df.select(col).collect()]


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str,
) -> list:
    """Apply a column function to the values and collect the results."""
    return column(
        table(spark, [(value,) for value in values], f"value {data_type}"),
        function(F.col("value")),
    )


def index_by_key(df: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Map each key to its value, or to a tuple when there are several value columns. Keys must be unique."""
    rows = df.select(key_col, *value_cols).collect()
    result = {
        row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(result) == len(rows), f"{key_col} repeats"
    return result
