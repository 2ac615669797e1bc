"""Schemas for the source and published tables, and placeholder labels for missing values."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# Missing-value placeholders in the published table, for mixed-case columns, uppercase columns and the contractor.
UNKNOWN = "Unknown"
UNKNOWN_LABEL = "UNKNOWN"
UNKNOWN_CONTRACTOR = "UNKNOWN CONTRACTOR"

# Label for a dimension that is unfiltered in a selection or aggregated over in a rollup.
ALL = "All"

# Terminal statuses in the published table: no further work is expected.
COMPLETED = "COMPLETED"
TERMINATED = "TERMINATED"


def build_struct(**fields: DataType) -> StructType:
    """Build a ``StructType`` with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


LOCATION_SCHEMA = build_struct(region=StringType(), province=StringType())

RAW_CONTRACTS_SCHEMA = build_struct(
    contractid=StringType(),
    description=StringType(),
    category=StringType(),
    status=StringType(),
    budget=DoubleType(),
    amountpaid=DoubleType(),
    progress=DoubleType(),
    location=LOCATION_SCHEMA,
    contractor=StringType(),
    startdate=DateType(),
    completiondate=DateType(),
    infrayear=StringType(),
    programname=StringType(),
    sourceoffunds=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)

PUBLISHED_SCHEMA = build_struct(
    contract_id=StringType(),
    description=StringType(),
    category=StringType(),
    status=StringType(),
    budget=MONEY,
    amount_paid=LongType(),
    progress=DoubleType(),
    region=StringType(),
    province=StringType(),
    contractor=StringType(),
    start_date=DateType(),
    completion_date=DateType(),
    infra_year=IntegerType(),
    program_name=StringType(),
    source_of_funds=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)

# Message envelope for a contract record in the feed: message ID, event time and publish time.
ENVELOPE_SCHEMA = build_struct(
    update_id=LongType(),
    reported_at=TimestampNTZType(),
    published_at=TimestampNTZType(),
)
CONTRACT_UPDATES_SCHEMA = StructType(
    ENVELOPE_SCHEMA.fields + RAW_CONTRACTS_SCHEMA.fields
)
REPORTS_SCHEMA = StructType(ENVELOPE_SCHEMA.fields + PUBLISHED_SCHEMA.fields)
# A contract's reports are ordered by event time, regardless of how late they were published.
REPORT_ORDER_COLUMNS = ("reported_at", "update_id")

SOURCE_TABLE_SCHEMAS = {
    "raw_contracts": RAW_CONTRACTS_SCHEMA,
    "contract_updates": CONTRACT_UPDATES_SCHEMA,
    "contract_details": build_struct(
        contractid=StringType(),
        remarks=StringType(),
        procurement=build_struct(
            procedure_name=StringType(),
            approved_budget=DoubleType(),
            award_date=DateType(),
        ),
        components=ArrayType(build_struct(task=StringType(), cost=DoubleType())),
    ),
    "csv_records": build_struct(record_id=LongType(), csv_text=StringType()),
    "category_labels": build_struct(
        label_id=LongType(), contractid=StringType(), curated_category=StringType()
    ),
    "region_features": build_struct(feature_id=LongType(), feature_json=StringType()),
    "dashboard_filters": build_struct(
        filter_id=LongType(),
        filter_scope=StringType(),
        region=StringType(),
        category=StringType(),
        budget_min=IntegerType(),
        budget_max=IntegerType(),
        progress_min=IntegerType(),
        progress_max=IntegerType(),
        date_from=DateType(),
    ),
}
