import datetime
import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, to_json

from outlay.plans import cleaning
from outlay.schemas import PUBLISHED_SCHEMA
from outlay.sources.tables import read_table
from tests.builders import column, contract, feed_table, raw_contract, raw_table, update
from tests.comparison import assert_same_rows

EARLIER = datetime.date(2020, 1, 1)
LATER = datetime.date(2021, 1, 1)

# Each case is (raw row overrides, output column, expected clean_light value, expected clean_strict value).
COLUMN_RULES = [
    ({"description": " "}, "description", " ", None),
    ({"category": " roads\xa0"}, "category", "roads", "ROADS"),
    ({"category": ""}, "category", None, "UNKNOWN"),
    ({"status": "\t"}, "status", "\t", "\t"),
    ({"budget": 1.005}, "budget", 1.005, Decimal("1.00")),
    ({"amountpaid": None}, "amount_paid", None, 0),
    ({"amountpaid": 2.5}, "amount_paid", 2.5, 2),
    ({"progress": None}, "progress", None, 0),
    ({"progress": 0.125}, "progress", 0.125, 0.13),
    ({"location": None}, "province", None, "Unknown"),
    ({"location": {"region": ""}}, "region", "", "Unknown"),
    ({"location": {"province": " North DEO"}}, "province", " North DEO", "North"),
    ({"contractor": None}, "contractor", None, "UNKNOWN CONTRACTOR"),
    ({"infrayear": " 2019.0 "}, "infra_year", 2019, 2019),
    ({"infrayear": "FY19"}, "infra_year", None, 2021),
    ({"infrayear": None, "startdate": None}, "infra_year", None, 2022),
    (
        {"infrayear": None, "startdate": None, "completiondate": None},
        "infra_year",
        None,
        None,
    ),
    ({"programname": " "}, "program_name", None, "Unknown"),
    ({"sourceoffunds": "Levy "}, "source_of_funds", "Levy", "Levy"),
]


def test_clean_strict_maps_valid_row_to_published_schema(spark):
    published_df = cleaning.clean_strict(raw_table(spark, raw_contract(" A")))
    assert published_df.schema.simpleString() == PUBLISHED_SCHEMA.simpleString()
    assert published_df.first().asDict() == contract()


def test_light_and_strict_cleaning_apply_their_column_rules(spark):
    raw_df = raw_table(
        spark, *[raw_contract(str(n), **rule[0]) for n, rule in enumerate(COLUMN_RULES)]
    )
    light_by_id = {
        row.contract_id: row for row in cleaning.clean_light(raw_df).collect()
    }
    strict_by_id = {
        row.contract_id: row for row in cleaning.clean_strict(raw_df).collect()
    }
    for n, (overrides, column_name, *expected) in enumerate(COLUMN_RULES):
        assert [
            light_by_id[str(n)][column_name],
            strict_by_id[str(n)][column_name],
        ] == expected, overrides


def test_both_cleaning_modes_require_positive_budget_but_only_strict_requires_unique_key(
    spark,
):
    invalid_budget_rows = [
        raw_contract("B", budget=budget) for budget in (None, 0.0, -1.0)
    ]
    raw_df = raw_table(
        spark, *map(raw_contract, ["A", " A", "a", None, "  "]), *invalid_budget_rows
    )
    assert column(cleaning.clean_light(raw_df), "contract_id") == [
        "A",
        " A",
        "a",
        None,
        "  ",
    ]
    assert sorted(column(cleaning.clean_strict(raw_df), "contract_id")) == ["A", "a"]


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        ({"completiondate": LATER}, {"completiondate": EARLIER}),
        ({"completiondate": EARLIER}, {"completiondate": None}),
        ({"completiondate": EARLIER}, {"completiondate": LATER, "budget": 0.0}),
        ({"description": "a", "budget": 9.0}, {"description": " b", "budget": 1.0}),
        ({"description": "z"}, {"description": ""}),
        ({"description": "Ａ"}, {"description": "😀"}),
    ],
    ids=[
        "latest",
        "null date last",
        "usable first",
        "cleaned columns in order",
        "null text last",
        "by code point",
    ],
)
def test_clean_strict_deduplicates_contract_versions_by_precedence(
    spark, winner, loser
):
    raw_df = raw_table(
        spark,
        raw_contract(longitude=1.0, **loser),
        raw_contract(longitude=2.0, **winner),
    )
    assert column(cleaning.clean_strict(raw_df), "longitude") == [2.0]


@pytest.mark.parametrize(
    "columns", [["contract_id"], ["budget", "category"], ["contract_id", "infra_year"]]
)
def test_column_pruning_and_repartitioning_preserve_values(spark, awkward_dir, columns):
    raw_df = read_table(spark, awkward_dir, "raw_contracts")
    expected = cleaning.clean_strict(raw_df).select(*columns).collect()
    assert_same_rows(
        cleaning.clean_strict(raw_df.repartition(5), columns).collect(), expected
    )


def test_conform_to_raw_schema_matches_by_name_regardless_of_case_types_and_extra_columns(
    spark,
):
    raw_df = raw_table(spark, raw_contract())
    source_df = raw_df.withColumns(
        {
            "location": to_json("location"),
            "budget": col("budget").cast("int"),
            "x": lit(1),
        }
    )
    assert (
        cleaning.conform_to_raw_schema(
            source_df.withColumnRenamed("contractid", "contractId")
        ).collect()
        == raw_df.collect()
    )
    with pytest.raises(ValueError, match="budget"):
        cleaning.conform_to_raw_schema(raw_df.drop("budget"))


def test_feed_rows_are_either_valid_or_rejected_with_reason(spark):
    invalid_cases = [
        ({"contractid": "\u3000"}, "missing_key"),
        ({"budget": None}, "missing_budget"),
        *[
            ({"budget": budget}, "unusable_budget")
            for budget in (0.004, -1.0, 1e16, math.nan)
        ],
        *[({"amountpaid": paid}, "unusable_amount_paid") for paid in (1e19, math.nan)],
        *[
            ({"progress": progress}, "unusable_progress")
            for progress in (-math.inf, math.nan)
        ],
    ]
    valid_report = update(99, budget=0.005, amountpaid=None, progress=None)
    feed_df = feed_table(
        spark,
        valid_report,
        *[update(n, **overrides) for n, (overrides, _) in enumerate(invalid_cases)]
    )
    assert column(cleaning.valid_reports(feed_df), "update_id") == [99]
    assert column(cleaning.get_invalid_reports(feed_df), "reason") == [
        reason for _, reason in invalid_cases
    ]
