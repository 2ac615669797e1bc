from itertools import groupby

import pyarrow.parquet as pq
import pytest
from outlay.plans.extracts import export_extracts
from tests.builders import column, contract, published_table

# Covers more regions than shuffle partitions, a region with more extracts than tasks, and labels unsafe as file names.
CONTRACTS_PER_REGION = {
    "North": 61,
    "north": 6,
    "a/b?c": 1,
    "Pell'Anor": 4,
    **{f"Isle {number}": 2 for number in range(8)},
}
CONTRACTS = [
    contract(
        f"{number}-{region}",
        1_000_000 * (number + 1),
        region=region,
        category="ZÉA"[number % 3],
    )
    for region, contract_count in CONTRACTS_PER_REGION.items()
    for number in range(contract_count)
]


def test_empty_table_produces_empty_manifest(spark, tmp_path):
    assert export_extracts(published_table(spark), str(tmp_path)).isEmpty()
