"""Tests for the physical plan properties that the jobs rely on at scale."""

import datetime
import re

import pytest

from outlay.plans import cleaning
from outlay.sources.tables import read_table

# The JVM does not JIT-compile methods above this bytecode size; interpreting them is several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def parse_scanned_columns(plan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


def test_light_cleaning_avoids_shuffle_and_pushes_down_filter(
    spark, small_dir, explain
):
    plan = explain(cleaning.clean_light_contracts(spark, small_dir))
    assert "Exchange" not in parse_plan_operators(plan)
    assert "GreaterThan(budget,0.0)" in plan


def test_strict_cleaning_shuffles_once_after_window_group_limit(
    spark, small_dir, explain
):
    operators = parse_plan_operators(
        explain(cleaning.clean_strict_contracts(spark, small_dir))
    )
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


@pytest.mark.parametrize(
    ("source", "clean"),
    [
        ("raw_contracts", cleaning.clean_strict),
        ("contract_updates", cleaning.valid_reports),
    ],
)
def test_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, small_dir, explain, configure, source, clean
):
    configure({"spark.sql.adaptive.enabled": "false"})
    generated_code = explain(clean(read_table(spark, small_dir, source)), "codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < MAX_COMPILED_METHOD_BYTES
    )
