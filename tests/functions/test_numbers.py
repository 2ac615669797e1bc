import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, lit

from outlay.functions import numbers
from tests.builders import column, evaluate_column_function, table

INVALID_AMOUNTS = [math.nan, math.inf, -math.inf, 1e19]


def test_to_money_scales_as_double_then_rounds_half_away_from_zero(spark):
    amounts = evaluate_column_function(
        spark, numbers.to_money, [1.005, 0.125, -0.125, 0.004, 9e15, None], "double"
    )
    assert amounts == [
        Decimal("1.00"),
        Decimal("0.13"),
        Decimal("-0.13"),
        0,
        9 * 10**15,
        None,
    ]


def test_non_finite_and_overflowing_amounts_become_null(spark):
    assert set(
        evaluate_column_function(
            spark, numbers.to_money, [*INVALID_AMOUNTS, 1e16], "double"
        )
    ) == {None}
    assert set(
        evaluate_column_function(
            spark, numbers.to_whole_amount, INVALID_AMOUNTS, "double"
        )
    ) == {None}


def test_is_positive_money_is_consistent_with_to_money(spark):
    boundary_values = [
        math.nextafter(bound, towards)
        for bound in (0.005, 1e16)
        for towards in (0, bound, math.inf)
    ]
    amounts = [*boundary_values, *INVALID_AMOUNTS, 0.0, -1.0, 1.0]
    expected = [
        money is not None and money > 0
        for money in evaluate_column_function(
            spark, numbers.to_money, amounts, "double"
        )
    ]
    assert (
        evaluate_column_function(spark, numbers.is_positive_money, amounts, "double")
        == expected
    )


@given(
    st.lists(
        st.floats(-1e17, 1e17) | st.integers(-999, 999).map(lambda n: n + 0.5),
        min_size=30,
    )
)
def test_round_half_away_matches_decimal_rounding(spark, values):
    values = [*values, math.nextafter(0.5, 0)]
    expected = [
        float(Decimal(value).to_integral_value(ROUND_HALF_UP)) for value in values
    ]
    assert (
        evaluate_column_function(spark, numbers.round_half_away, values, "double")
        == expected
    )


def test_to_whole_amount_rounds_half_to_even_and_fills_null_with_zero(spark):
    assert evaluate_column_function(
        spark, numbers.to_whole_amount, [None, 2.5, 2.7, 3.5, -2.5], "double"
    ) == [0, 2, 3, 4, -2]


def test_round_or_zero_normalizes_negative_zero_and_does_not_clamp(spark):
    results = evaluate_column_function(
        spark,
        lambda value: numbers.round_or_zero(value, 2),
        [None, 0.125, 120.0, -0.004],
        "double",
    )
    assert list(map(str, results)) == ["0.0", "0.13", "120.0", "0.0"]


def test_parse_year_accepts_decimal_strings_and_returns_null_for_invalid_input(spark):
    valid_years = {
        "2021": 2021,
        " 2021\t": 2021,
        "2021.0": 2021,
        "2021.5": 2022,
        "-0.5": -1,
        "2e3": 2000,
        "0": 0,
    }
    invalid_years = [
        "FY21",
        "2021-21",
        "",
        "\xa02021",
        "2147483648",
        "9" * 50,
        "1e999",
        "NaN",
        "٢٠٢١",
        None,
    ]
    assert evaluate_column_function(
        spark, numbers.parse_year, valid_years, "string"
    ) == list(valid_years.values())
    assert set(
        evaluate_column_function(spark, numbers.parse_year, invalid_years, "string")
    ) == {None}


@given(st.lists(st.decimals(-(10**9), 10**9, places=6), min_size=30))
def test_exact_sum_matches_decimal_sum_without_long_overflow(spark, amounts):
    amounts = [*amounts, *[Decimal("8000000000000.25")] * 3]
    excluded_values = [None, math.nan, -math.inf, numbers.MAX_EXACT_VALUE]
    df = table(
        spark,
        [(value,) for value in [*map(float, amounts), *excluded_values]],
        "value double",
    ).repartition(3)
    value = col("value")
    assert df.agg(
        numbers.exact_sum(value), count(numbers.inexact_part(value))
    ).first() == (sum(amounts), 3)


def test_mean_to_tenths_avoids_double_rounding(spark):
    sums = [
        (Decimal("0.149999"), 3),
        (Decimal("0.15"), 3),
        (Decimal("-0.15"), 3),
        (None, 0),
    ]
    means = numbers.mean_to_tenths(col("total"), lit(None).cast("double"), col("n"))
    assert column(
        table(spark, sums, "total decimal(28,6), n bigint"), means.cast("double")
    ) == [0, 0.1, -0.1, None]
