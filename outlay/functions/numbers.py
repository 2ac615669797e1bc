"""Rounding, money arithmetic and year parsing. Amounts that overflow their type become null instead of raising."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    rint,
    shiftright,
    signum,
    try_divide,
    when,
    year,
    zeroifnull,
)

from outlay.schemas import MONEY, MONEY_TOTAL

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
DECIMAL_PATTERN = rf"{_MANTISSA}(?:[eE][+-]?[0-9]+)?"
_YEAR_PATTERN = rf"\A\s*({_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,3}})?)\s*\z"

# Larger amounts would overflow a long when scaled to millionths. A double of this size barely resolves cents anyway.
MAX_EXACT_VALUE = 9e12
# Below this limit, the inexact sum is added to the exact sum as a decimal; otherwise both are added as doubles.
_MAX_DECIMAL_TOTAL = 1e17
_LIMB_BITS = 21


def is_finite(value: Column) -> Column:
    """Check that a double is neither NaN nor infinite, preserving nulls. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def to_double(value: Column) -> Column:
    """Cast any numeric column to double, preserving nulls."""
    return value.cast("double")


def round_half_away(value: Column) -> Column:
    """Round to an integral double, ties away from zero, avoiding the string conversion that round() performs."""
    nearest = rint(value)
    return when(F.abs(value - nearest) == 0.5, value + signum(value) * 0.5).otherwise(
        nearest
    )


def to_money(amount: Column) -> Column:
    """Convert a double to pesos and cents. Scaling uses floating point, so 1.005, stored slightly lower, gives 1.00."""
    cents = round_half_away(amount * 100).try_cast("bigint")
    return (cents * lit(Decimal("0.01"))).try_cast(MONEY)


def is_positive_money(amount: Column) -> Column:
    """Check whether :func:`to_money` would return a positive amount, without converting. Nulls are preserved."""
    cents = amount * 100
    return (cents >= 0.5) & (cents < 10.0**MONEY.precision)


def to_whole_amount(amount: Column) -> Column:
    """Round a double to whole pesos, ties to even, treating null as 0."""
    return rint(coalesce(amount, lit(0.0))).try_cast("bigint")


def round_or_zero(value: Column, decimals: int) -> Column:
    """Round a double, ties away from zero, treating null as 0. Adding 0.0 normalises negative zero."""
    scale = 10.0**decimals
    return coalesce(round_half_away(value * scale) / scale + 0.0, lit(0.0))


def parse_year(text: Column) -> Column:
    """Parse text as a decimal number and round it to an int: ' 2021 ' and '2021.0' give 2021, 'FY21' gives null."""
    rounded = (
        regexp_extract(text, _YEAR_PATTERN, 1).try_cast("decimal(10,0)").try_cast("int")
    )
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int")).when(
        text.rlike(_YEAR_PATTERN), rounded
    )


def year_with_fallback(text: Column, *dates: Column) -> Column:
    """Parse the year from ``text``, falling back to the year of the first non-null date."""
    return coalesce(parse_year(text), *[year(date) for date in dates])


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, unrounded, returning null for a zero denominator. Decimal division would lose precision."""
    return try_divide(to_double(numerator), to_double(denominator))


def money_or_zero(total: Column) -> Column:
    """Cast a money total to the type used in reports, replacing null with 0."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL)


def sum_money(amount: Column | str) -> Column:
    """Aggregate: sum money amounts exactly, returning 0 if there are none."""
    return money_or_zero(F.sum(amount))


def _to_millionths(value: Column) -> Column:
    """Scale a double to integer millionths, returning null if it is NaN or out of range."""
    rounded = rint(value)
    millionths = rounded.cast("bigint") * 1_000_000 + round_half_away(
        (value - rounded) * 1e6
    ).cast("bigint")
    return when(F.abs(value) < MAX_EXACT_VALUE, millionths)


def exact_sum(value: Column) -> Column:
    """Aggregate: sum doubles rounded to six decimal places, returning a decimal that is independent of row order.

    Values selected by :func:`inexact_part` are excluded. The millionths are summed as three 21-bit limbs in longs,
    which is about twice as fast as summing wide decimals and cannot overflow below four trillion rows.
    """
    millionths = _to_millionths(value)
    mask = 2**_LIMB_BITS - 1
    high, middle = (
        shiftright(millionths, shift) for shift in (2 * _LIMB_BITS, _LIMB_BITS)
    )
    high, middle, low = (
        F.sum(limb).cast("decimal(19,0)")
        for limb in (high, middle.bitwiseAND(mask), millionths.bitwiseAND(mask))
    )
    return ((high * 2**_LIMB_BITS + middle) * 2**_LIMB_BITS + low) * lit(
        Decimal("0.000001")
    )


def inexact_part(value: Column) -> Column:
    """Return the value if :func:`exact_sum` excludes it (NaN, infinite or out of range), otherwise null."""
    return when(F.abs(value) >= MAX_EXACT_VALUE, value)


def deterministic_sum(value: Column) -> Column:
    """Aggregate: sum doubles to a double, avoiding rounding error that depends on row order."""
    exact = to_double(exact_sum(value))
    inexact = F.sum(inexact_part(value))
    return coalesce(exact + inexact, exact, inexact)


def quotient_to_tenths(total: Column, count: Column) -> Column:
    """Divide a decimal sum by a count to one decimal place, ties away from zero, with no intermediate rounding."""
    tenths = call_function("div", F.abs(total) * 20 + count, nullif(count * 2, lit(0)))
    return when(total < 0, -tenths).otherwise(tenths) * lit(Decimal("0.1"))


def _combine_sums(exact: Column, inexact: Column) -> tuple[Column, Column]:
    """Add the exact and inexact sums, returning the total as a decimal (null on overflow) and as a double."""
    inexact_decimal = when(F.abs(inexact) < _MAX_DECIMAL_TOTAL, inexact).cast(
        "decimal(24,6)"
    )
    decimal_total = when(inexact.isNull(), exact).otherwise(
        zeroifnull(exact) + inexact_decimal
    )
    return decimal_total, zeroifnull(to_double(exact)) + inexact


def sum_to_cents(exact: Column, inexact: Column) -> Column:
    """Add an :func:`exact_sum` to the sum of :func:`inexact_part`, returning a double rounded to two decimal places."""
    decimal_total, double_total = _combine_sums(exact, inexact)
    return coalesce(to_double(F.round(decimal_total, 2)), double_total)


def mean_to_tenths(exact: Column, inexact: Column, count: Column) -> Column:
    """Compute the mean of ``count`` values from their exact and inexact sums, as a double with one decimal place."""
    decimal_total, double_total = _combine_sums(exact, inexact)
    return coalesce(
        to_double(quotient_to_tenths(decimal_total, count)),
        F.round(try_divide(double_total, count), 1),
    )
