"""Exact arithmetic for money and percentages, and NaN handling."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    lit,
    nanvl,
    try_divide,
    try_mod,
)

from tillhouse.functions.quoting import as_column

MONEY_TYPE = "decimal(38,2)"
EXACT_MONEY_TYPE = "decimal(38,6)"


def as_money(amount: Column | str) -> Column:
    """Cast ``amount`` to a decimal, rounded half up to cents."""
    return as_column(amount).cast(MONEY_TYPE)


def to_cents(amount: Column | str) -> Column:
    """Convert an amount with two decimal places to bigint cents.

    Sums of cents are exact for amounts up to 92 quadrillion. Unlike decimal sums, they fit in 64 bits, which
    makes window functions and high-cardinality aggregations significantly faster.
    """
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert ``cents`` to a decimal amount."""
    return as_money(as_column(cents) * lit(Decimal("0.01")))


def subtract_percent(amount: Column | str, percent: Column | str) -> Column:
    """Reduce ``amount`` by ``percent`` percent. The result is exact when both have at most two decimal places."""
    return (as_column(amount) * (100 - as_column(percent)) * lit(Decimal("0.01"))).cast(
        EXACT_MONEY_TYPE
    )


def add_ignore_nulls(left: Column | str, right: Column | str) -> Column:
    """Add two numbers, ignoring nulls as ``sum`` does. Return null only if both are null."""
    return coalesce(as_column(left) + as_column(right), left, right)


def integer_divide(value: Column | str, divisor: Column | int) -> Column:
    """Divide ``value`` by ``divisor`` using exact arithmetic, truncating toward zero to a bigint."""
    return call_function("div", value, lit(divisor))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int = 2
) -> Column:
    """Divide two decimals or integers, rounding half up to ``scale`` places. Return null if the denominator is 0.

    Spark rounds high-precision quotients to six decimal places, so rounding again can cause a double rounding
    error. To avoid this, the quotient is first truncated exactly to ``scale + 1`` places.
    """
    scaled = as_column(numerator) * lit(Decimal(10 ** (scale + 1)))
    quotient = try_divide(scaled - try_mod(scaled, denominator), denominator).cast(
        f"decimal({36 - scale},0)"
    )
    return F.round(quotient * lit(Decimal(1).scaleb(-scale - 1)), scale)


def rounded_percent(value: Column | str, total: Column | str, scale: int = 2) -> Column:
    """Return ``value`` as a percentage of ``total``, rounded half up once, or null if ``total`` is 0."""
    return rounded_ratio(as_column(value) * 100, total, scale)


def exact_mean(value: Column | str) -> Column:
    """Aggregate a decimal column to its mean as a double. ``avg`` would round to the input scale plus four."""
    return try_divide(F.sum(value).cast("double"), count(value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null in a double column, so aggregates skip it and it does not compare as the largest value."""
    return nanvl(value, lit(None).cast("double"))
