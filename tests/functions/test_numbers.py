"""Tests that monetary arithmetic is exact and rounds only once."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import collect_sorted_rows
from tillhouse.functions.numbers import (
    add_ignore_nulls,
    subtract_percent,
    nan_to_null,
    rounded_ratio,
)

AMOUNTS = st.decimals(-(10**20), 10**20, places=6)
COUNTS = st.integers(-(10**12), 10**12)


def divide_half_up(numerator: Decimal, denominator: int) -> Fraction | None:
    if not denominator:
        return None
    quotient = Fraction(numerator) / denominator
    return Fraction(
        math.floor(abs(quotient) * 100 + Fraction(1, 2)), 100 if quotient >= 0 else -100
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(AMOUNTS, COUNTS), min_size=20, max_size=40))
@example(
    [
        (Decimal("0.014999"), 3),
        (Decimal("-0.015"), 3),
        (Decimal(10**20), 3),
        (Decimal(1), 0),
    ]
)
def test_rounded_ratio_rounds_half_up_once(table, pairs):
    ratios_df = table("top decimal(38,6), bottom bigint", *pairs).select(
        "*", rounded_ratio("top", "bottom")
    )
    for numerator, denominator, ratio in collect_sorted_rows(ratios_df):
        assert ratio == divide_half_up(numerator, denominator)


def test_subtract_percent_preserves_precision(table):
    order_df = table(
        "gross decimal(31,2), discount decimal(5,2)",
        (Decimal("100000000000000000.01"), Decimal("33.33")),
    )
    assert collect_sorted_rows(
        order_df.select(subtract_percent("gross", "discount"))
    ) == [(Decimal("66670000000000000.006667"),)]


def test_addition_ignores_nulls_and_nan_becomes_null(table):
    pairs_df = table(
        "a double, b double", (1.0, 2.0), (None, 2.0), (1.0, float("nan")), (None, None)
    )
    assert collect_sorted_rows(
        pairs_df.select(add_ignore_nulls("a", nan_to_null("b")))
    ) == [(None,), (1.0,), (2.0,), (3.0,)]
