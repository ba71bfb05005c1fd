"""Drop or impute missing values. Null and NaN count as missing; empty strings do not."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit

from tillhouse.functions.numbers import nan_to_null
from tillhouse.operators.aggregates import exact_medians

DropRule = int | Literal["any", "all"]


def drop_incomplete(
    rows: DataFrame, columns: Sequence[str], rule: DropRule = "any"
) -> DataFrame:
    """Drop rows missing "any" or "all" of ``columns``. An integer ``rule`` is the minimum non-missing count to keep a row."""
    if isinstance(rule, int):
        return rows.dropna(thresh=rule, subset=list(columns))
    return rows.dropna(how=rule, subset=list(columns))


def rounded_means(
    rows: DataFrame, columns: Sequence[str], places: int = 2
) -> dict[str, float | None]:
    """Return the mean of each column's non-missing values, rounded half up, or None if it has none."""
    return (
        rows.agg(
            *[F.round(avg(nan_to_null(name)), places).alias(name) for name in columns]
        )
        .first()
        .asDict()
    )


def imputation_expressions(
    rows: DataFrame, columns: Sequence[str], strategy: Literal["mean", "median"]
) -> dict[str, Column]:
    """Build an expression per column that imputes missing values with its mean or exact median over ``rows``.

    Use ``rows.withColumns(imputation_expressions(rows, ...))`` to replace the original columns.
    """
    strategies = {"mean": rounded_means, "median": exact_medians}
    if strategy not in strategies:
        raise ValueError(f"unknown strategy {strategy!r}")
    fill_values = strategies[strategy](rows, columns)
    return {
        name: coalesce(nan_to_null(name), lit(fill_values[name]).cast("double"))
        for name in columns
    }
