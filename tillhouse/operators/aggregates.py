"""Aggregations that Spark lacks, or whose naive implementation would collect an entire group in one task."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    create_map,
    grouping,
    lit,
    pmod,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)

from tillhouse.checkpoints import materialize
from tillhouse.functions.numbers import nan_to_null
from tillhouse.functions.quoting import as_column, named
from tillhouse.operators.windows import SlicedWindow

VALUES_PER_PAGE = 10_000


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key. Nulls sort lowest; the other columns break ties.

    Rows are partially aggregated before the shuffle, so hot keys do not cause skew.
    """
    used_names = {*keys, *(col for col in order_by if isinstance(col, str))}
    sort_cols = [
        named(col) if isinstance(col, str) else col.alias(f"_order_{i}")
        for i, col in enumerate(order_by)
    ]
    other_cols = [named(name) for name in rows.columns if name not in used_names]
    max_rows = rows.groupBy(*keys).agg(
        F.max(struct(*sort_cols, *other_cols)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(*map(named, rows.columns))


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all ``rows`` as a scalar subquery, usable in any other query without a join."""
    return rows.agg(aggregate).scalar()


def with_subtotals(
    rows: DataFrame, grouping_sets: Sequence[Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` for each grouping set, plus a grand total even if the input is empty.

    The finest grouping set must come first. Each key gets an all_KEY flag, true in rows where it is rolled up.
    """
    keys = grouping_sets[0]
    flags = [(grouping(key) == 1).alias(f"all_{key}") for key in keys]
    subtotals = rows.groupingSets(grouping_sets, *keys).agg(*flags, *aggregates)
    grand_total = rows.agg(
        *[lit(True).alias(f"all_{key}") for key in keys], *aggregates
    )
    return subtotals.unionByName(grand_total, allowMissingColumns=True)


def iter_distinct_pages(
    rows: DataFrame, column: Column | str, *, page_size: int = VALUES_PER_PAGE
) -> Iterator[list[Any]]:
    """Yield pages of a column's distinct non-null values, such as run dates or file names, in ascending order."""
    values = (
        rows.select(as_column(column).alias("value"))
        .where("value IS NOT NULL")
        .distinct()
    )
    while page := [
        row.value for row in values.orderBy("value").limit(page_size).collect()
    ]:
        yield page
        if len(page) < page_size:
            return
        values = materialize(
            values.where(F.col("value") > lit(page[-1]).cast(values.schema[0].dataType))
        )


def iter_distinct_values(rows: DataFrame, column: Column | str) -> Iterator[Any]:
    """Iterate over the values from ``iter_distinct_pages`` one at a time."""
    return itertools.chain.from_iterable(iter_distinct_pages(rows, column))


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, ignoring null and NaN, or None for a column with no values.

    Spark's ``median`` holds all distinct values in one task. This instead counts each value, computes
    cumulative counts over a ``SlicedWindow`` and averages the one or two middle values.
    """
    numeric_df = rows.select(
        *[nan_to_null(named(name).cast("double")).alias(name) for name in columns]
    )
    values = numeric_df.unpivot(
        [], [named(name) for name in columns], "name", "value"
    ).where("value IS NOT NULL")
    counts = values.groupBy("name", "value").agg(count("*").alias("ties"))
    cumulative_counts = SlicedWindow(counts, ["value"], ["name"]).with_columns(
        running={"through": F.col("ties")}
    )

    totals_by_column = create_map(
        *[expr for name in columns for expr in (lit(name), count(named(name)))]
    )
    total_count = try_element_at(
        global_aggregate(numeric_df, totals_by_column), F.col("name")
    )
    is_middle_value = total_count.between(
        2 * (F.col("through") - F.col("ties")), 2 * F.col("through")
    )
    medians = dict(
        cumulative_counts.where(is_middle_value)
        .groupBy("name")
        .agg(avg("value"))
        .collect()
    )
    return {name: medians.get(name) for name in columns}


def salted_totals(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    distinct_col: str,
    *,
    salts: int = 20,
) -> DataFrame:
    """Compute ``row_count``, ``total`` and ``mean`` of ``value_col``, and ``distinct_count`` of ``distinct_col`` per key.

    Aggregates in two stages: by key and salt, then by key. The salt is a hash of ``distinct_col``, so
    each value maps to exactly one salt and the partial distinct counts can be summed.
    """
    salt = pmod(xxhash64(distinct_col), lit(salts))
    partial_totals = rows.groupBy(*keys, salt).agg(
        count("*").alias("row_count"),
        F.sum(value_col).alias("total"),
        count(value_col).alias("value_count"),
        count_distinct(distinct_col).alias("distinct_count"),
    )
    return partial_totals.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("total").alias("total"),
        try_divide(F.sum("total").cast("double"), F.sum("value_count")).alias("mean"),
        F.sum("distinct_count").alias("distinct_count"),
    )
