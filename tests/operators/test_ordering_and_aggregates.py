"""Tests that ranking, pagination, medians and per-key maximums match their reference implementations."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, cume_dist, desc, lit, ntile, nullif, percent_rank

from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tillhouse.operators.aggregates import (
    iter_distinct_values,
    exact_medians,
    max_row_per_key,
    iter_distinct_pages,
)
from tillhouse.operators.cleaning import drop_incomplete, imputation_expressions
from tillhouse.operators.ordering import (
    SHALLOW_PAGE_ROWS,
    get_page,
    top_per_group,
    value_ranks,
    with_global_rank,
    with_distribution_ranks,
)
from tillhouse.operators.sampling import sample_by_key


@pytest.mark.parametrize("size", [1, 3, 4, 203])
def test_distribution_ranks_match_native_window_functions(spark, size):
    df = spark.range(size).selectExpr("id", "id * 7 % 10 AS spend")
    expected = df.select(
        "*",
        ntile(4).over(Window.orderBy("spend", "id")).alias("ntile"),
        percent_rank().over(Window.orderBy("spend")).alias("percent_rank"),
        cume_dist().over(Window.orderBy("spend")).alias("cume_dist"),
    )
    assert_same_rows(
        with_distribution_ranks(df, "spend", tie_break=["id"], tiles=4), expected
    )


def test_value_ranks_leave_gaps_and_sort_nulls_last(table):
    amounts_df = table("amount int", (5,), (5,), (None,), (-1,), (9,))
    ranks_df = value_ranks(amounts_df, "rank", "amount", descending=True)
    assert collect_sorted_rows(ranks_df) == [
        (None, 5, 1),
        (-1, 4, 1),
        (5, 2, 2),
        (9, 1, 1),
    ]


@pytest.mark.parametrize("skip", [0, 20, SHALLOW_PAGE_ROWS + 5, SHALLOW_PAGE_ROWS + 98])
def test_get_page_handles_small_and_large_offsets(spark, skip):
    size = SHALLOW_PAGE_ROWS + 100
    expected = [(row_id, row_id + 1) for row_id in range(skip, min(skip + 3, size))]
    assert (
        collect_sorted_rows(get_page(spark.range(size).repartition(3), ["id"], skip, 3))
        == expected
    )


def test_top_per_group_limits_before_shuffle_and_can_keep_ties(spark):
    df = spark.range(0, 12, 1, 3).selectExpr("id % 2 AS team", "id div 4 AS score")
    top_df = top_per_group(df, ["team"], [desc("score")], 1, keep_ties=True)
    assert "Partial" in get_physical_plan(top_df)
    assert collect_sorted_rows(top_df) == [(0, 2, 1), (0, 2, 1), (1, 2, 1), (1, 2, 1)]
    assert collect_sorted_rows(top_per_group(df, ["team"], [desc("score")], 1)) == [
        (0, 2, 1),
        (1, 2, 1),
    ]


def test_max_row_per_key_returns_entire_row(table):
    versions = [("old", 1, 1), (None, 1, 2), ("none", 1, None), ("only", None, None)]
    df = table("note string, key int, version int", *versions)
    assert collect_sorted_rows(max_row_per_key(df, ["key"], ["version"])) == [
        (None, 1, 2),
        ("only", None, None),
    ]


@pytest.mark.parametrize("size", [1, 2, 500, 501])
def test_medians_are_exact(table, size):
    values = [float(number * number % 89) for number in range(size)]
    df = table(
        "a double, b double",
        *[(value, None) for value in values],
        (float("nan"), None),
        (None, float("nan")),
    )
    assert exact_medians(df, ["a", "b"]) == {"a": statistics.median(values), "b": None}


def test_distinct_values_are_paginated_without_truncation(spark):
    pages = iter_distinct_pages(
        spark.range(12), nullif(col("id") % 7, lit(0)), page_size=3
    )
    assert list(pages) == [[1, 2, 3], [4, 5, 6]]
    assert list(iter_distinct_values(spark.range(10_001), "id")) == list(range(10_001))


@pytest.mark.parametrize("step", [700, 1])
def test_global_rank_ranks_subset_against_full_dataset(spark, step):
    df = spark.range(1_500)
    ranked_df = with_global_rank(
        df.where(col("id") % step == 0), df, "place", [-col("id")]
    )
    assert collect_sorted_rows(ranked_df) == [
        (row_id, 1_500 - row_id) for row_id in range(0, 1_500, step)
    ]


@pytest.mark.parametrize(
    ("rule", "kept"), [("any", [1]), ("all", [1, 2, 3]), (2, [1, 2])]
)
def test_drop_incomplete_treats_nan_as_missing_and_empty_string_as_present(
    table, rule, kept
):
    nan = float("nan")
    rows = [(1, "", 1.0, 1), (2, "", nan, 1), (3, None, nan, 1), (4, None, nan, None)]
    filtered_df = drop_incomplete(
        table("id int, a string, b double, c int", *rows), ["a", "b", "c"], rule
    )
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == kept


def test_imputes_only_missing_values_with_rounded_mean(table):
    df = table("pay double", (1.001,), (2.0,), (None,), (float("nan"),))
    assert collect_sorted_rows(
        df.withColumns(imputation_expressions(df, ["pay"], "mean"))
    ) == [(1.001,), (1.5,), (1.5,), (2.0,)]


def test_sample_depends_only_on_keys_and_seed(spark):
    df = spark.range(2_000)
    half_sample = set(collect_sorted_rows(sample_by_key(df, ["id"], 0.5, 1)))
    assert half_sample == set(
        collect_sorted_rows(sample_by_key(df.repartition(5), ["id"], 0.5, 1))
    )
    assert half_sample > set(collect_sorted_rows(sample_by_key(df, ["id"], 0.2, 1)))
    assert half_sample != set(collect_sorted_rows(sample_by_key(df, ["id"], 0.5, 2)))
    assert [sample_by_key(df, ["id"], fraction, 1).count() for fraction in (0, 1)] == [
        0,
        2_000,
    ]
