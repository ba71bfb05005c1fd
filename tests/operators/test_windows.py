"""Tests that sliced windows match native windows and distribute a skewed group across all tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dense_rank,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)
from tillhouse.operators.windows import SlicedWindow, descending_sort_keys

# SQL expressions that derive the group key and sort value from ``id``.
DISTRIBUTIONS = {
    "many small groups": ("id % 97", "id % 5"),
    "a hot group with a hot value": (
        "IF(id % 3 = 0, 7, id % 40)",
        "IF(id % 2 = 0, 3, id % 11)",
    ),
    "null groups and values": ("nullif(id % 3, 1)", "nullif(id % 4, 2)"),
    "nothing but ties": ("1", "1"),
    "text": ("concat('g\"é', id % 2)", "repeat('ミ', id % 6)"),
    "NaN and infinity": (
        "id % 2",
        "double(get(array('NaN', 'Infinity', '-0.0', '0.0', '0.1', NULL), int(id % 7)))",
    ),
}


def make_grouped_rows(spark, size, group_expr="id % 2", value_expr="id % 5"):
    return spark.range(0, size, 1, 3).selectExpr(
        "id",
        f"{group_expr} AS team",
        f"{value_expr} AS value",
        "IF(id < 150 OR id % 7 = 0, NULL, id % 13 - 4) AS amount",
    )


def neighbours(window):
    return {
        "two_back": lag("id", 2).over(window),
        "next": lead("id").over(window),
        "moving": F.sum("amount").over(window.rowsBetween(-2, 1)),
    }


def assert_matches_native_windows(df, partition_cols, slices):
    sliced_window = SlicedWindow(
        df, ["value"], partition_cols, tie_break=["id"], reach=(2, 1), slices=slices
    )
    value_window = Window.partitionBy(*partition_cols).orderBy("value")
    tie_break_window = Window.partitionBy(*partition_cols).orderBy("value", "id")
    amount = col("amount")

    sums = {
        "running": F.sum(amount).over(tie_break_window),
        "through": F.sum(amount).over(value_window),
    }
    assert_same_rows(
        sliced_window.with_columns(
            running={"running": amount},
            through_ties={"through": amount},
            nearby=neighbours,
        ),
        df.withColumns({**neighbours(tie_break_window), **sums}),
    )
    ranks = {
        "row_number": row_number().over(tie_break_window),
        "rank": F.rank().over(value_window),
        "dense_rank": dense_rank().over(value_window),
        "last_tie": count("*").over(value_window),
    }
    assert_same_rows(
        sliced_window.with_ranks(),
        df.withColumns({name: rank.cast("bigint") for name, rank in ranks.items()}),
    )


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_partitioned_windows_match_native_windows(spark, shape):
    assert_matches_native_windows(
        make_grouped_rows(spark, 600, *DISTRIBUTIONS[shape]), ["team"], slices=17
    )


@pytest.mark.parametrize(
    ("size", "slices"), [(0, 4), (1, 4), (5, 8), (40, 40), (300, 1), (5_000, 6)]
)
def test_unpartitioned_windows_match_native_windows(spark, size, slices):
    assert_matches_native_windows(make_grouped_rows(spark, size), [], slices)


def test_duplicate_rows_are_distributed_evenly(spark):
    duplicates_df = spark.range(40_000).select(lit(1).alias("value"))
    numbered_df = SlicedWindow(duplicates_df, ["value"], slices=8).with_columns(
        running={"place": lit(1)}
    )

    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_distinct("place").alias("rows")
    )
    assert (
        max(partition.rows for partition in partition_counts_df.collect())
        < 2 * 40_000 / 8
    )
    assert collect_sorted_rows(
        numbered_df.agg(count_distinct("place"), F.min("place"), F.max("place"))
    ) == [(40_000, 1, 40_000)]


def test_shuffles_once_without_checkpointing_scan(spark):
    window = SlicedWindow(
        make_grouped_rows(spark, 600),
        ["value"],
        ["team"],
        reach=(2, 1),
        row_id=col("id"),
    )
    plan = get_physical_plan(window.with_columns(nearby=neighbours))
    assert plan.count(") Exchange") == 1
    assert "ExistingRDD" not in plan


def test_descending_sort_puts_nulls_last(spark):
    df = spark.createDataFrame([(1,), (None,), (3,), (-2,)], "value int")
    assert [
        row.value for row in df.orderBy(*descending_sort_keys("value")).collect()
    ] == [3, 1, -2, None]


def test_high_slice_count_works_without_single_partition_sort_or_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.cuts.SAMPLES_PER_TASK", 400)
    monkeypatch.setattr("tillhouse.operators.windows.BROADCAST_SLICES", 2)
    window = SlicedWindow(spark.range(3_000), ["id"], slices=12)
    result_df = window.with_columns(
        running={"sum": col("id")}, nearby=lambda spec: {"next": lead("id").over(spec)}
    )
    assert collect_sorted_rows(result_df) == [
        (n, n + 1 if n < 2_999 else None, n * (n + 1) // 2) for n in range(3_000)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
            count("sum").alias("rows")
        )
        assert partition_counts_df.agg(F.max("rows")).first()[0] < 3_000 / 2
