"""Skew-resistant joins return exactly the same rows as a plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)
from tillhouse.operators.joins import (
    Lookup,
    flag_matches,
    many_to_many_join,
    null_safe_join,
    repeat_rows,
    salted_join,
)

NO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def sales(spark):
    """Return a skewed table: a third of the rows have join key 7, and a tenth of the rest have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id END AS key"
    )


@pytest.fixture(scope="module")
def names(spark):
    return spark.range(20_000).selectExpr(
        "nullif(id, 0) AS key", "concat('name ', id) AS name"
    )


def max_partition_rows(df):
    return (
        df.groupBy(spark_partition_id())
        .agg(count("name").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    ("broadcast_bytes", "null_safe"), [(10**9, False), (0, False), (0, True)]
)
def test_lookup_matches_plain_join(sales, names, how, broadcast_bytes, null_safe):
    expected_df = (
        null_safe_join(sales, names, ["key"], how)
        if null_safe
        else sales.join(names, "key", how)
    )
    lookup = Lookup(
        names, ["key"], null_safe=null_safe, broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(
        lookup.attach_to(sales, how).select(*expected_df.columns), expected_df
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, sales, names):
    with session_settings(spark, NO_BROADCAST_OR_AQE):
        assert "SortMergeJoin" not in get_physical_plan(
            Lookup(names, ["key"]).attach_to(sales)
        )
        joined_df = Lookup(names, ["key"], broadcast_bytes=100_000).attach_to(sales)
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert (
            max_partition_rows(joined_df)
            < 10_000
            < max_partition_rows(sales.join(names, "key", "left"))
        )


def test_lookup_skips_salting_without_hot_keys(sales, names):
    unskewed_df = sales.where("key > 7")
    joined_df = Lookup(names, ["key"], is_stored=True, broadcast_bytes=0).attach_to(
        unskewed_df
    )
    assert "_salt" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, unskewed_df.join(names, "key", "left"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_preserves_matches_and_distributes_hot_key(
    spark, sales, names, how
):
    duplicate_keys_df = names.union(names.where("key < 10"))
    with session_settings(spark, NO_BROADCAST_OR_AQE):
        salted_df = salted_join(
            sales, duplicate_keys_df, ["key"], how, spread_by=col("id")
        )
        assert_same_rows(salted_df, sales.join(duplicate_keys_df, "key", how))
        assert max_partition_rows(salted_df) < 10_000


def test_rejects_join_types_that_would_duplicate_unmatched_rows(sales, names):
    with pytest.raises(ValueError, match="full"):
        salted_join(sales, names, ["key"], "full", spread_by=col("id"))
    with pytest.raises(ValueError, match="right"):
        Lookup(names, ["key"]).attach_to(sales, "right")


def test_null_safe_full_join_returns_single_key_column(table):
    left_df = table("key int, a string", (None, "x"), (1, "y"))
    right_df = table("key int, b string", (None, "p"), (2, "q"))
    assert collect_sorted_rows(null_safe_join(left_df, right_df, ["key"], "full")) == [
        (None, "x", "p"),
        (1, "y", None),
        (2, None, "q"),
    ]


def test_flag_matches_does_not_duplicate_rows(table):
    left_df = table("key int", (1,), (2,), (None,))
    right_df = table("key int", (1,), (1,), (None,))
    assert collect_sorted_rows(flag_matches(left_df, right_df, ["key"], "found")) == [
        (None, False),
        (1, True),
        (2, False),
    ]


def test_repeat_rows_distributes_chunks_across_partitions(table):
    repeated_df = repeat_rows(
        table("name string, n int", ("a", 0), ("b", 1), ("c", 1001)), "n", chunk=10
    )
    assert collect_sorted_rows(repeated_df.groupBy("name").count()) == [
        ("b", 1),
        ("c", 1001),
    ]
    assert max_partition_rows(repeated_df) < 500


def test_many_to_many_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(330).selectExpr("IF(id < 300, NULL, id) AS key", "id")
    right_df = left_df.withColumnRenamed("id", "name")
    joined_df = many_to_many_join(left_df, right_df, ["key"], pairs_per_task=1_000)
    assert_same_rows(
        joined_df.groupBy("key").count(),
        null_safe_join(left_df, right_df, ["key"]).groupBy("key").count(),
    )
    assert joined_df.distinct().count() == 300 * 300 + 30
    assert max_partition_rows(joined_df) < 300 * 300 / 4
