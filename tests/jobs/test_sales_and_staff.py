"""Tests for serving tables, views, pagination, staff merges and custom pay rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tests.support import (
    assert_same_rows,
    failing,
    get_physical_plan,
    collect_sorted_rows,
)
from tillhouse.functions.python_rules import batch_rule, row_rule
from tillhouse.operators.schemas import SchemaMismatchError
from tillhouse.plans import sales, staff
from tillhouse.plans.sales.serving import get_sales_page, write_serving_table
from tillhouse.plans.staff.evolution import append_batches, archive_as_avro
from tillhouse.plans.staff.tables import merge_staff_batch
from tillhouse.sources.tables import read_table, table_path
from tillhouse.workspace import Workspace

DAILY_REPORTS = [sales.forward_fill_amounts, sales.trailing_week_sales]


def make_sale(customer_id, day, amount):
    """Build a sales feed row for the given day in January 2026. Any argument may be None."""
    amount = None if amount is None else Decimal(amount)
    return {
        "customer_id": customer_id,
        "sales_date": day and dt.date(2026, 1, day),
        "sales_amount": amount,
    }


def test_forward_fill_replaces_nulls_and_sums_duplicates(spark, data_folder):
    customer_rows = [
        (1, 1, None),
        (1, 2, 5),
        (1, 2, 5),
        (1, 2, None),
        (1, 3, None),
        (1, 3, None),
        (1, 4, 0),
        (1, 30, None),
    ]
    rows = [*customer_rows, (2, 31, None), (None, 3, 7), (1, None, 9)]
    filled_df = sales.forward_fill_amounts(
        spark, data_folder(sales_feed=[make_sale(*row) for row in rows])
    )
    expected = [
        (1, 1, None, None),
        (1, 2, 10, 10),
        (1, 3, None, 10),
        (1, 4, 0, 0),
        (1, 30, None, 0),
    ]
    assert collect_sorted_rows(
        filled_df.withColumn("sales_date", F.day("sales_date"))
    ) == [*expected, (2, 31, None, None)]


def test_serving_table_supports_append(spark, sample_data, output):
    since = dt.date(2026, 1, 1)
    sales.sales_serving_table(spark, sample_data, output=output, since=since)
    feed_df = read_table(spark, sample_data, "sales_feed")
    write_serving_table(feed_df, "sales.serving", since, mode="append")
    assert (
        spark.table("sales.serving").count()
        == 2 * feed_df.where(col("sales_date") >= since).count()
    )


def test_view_reflects_appended_rows_and_pushes_down_filter(
    spark, sample_data, tmp_path, output
):
    feed_df = read_table(spark, sample_data, "sales_feed")
    path = table_path(str(tmp_path), "sales_feed")
    feed_df.write.parquet(path)
    current_year_df = sales.recent_sales(
        spark, str(tmp_path), output=output, run_time=dt.datetime(2025, 3, 1)
    )
    assert "GreaterThanOrEqual(sales_date,2025-01-01)" in get_physical_plan(
        current_year_df
    )

    count_before = spark.table("sales.trailing_year").count()
    feed_df.write.mode("append").parquet(path)
    assert spark.table("sales.trailing_year").count() == 2 * count_before > 0


def test_sales_page_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(AnalysisException):
        get_sales_page(
            spark,
            "(SELECT 1 AS sales_id, 1 customer_id, '' product_name, 1 sales_amount, now() sales_date)",
        )


def test_sales_page_raises_on_missing_feed(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        sales.latest_sales_page(spark, str(tmp_path))


def test_staff_batch_merge_is_atomic_and_idempotent(spark, store, awkward_data):
    feed_df = read_table(spark, awkward_data, "staff_feed")
    for batch_no in (0, 1):
        merge_staff_batch(store, feed_df.where(col("batch_no") == batch_no), batch_no)
    with pytest.raises(Exception, match="stopped for the test"):
        merge_staff_batch(store, failing(feed_df.where("batch_no = 2")), 2)
    merge_staff_batch(store, feed_df.where("batch_no = 1"), 1)
    assert_same_rows(store.read("staff"), store.read("staff", version=1))


def test_batch_with_new_column_requires_schema_evolution(store, table):
    old_df = table("emp_id bigint, city string", (1, "Ulm"))
    new_df = table("education string, emp_id bigint", ("BSc", 2))
    with pytest.raises(SchemaMismatchError, match="education"):
        append_batches(store, [old_df, new_df])
    assert collect_sorted_rows(append_batches(store, [new_df], evolve=True)) == [
        (1, "Ulm", None),
        (2, None, "BSc"),
    ]


def test_avro_files_without_city_column_use_schema_default(spark, awkward_data):
    feed_df = read_table(spark, awkward_data, "staff_feed").where("city IS NULL")
    archive_df = archive_as_avro(
        Workspace(spark), {"old": feed_df.drop("city"), "new": feed_df}
    )
    assert collect_sorted_rows(archive_df.groupBy("city").count()) == [
        (None, feed_df.count()),
        ("Unknown", feed_df.count()),
    ]


def test_pay_rules_accept_custom_rules_and_register_salary_band_udf(
    spark, awkward_data
):
    def double_values(numbers: pd.Series) -> pd.Series:
        return numbers * 2

    def get_parity(number):
        return {"number": number, "is_even": number % 2 == 0}

    extra_rules = {
        "value": batch_rule(double_values, "bigint")("record_id"),
        "record": row_rule(get_parity, "struct<number: bigint, is_even: boolean>")(
            "record_id"
        ),
        "list": row_rule(lambda number: [number, None], "array<bigint>")("record_id"),
    }
    result_df = staff.staff_pay_rules(
        spark, awkward_data, extra_rules=extra_rules
    ).where(col("record_id") == 2**40)
    assert collect_sorted_rows(result_df.select("value", "record.*", "list")) == [
        (2**41, 2**40, True, [2**40, None])
    ]

    spark.udf.register("doubled", batch_rule(double_values, "bigint"))
    bands_df = spark.sql(
        "SELECT salary_band(100000), salary_band(69999.99), salary_band(NULL), doubled(4)"
    )
    assert collect_sorted_rows(bands_df) == [("Band A", "Band D", "Unknown", 8)]


def test_running_rank_does_not_recompute_window_with_salted_join(
    spark, sample_data, monkeypatch
):
    expected_df = sales.sales_running_rank(spark, sample_data)
    for setting, value in (
        ("BROADCAST_BYTES", 0),
        ("HOT_KEY_ROWS", 2),
        ("ROWS_PER_SALT", 1),
    ):
        monkeypatch.setattr(f"tillhouse.operators.joins.{setting}", value)
    salted_df = sales.sales_running_rank(spark, sample_data)
    assert "_salt" in get_physical_plan(salted_df)
    assert get_physical_plan(salted_df).count(") Window") == get_physical_plan(
        expected_df
    ).count(") Window")
    assert_same_rows(salted_df, expected_df)
