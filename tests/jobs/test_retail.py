"""Tests that retail database loads are atomic and reports follow their documented sort order."""

from __future__ import annotations

import datetime as dt
import itertools
import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    get_shuffle_columns,
)
from tillhouse.plans import retail
from tillhouse.plans.retail.loading import RETAIL_RULES, load_retail_schema
from tillhouse.plans.retail.maintenance import MAINTAINED_TABLE_KEYS, apply_maintenance
from tillhouse.plans.retail.sql import ORDER_DETAIL
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table
from tillhouse.workspace import Workspace


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (retail.order_list, "order_date", True),
        (retail.order_detail, "order_date", True),
        (retail.order_revenue, "net_revenue", True),
        (retail.top_customers, "net_revenue", True),
        (retail.low_stock, "units_needed", True),
        (retail.staff_directory, "department_name", False),
    ],
)
def test_reports_are_sorted(spark, sample_data, job, column, descending):
    values = [row[column] for row in job(spark, sample_data).collect()]
    assert values == sorted(values, reverse=descending)


def write_order_tables(data_folder, orders, items):
    """Create a data directory from ``orders`` (order ID, date) and ``items`` (item ID, order ID, product ID)."""
    return data_folder(
        employees=[{"employee_id": 1}],
        retail_customers=[{"customer_id": 1}],
        products=[{"product_id": 1}, {"product_id": 2}, {"product_id": 2}],
        retail_orders=[
            {"order_id": key, "order_date": ts, "customer_id": 1, "employee_id": 1}
            for key, ts in orders
        ],
        order_items=[
            {
                "order_item_id": key,
                "order_id": order,
                "product_id": product,
                "quantity": key,
                "unit_price": Decimal(2),
            }
            for key, order, product in items
        ],
    )


def test_order_detail_does_not_shuffle_line_totals(spark, sample_data):
    shuffles = get_shuffle_columns(retail.order_detail(spark, sample_data))
    assert shuffles and not any("line_total" in columns for columns in shuffles)


def test_order_detail_preserves_rows_and_sort_order_with_null_and_duplicate_ids(
    spark, data_folder
):
    # The session time zone skips 02:00-03:00 on this date (DST transition).
    early = dt.datetime(2026, 3, 8, 2, 30)
    late = dt.datetime(2026, 3, 8, 3, 10)
    dates = [
        early,
        late,
        None,
        dt.datetime.min,
        dt.datetime.max,
        early.replace(microsecond=1),
    ]
    orders = [*enumerate(dates), (0, early), (1, None), (None, late), (9, late)]
    items = itertools.product((2, None, 1, 1), (*range(7), None), (1, 2, None))
    data_dir = write_order_tables(data_folder, orders, items)
    actual = retail.order_detail(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(ORDER_DETAIL, data_dir))
    dates_desc = [*sorted(filter(None, dates), reverse=True), None]
    rows = actual.to_pylist()
    sort_keys = [
        (
            dates_desc.index(row["order_date"]),
            row["order_id"],
            row["order_item_id"] or 0,
        )
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_top_customers_uses_filter_pushdown_column_pruning_and_top_k(
    spark, sample_data
):
    plan = get_physical_plan(retail.top_customers(spark, sample_data))
    assert "Not(EqualTo(order_status,Cancelled))" in plan
    assert (
        "ReadSchema: struct<order_id:bigint,quantity:int,unit_price:decimal(10,2)>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_single_invalid_row_aborts_load_of_all_tables(spark, sample_data, output):
    sources = {name: read_table(spark, sample_data, name) for name in RETAIL_RULES}
    bad_values = {"order_item_id": lit(-1), "order_id": lit(-1), "quantity": lit(0)}
    sources["order_items"] = sources["order_items"].unionByName(
        sources["order_items"].limit(1).withColumns(bad_values)
    )

    report_df = load_retail_schema(sources, Workspace(spark, output))
    expected = [
        (name, df.count(), int(name == "order_items"), 0)
        for name, df in sources.items()
    ]
    assert collect_sorted_rows(report_df) == sorted(expected)
    invalid_df = spark.read.parquet(f"{output}/bad_rows").select(
        "table_name", "broken_rules"
    )
    assert collect_sorted_rows(invalid_df) == [
        ("order_items", "not quantity > 0; order_id is not in retail_orders")
    ]


def test_signup_append_preserves_existing_customers_and_is_idempotent(
    spark, awkward_data, output
):
    result_df = retail.validated_signup_append(spark, awkward_data, output=output)
    store = TableStore(spark, f"{output}/retail")
    existing_df = read_table(spark, awkward_data, "retail_customers")
    inserted_df = store.read("retail_customers").exceptAll(existing_df)
    assert_same_rows(
        inserted_df.select("customer_id", "email"),
        result_df.where("inserted").select("customer_id", "email"),
    )
    assert collect_sorted_rows(inserted_df.select("created_at").distinct()) == [
        (dt.datetime(2026, 6, 29),)
    ]
    line_key = ["file_name", "line_no"]
    assert_same_rows(
        store.read("signup_rejects").select(*line_key),
        result_df.where("NOT is_valid").select(*line_key),
    )

    assert_same_rows(
        retail.validated_signup_append(spark, awkward_data, output=output),
        result_df.where("NOT inserted"),
    )
    assert_same_rows(
        TableStore(spark, store.root).read("retail_customers"),
        existing_df.union(inserted_df),
    )


def test_maintenance_modifies_only_reported_rows_and_preserves_referential_integrity(
    spark, awkward_data, output
):
    changes = retail.retail_maintenance_run(
        spark, awkward_data, output=output
    ).collect()
    store = TableStore(spark, f"{output}/retail")
    for name, key in MAINTAINED_TABLE_KEYS.items():
        is_changed = col(key).isin(
            [change.row_id for change in changes if change.table_name == name]
        )
        assert_same_rows(
            store.read(name).where(~is_changed),
            read_table(spark, awkward_data, name).where(~is_changed),
        )
    for parent_table, key in (
        ("retail_orders", "order_id"),
        ("products", "product_id"),
    ):
        assert (
            store.read("order_items")
            .join(store.read(parent_table), key, "anti")
            .isEmpty()
        )
    assert collect_sorted_rows(store.read("closing_counts")) == sorted(
        (name, store.read(name).count()) for name in MAINTAINED_TABLE_KEYS
    )


def test_maintenance_run_is_idempotent(spark, awkward_data, output):
    first_run_df = retail.retail_maintenance_run(spark, awkward_data, output=output)
    files_before = list_data_files(output)
    assert_same_rows(
        retail.retail_maintenance_run(spark, awkward_data, output=output), first_run_df
    )
    assert list_data_files(output) == files_before


def test_stock_feed_merge_is_idempotent(spark, awkward_data, output):
    merged_df = retail.stock_feed_merge(spark, awkward_data, output=output).where(
        "merge_action <> 'deleted'"
    )
    retail.stock_feed_merge(spark, awkward_data, output=output)
    store = TableStore(spark, f"{output}/retail")
    assert_same_rows(store.read("products"), store.read("products", version=0))
    assert_same_rows(
        store.read("products").select("product_id", "stock_qty"),
        merged_df.select("product_id", "stock_qty"),
    )
    assert not store.read("stock_rejects").isEmpty()
    assert ("Nothing",) in collect_sorted_rows(
        store.read("unknown_products").select("product_name")
    )


def test_order_export_nests_items_with_optional_root_key(spark, awkward_data, output):
    unwrapped_df = retail.delivered_orders_json(spark, awkward_data)
    assert_same_rows(
        retail.delivered_orders_json(
            spark, awkward_data, output=output, under_root=True
        ),
        unwrapped_df,
    )

    root = json.loads(
        b"".join(path.read_bytes() for path in sorted(list_data_files(output)))
    )
    keys = ("OrderID", "OrderDate", "Status", "CustomerName")
    assert {tuple(order) for order in root["DeliveredOrders"]} == {
        keys,
        (*keys, "ItemsJSON"),
    }
    assert all(
        isinstance(order.get("ItemsJSON", []), list)
        for order in root["DeliveredOrders"]
    )


def test_maintenance_tracks_changes_without_snapshot_diff(spark, sample_data):
    tables = {
        name: read_table(spark, sample_data, name)
        for name in [*MAINTAINED_TABLE_KEYS, "departments"]
    }
    _, changes_df = apply_maintenance(tables, dt.datetime(2026, 6, 29))
    plan = get_physical_plan(changes_df)
    assert plan.count("order_items.parquet") == 1
    assert "FullOuter" not in plan and "hashpartitioning" not in plan
