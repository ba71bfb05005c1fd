"""Reports on orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    lit,
    month,
    sort_array,
    struct,
    to_json,
    when,
    year,
)

from tillhouse.functions.dates import (
    DEFAULT_RUN_TIME,
    to_naive_utc,
    utc_timestamp_literal,
    format_year_month,
    months_before,
)
from tillhouse.functions.numbers import as_money, subtract_percent, rounded_ratio
from tillhouse.functions.text import full_name
from tillhouse.operators.windows import SlicedWindow
from tillhouse.plans.retail.revenue import (
    ORDER_STATUSES,
    line_total,
    customers_with_name,
    orders_with_revenue,
)
from tillhouse.sources.formats import write_files
from tillhouse.sources.json_records import write_json_array
from tillhouse.sources.tables import read_table
from tillhouse.workspace import Workspace

# Inclusive upper bound of each age band, in days.
AGE_BANDS = {"This Week": 7, "This Month": 30, "Last 90 Days": 90}


def order_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with the customer's name and loyalty tier, newest first."""
    return (
        read_table(spark, data_dir, "retail_orders")
        .join(customers_with_name(spark, data_dir), "customer_id")
        .select(
            "order_id",
            "customer_name",
            "loyalty_tier",
            "order_date",
            "order_status",
            "shipping_city",
            "discount",
        )
        .orderBy(desc("order_date"), "order_id")
    )


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and unrounded net revenue per order, highest net first. Includes cancelled orders."""
    return (
        orders_with_revenue(spark, data_dir, cancelled=True)
        .select(
            "order_id",
            as_money("gross").alias("gross_revenue"),
            "discount",
            col("net").alias("net_revenue"),
        )
        .orderBy(desc("net_revenue"), "order_id")
    )


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its order, customer, sales rep and product, newest order first."""
    sales_reps = read_table(spark, data_dir, "employees").select(
        "employee_id", full_name().alias("sales_rep_name")
    )
    products = read_table(spark, data_dir, "products").select(
        "product_id", "product_name", "category"
    )
    # Join reps and customers to orders, since order_items has several times more rows. Add wide columns as late as
    # possible to reduce shuffle size: the customer after the rep, and the line total after the sort.
    orders = (
        read_table(spark, data_dir, "retail_orders")
        .join(sales_reps, "employee_id")
        .join(customers_with_name(spark, data_dir), "customer_id")
    )
    return (
        read_table(spark, data_dir, "order_items")
        .join(products, "product_id")
        .join(orders, "order_id")
        .select(
            "order_item_id",
            "order_id",
            "order_date",
            "order_status",
            "customer_name",
            "loyalty_tier",
            "sales_rep_name",
            "product_name",
            "category",
            "quantity",
            "unit_price",
        )
        .orderBy(desc("order_date"), "order_id", "order_item_id")
        .withColumn("line_total", as_money(line_total()))
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, net revenue and running revenue total per calendar month.

    Excludes cancelled orders and orders without items. The running total sums the rounded monthly values so that
    it reconciles with the reported revenue.
    """
    monthly_totals = (
        orders_with_revenue(spark, data_dir)
        .groupBy(
            year("order_date").alias("order_year"),
            month("order_date").alias("order_month"),
        )
        .agg(
            count("*").alias("order_count"),
            as_money(F.sum("net")).alias("total_revenue"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    running_window = Window.orderBy("order_year", "order_month")
    return monthly_totals.withColumn(
        "running_total", F.sum("total_revenue").over(running_window)
    )


def order_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total, moving average, lag and lead of net revenue over all non-cancelled orders by date.

    The moving average covers the current and two preceding orders. Metrics are computed from exact net revenue
    and rounded at the end.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        moving_window = window.rowsBetween(-2, 0)
        return {
            "moving_avg_3": rounded_ratio(
                F.sum("net").over(moving_window), count("*").over(moving_window)
            ),
            "prev_revenue": lag("net").over(window),
            "next_revenue": lead("net").over(window),
        }

    orders = orders_with_revenue(spark, data_dir).select(
        "order_id", "order_date", "customer_id", "net"
    )
    sliced_window = SlicedWindow(orders, ["order_date", "order_id"], reach=(2, 1))
    trend = sliced_window.with_columns(
        running={"running_total": col("net")}, nearby=build_window_columns
    )
    return trend.join(customers_with_name(spark, data_dir), "customer_id").select(
        "order_id",
        "order_date",
        "customer_name",
        as_money("net").alias("net_revenue"),
        *[
            as_money(name).alias(name)
            for name in (
                "running_total",
                "moving_avg_3",
                "prev_revenue",
                "next_revenue",
            )
        ],
    )


def status_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = 6,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return monthly order counts for the last ``months`` months, pivoted by status."""
    status = col("order_status")
    return (
        read_table(spark, data_dir, "retail_orders")
        .where(col("order_date") >= months_before(run_time, months))
        .groupBy(format_year_month("order_date").alias("order_month"))
        .agg(*[count_if(status == name).alias(name.lower()) for name in ORDER_STATUSES])
    )


def order_aging(
    spark: SparkSession, data_dir: str, *, run_time: dt.datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return orders from the last 90 days with their age in calendar days and age band."""
    age_days = datediff(lit(to_naive_utc(run_time).date()), "order_date")
    age_band = coalesce(
        *[when(age_days <= max_days, name) for name, max_days in AGE_BANDS.items()]
    )
    return (
        read_table(spark, data_dir, "retail_orders")
        .where(
            col("order_date")
            >= utc_timestamp_literal(
                run_time - dt.timedelta(days=max(AGE_BANDS.values()))
            )
        )
        .join(customers_with_name(spark, data_dir), "customer_id")
        .select("order_id", "order_date", "order_status", "customer_name")
        .withColumns({"days_since_order": age_days, "age_band": age_band})
    )


def _items_with_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(spark, data_dir, "products").select(
        "product_id", "product_name"
    )
    return read_table(spark, data_dir, "order_items").join(products, "product_id")


def order_product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted product names, item count and net revenue for each order that has items.

    ``collect_list`` is needed because an order's product names are concatenated into a single output value.
    """
    product_lists = (
        _items_with_product_name(spark, data_dir)
        .groupBy("order_id")
        .agg(
            array_join(sort_array(collect_list("product_name")), ", ").alias(
                "product_list"
            ),
            count("*").alias("item_count"),
            F.sum(line_total()).alias("gross"),
        )
    )
    return (
        read_table(spark, data_dir, "retail_orders")
        .join(customers_with_name(spark, data_dir), "customer_id")
        .join(product_lists, "order_id")
        .select(
            "order_id",
            "order_date",
            "customer_name",
            "order_status",
            "product_list",
            "item_count",
            as_money(subtract_percent("gross", "discount")).alias("net_revenue"),
        )
    )


def delivered_orders_json(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    under_root: bool = False,
) -> DataFrame:
    """Export each delivered order as a JSON document with nested items, and read the export back.

    ``under_root`` wraps the documents in ``{"DeliveredOrders": [...]}``. The result is a single document regardless
    of size, split across part files that must be concatenated in file name order.
    """
    delivered = read_table(spark, data_dir, "retail_orders").where(
        col("order_status") == "Delivered"
    )
    item = struct(
        col("product_name").alias("ProductName"),
        col("quantity").alias("Quantity"),
        col("unit_price").alias("UnitPrice"),
    )
    sorted_items = sort_array(collect_list(struct("order_item_id", item.alias("item"))))
    items = (
        _items_with_product_name(spark, data_dir)
        .groupBy("order_id")
        .agg(sorted_items["item"].alias("ItemsJSON"))
    )
    documents = (
        delivered.join(customers_with_name(spark, data_dir), "customer_id")
        .join(items, "order_id", "left")
        .select(
            col("order_id").alias("OrderID"),
            col("order_date").alias("OrderDate"),
            col("order_status").alias("Status"),
            col("customer_name").alias("CustomerName"),
            "ItemsJSON",
        )
    )

    path = Workspace(spark, output).path("delivered_orders")
    if under_root:
        exported = write_json_array(documents, path, "DeliveredOrders", "OrderID")
    else:
        exported = write_files(documents, path, "json")
    return exported.withColumn("ItemsJSON", to_json("ItemsJSON")).toDF(
        "order_id", "order_date", "order_status", "customer_name", "items_json"
    )
