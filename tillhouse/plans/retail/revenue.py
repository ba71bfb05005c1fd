"""Order revenue definitions shared by all retail reports.

Gross revenue is quantity times the price charged. Net revenue is gross minus the order's percentage discount.
Both remain exact decimals until a report rounds them, so results do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.numbers import subtract_percent
from tillhouse.functions.text import full_name
from tillhouse.sources.tables import read_table

ORDER_STATUSES = ("Pending", "Processing", "Shipped", "Delivered", "Cancelled")


def line_total() -> Column:
    """Return the gross value of an order item."""
    return col("quantity") * col("unit_price")


def customers_with_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customers table and add a customer_name column."""
    return read_table(spark, data_dir, "retail_customers").withColumn(
        "customer_name", full_name()
    )


def orders_with_revenue(
    spark: SparkSession, data_dir: str, *, cancelled: bool = False
) -> DataFrame:
    """Return orders that have items, with ``gross`` and ``net``. Set ``cancelled`` to include cancelled orders.

    Items are pre-aggregated to one row per order before the join. Both sides scale with order volume, so a
    sort-merge join hint prevents a broadcast even when the compressed columns give a small size estimate.
    """
    orders = read_table(spark, data_dir, "retail_orders")
    if not cancelled:
        orders = orders.where(col("order_status") != "Cancelled")
    totals = (
        read_table(spark, data_dir, "order_items")
        .groupBy("order_id")
        .agg(F.sum(line_total()).alias("gross"))
    )
    return orders.join(totals.hint("merge"), "order_id").withColumn(
        "net", subtract_percent("gross", "discount")
    )
