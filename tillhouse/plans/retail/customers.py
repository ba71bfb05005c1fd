"""Customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc

from tillhouse.functions.numbers import as_money
from tillhouse.operators.ordering import with_distribution_ranks
from tillhouse.plans.retail.revenue import customers_with_name, orders_with_revenue
from tillhouse.sources.tables import read_table


def top_customers(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """Return the ``top`` customers by net revenue, excluding cancelled orders and breaking ties by lowest id."""
    sort_order = [desc("net"), asc("customer_id")]
    top_customers_df = (
        orders_with_revenue(spark, data_dir)
        .groupBy("customer_id")
        .agg(F.sum("net").alias("net"), count("*").alias("total_orders"))
        .orderBy(*sort_order)
        .limit(top)
    )
    # Join names after applying the limit to avoid shuffling the customer table.
    return (
        top_customers_df.join(customers_with_name(spark, data_dir), "customer_id")
        .orderBy(*sort_order)
        .limit(top)
        .select(
            "customer_id",
            "customer_name",
            "loyalty_tier",
            as_money("net").alias("net_revenue"),
            "total_orders",
        )
    )


def customer_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend quartile (1 is the lowest), percent rank and cumulative distribution.

    Customers with the same rounded spend share a percent rank and cumulative distribution. For ties at a
    quartile boundary, the lower id gets the lower quartile.
    """
    spend_df = (
        orders_with_revenue(spark, data_dir)
        .groupBy("customer_id")
        .agg(as_money(F.sum("net")).alias("total_spend"))
    )
    return (
        with_distribution_ranks(
            spend_df, "total_spend", tie_break=["customer_id"], tiles=4
        )
        .join(customers_with_name(spark, data_dir), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "loyalty_tier",
            "total_spend",
            col("ntile").alias("spend_quartile"),
            col("percent_rank").alias("pct_rank"),
            col("cume_dist").alias("cumulative_share"),
        )
    )


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who have never placed an order. Cancelled orders count as placed."""
    buyer_ids_df = (
        read_table(spark, data_dir, "retail_orders").select("customer_id").distinct()
    )
    return (
        customers_with_name(spark, data_dir)
        .join(buyer_ids_df, "customer_id", "anti")
        .select("customer_id", "customer_name", "email", "city", "loyalty_tier")
    )


def customers_with_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who have at least one delivered order."""
    delivered_orders_df = read_table(spark, data_dir, "retail_orders").where(
        col("order_status") == "Delivered"
    )
    return (
        customers_with_name(spark, data_dir)
        .join(
            delivered_orders_df.select("customer_id").distinct(), "customer_id", "semi"
        )
        .select("customer_id", "customer_name", "loyalty_tier")
    )
