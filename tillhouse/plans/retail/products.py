"""Reports on products and categories. All sales metrics include items from cancelled orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, when

from tillhouse.functions.numbers import as_money, subtract_percent, rounded_ratio
from tillhouse.operators.aggregates import with_subtotals
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ordering import top_per_group
from tillhouse.plans.retail.revenue import line_total
from tillhouse.sources.tables import read_table


def _items_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    categories = read_table(spark, data_dir, "products").select(
        "product_id", "category"
    )
    return read_table(spark, data_dir, "order_items").join(categories, "product_id")


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active products at or below their reorder level, largest shortfall first."""
    return (
        read_table(spark, data_dir, "products")
        .where(~col("is_discontinued") & (col("stock_qty") <= col("reorder_level")))
        .select(
            "product_id",
            "product_name",
            "category",
            "stock_qty",
            "reorder_level",
            "unit_price",
        )
        .withColumn("units_needed", col("reorder_level") - col("stock_qty"))
        .orderBy(desc("units_needed"), "product_id")
    )


def popular_products(
    spark: SparkSession, data_dir: str, *, more_than: int = 3
) -> DataFrame:
    """Return products whose distinct order count exceeds ``more_than``."""
    popular = (
        read_table(spark, data_dir, "order_items")
        .groupBy("product_id")
        .agg(count_distinct("order_id").alias("times_ordered"))
        .where(col("times_ordered") > more_than)
    )
    return (
        read_table(spark, data_dir, "products")
        .join(popular, "product_id")
        .select("product_id", "product_name", "category", "unit_price", "times_ordered")
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order count, units sold, gross revenue and unweighted average price per category."""
    return (
        _items_with_category(spark, data_dir)
        .groupBy("category")
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units_sold"),
            as_money(F.sum(line_total())).alias("gross_revenue"),
            rounded_ratio(F.sum("unit_price"), count("*"))
            .cast("decimal(10,2)")
            .alias("avg_unit_price"),
        )
    )


def revenue_by_category_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue by category and order status, with subtotals for each and a grand total.

    Each row is rounded independently. Two flag columns identify subtotal rows, since a real category name could
    collide with the subtotal label.
    """
    orders = read_table(spark, data_dir, "retail_orders").select(
        "order_id", "order_status", "discount"
    )
    base_totals = (
        _items_with_category(spark, data_dir)
        .join(orders, "order_id")
        .groupBy("category", "order_status")
        .agg(F.sum(subtract_percent(line_total(), "discount")).alias("net"))
    )
    # Compute subtotals from the unrounded aggregates to avoid duplicating item rows for each grouping set.
    grouping_sets = [["category", "order_status"], ["category"], ["order_status"]]
    totals = with_subtotals(
        base_totals, grouping_sets, as_money(F.sum("net")).alias("net_revenue")
    )
    totals = totals.withColumnsRenamed(
        {"all_category": "all_categories", "all_order_status": "all_statuses"}
    )
    return totals.select(
        "all_categories",
        "all_statuses",
        when(col("all_categories"), "ALL CATEGORIES")
        .otherwise(col("category"))
        .alias("category"),
        when(col("all_statuses"), "ALL STATUSES")
        .otherwise(col("order_status"))
        .alias("order_status"),
        "net_revenue",
    )


def top_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's best seller by units, including ties. Products are grouped by category and name."""
    product_sales = (
        read_table(spark, data_dir, "order_items")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_total()).alias("gross"))
    )
    sales_by_name = (
        read_table(spark, data_dir, "products")
        .join(product_sales, "product_id")
        .groupBy("category", "product_name")
        .agg(
            F.sum("units").alias("units_sold"),
            as_money(F.sum("gross")).alias("revenue"),
        )
    )
    return top_per_group(
        sales_by_name, ["category"], [desc("units_sold")], 1, keep_ties=True
    ).drop("place")


def price_deviations(
    spark: SparkSession, data_dir: str, *, salts: int = 8
) -> DataFrame:
    """Return order lines whose unit price differs from the list price, with the resulting revenue difference.

    The best-selling product skews the join key, so each product is salted into ``salts`` buckets.
    This mitigates the skew even when adaptive query execution (AQE) is disabled.
    """
    items = read_table(spark, data_dir, "order_items")
    prices = read_table(spark, data_dir, "products").select(
        "product_id", col("unit_price").alias("list_price")
    )
    deviation = as_money(line_total() - col("quantity") * col("list_price")).alias(
        "line_deviation"
    )
    return (
        salted_join(
            items, prices, ["product_id"], spread_by=col("order_item_id"), salts=salts
        )
        .where(col("unit_price") != col("list_price"))
        .select(*items.columns, "list_price", deviation)
    )
