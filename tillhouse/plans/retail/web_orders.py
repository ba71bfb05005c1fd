"""Load nested JSON orders from the web shop into the retail database."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    concat,
    isnull,
    lit,
    posexplode,
    struct,
    zeroifnull,
)

from tillhouse.checkpoints import materialize
from tillhouse.concurrency import map_concurrently
from tillhouse.functions.dates import DEFAULT_RUN_TIME, utc_timestamp_literal
from tillhouse.operators.aggregates import global_aggregate
from tillhouse.operators.constraints import BROKEN_RULES, describe_violations
from tillhouse.operators.mutations import holds
from tillhouse.operators.schemas import conform_to_schema
from tillhouse.operators.windows import SlicedWindow
from tillhouse.plans.lake.layouts import ORDERS_FOLDER
from tillhouse.plans.retail.maintenance import read_current_table
from tillhouse.sources.files import SOURCE_FILE
from tillhouse.sources.json_records import read_json_lines
from tillhouse.sources.landing import original_name, unpack_folder
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table
from tillhouse.workspace import Workspace

# Read the customer ID and quantities as strings so that an overflow rejects the order instead of silently dropping it.
WEB_ORDER_SCHEMA = "struct<order_id: bigint, customer: struct<id: string>, items: array<struct<sku: string, qty: string>>>"
ORDER_DEFAULTS = {"order_status": "Pending", "shipping_country": "USA", "discount": 0}


def read_web_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read orders from a folder of JSON Lines files, keeping the first valid record per source_order_id."""
    documents = read_json_lines(
        spark, folder, WEB_ORDER_SCHEMA, on_corrupt="drop"
    ).select(
        col("document.order_id").alias("source_order_id"),
        struct(
            original_name(SOURCE_FILE).alias("file"), "line_order", "document"
        ).alias("line"),
    )
    deduplicated = (
        documents.dropna()
        .groupBy("source_order_id")
        .agg(F.min("line")["document"].alias("document"))
    )
    customer_id = col("document.customer.id").try_cast("bigint").alias("customer_id")
    return deduplicated.select("source_order_id", customer_id, "document.items")


def validate_web_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the orders with broken_rules and shipping_city, and their items with product ID and list price."""
    orders = materialize(orders)
    catalogue = products.select(
        concat(lit("SKU-"), F.hex("product_id")).alias("sku"),
        "product_id",
        "unit_price",
    )
    exploded = orders.select(
        "source_order_id", posexplode("items").alias("position", "item")
    )
    quantity = col("item.qty").try_cast("int").alias("quantity")
    items = exploded.select("source_order_id", "position", "item.sku", quantity).join(
        catalogue, "sku", "left"
    )
    items = materialize(items.drop("sku"))

    is_unknown_sku = isnull("product_id")
    is_invalid_qty = ~holds(col("quantity") >= 1)
    errors = items.where(is_unknown_sku | is_invalid_qty).groupBy("source_order_id")
    errors = errors.agg(
        bool_or(is_unknown_sku).alias("has_unknown"),
        bool_or(is_invalid_qty).alias("has_miscounted"),
    )
    cities = customers.select(
        "customer_id", col("city").alias("shipping_city"), lit(True).alias("is_known")
    )
    violations = {
        "customer is unknown": isnull("is_known"),
        "order has no items": ~holds(array_size("items") > 0),
        "sku is unknown": holds(col("has_unknown")),
        "qty is out of range": holds(col("has_miscounted")),
    }
    enriched = orders.join(cities, "customer_id", "left").join(
        errors, "source_order_id", "left"
    )
    derived_columns = array_size("items").alias("item_count"), describe_violations(
        violations
    ).alias(BROKEN_RULES)
    return (
        materialize(
            enriched.select(
                "source_order_id", "customer_id", "shipping_city", *derived_columns
            )
        ),
        items,
    )


def append_web_orders(
    store: TableStore,
    validated: DataFrame,
    items: DataFrame,
    sales_rep: int | None,
    run_time: dt.datetime,
) -> DataFrame:
    """Append valid orders and their items in a single commit, and return the items joined to their orders."""
    existing_orders = store.read("retail_orders")
    existing_items = store.read("order_items")
    counters = {"orders_so_far": lit(1), "items_so_far": col("item_count")}
    accepted = SlicedWindow(
        validated.where(isnull(BROKEN_RULES)), ["source_order_id"]
    ).with_columns(running=counters)
    item_offset = col("items_so_far") - col("item_count")
    order_columns = {
        "order_id": global_aggregate(existing_orders, zeroifnull(F.max("order_id")))
        + col("orders_so_far"),
        "item_base": global_aggregate(
            existing_items, zeroifnull(F.max("order_item_id"))
        )
        + item_offset,
        "employee_id": lit(sales_rep).cast("bigint"),
        "order_date": utc_timestamp_literal(run_time),
        **{
            name: lit(value).cast(existing_orders.schema[name].dataType)
            for name, value in ORDER_DEFAULTS.items()
        },
    }
    orders = materialize(accepted.withColumns(order_columns))
    order_lines = items.join(orders.hint("merge"), "source_order_id")
    order_lines = materialize(
        order_lines.withColumn("order_item_id", col("item_base") + col("position") + 1)
    )
    new_rows = {
        "retail_orders": conform_to_schema(orders, existing_orders.schema),
        "order_items": conform_to_schema(order_lines, existing_items.schema),
        "web_orders": orders.select("source_order_id", "order_id"),
    }
    with store.commit() as commit:
        map_concurrently(
            store.spark, lambda table: commit.append(table, new_rows[table]), new_rows
        )
        commit.overwrite(
            "web_order_rejects",
            validated.select("source_order_id", BROKEN_RULES).dropna(),
        )
    return order_lines


def web_orders_append(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    sales_rep: int | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load JSON orders from the landing area with new IDs and list prices, and return the appended items.

    A valid order has a known customer and at least one item, each with a known SKU and a positive quantity. Invalid
    orders are rejected in full, with their violations written to web_order_rejects. ``sales_rep`` defaults to the
    lowest employee ID. The web_orders table maps source IDs to new IDs, so later runs skip orders already loaded.
    """
    store = Workspace(spark, output).store("retail")
    store.seed(
        {
            table: read_table(spark, data_dir, table)
            for table in ("retail_orders", "order_items")
        }
    )
    customers, products, employees = (
        read_current_table(store, data_dir, table)
        for table in ("retail_customers", "products", "employees")
    )
    if sales_rep is None:
        sales_rep = employees.agg(F.min("employee_id")).first()[0]
    elif employees.where(col("employee_id") == sales_rep).isEmpty():
        raise ValueError(f"there is no employee {sales_rep}")

    orders = read_web_orders(spark, unpack_folder(spark, data_dir, ORDERS_FOLDER))
    if store.has("web_orders"):
        orders = orders.join(store.read("web_orders"), "source_order_id", "anti")
    return append_web_orders(
        store, *validate_web_orders(orders, customers, products), sales_rep, run_time
    ).select(
        "order_item_id",
        "order_id",
        "source_order_id",
        "customer_id",
        "employee_id",
        "order_date",
        "order_status",
        "shipping_city",
        "shipping_country",
        "discount",
        "product_id",
        "quantity",
        "unit_price",
    )
