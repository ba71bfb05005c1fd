"""Medallion pipeline for web orders: bronze (raw), silver (joined to active customers) and gold (aggregated)."""

from __future__ import annotations

from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.numbers import as_money, exact_mean
from tillhouse.functions.text import full_name
from tillhouse.operators.changes import replay_changes
from tillhouse.operators.mutations import delete_where
from tillhouse.operators.schemas import add_column, conform_to_schema, rename_column
from tillhouse.sources import catalog
from tillhouse.sources.tables import as_struct, read_table
from tillhouse.workspace import Workspace

Layer = Literal["bronze", "silver", "gold"]
LAYERS = get_args(Layer)

BRONZE_CUSTOMERS = """
    customer_id bigint, first_name string, last_name string, email string, phone string, country string,
    created_date date, is_active boolean"""


def _read_bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customers_df = read_table(spark, data_dir, "retail_customers").withColumn(
        "created_date", to_date("created_at")
    )
    return conform_to_schema(customers_df, as_struct(BRONZE_CUSTOMERS))


def _save_external(
    workspace: Workspace, df: DataFrame, layer: str, name: str, *partition_by: str
) -> None:
    catalog.save_table(
        df,
        workspace.table(layer, name),
        path=workspace.path(layer, name),
        partition_by=partition_by,
    )


def _build_bronze(workspace: Workspace, data_dir: str) -> None:
    spark = workspace.spark
    customers_table = workspace.table("bronze", "customers")
    comment = "Customers as the retail database delivers them"
    catalog.create_table(
        spark,
        customers_table,
        BRONZE_CUSTOMERS,
        comment=comment,
        properties={"layer": "bronze"},
    )
    orders_df = replay_changes(
        read_table(spark, data_dir, "order_changes"), ["order_id"]
    )
    run_concurrently(
        spark,
        lambda: catalog.insert(
            _read_bronze_customers(spark, data_dir), customers_table
        ),
        lambda: _save_external(
            workspace,
            orders_df.hint("rebalance", "order_date"),
            "bronze",
            "orders",
            "order_date",
        ),
    )


def _build_silver(workspace: Workspace) -> None:
    active_customers_df = workspace.read_table("bronze", "customers").where("is_active")
    customer_orders_df = (
        workspace.read_table("bronze", "orders")
        .join(active_customers_df, "customer_id")
        .select(
            "order_id",
            "customer_id",
            full_name().alias("customer_name"),
            "country",
            "order_date",
            "product_code",
            "quantity",
            "total_amount",
            "order_status",
        )
    )
    _save_external(workspace, customer_orders_df, "silver", "customer_orders")


def _build_gold(workspace: Workspace) -> None:
    revenue_df = (
        workspace.read_table("silver", "customer_orders")
        .where(col("order_status") == "COMPLETED")
        .groupBy("customer_id", "customer_name", "country")
        .agg(
            count("*").alias("total_orders"),
            as_money(F.sum("total_amount")).alias("total_revenue"),
            exact_mean("total_amount").alias("avg_order_value"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    _save_external(workspace, revenue_df, "gold", "customer_revenue")


def build_layer(workspace: Workspace, data_dir: str, layer: Layer) -> None:
    """Rebuild the ``layer`` schema from persisted upstream data, so an interrupted run can resume at that layer."""
    if layer == "bronze":
        _build_bronze(workspace, data_dir)
    elif layer == "silver":
        _build_silver(workspace)
    elif layer == "gold":
        _build_gold(workspace)
    else:
        raise ValueError(f"layer must be one of {LAYERS}")


def medallion_silver(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the bronze and silver layers and return the current web orders of active customers.

    Bronze holds the customers and the latest order state replayed from the change feed. Silver joins the two,
    dropping orders whose customer is unknown or not marked active.
    """
    workspace = Workspace(spark, output)
    for layer in ("bronze", "silver"):
        build_layer(workspace, data_dir, layer)
    return workspace.read_table("silver", "customer_orders")


def medallion_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    start_at: Layer = "bronze",
) -> DataFrame:
    """Build the layers from ``start_at`` onward and return each active customer's revenue from completed orders.

    Orders with a null amount are included in the order count but excluded from revenue and average order value.
    """
    workspace = Workspace(spark, output)
    for layer in LAYERS[LAYERS.index(start_at) :]:
        build_layer(workspace, data_dir, layer)
    return workspace.read_table("gold", "customer_revenue")


def alter_customer_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save customers as crm.customers, then delete inactive rows, add loyalty_tier and rename phone to phone_number.

    All three changes are applied in a single rewrite. The ``crm_columns`` report lists the schema's resulting columns.
    """
    workspace = Workspace(spark, output)
    table_name = workspace.table("crm", "customers")
    table_path = workspace.path("crm", "customers")
    catalog.save_table(
        _read_bronze_customers(spark, data_dir), table_name, path=f"{table_path}/loaded"
    )

    def apply_changes(customers_df: DataFrame) -> DataFrame:
        filtered_df = delete_where(customers_df, ~col("is_active"))
        return rename_column(
            add_column(filtered_df, "loyalty_tier", "string", after="country"),
            "phone",
            "phone_number",
        )

    catalog.rewrite_table(spark, table_name, table_path, apply_changes)
    catalog.set_comment(spark, table_name, "Customers who are not known to be inactive")
    workspace.write_reports(
        crm_columns=catalog.list_columns(spark, workspace.schema("crm"))
    )
    return spark.table(table_name)
