"""Bulk updates, deletes and merges for the retail database.

Jobs persist tables in the ``retail`` store under their output directory. Tables that are not yet in the
store are read from the source data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.dates import (
    DEFAULT_RUN_TIME,
    to_naive_utc,
    utc_timestamp_literal,
)
from tillhouse.functions.text import match_key
from tillhouse.operators.aggregates import max_row_per_key
from tillhouse.operators.constraints import TableConstraints, describe_violations
from tillhouse.operators.joins import Lookup, flag_matches, union_all
from tillhouse.operators.mutations import (
    delete_cascade,
    delete_where,
    update_matching,
    update_where,
)
from tillhouse.sources.csv_records import RAW_LINE, extract_file_records, parse_records
from tillhouse.sources.landing import landing_lines
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import create_literal_df, read_table
from tillhouse.workspace import Workspace

RAISE_DEPARTMENT = "Engineering"
RAISE_FROM_SALARY = 95_000
RAISE_FACTOR = Decimal("1.10")
DELIVERIES_FOR_GOLD = 3
REORDER_LEVEL_STEP = 5
SHIP_AFTER = dt.timedelta(days=3)

# Primary keys of the maintained tables, and the columns used to detect updates.
MAINTAINED_TABLE_KEYS = {
    "employees": "employee_id",
    "retail_customers": "customer_id",
    "products": "product_id",
    "retail_orders": "order_id",
    "order_items": "order_item_id",
}
UPDATED_COLUMNS = {
    "employees": "salary",
    "retail_customers": "loyalty_tier",
    "products": "reorder_level",
    "retail_orders": "order_status",
}

STOCK_FILE = "stock_updates.csv"
STOCK_FIELDS = "product_name string, new_stock_qty int"
STOCK_RULES = TableConstraints(
    not_null=["product_name", "new_stock_qty"], checks=["new_stock_qty >= 0"]
)


def read_current_table(store: TableStore, data_dir: str, table: str) -> DataFrame:
    """Read a table from the store, falling back to the source data."""
    return (
        store.read(table)
        if store.has(table)
        else read_table(store.spark, data_dir, table)
    )


def _is_obsolete_product() -> Column:
    return col("is_discontinued") & (col("stock_qty") == 0)


def apply_maintenance(
    tables: Mapping[str, DataFrame], run_time: dt.datetime
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply salary raises, tier upgrades, reorder level increases, shipment updates and deletes.

    Deleting a cancelled order cascades to its items, and obsolete products are retained while an item references
    them, which preserves referential integrity. Returns the updated tables and a change log. Changes are tracked
    as they are applied, which avoids diffing each table against its previous state.
    """
    tables = {
        **tables,
        **{
            table: tables[table].withColumn("_old", col(column))
            for table, column in UPDATED_COLUMNS.items()
        },
    }
    employees = update_matching(
        tables["employees"],
        tables["departments"].where(col("department_name") == RAISE_DEPARTMENT),
        ["department_id"],
        {"salary": col("salary") * lit(RAISE_FACTOR)},
        col("salary") >= RAISE_FROM_SALARY,
    )

    status = col("order_status")
    delivery_counts = (
        tables["retail_orders"]
        .where(status == "Delivered")
        .groupBy("customer_id")
        .count()
    )
    customers = update_matching(
        tables["retail_customers"],
        delivery_counts.where(col("count") >= DELIVERIES_FOR_GOLD),
        ["customer_id"],
        {"loyalty_tier": lit("Gold")},
        col("loyalty_tier") == "Silver",
    )

    products = update_where(
        tables["products"],
        col("stock_qty") <= col("reorder_level"),
        {"reorder_level": col("reorder_level") + REORDER_LEVEL_STEP},
    )
    orders = update_where(
        tables["retail_orders"],
        (status == "Processing")
        & (col("order_date") <= utc_timestamp_literal(run_time - SHIP_AFTER)),
        {"order_status": lit("Shipped"), "ship_date": utc_timestamp_literal(run_time)},
    )

    is_cancelled = status == "Cancelled"
    is_unused = _is_obsolete_product() & ~col("is_ordered")
    cancelled_ids = orders.where(is_cancelled).select("order_id")
    orders, items = delete_cascade(
        orders, tables["order_items"], "order_id", is_cancelled
    )
    products = flag_matches(products, items, ["product_id"], "is_ordered")
    deleted = {
        "products": products.where(is_unused),
        "retail_orders": cancelled_ids,
        "order_items": tables["order_items"].join(cancelled_ids, "order_id", "semi"),
    }
    retained = {
        "employees": employees,
        "retail_customers": customers,
        "products": delete_where(products, is_unused).drop("is_ordered"),
        "retail_orders": orders,
        "order_items": items,
    }
    changes = [
        _to_change_log(table, df, "delete", lit(None)) for table, df in deleted.items()
    ]
    for table, column in UPDATED_COLUMNS.items():
        changes.append(
            _to_change_log(
                table,
                retained[table].where(col(column) != col("_old")),
                "update",
                col(column),
            )
        )
    return {table: df.drop("_old") for table, df in retained.items()}, union_all(
        changes
    )


def _to_change_log(
    table: str, df: DataFrame, change_kind: str, new_value: Column
) -> DataFrame:
    return df.select(
        lit(table).alias("table_name"),
        col(MAINTAINED_TABLE_KEYS[table]).alias("row_id"),
        lit(change_kind).alias("change_kind"),
        new_value.cast("string").alias("new_value"),
    )


def _commit_maintenance(store: TableStore, data_dir: str, run_time: dt.datetime) -> int:
    """Run maintenance at most once per ``run_time`` and return the version committed by that run."""
    run_key = f"maintenance at {to_naive_utc(run_time).isoformat()}"
    if run_key not in store.notes():
        before = {
            table: read_current_table(store, data_dir, table)
            for table in [*MAINTAINED_TABLE_KEYS, "departments"]
        }
        after, changes = apply_maintenance(before, run_time)
        with store.commit(**{run_key: store.version + 1}) as commit:
            map_concurrently(
                store.spark, lambda table: commit.overwrite(table, after[table]), after
            )
            counts = sorted(commit.rows_written.items())
            commit.overwrite(
                "closing_counts",
                create_literal_df(
                    store.spark, counts, "table_name string, row_count bigint"
                ),
            )
            commit.overwrite("maintenance_changes", changes)
    return store.notes()[run_key]


def retail_maintenance_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply the bulk updates and cascading deletes in one commit, and return the change log.

    Raises eligible engineers' salaries, upgrades eligible Silver customers to Gold, increases reorder levels for
    low-stock products and marks overdue orders as shipped. Deletes cancelled orders and unreferenced obsolete
    products. Final row counts are written to the closing_counts table. The job is idempotent: rerunning a
    ``run_time`` returns the original change log without modifying any data.
    """
    store = Workspace(spark, output).store("retail")
    return store.read(
        "maintenance_changes", version=_commit_maintenance(store, data_dir, run_time)
    )


def merge_stock_counts(
    store: TableStore, products: DataFrame, records: DataFrame
) -> DataFrame:
    """Merge stock counts from ``records`` into ``products``, delete unmatched obsolete products, and commit.

    Product names are matched ignoring case and trailing spaces, and deduplicated to the last valid record. Invalid
    records are written to the stock_rejects table, and unmatched names to unknown_products. Returns every product
    with its merge_action and old_stock_qty.
    """
    validated = records.withColumn(
        "reason", describe_violations(STOCK_RULES.row_faults(records))
    )
    valid_records = validated.where("reason IS NULL").select(
        match_key("product_name").alias("name_key"),
        "line_no",
        col("product_name").alias("counted"),
        "new_stock_qty",
    )
    stock_lookup = Lookup(
        max_row_per_key(valid_records, ["name_key"], ["line_no"]), ["name_key"]
    )
    keyed_products = products.withColumn("name_key", match_key("product_name"))
    action = (
        when(isnotnull("new_stock_qty"), "updated")
        .when(_is_obsolete_product(), "deleted")
        .otherwise("kept")
    )
    merged = stock_lookup.attach_to(keyed_products).withColumns(
        {
            "merge_action": action,
            "old_stock_qty": col("stock_qty"),
            "stock_qty": when(
                action != "deleted", coalesce("new_stock_qty", "stock_qty")
            ),
        }
    )
    unmatched = stock_lookup.table.join(
        keyed_products.select("name_key").distinct(), "name_key", "anti"
    )
    tables = {
        "products": merged.where(col("merge_action") != "deleted").select(
            *products.columns
        ),
        "stock_rejects": validated.where("reason IS NOT NULL").select(
            "line_no", RAW_LINE, "reason"
        ),
        "unknown_products": unmatched.select(
            "line_no", col("counted").alias("product_name"), "new_stock_qty"
        ),
    }
    with store.commit() as commit:
        map_concurrently(
            store.spark, lambda table: commit.overwrite(table, tables[table]), tables
        )
    return merged


def stock_feed_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the stock count file into the products table and return the merge action for each product.

    Products matched by name are updated. Unmatched products are deleted if they are discontinued and out of
    stock, and left unchanged otherwise. The merge never inserts products.
    """
    store = Workspace(spark, output).store("retail")
    lines = landing_lines(spark, data_dir, "datasets").where(
        col("file_name") == STOCK_FILE
    )
    records = parse_records(extract_file_records(lines), STOCK_FIELDS)
    merged = merge_stock_counts(
        store, read_current_table(store, data_dir, "products"), records
    )
    return merged.select(
        "product_id", "product_name", "merge_action", "old_stock_qty", "stock_qty"
    )
