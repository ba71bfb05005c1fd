"""Maintain the customer dimension from weekly full extracts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tillhouse.operators.aggregates import iter_distinct_values, max_row_per_key
from tillhouse.operators.dimensions import apply_scd2, sync_dimension
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table
from tillhouse.workspace import Workspace

TRACKED_COLUMNS = ("customer_name", "email", "country")
DIMENSION_SCHEMA = """
    customer_id bigint, customer_name string, email string, country string, is_active boolean,
    created_on date, updated_on date, source_hash string"""
SCD2_SCHEMA = """
    customer_id bigint, customer_name string, email string, country string, valid_from date, valid_to date,
    is_open int"""


def _deduplicate_customers(extract: DataFrame) -> DataFrame:
    """Deduplicate by non-null customer_id, keeping the row whose tracked columns sort highest for determinism."""
    valid_df = extract.where(isnotnull("customer_id")).select(
        "customer_id", *TRACKED_COLUMNS
    )
    return max_row_per_key(valid_df, ["customer_id"], TRACKED_COLUMNS)


def _validate_load_order(store: TableStore, load_date: dt.date) -> None:
    last_load_date = store.notes().get("load_date", "")
    if load_date.isoformat() < last_load_date:
        raise ValueError(
            f"the extract of {load_date} is older than that of {last_load_date}, which was applied already"
        )


def apply_extract(store: TableStore, extract: DataFrame, load_date: dt.date) -> None:
    """Sync the ``customers`` table with a full extract, creating the table on the first run."""
    _validate_load_order(store, load_date)
    current_df = store.read_or_empty("customers", DIMENSION_SCHEMA)
    synced_df = sync_dimension(
        current_df, _deduplicate_customers(extract), ["customer_id"], load_date
    )
    with store.commit(load_date=load_date.isoformat()) as commit:
        commit.overwrite("customers", synced_df)


def apply_extract_to_history(
    store: TableStore, extract: DataFrame, load_date: dt.date
) -> None:
    """Apply a full extract to the SCD Type 2 table ``customer_versions``.

    Closed versions are stored in separate partitions, which later loads neither read nor rewrite.
    """
    _validate_load_order(store, load_date)

    def is_open(partition: dict[str, int]) -> bool:
        return partition["is_open"] == 1

    current_df = store.read_or_empty("customer_versions", SCD2_SCHEMA, only=is_open)
    versions_df = apply_scd2(
        current_df, _deduplicate_customers(extract), ["customer_id"], load_date
    )
    flagged_df = versions_df.withColumn("is_open", isnull("valid_to").cast("int"))
    with store.commit(load_date=load_date.isoformat()) as commit:
        commit.drop_partitions("customer_versions", is_open)
        commit.append("customer_versions", flagged_df, partition_by=["is_open"])


def _apply_pending_extracts(
    store: TableStore,
    extracts_df: DataFrame,
    apply_fn: Callable[[TableStore, DataFrame, dt.date], None],
) -> None:
    """Apply unprocessed extracts to ``store`` in load_date order."""
    for load_date in iter_distinct_values(extracts_df, "load_date"):
        if load_date.isoformat() > store.notes().get("load_date", ""):
            apply_fn(
                store, extracts_df.where(col("load_date") == lit(load_date)), load_date
            )


def dimension_sync(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Sync and return the customer dimension: insert new customers, update changed ones and deactivate missing ones.

    Rows are only soft-deleted, so historical facts still join to their customer. created_on and updated_on are
    the load dates of the extracts that inserted and last changed the row.
    """
    store = Workspace(spark, output).store("customer_dimension")
    _apply_pending_extracts(
        store, read_table(spark, data_dir, "customer_extracts"), apply_extract
    )
    return store.read_or_empty("customers", DIMENSION_SCHEMA)


def dimension_scd2(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build and return the SCD Type 2 history of each customer's name, email and country.

    A version is closed when the customer changes or is missing from an extract. A customer who reappears gets a
    new version. Each version covers [valid_from, valid_to), which supports point-in-time reporting.
    """
    store = Workspace(spark, output).store("customer_history")
    _apply_pending_extracts(
        store,
        read_table(spark, data_dir, "customer_extracts"),
        apply_extract_to_history,
    )
    return store.read_or_empty("customer_versions", SCD2_SCHEMA).select(
        "customer_id",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
        *TRACKED_COLUMNS,
    )
