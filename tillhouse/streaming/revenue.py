"""Incrementally maintain each customer's revenue from completed orders, using a stream of order changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.checkpoints import materialize
from tillhouse.functions.dates import bucketize
from tillhouse.functions.numbers import as_money
from tillhouse.operators.aggregates import max_row_per_key
from tillhouse.operators.changes import DELETE, latest_changes
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.store import Commit, TableStore
from tillhouse.sources.tables import SCHEMAS, create_empty_df, read_table
from tillhouse.streaming.inbox import replay_deliveries, start_inbox_stream
from tillhouse.streaming.upserts import UpsertTable
from tillhouse.workspace import Workspace

ORDER_STATE_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "total_amount",
    "order_status",
    "change_type",
    "commit_version",
)
SUMMARY_SCHEMA = "customer_id bigint, total_orders bigint, total_revenue decimal(38,2), last_order_date date"

ORDERS_TABLE = UpsertTable(
    "orders", "order_id", lambda df: latest_changes(df, ["order_id"])
)
# A customer with no remaining completed orders gets a tombstone (total_orders = 0) that supersedes the earlier row.
SUMMARY_TABLE = UpsertTable(
    "summary",
    "customer_id",
    lambda df: max_row_per_key(df, ["customer_id"], ["batch_id"]),
)


def _aggregate_revenue(orders_df: DataFrame) -> DataFrame:
    completed_df = orders_df.where(
        (col("change_type") != DELETE) & (col("order_status") == "COMPLETED")
    )
    return completed_df.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        as_money(F.sum("total_amount")).alias("total_revenue"),
        F.max("order_date").alias("last_order_date"),
    )


def _semi_join(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    return lookup_join(
        left_df, right_df.select(join_key).distinct(), [join_key], "semi"
    )


def _apply_changes(commit: Commit, changes: DataFrame) -> None:
    batch_id = lit(commit.notes["batch_id"]).cast("bigint")
    is_rewritten = ORDERS_TABLE.upsert(commit, changes.select(*ORDER_STATE_COLUMNS))
    versions_df = ORDERS_TABLE.versions(commit)
    if is_rewritten:
        SUMMARY_TABLE.replace(
            commit, _aggregate_revenue(versions_df).withColumn("batch_id", batch_id)
        )
        return
    # The stored versions identify an order's previous customer even if the change's preimage has not arrived.
    affected_customers_df = materialize(
        _semi_join(versions_df, changes, "order_id").select("customer_id").distinct()
    )
    customer_orders_df = ORDERS_TABLE.winners(
        _semi_join(
            versions_df,
            _semi_join(versions_df, affected_customers_df, "customer_id"),
            "order_id",
        )
    )
    totals_df = affected_customers_df.join(
        _aggregate_revenue(customer_orders_df), "customer_id", "left"
    ).fillna({"total_orders": 0})
    SUMMARY_TABLE.upsert(
        commit, materialize(totals_df.withColumn("batch_id", batch_id))
    )


def read_current_revenue(store: TableStore) -> DataFrame:
    """Read the revenue summary for customers with completed orders, as of the latest micro-batch."""
    if not store.has(SUMMARY_TABLE.name):
        return create_empty_df(store.spark, SUMMARY_SCHEMA)
    return SUMMARY_TABLE.read(store).where("total_orders > 0").drop("batch_id")


def start_order_changes_stream(
    store: TableStore,
    inbox_dir: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that applies the change files in ``inbox_dir`` to the ``orders`` and ``summary`` tables.

    ``orders`` holds each order's latest change, including deletes, so stale or duplicate changes have no
    effect. A small batch is appended, and only the affected customers are re-aggregated: unlike a sum, the last
    order date cannot be adjusted incrementally when an order is removed. Finding those customers' orders scans
    the narrow table, but no other rows are shuffled or written. Use ``read_current_revenue`` to read the summary.
    """
    schema = SCHEMAS["order_changes"]
    return start_inbox_stream(
        store,
        inbox_dir,
        schema,
        _apply_changes,
        every=every,
        files_per_batch=files_per_batch,
    )


def stream_revenue_from_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    delivery_versions: Sequence[int] = (10, 20),
) -> DataFrame:
    """Stream order changes into a per-customer summary of completed orders, and return the summary.

    The feed is split into deliveries at the cutoffs in ``delivery_versions``, with the remaining changes in
    a final delivery. The stream stops after each delivery and resumes from its checkpoint.
    """
    workspace = Workspace(spark, output)
    store = workspace.store("customer_revenue")
    inbox_dir = workspace.path("changes_inbox")
    feed_df = read_table(spark, data_dir, "order_changes")
    for _ in replay_deliveries(
        feed_df,
        bucketize("commit_version", delivery_versions),
        workspace.new_path("outbox"),
        inbox_dir,
    ):
        start_order_changes_stream(store, inbox_dir).awaitTermination()
    return read_current_revenue(store)
