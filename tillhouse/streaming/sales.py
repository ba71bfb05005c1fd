"""Upsert incoming sales files into a table with one row per sale."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, to_date
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import bucketize
from tillhouse.operators.aggregates import max_row_per_key
from tillhouse.sources.store import Commit, TableStore
from tillhouse.sources.tables import SCHEMAS, create_empty_df, read_table
from tillhouse.streaming.inbox import replay_deliveries, start_inbox_stream
from tillhouse.streaming.upserts import UpsertTable
from tillhouse.workspace import Workspace

# Deduplicate sales by keeping the latest received_at. The other columns are tie-breakers that make the
# result independent of input order.
RECENCY_COLUMNS = (
    "received_at",
    "sales_amount",
    "sales_date",
    "customer_id",
    "product_name",
)

DELIVERY_DAYS = (dt.date(2024, 6, 30), dt.date(2025, 12, 31))

SALES_TABLE = UpsertTable(
    "sales", "sales_id", lambda df: max_row_per_key(df, ["sales_id"], RECENCY_COLUMNS)
)


def _process_sales_batch(commit: Commit, delivery: DataFrame) -> None:
    has_id = isnotnull("sales_id")
    run_concurrently(
        delivery.sparkSession,
        lambda: SALES_TABLE.upsert(commit, delivery.where(has_id)),
        lambda: commit.append("quarantine", delivery.where(~has_id)),
    )


def start_sales_stream(
    store: TableStore,
    inbox_dir: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start upserting the files in ``inbox_dir`` by sales_id into the table that ``current_sales`` reads.

    Rows with a null sales_id go to the ``quarantine`` table. The stored table is the stream's only state, so
    no watermark is needed and no rows are dropped for arriving late.
    """
    schema = SCHEMAS["sales_feed"]
    return start_inbox_stream(
        store,
        inbox_dir,
        schema,
        _process_sales_batch,
        every=every,
        files_per_batch=files_per_batch,
    )


def current_sales(store: TableStore) -> DataFrame:
    """Return the latest record received for each sale."""
    return (
        SALES_TABLE.read(store)
        if store.has(SALES_TABLE.name)
        else create_empty_df(store.spark, SCHEMAS["sales_feed"])
    )


def stream_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    delivery_days: Sequence[dt.date] = DELIVERY_DAYS,
) -> DataFrame:
    """Stream the sales feed into a table that keeps the latest record for each sale, and return that table.

    The feed is split into deliveries by received date at the cutoffs in ``delivery_days``, with the remaining
    rows in a final delivery. The stream stops after each delivery and resumes from its checkpoint.
    """
    workspace = Workspace(spark, output)
    store = workspace.store("current_sales")
    inbox_dir = workspace.path("sales_inbox")
    feed_df = read_table(spark, data_dir, "sales_feed")
    for _ in replay_deliveries(
        feed_df,
        bucketize(to_date("received_at"), delivery_days),
        workspace.new_path("outbox"),
        inbox_dir,
    ):
        start_sales_stream(store, inbox_dir).awaitTermination()
    return current_sales(store)
