"""Tests that streaming results are independent of micro-batch boundaries, input order and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, year

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tillhouse.operators.aggregates import max_row_per_key
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import SCHEMAS, read_table
from tillhouse.streaming import sql, stream_sales_upsert
from tillhouse.streaming.inbox import replay_deliveries
from tillhouse.streaming.revenue import read_current_revenue, start_order_changes_stream
from tillhouse.streaming.sales import current_sales, start_sales_stream
from tillhouse.streaming.upserts import UpsertTable


def test_cdc_stream_handles_out_of_order_and_duplicate_events(
    spark, store, awkward_data, tmp_path
):
    feed_df = read_table(spark, awkward_data, "order_changes")
    input_dir = str(tmp_path / "inbox")
    for version_filter in (
        "commit_version > 20",
        "commit_version % 2 = 0",
        "commit_version < 24",
    ):
        feed_df.where(version_filter).write.mode("append").parquet(input_dir)
    start_order_changes_stream(store, input_dir, files_per_batch=1).awaitTermination()
    assert store.notes()["batch_id"] == 2
    assert_same_rows(
        read_current_revenue(store),
        run_sql(sql.STREAM_REVENUE_FROM_CHANGES, awkward_data),
    )


@pytest.mark.parametrize("is_committed", [True, False])
def test_commit_failure_recovery_is_exactly_once(
    spark, store, awkward_data, tmp_path, monkeypatch, is_committed
):
    feed_df = read_table(spark, awkward_data, "sales_feed")
    input_dir = str(tmp_path / "inbox")
    batches = replay_deliveries(
        feed_df,
        pmod(F.hash("received_at"), lit(2)),
        str(tmp_path / "staging"),
        input_dir,
    )
    original_create_text = store.files.create_text

    def fail_commit(path, text):
        if is_committed:
            original_create_text(path, text)
        raise OSError("the power is out")

    next(batches)
    monkeypatch.setattr(store.files, "create_text", fail_commit)
    with pytest.raises(StreamingQueryException, match="the power is out"):
        start_sales_stream(store, input_dir).awaitTermination()

    next(batches)
    reopened_store = TableStore(spark, store.root)
    start_sales_stream(reopened_store, input_dir).awaitTermination()
    assert_same_rows(
        current_sales(reopened_store), run_sql(sql.STREAM_SALES_UPSERT, awkward_data)
    )
    assert_same_rows(
        reopened_store.read("quarantine"), feed_df.where("sales_id IS NULL")
    )


def test_running_stream_processes_new_files(spark, store, awkward_data, tmp_path):
    feed_df = read_table(spark, awkward_data, "sales_feed")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = start_sales_stream(store, str(input_dir), every="100 milliseconds")
    try:
        for _ in replay_deliveries(
            feed_df, year("received_at") % 2, str(tmp_path / "staging"), str(input_dir)
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        current_sales(store), run_sql(sql.STREAM_SALES_UPSERT, awkward_data)
    )


def test_replay_is_idempotent(spark, awkward_data, output):
    first_run = stream_sales_upsert(spark, awkward_data, output=output).toArrow()
    assert_same_rows(stream_sales_upsert(spark, awkward_data, output=output), first_run)
    assert TableStore(spark, f"{output}/current_sales").version == 2


def test_small_upsert_avoids_table_rewrite_regardless_of_key_range(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tillhouse.streaming.upserts.MAX_PENDING_FOLDERS", 2)
    table = UpsertTable("a", "id", lambda df: max_row_per_key(df, ["id"], ["version"]))

    def upsert(ids_df, version):
        with store.commit() as commit:
            table.upsert(commit, ids_df.withColumn("version", lit(version)))
        return commit.rows_written["a"]

    assert upsert(spark.range(1_000).union(spark.range(2**62, 2**62 + 1)), 1) == 1_001
    assert upsert(spark.range(0, 1_000, 100), 3) == 10
    assert upsert(spark.range(0, 1_050, 50), 2) == 21
    assert upsert(spark.range(1, 2), 0) == 22
    assert collect_sorted_rows(table.read(store).groupBy("version").count()) == [
        (1, 981),
        (2, 11),
        (3, 10),
    ]
    assert upsert(spark.range(300), 4) == 1_002
    assert collect_sorted_rows(table.versions(store).groupBy("version").count()) == [
        (1, 687),
        (2, 8),
        (3, 7),
        (4, 300),
    ]


def test_small_batch_reaggregates_only_affected_customers(
    spark, store, table, tmp_path
):
    def process_changes(version, *changes):
        rows = [
            (
                order_id,
                customer_id,
                dt.date(2026, 1, 1 + order_id % 2),
                None,
                None,
                None,
                Decimal(5),
                "COMPLETED",
                change_type,
                version,
            )
            for order_id, customer_id, change_type in changes
        ]
        table(
            SCHEMAS["order_changes"], *[(*row, None, None) for row in rows]
        ).write.parquet(f"{input_dir}/{version}")
        start_order_changes_stream(store, input_dir).awaitTermination()

    input_dir = str(tmp_path / "inbox")
    process_changes(
        0, *[(order_id, order_id // 2, "insert") for order_id in range(200)]
    )
    base_files = set(store.read("orders").inputFiles())
    process_changes(1, (0, 0, "delete"), (1, 0, "delete"), (3, 99, "update_postimage"))
    assert base_files < set(store.read("orders").inputFiles())
    assert collect_sorted_rows(
        store.read("summary").where("batch_id = 1").select("customer_id")
    ) == [(0,), (1,), (99,)]
    assert collect_sorted_rows(
        read_current_revenue(store).where("customer_id IN (0, 1, 2, 99)")
    ) == [
        (1, 1, 5, dt.date(2026, 1, 1)),
        (2, 2, 10, dt.date(2026, 1, 2)),
        (99, 3, 15, dt.date(2026, 1, 2)),
    ]
