"""Query and maintain the change feed of the versioned web orders table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import DEFAULT_RUN_TIME
from tillhouse.operators.changes import replay_changes, summarize_commits
from tillhouse.operators.joins import union_all
from tillhouse.sources.history import ChangeHistory, get_version_as_of
from tillhouse.sources.tables import read_table
from tillhouse.workspace import Workspace

ORDER_KEY = ("order_id",)


def sync_order_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> ChangeHistory:
    """Sync the ``order_history`` store under ``output`` from the change feed and return the history."""
    history = ChangeHistory(Workspace(spark, output).store("order_history"), ORDER_KEY)
    history.record(read_table(spark, data_dir, "order_changes"))
    return history


def change_feed_since(
    spark: SparkSession, data_dir: str, *, output: str | None = None, version: int = 20
) -> DataFrame:
    """Return all row changes from ``version`` onward, for a consumer that has processed the earlier versions.

    The history is partitioned by version, so earlier versions are not scanned.
    """
    return (
        sync_order_history(spark, data_dir, output)
        .since(version)
        .drop("commit_operation")
    )


def orders_time_travel(
    spark: SparkSession,
    data_dir: str,
    *,
    version: int = 10,
    time: dt.datetime = dt.datetime(2026, 6, 15, 12),
) -> DataFrame:
    """Return snapshots of the orders as of ``version`` and as of ``time``, labeled by the read_as column.

    A snapshot holds each order's latest change up to that point, excluding deleted orders. A timestamp resolves
    to the latest version committed at or before it.
    """
    feed = read_table(spark, data_dir, "order_changes")
    versions = {"version": version, "timestamp": get_version_as_of(feed, time)}
    return union_all(
        replay_changes(
            feed.where(col("commit_version") <= lit(max_version)), ORDER_KEY
        ).select(lit(label).alias("read_as"), "*")
        for label, max_version in versions.items()
    )


def restore_version(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    version: int = 0,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Restore the orders table to ``version`` and return the changes in the restore commit.

    History is preserved: the diff is committed as a new version, so the restore can itself be
    reverted.
    """
    history = sync_order_history(spark, data_dir, output)
    return history.since(history.restore(version, run_time)).drop(
        "commit_ts", "commit_operation"
    )


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each commit to the orders table: timestamp, operation, rows changed and resulting row count."""
    return summarize_commits(read_table(spark, data_dir, "order_changes"))


def expire_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    retention_hours: int = 168,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Compact the versions older than the retention period into one and return the remaining history.

    The latest version at or before the cutoff is rewritten as a set of inserts. Reads of that version and later
    ones are unaffected, while reads of earlier versions are rejected.
    """
    history = sync_order_history(spark, data_dir, output)
    history.expire(run_time, dt.timedelta(hours=retention_hours))
    return history.feed().drop("commit_operation")
