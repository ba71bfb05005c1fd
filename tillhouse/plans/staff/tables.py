"""Persisted staff tables loaded from payroll system batches."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import DEFAULT_RUN_TIME
from tillhouse.operators.aggregates import iter_distinct_values, max_row_per_key
from tillhouse.operators.mutations import Assign, merge, take
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table
from tillhouse.sources.versions import VersionedTable
from tillhouse.workspace import Workspace

# Columns that later records can update. hire_date keeps its value from the employee's first batch.
UPDATABLE_COLUMNS = ("full_name", "department", "salary", "emp_status")
STAFF_COLUMNS = (
    "emp_id",
    "full_name",
    "department",
    "salary",
    "hire_date",
    "emp_status",
)


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record for each emp_id, dropping records with a null emp_id."""
    valid_df = df.where(col("emp_id").isNotNull()).select("record_id", *STAFF_COLUMNS)
    return max_row_per_key(valid_df, ["emp_id"], ["record_id"]).drop("record_id")


def merge_staff_batch(store: TableStore, batch_df: DataFrame, batch_no: int) -> None:
    """Upsert ``batch_df`` into the ``staff`` table, creating the table on the first run."""
    latest_df = get_latest_records(batch_df)
    merged_df = merge(
        store.read_or_empty("staff", latest_df.schema),
        latest_df,
        ["emp_id"],
        matched=[Assign(take(*UPDATABLE_COLUMNS))],
        source_only=[Assign(take(*STAFF_COLUMNS))],
        source_is_unique=True,
    )
    with store.commit(batch_no=batch_no) as commit:
        commit.overwrite("staff", merged_df)


def staff_merge_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the staff feed batches, in order, into a table with one row per employee.

    Each batch is deduplicated to the latest record per employee, which overwrites every column except hire_date,
    even with nulls. Batches merged by a previous run are skipped.
    """
    store = Workspace(spark, output).store("staff")
    feed_df = read_table(spark, data_dir, "staff_feed")
    for batch_no in iter_distinct_values(feed_df, "batch_no"):
        if batch_no > store.notes().get("batch_no", -math.inf):
            merge_staff_batch(
                store, feed_df.where(col("batch_no") == batch_no), batch_no
            )
    return store.read_or_empty("staff", feed_df.select(*STAFF_COLUMNS).schema)


def staff_table_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply and roll back a pay review on a versioned staff table, and return its change feed.

    Creates seven versions: the initial load, raises in Engineering and in HR, a delete of inactive staff,
    an upsert of all later batches, a restore of the initial load, and a flat raise in Marketing. The
    ``staff_versions`` report lists each version's operation and timestamp. All versions remain readable.
    """
    feed_df = read_table(spark, data_dir, "staff_feed")
    initial_df, updates_df = (
        get_latest_records(feed_df.where(predicate)).drop("hire_date")
        for predicate in ("batch_no = 0", "batch_no > 0")
    )
    department = col("department")
    salary = col("salary")

    workspace = Workspace(spark, output)
    table = VersionedTable(workspace.store("versioned_staff"), ["emp_id"])
    initial_version = table.overwrite(initial_df, run_time)
    table.update(department == "Engineering", {"salary": salary * 1.10}, run_time)
    table.update(department == "HR", {"salary": salary * 1.05}, run_time)
    table.delete(col("emp_status") == "Inactive", run_time)
    table.upsert(updates_df, run_time)
    table.restore(initial_version, run_time)
    table.update(department == "Marketing", {"salary": salary + 1000}, run_time)
    workspace.write_reports(staff_versions=table.versions())
    return table.changes(since=initial_version).select(
        "commit_version", "emp_id", "change_type", *UPDATABLE_COLUMNS
    )
