"""Bulk loads that quarantine invalid records and reject any load that exceeds the reject threshold.

All loads are validated together, so the number of Spark jobs does not grow with the number of files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from tillhouse.checkpoints import materialize
from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import DEFAULT_RUN_TIME, utc_timestamp_literal, bucketize
from tillhouse.operators.constraints import TableConstraints, describe_violations
from tillhouse.operators.joins import Lookup
from tillhouse.operators.mutations import upsert
from tillhouse.plans.lake.layouts import (
    CUSTOMER_COLUMNS,
    CUSTOMER_FIELDS,
    CUSTOMER_FOLDER,
)
from tillhouse.sources.csv_records import DEFECT, RAW_LINE, read_csv_folder
from tillhouse.sources.files import (
    SOURCE_FILE,
    below,
    file_name_of,
    folder_of,
    list_files,
)
from tillhouse.sources.landing import original_name, unpack_folder
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table
from tillhouse.workspace import Workspace

CUSTOMER_MAX_LENGTHS = {"customer_name": 100, "email": 100, "phone": 20, "address": 500}
FILE_RULES = TableConstraints(
    not_null=["customer_id", "customer_name"], max_length=CUSTOMER_MAX_LENGTHS
)
DELIVERY_RULES = TableConstraints(
    not_null=["customer_id", "customer_name", "created_at"],
    max_length=CUSTOMER_MAX_LENGTHS,
)
SIGNUP_BOUNDARIES = tuple(dt.date(year, 1, 1) for year in (2020, 2022, 2024, 2026))


def bulk_load(
    store: TableStore,
    df: DataFrame,
    load_key: str,
    columns: Sequence[Column | str],
    *,
    max_rejects: int,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> None:
    """Load ``df`` into three tables in ``store``, treating each ``load_key`` value as a separate load.

    Records with a non-null ``reason`` go to ``rejects``. Valid records are projected to ``columns`` and appended
    to ``loaded``, unless their load has more than ``max_rejects`` rejects. ``loads`` tracks each load's counts
    and commit status. Previously committed loads are skipped, so reruns are idempotent. Rejected loads are
    revalidated, so they can be corrected and resubmitted.
    """
    loads_df = df.groupBy(load_key).agg(
        count("*").alias("records_read"),
        count("reason").alias("records_rejected"),
        (count("reason") <= max_rejects).alias("is_committed"),
    )
    previous_loads_df = store.read_or_empty("loads", loads_df.schema)
    pending_loads = Lookup(
        loads_df.join(previous_loads_df.where("is_committed"), load_key, "anti"),
        [load_key],
    )
    pending_records_df = pending_loads.attach_to(df, "inner")

    accepted_df = pending_records_df.where("reason IS NULL AND is_committed").select(
        *columns
    )
    rejected_df = pending_records_df.where("reason IS NOT NULL").select(*df.columns)
    if store.has("rejects"):
        rejected_df = rejected_df.unionByName(
            pending_loads.attach_to(store.read("rejects"), "anti")
        )
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.append(
                "loaded", accepted_df, partition_by=partition_by, cluster_by=cluster_by
            ),
            lambda: commit.overwrite("rejects", rejected_df),
            lambda: commit.overwrite(
                "loads", upsert(previous_loads_df, pending_loads.table, [load_key])
            ),
        )


def _load_summary_aggregates() -> list[Column]:
    return [
        count("*").alias("records_loaded"),
        count_distinct("customer_id").alias("unique_customers"),
        F.min("created_at").alias("earliest_date"),
        F.max("created_at").alias("latest_date"),
    ]


def load_customer_files(
    store: TableStore, input_dir: str, *, max_rejects: int, run_time: dt.datetime
) -> DataFrame:
    """Bulk load the customer CSV files under ``input_dir``, one load per file, and return per-file statistics."""
    raw_df = read_csv_folder(store.spark, input_dir, CUSTOMER_FIELDS, subfolders=True)
    reason = coalesce(DEFECT, describe_violations(FILE_RULES.row_faults(raw_df)))
    validated_df = raw_df.withColumn("reason", reason).drop(DEFECT)
    # Materialize so the files are parsed only once. Only rejected records need the raw line afterwards.
    parsed_df = materialize(
        validated_df.withColumn(
            RAW_LINE, when(col("reason").isNotNull(), col(RAW_LINE))
        )
    )
    columns = [
        *CUSTOMER_COLUMNS,
        SOURCE_FILE,
        utc_timestamp_literal(run_time).alias("loaded_at"),
    ]
    bulk_load(store, parsed_df, SOURCE_FILE, columns, max_rejects=max_rejects)

    # Start from the file listing to include files with no records.
    return (
        list_files(store.spark, input_dir, ending=".csv", subfolders=True)
        .select(SOURCE_FILE)
        .join(store.read("loads"), SOURCE_FILE, "left")
        .join(
            store.read("loaded").groupBy(SOURCE_FILE).agg(*_load_summary_aggregates()),
            SOURCE_FILE,
            "left",
        )
        .fillna(0)
        .fillna(True)
    )


def bulk_load_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    max_rejects: int = 5_000,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Bulk load customer files from the landing zone and return per-file statistics.

    A record is rejected if it is malformed, lacks an ID or name, or exceeds a column length limit. A file with
    more than ``max_rejects`` rejects is assumed to be the wrong input, and none of its records are loaded.
    """
    workspace = Workspace(spark, output)
    input_dir = unpack_folder(
        spark, data_dir, CUSTOMER_FOLDER, ending=".csv", subfolders=True
    )
    stats_df = load_customer_files(
        workspace.store("customer_files"),
        input_dir,
        max_rejects=max_rejects,
        run_time=run_time,
    )
    path = below(CUSTOMER_FOLDER, SOURCE_FILE)
    path_columns = original_name(folder_of(path)).alias("folder"), original_name(
        file_name_of(path)
    ).alias("file_name")
    return stats_df.select(*path_columns, "*").drop(SOURCE_FILE)


def bulk_load_parquet(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    max_rejects: int = 10_000,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Bulk load customer extract batches, partitioned by signup date range, and return per-range statistics.

    A row is rejected if it lacks an ID, name or signup date, or exceeds a column length limit. A batch with more
    than ``max_rejects`` rejects is not loaded. Rows are clustered by customer_id within each partition.
    """
    store = Workspace(spark, output).store("customer_deliveries")
    extracts_df = read_table(spark, data_dir, "customer_extracts")
    bulk_load(
        store,
        extracts_df.withColumn(
            "reason", describe_violations(DELIVERY_RULES.row_faults(extracts_df))
        ),
        "load_batch_id",
        [
            *extracts_df.columns,
            utc_timestamp_literal(run_time).alias("loaded_at"),
            bucketize("created_at", SIGNUP_BOUNDARIES).alias("range_no"),
        ],
        max_rejects=max_rejects,
        partition_by=["range_no"],
        cluster_by=["range_no", "customer_id"],
    )
    return store.read("loaded").groupBy("range_no").agg(*_load_summary_aggregates())
