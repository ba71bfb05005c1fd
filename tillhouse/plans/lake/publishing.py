"""Clean raw CSV files and publish them for analysts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, month, year

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import DEFAULT_RUN_TIME, to_naive_utc
from tillhouse.functions.text import normalize_name
from tillhouse.plans.lake.layouts import (
    CUSTOMER_COLUMNS,
    CUSTOMER_FIELDS,
    CUSTOMER_FOLDER,
    SALES_FIELDS,
    SALES_FOLDER,
)
from tillhouse.sources import catalog
from tillhouse.sources.csv_records import OnMalformed, create_csv_table, read_csv_folder
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.formats import write_files
from tillhouse.sources.landing import unpack_folder
from tillhouse.sources.tables import as_struct
from tillhouse.workspace import Workspace

LAKE_SCHEMA = "lake"


def _verify_count(df: DataFrame, expected: int, description: str) -> None:
    actual = df.count()
    if actual != expected:
        raise RuntimeError(f"{description} holds {actual} rows instead of {expected}")


def _save_and_count(df: DataFrame, table: str, path: str) -> int:
    """Overwrite an external table and return the row count, observed during the write to avoid parsing twice."""
    observation = Observation()
    catalog.save_table(
        df.observe(observation, count("*").alias("rows")), table, path=path
    )
    return observation.get["rows"]


def _published_names(workspace: Workspace, name: str) -> tuple[str, str, str]:
    return (
        workspace.table(LAKE_SCHEMA, f"{name}_external"),
        workspace.table(LAKE_SCHEMA, name),
        f"{name}_cleaned",
    )


def publish(
    df: DataFrame, workspace: Workspace, name: str, partition_by: str
) -> DataFrame:
    """Publish ``df`` as two tables and a Parquet folder, and return the data read back from that folder.

    Overwrites the external table lake.``name``_external, the managed table lake.``name``, and the Parquet
    folder ``name`` partitioned by ``partition_by``. Also registers the temp view ``name``_cleaned. ``df`` is
    evaluated once, for the external table, and the other outputs are copied from it. Use ``unpublish`` to undo.
    """
    spark = workspace.spark
    external_table, managed_table, view = _published_names(workspace, name)
    row_count = _save_and_count(df, external_table, workspace.path(f"{name}_external"))
    cleaned_df = spark.table(external_table)
    cleaned_df.createOrReplaceTempView(view)
    published_df, _ = run_concurrently(
        spark,
        lambda: write_files(
            cleaned_df, workspace.path(name), partition_by=[partition_by]
        ),
        lambda: catalog.save_table(cleaned_df, managed_table),
    )
    _verify_count(published_df, row_count, workspace.path(name))
    return published_df


def unpublish(workspace: Workspace, name: str) -> list[str]:
    """Drop only the tables and the view that ``publish`` created for ``name``.

    In a scratch workspace, the two data folders are deleted as well. In a caller-supplied output folder they
    are kept, and their paths are returned for the caller to clean up.
    """
    for table in _published_names(workspace, name):
        catalog.drop(workspace.spark, table)
    folders = [name, f"{name}_external"]
    if workspace.is_scratch:
        for folder in folders:
            workspace.remove(folder)
    return list(
        filter(
            FileSystem(workspace.spark, workspace.root).exists,
            map(workspace.path, folders),
        )
    )


def publish_sales(folder: str, workspace: Workspace) -> DataFrame:
    """Publish the sales with a positive amount from the CSV files in ``folder``, partitioned by year."""
    raw_df = read_csv_folder(workspace.spark, folder, SALES_FIELDS)
    cleaned_df = raw_df.where(col("sales_amount") > 0).select(
        "sales_id",
        "customer_id",
        normalize_name("product_name").alias("product_name"),
        "sales_amount",
        "sales_date",
        year("sales_date").alias("sales_year"),
        month("sales_date").alias("sales_month"),
    )
    return publish(cleaned_df, workspace, "sales", "sales_year")


def publish_customers(folder: str, workspace: Workspace) -> DataFrame:
    """Publish the customers with a non-null id from the CSV files under ``folder``, partitioned by signup year."""
    raw_df = read_csv_folder(workspace.spark, folder, CUSTOMER_FIELDS, subfolders=True)
    cleaned_df = (
        raw_df.where(col("customer_id").isNotNull())
        .select(*CUSTOMER_COLUMNS)
        .withColumns(
            {
                "customer_name": normalize_name("customer_name"),
                "signup_year": year("created_at"),
                "signup_month": month("created_at"),
            }
        )
    )
    return publish(cleaned_df, workspace, "customers", "signup_year")


def sales_lake_publish(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Clean the raw sales files in the landing area and publish them as tables and a folder partitioned by year.

    Only sales with a positive amount are kept, and product names are trimmed and uppercased. Values that fail
    to cast become null. A rerun overwrites lake.sales, lake.sales_external and the sales folder.
    """
    workspace = Workspace(spark, output)
    return publish_sales(
        unpack_folder(spark, data_dir, SALES_FOLDER, ending=".csv"), workspace
    )


def customer_lake_publish(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Clean the customer files in the landing area and publish them as tables and a folder partitioned by year.

    Only records with a parseable id are kept, and names are trimmed and uppercased. A rerun overwrites
    lake.customers, lake.customers_external and the customers folder; see ``unpublish`` to remove them.
    """
    workspace = Workspace(spark, output)
    folder = unpack_folder(
        spark, data_dir, CUSTOMER_FOLDER, ending=".csv", subfolders=True
    )
    return publish_customers(folder, workspace)


def customer_csv_to_parquet(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    on_malformed: OnMalformed = "drop",
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Register the customer files in place as lake.customer_csv and convert them to Parquet with a load date.

    The view lake.customer_csv_dated adds the load date; the external table lake.customer_parquet materializes it.
    """
    workspace = Workspace(spark, output)
    folder = unpack_folder(
        spark,
        data_dir,
        CUSTOMER_FOLDER,
        ending=".csv",
        subfolders=True,
        keep_in=workspace,
    )
    lines_table, csv_table, dated_view, parquet_table = (
        workspace.table(LAKE_SCHEMA, name)
        for name in (
            "customer_csv_lines",
            "customer_csv",
            "customer_csv_dated",
            "customer_parquet",
        )
    )
    create_csv_table(
        spark,
        csv_table,
        lines_table,
        folder,
        CUSTOMER_FIELDS,
        on_malformed=on_malformed,
    )
    catalog.create_view(
        spark,
        dated_view,
        f"SELECT *, DATE '{to_naive_utc(run_time).date()}' AS loaded_date FROM {csv_table}",
    )
    row_count = _save_and_count(
        spark.table(dated_view), parquet_table, workspace.path("customer_parquet")
    )

    parquet_df = spark.table(parquet_table)
    _verify_count(parquet_df, row_count, parquet_table)
    if (
        parquet_df.schema.simpleString()
        != as_struct(f"{CUSTOMER_FIELDS}, loaded_date date").simpleString()
    ):
        raise RuntimeError(
            f"{parquet_table} has the unexpected columns {parquet_df.dtypes}"
        )
    return parquet_df
