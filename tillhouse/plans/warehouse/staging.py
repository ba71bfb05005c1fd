"""Refresh the customer staging table and its serving tables, and report on the customer data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    month,
    when,
    year,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import DEFAULT_RUN_TIME, utc_timestamp_literal
from tillhouse.operators.profiling import count_per_table
from tillhouse.plans.lake.layouts import CUSTOMER_COLUMNS
from tillhouse.sources import catalog
from tillhouse.sources.layout import save_bucketed
from tillhouse.sources.tables import read_table
from tillhouse.workspace import Workspace

WAREHOUSE_SCHEMA = "warehouse"


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    """Return the rows with the latest load_date. The date is collected first so the filter can be pushed down."""
    return extracts.where(
        col("load_date") == lit(extracts.agg(F.max("load_date")).first()[0])
    )


def customer_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    distributions: int | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Reload the staging table from the latest extract, copy it into three layouts, and reconcile all four tables.

    customers_roundrobin is distributed evenly across ``distributions`` files (one per core by default), and
    customers_hash is bucketed by customer_id into the same number of buckets. customers_replicate is a full
    copy for lookups, which Spark broadcasts as long as it is small enough. The customer_summary view reads
    from customers_hash.
    """
    workspace = Workspace(spark, output)
    distributions = distributions or spark.sparkContext.defaultParallelism
    names = (
        "stg_customer_data",
        "customers_roundrobin",
        "customers_hash",
        "customers_replicate",
    )
    tables = {name: workspace.table(WAREHOUSE_SCHEMA, name) for name in names}
    staging_table, round_robin_table, bucketed_table, replicated_table = tables.values()

    extract = get_latest_extract(read_table(spark, data_dir, "customer_extracts"))
    valid_df = extract.where(
        col("customer_id").isNotNull() & col("customer_name").isNotNull()
    )
    catalog.save_table(valid_df.select(*CUSTOMER_COLUMNS), staging_table)

    serving_df = spark.table(staging_table).withColumns(
        {"loaded_at": utc_timestamp_literal(run_time), "data_quality_flag": lit("PASS")}
    )
    run_concurrently(
        spark,
        lambda: catalog.save_table(
            serving_df.repartition(distributions), round_robin_table
        ),
        lambda: save_bucketed(serving_df, bucketed_table, "customer_id", distributions),
        lambda: catalog.save_table(serving_df, replicated_table),
    )
    catalog.create_view(
        spark,
        workspace.table(WAREHOUSE_SCHEMA, "customer_summary"),
        f"SELECT *, year(created_at) AS signup_year, month(created_at) AS signup_month FROM {bucketed_table}",
    )
    return count_per_table(
        {
            name: spark.table(table).select(*CUSTOMER_COLUMNS)
            for name, table in tables.items()
        },
        count("*").alias("total_records"),
        count_distinct("customer_id").alias("unique_customers"),
        count_if(col("email").isNull()).alias("null_emails"),
        count_if(col("phone").isNull()).alias("null_phones"),
    )


def registrations_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and distinct emails in the latest extract by signup year and by signup month.

    Distinct counts are not additive, so years are aggregated separately; grain marks each row as year or month.
    """
    return (
        get_latest_extract(read_table(spark, data_dir, "customer_extracts"))
        .where(col("customer_id").isNotNull())
        .select(
            year("created_at").alias("signup_year"),
            month("created_at").alias("signup_month"),
            "email",
        )
        .groupingSets(
            [["signup_year"], ["signup_year", "signup_month"]],
            "signup_year",
            "signup_month",
        )
        .agg(
            when(grouping("signup_month") == 1, "year")
            .otherwise("month")
            .alias("grain"),
            count("*").alias("total_customers"),
            count_distinct("email").alias("unique_emails"),
        )
        .select(
            "grain", "signup_year", "signup_month", "total_customers", "unique_emails"
        )
    )
