"""File-level and column-level statistics for data skipping and query optimization."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tillhouse.concurrency import map_concurrently
from tillhouse.operators.joins import union_all
from tillhouse.plans.lake.layouts import SALES_FIELDS, SALES_FOLDER
from tillhouse.sources import catalog
from tillhouse.sources.csv_records import RAW_LINE, extract_file_records, parse_records
from tillhouse.sources.landing import landing_lines
from tillhouse.workspace import Workspace

KEY_COLUMNS = {
    "customer_extracts": ("customer_id", "created_at", "email"),
    "sales_feed": ("customer_id", "sales_date"),
}


def file_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: dt.date = dt.date(2024, 1, 1),
    last_day: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Return row counts and min/max values per raw sales file, and whether a date range filter could skip it.

    A file can be skipped if it has no dates, or its dates are all before ``first_day`` or all after ``last_day``.
    A file that cannot be skipped but has few matching_rows suggests that the files should be sorted by date.
    """
    lines_df = extract_file_records(
        landing_lines(spark, data_dir, SALES_FOLDER, ending=".csv"), with_headers=True
    )
    can_skip = (
        isnull("min_date")
        | (col("max_date") < lit(first_day))
        | (col("min_date") > lit(last_day))
    )
    return (
        parse_records(lines_df, SALES_FIELDS)
        .groupBy("file_name")
        .agg(
            count(RAW_LINE).alias("row_count"),
            (count(RAW_LINE) - count("sales_date")).alias("null_dates"),
            F.min("sales_date").alias("min_date"),
            F.max("sales_date").alias("max_date"),
            F.min("sales_amount").alias("min_amount"),
            F.max("sales_amount").alias("max_amount"),
            count_if(col("sales_date").between(first_day, last_day)).alias(
                "matching_rows"
            ),
        )
        .withColumn("can_skip", can_skip)
    )


def column_statistics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Register the customer extracts and sales feed as tables, then store and return their key column statistics.

    The optimizer uses these statistics to plan joins. Counts and min/max values are exact; distinct counts are
    approximate. Rerun the job after a load to refresh them.
    """
    workspace = Workspace(spark, output)
    tables = {name: workspace.table("feeds", name) for name in KEY_COLUMNS}

    def analyze_table(name: str) -> DataFrame:
        table, columns = tables[name], KEY_COLUMNS[name]
        catalog.register_source(spark, table, data_dir, name)
        catalog.collect_statistics(spark, table, columns)
        return catalog.read_statistics(spark, table, columns).select(
            lit(name).alias("table_name"), "*"
        )

    return union_all(map_concurrently(spark, analyze_table, tables))
