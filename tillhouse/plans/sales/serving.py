"""Serving tables, views and paginated queries over the sales feed."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, unix_date, year

from tillhouse.functions.dates import (
    DEFAULT_RUN_TIME,
    to_naive_utc,
    utc_timestamp_literal,
)
from tillhouse.functions.numbers import as_money, exact_mean
from tillhouse.functions.quoting import quote_name, quote_sql_string
from tillhouse.operators.joins import union_all
from tillhouse.operators.ordering import get_page
from tillhouse.operators.windows import descending_sort_keys
from tillhouse.sources import catalog
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.tables import read_table, table_path
from tillhouse.workspace import Workspace

log = logging.getLogger(__name__)

SERVED_COLUMNS = (
    "sales_id",
    "customer_id",
    "product_name",
    "sales_amount",
    "sales_date",
)


def _feed_location(spark: SparkSession, data_dir: str) -> str:
    path = table_path(data_dir, "sales_feed")
    return FileSystem(spark, path).qualify(path)


def write_serving_table(
    sales: DataFrame,
    table: str,
    since: dt.date,
    *,
    mode: catalog.SaveMode = "overwrite",
) -> None:
    """Write ``sales`` dated on or after ``since`` to the columnar table ``table``, using the given save mode."""
    catalog.save_table(
        sales.where(col("sales_date") >= lit(since)).select(*SERVED_COLUMNS),
        table,
        mode=mode,
    )


def sales_serving_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    since: dt.date = dt.date(2024, 1, 1),
) -> DataFrame:
    """Load recent sales into a serving table and aggregate it by month number across all years."""
    table = Workspace(spark, output).table("sales", "serving")
    write_serving_table(read_table(spark, data_dir, "sales_feed"), table, since)
    return (
        spark.table(table)
        .groupBy(month("sales_date").alias("sales_month"))
        .agg(
            count("*").alias("total_sales"),
            as_money(F.sum("sales_amount")).alias("total_revenue"),
            exact_mean("sales_amount").alias("avg_sales_amount"),
        )
    )


def recent_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Create a persistent view of sales since 12 months before ``run_time`` and return the current calendar year.

    The view queries the feed's path directly, so each read picks up files added after the view was created.
    """
    view = Workspace(spark, output).table("sales", "trailing_year")
    run_time = to_naive_utc(run_time)
    run_time_sql = f"TIMESTAMP_NTZ {quote_sql_string(run_time.isoformat())}"
    catalog.create_view(
        spark,
        view,
        f"""
        SELECT sales_id, customer_id, product_name, sales_amount, sales_date,
               year(sales_date) AS sales_year, month(sales_date) AS sales_month, {run_time_sql} AS view_generated_at
        FROM parquet.{quote_name(_feed_location(spark, data_dir))}
        WHERE sales_date >= add_months({run_time_sql}, -12)
        """,
    )
    # A range filter on sales_date is pushed down to the Parquet scan; a filter on the derived sales_year is not.
    is_current_year = col("sales_date").between(
        dt.date(run_time.year, 1, 1), dt.date(run_time.year, 12, 31)
    )
    return spark.table(view).where(is_current_year).drop("sales_date")


def get_sales_page(
    spark: SparkSession, table: str, *, skip: int = 0, size: int = 10
) -> DataFrame:
    """Return one page of sales from ``table``, newest first, with the global row number in ``place``.

    The table name is bound as an identifier to prevent SQL injection. All other columns act as
    tie-breakers, so pages never overlap.
    """
    sales = spark.sql("SELECT * FROM IDENTIFIER(:table)", args={"table": table}).select(
        *SERVED_COLUMNS
    )
    sort_keys = [
        *descending_sort_keys(unix_date("sales_date")),
        "sales_id",
        "customer_id",
        "product_name",
        "sales_amount",
    ]
    return get_page(sales, sort_keys, skip, size)


def latest_sales_page(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pages: Sequence[int] = (1, 2),
    page_size: int = 10,
) -> DataFrame:
    """Register the sales feed as a table and return the union of the requested ``pages``."""
    table = Workspace(spark, output).table("sales", "feed")
    catalog.register_source(spark, table, data_dir, "sales_feed")
    return union_all(
        get_sales_page(
            spark, table, skip=(page - 1) * page_size, size=page_size
        ).select("place", lit(page).alias("page_no"), *SERVED_COLUMNS)
        for page in pages
    )


def external_table_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut_over: dt.datetime = dt.datetime(2026, 1, 1),
) -> DataFrame:
    """Demonstrate that an external sales table retains its data across every save mode and a drop.

    Sales received before ``cut_over`` form the initial load, and the rest are appended. Two further writes,
    in "skip" and "fail" mode, leave the existing table unchanged. The table is then dropped,
    re-registered from its files and aggregated by year.
    """
    workspace = Workspace(spark, output)
    table = workspace.table("sales", "by_year")
    path = workspace.path("sales_by_year")
    sales = read_table(spark, data_dir, "sales_feed").withColumn(
        "sales_year", year("sales_date")
    )

    def save(df: DataFrame, mode: catalog.SaveMode) -> None:
        catalog.save_table(df, table, path=path, mode=mode, partition_by=["sales_year"])

    is_before_cut_over = col("received_at") < utc_timestamp_literal(cut_over)
    save(sales.where(is_before_cut_over), "overwrite")
    save(sales.where(~is_before_cut_over), "append")
    save(sales, "skip")
    try:
        save(sales, "fail")
    except AnalysisException as exc:
        if exc.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        log.info("The write was refused, as it should be: %s", exc)

    catalog.drop(spark, table)
    catalog.create_table(
        spark, table, sales.schema, path=path, partition_by=["sales_year"]
    )
    summary = (
        spark.table(table)
        .groupBy("sales_year")
        .agg(
            count("*").alias("row_count"),
            as_money(F.sum("sales_amount")).alias("total_amount"),
        )
    )

    # In contrast, dropping a managed table also deletes its data files.
    managed_table = workspace.table("sales", "managed_copy")
    catalog.save_table(summary, managed_table)
    managed_files = spark.table(managed_table).inputFiles()
    catalog.drop(spark, managed_table)
    if any(map(FileSystem(spark, path).exists, managed_files)):
        raise RuntimeError(
            f"dropping the managed table {managed_table} left its files behind"
        )
    return summary
