"""Data profiling jobs for inspecting tables and files before downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import union_all
from tillhouse.operators.profiling import (
    bucket_distribution,
    count_missing,
    infer_types,
    summarize_numeric_columns,
)
from tillhouse.operators.sampling import sample_by_key
from tillhouse.sources.csv_records import explode_file_cells
from tillhouse.sources.landing import landing_lines
from tillhouse.sources.tables import read_table

SUMMARY_COLUMNS = {
    "sales_feed": ["sales_amount"],
    "order_items": ["quantity", "unit_price"],
}


def null_profile(
    spark: SparkSession, data_dir: str, *, table: str = "staff_feed"
) -> DataFrame:
    """Count null and NaN values separately for every column of ``table``."""
    return count_missing(read_table(spark, data_dir, table)).drop("column_position")


def distribution_skew(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "sales_feed",
    key: str = "customer_id",
    buckets: int = 60,
) -> DataFrame:
    """Measure the skew of ``table`` across ``buckets`` to evaluate ``key`` as a distribution key."""
    return bucket_distribution(read_table(spark, data_dir, table), key, buckets)


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and approximate quartiles of sales amounts, quantities and prices."""
    return union_all(
        summarize_numeric_columns(read_table(spark, data_dir, table), columns)
        for table, columns in SUMMARY_COLUMNS.items()
    )


def csv_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column of each CSV file in the landing area.

    All files are profiled in one job, using a full scan rather than a sample. The per-type counts show how close
    a column inferred as string comes to matching each type.
    """
    cells_df = explode_file_cells(landing_lines(spark, data_dir, ending=".csv"))
    return infer_types(
        cells_df, ["folder", "file_name", "column_position", "column_name"], "text"
    )


def order_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.5, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample that includes each order with probability ``fraction``."""
    orders_df = read_table(spark, data_dir, "retail_orders")
    return sample_by_key(orders_df, ["order_id"], fraction, seed).select(
        "order_id", "customer_id", "order_date", "order_status", "discount"
    )
