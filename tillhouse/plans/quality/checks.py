"""Post-load data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, isnull, lit

from tillhouse.functions.numbers import rounded_percent
from tillhouse.operators.constraints import find_orphan_values
from tillhouse.operators.joins import union_all
from tillhouse.operators.profiling import count_duplicates
from tillhouse.sources.tables import read_table

FEEDS_WITH_CUSTOMERS = ("sales_feed", "order_changes", "customer_extracts")


def post_load_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure nulls, duplicate ids, date range, email validity, uniqueness and completeness per customer extract.

    All metrics come from a single scan: rows are aggregated per id, then rolled up per extract.
    """
    is_valid_email = col("email").like("%@%")
    count_conditions = {
        "total_records": lit(True),
        "null_ids": isnull("customer_id"),
        "null_names": isnull("customer_name"),
        "null_emails": isnull("email"),
        "null_dates": isnull("created_at"),
        "valid_emails": is_valid_email,
        "invalid_emails": ~is_valid_email,
        "complete_records": isnotnull("customer_id")
        & isnotnull("customer_name")
        & isnotnull("created_at"),
    }
    metrics_df = (
        read_table(spark, data_dir, "customer_extracts")
        .groupBy("load_date", "customer_id")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            F.min("created_at").alias("min_date"),
            F.max("created_at").alias("max_date"),
        )
        .groupBy("load_date")
        .agg(
            count("customer_id").alias("unique_customers"),
            count_if(isnotnull("customer_id") & (col("total_records") > 1)).alias(
                "duplicated_ids"
            ),
            *[F.sum(name).alias(name) for name in count_conditions],
            F.min("min_date").alias("min_date"),
            F.max("max_date").alias("max_date"),
        )
    )
    return metrics_df.select(
        "load_date",
        "total_records",
        "null_ids",
        "null_names",
        "null_emails",
        "null_dates",
        "unique_customers",
        "duplicated_ids",
        "min_date",
        "max_date",
        datediff("max_date", "min_date").alias("span_days"),
        "valid_emails",
        "invalid_emails",
        "complete_records",
        rounded_percent("unique_customers", "total_records")
        .cast("decimal(10,2)")
        .alias("uniqueness_pct"),
        rounded_percent("complete_records", "total_records")
        .cast("decimal(10,2)")
        .alias("completeness_pct"),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate sales ids. distinct_rows is 1 for exact duplicates and higher when the rows conflict.

    Exact duplicates can simply be dropped, while conflicting rows need a rule for which one to keep. Null ids are
    grouped as a single key.
    """
    return count_duplicates(read_table(spark, data_dir, "sales_feed"), ["sales_id"])


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer ids in each raw feed that are missing from the customer table, with their row counts."""
    foreign_keys_df = union_all(
        read_table(spark, data_dir, table).select(
            lit(table).alias("table_name"), "customer_id"
        )
        for table in FEEDS_WITH_CUSTOMERS
    )
    customers_df = read_table(spark, data_dir, "retail_customers")
    orphans_df = find_orphan_values(
        foreign_keys_df, "customer_id", customers_df, "customer_id", per=["table_name"]
    )
    return orphans_df.select(
        "table_name", "customer_id", col("row_count").alias("orphan_rows")
    )
