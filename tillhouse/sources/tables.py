"""Schemas and readers for the retail source tables, and helpers for small literal DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.types import ArrayType, StructType

SCHEMAS = {
    "departments": """
        department_id bigint, department_name string, site string, budget decimal(15,2),
        created_at timestamp_ntz""",
    "employees": """
        employee_id bigint, first_name string, last_name string, email string, phone string, hire_date date,
        salary decimal(10,2), department_id bigint, manager_id bigint, is_active boolean""",
    "retail_customers": """
        customer_id bigint, first_name string, last_name string, email string, phone string, city string,
        country string, loyalty_tier string, created_at timestamp_ntz, is_active boolean""",
    "products": """
        product_id bigint, product_name string, category string, unit_price decimal(10,2), stock_qty int,
        reorder_level int, is_discontinued boolean, created_at timestamp_ntz""",
    "retail_orders": """
        order_id bigint, customer_id bigint, employee_id bigint, order_date timestamp_ntz,
        ship_date timestamp_ntz, order_status string, shipping_city string, shipping_country string,
        discount decimal(5,2)""",
    "order_items": """
        order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2)""",
    "sales_feed": """
        sales_id bigint, customer_id bigint, product_name string, sales_amount decimal(10,2), sales_date date,
        received_at timestamp_ntz""",
    "customer_extracts": """
        customer_id bigint, customer_name string, email string, phone string, address string, country string,
        created_at date, load_date date, load_batch_id bigint""",
    "staff_feed": """
        record_id bigint, emp_id bigint, full_name string, department string, city string, salary double,
        bonus_pct double, hire_date string, emp_status string, skills array<string>, education string,
        batch_no int""",
    "order_changes": """
        order_id bigint, customer_id bigint, order_date date, product_code string, quantity int,
        unit_price decimal(10,2), total_amount decimal(10,2), order_status string, change_type string,
        commit_version bigint, commit_ts timestamp_ntz, commit_operation string""",
    "landing_lines": "folder string, file_name string, line_no bigint, line_text string",
    "api_responses": """
        url string, attempt int, endpoint string, feed_id bigint, page_no int, fetched_at timestamp_ntz,
        http_status int, retry_after int, body string""",
}


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or directory for the source table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_row_index() -> Column:
    """Return a row's index in its Parquet file, which distinguishes duplicates and is stable across reads."""
    return col("_metadata.row_index")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a report row, without starting Python workers."""
    records = array(*[struct(*map(lit, row)) for row in rows])
    return spark.tvf.inline(records.cast(ArrayType(as_struct(schema))))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return create_literal_df(spark, [], schema).limit(0)
