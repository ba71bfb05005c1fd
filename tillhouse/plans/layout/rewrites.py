"""Rewrite tables in other file formats and layouts. Each job reads its result back from the data it wrote."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract, trunc

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.numbers import as_money
from tillhouse.operators.joins import union_all
from tillhouse.operators.schemas import conform_to_schema
from tillhouse.plans.retail.revenue import line_total
from tillhouse.sources import layout
from tillhouse.sources.formats import (
    FORMATS,
    read_files,
    get_supported_schema,
    write_files,
)
from tillhouse.sources.tables import SCHEMAS, create_literal_df, read_table
from tillhouse.workspace import Workspace

STAFF_COLUMNS = (
    "record_id",
    "emp_id",
    "full_name",
    "department",
    "salary",
    "hire_date",
)
CLUSTER_COLUMNS = ("customer_id", "order_date")


def format_roundtrip(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    codecs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Export the staff records as CSV, JSON Lines, Avro, ORC and Parquet, and read all five back.

    ``codecs`` overrides the compression codec per format. The round trip is lossless, except that CSV does not
    support arrays and cannot distinguish the string "NULL" from a null.
    """
    workspace = Workspace(spark, output)
    staff_df = read_table(spark, data_dir, "staff_feed").select(
        *STAFF_COLUMNS, "skills"
    )

    def export(file_format: str) -> DataFrame:
        export_df = staff_df.select(
            *get_supported_schema(staff_df.schema, file_format).names
        )
        path = workspace.path("staff_export", file_format)
        written_df = write_files(
            export_df, path, file_format, codec=(codecs or {}).get(file_format)
        )
        return conform_to_schema(written_df, staff_df.schema).select(
            lit(file_format).alias("file_format"), "*"
        )

    return union_all(map_concurrently(spark, export, FORMATS))


def partitioned_publish_and_read(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    department: str | None = "Engineering",
) -> DataFrame:
    """Write the staff records partitioned by department, and read only the partition for ``department``."""
    path = Workspace(spark, output).path("staff_by_department")
    layout.write_partitioned_by_value(
        read_table(spark, data_dir, "staff_feed"), path, "department"
    )
    return layout.read_partition(
        spark, path, SCHEMAS["staff_feed"], "department", department
    ).select(*STAFF_COLUMNS)


def colocated_order_tables(
    spark: SparkSession, data_dir: str, *, output: str | None = None, buckets: int = 8
) -> DataFrame:
    """Bucket orders and items identically by order_id, and compute order totals without a shuffle.

    ``buckets`` also determines the number of join tasks, so size it to the data volume.
    """
    workspace = Workspace(spark, output)
    tables = {
        name: workspace.table("colocated", name)
        for name in ("retail_orders", "order_items")
    }

    def write_bucketed_table(name: str) -> DataFrame:
        layout.save_bucketed(
            read_table(spark, data_dir, name), tables[name], "order_id", buckets
        )
        return spark.table(tables[name])

    orders_df, items_df = map_concurrently(spark, write_bucketed_table, tables)
    totals_df = items_df.groupBy("order_id").agg(
        count("*").alias("item_count"),
        F.sum("quantity").alias("units"),
        as_money(F.sum(line_total())).alias("gross_revenue"),
    )
    joined_df = orders_df.select("order_id", "customer_id", "order_status").join(
        totals_df.hint("merge"), "order_id", "left"
    )
    return joined_df.fillna(0, ["item_count", "units", "gross_revenue"])


def compact_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    file_bytes: int | None = None,
) -> DataFrame:
    """Archive the sales feed partitioned by month received, then compact it into files of about ``file_bytes``.

    By default, the target file size scales with the table. The compaction_report folder records the file, byte
    and row counts before and after compaction.
    """
    workspace = Workspace(spark, output)
    monthly_path = workspace.path("sales_by_month")
    compacted_path = workspace.path("sales_compacted")
    sales_df = read_table(spark, data_dir, "sales_feed")
    write_files(
        sales_df.withColumn("month", trunc("received_at", "month")),
        monthly_path,
        partition_by=["month"],
    )
    before, after = layout.compact_folder(
        spark, monthly_path, compacted_path, file_bytes=file_bytes
    )
    report_rows = [("before", *astuple(before)), ("after", *astuple(after))]
    report_df = create_literal_df(
        spark, report_rows, "state string, files bigint, bytes bigint, rows bigint"
    )
    workspace.write_reports(compaction_report=report_df)
    return read_files(spark, compacted_path, schema=sales_df.schema)


def _write_clustered_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    columns: Sequence[str],
    files: int | None,
) -> DataFrame:
    clustered_df = layout.cluster_rows(
        read_table(spark, data_dir, "retail_orders"), columns, files
    )
    return write_files(clustered_df, Workspace(spark, output).path("orders_clustered"))


def cluster_two_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    columns: Sequence[str] = CLUSTER_COLUMNS,
    files: int | None = None,
) -> DataFrame:
    """Cluster the orders so that a filter on any of ``columns`` can skip most files.

    file_no identifies each row's file. Unless ``files`` is set, the file count scales with the table size.
    """
    clustered_df = _write_clustered_orders(spark, data_dir, output, columns, files)
    file_no = regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("bigint")
    return clustered_df.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "discount",
        file_no.alias("file_no"),
    )


def clustered_file_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    columns: Sequence[str] = CLUSTER_COLUMNS,
    files: int | None = None,
) -> DataFrame:
    """Cluster the orders on ``columns``, and return each file's size, row count and min/max for those columns.

    A filter skips files whose min/max range it cannot match, so use this to evaluate candidate clustering columns.
    """
    return layout.collect_file_statistics(
        _write_clustered_orders(spark, data_dir, output, columns, files), columns
    )


def point_lookup_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    sales_ids: Sequence[int] | None = None,
    false_positive_rate: float = 0.1,
    expected_ids: int = 1_000_000,
) -> DataFrame:
    """Write the sales with a Bloom filter on sales_id, and look up ``sales_ids`` in the written files.

    ``sales_ids`` defaults to the minimum id, the maximum id and their midpoint.
    """
    sales_df = layout.write_with_bloom_filter(
        read_table(spark, data_dir, "sales_feed"),
        Workspace(spark, output).path("sales_for_lookup"),
        "sales_id",
        false_positive_rate=false_positive_rate,
        expected_values=expected_ids,
    )
    if sales_ids is None:
        min_id, max_id = sales_df.agg(F.min("sales_id"), F.max("sales_id")).first()
        sales_ids = [] if min_id is None else [min_id, (min_id + max_id) // 2, max_id]
    return sales_df.where(col("sales_id").isin(list(sales_ids)))
