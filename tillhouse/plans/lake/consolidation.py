"""Consolidate sales from all channels: the typed feed, the CSV files and the JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.concurrency import run_concurrently
from tillhouse.plans.lake.documents import json_documents_ingest
from tillhouse.plans.lake.layouts import SALES_FIELDS, SALES_FOLDER
from tillhouse.sources.csv_records import extract_file_records, parse_records
from tillhouse.sources.landing import landing_lines
from tillhouse.sources.tables import as_struct, read_table


def consolidated_sales(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Union the sales from the feed, the CSV files and the JSON documents, dropping exact duplicates.

    The channel column identifies each sale's source. Columns are matched by name; only the feed has received_at.
    """
    csv_lines, documents = run_concurrently(
        spark,
        lambda: extract_file_records(
            landing_lines(spark, data_dir, SALES_FOLDER, ending=".csv")
        ),
        lambda: json_documents_ingest(spark, data_dir, output=output),
    )
    columns = as_struct(SALES_FIELDS).names
    feed_sales = read_table(spark, data_dir, "sales_feed").select(
        lit("feed").alias("channel"), "*"
    )
    csv_sales = parse_records(csv_lines, SALES_FIELDS).select(
        lit("csv").alias("channel"), *columns
    )
    json_sales = documents.select(lit("json").alias("channel"), *columns)
    return feed_sales.unionByName(
        csv_sales.union(json_sales), allowMissingColumns=True
    ).distinct()
