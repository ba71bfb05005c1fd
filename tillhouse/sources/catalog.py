"""Manage schemas, tables and views in the session catalog.

A managed table's files are owned by the catalog and deleted when the table is dropped. An external table is
stored at a caller-specified location, and dropping it leaves the files in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, regexp_extract, when
from pyspark.sql.types import StructType

from tillhouse.functions.quoting import quote_name, quote_sql_string
from tillhouse.operators.joins import union_all
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.tables import (
    as_struct,
    create_literal_df,
    read_table,
    table_path,
)

SaveMode = Literal["overwrite", "append", "skip", "fail"]

# Maps each way of handling an existing target to the corresponding Spark save mode.
SAVE_MODES = {
    "overwrite": "overwrite",
    "append": "append",
    "skip": "ignore",
    "fail": "errorifexists",
}

COLUMN_LISTING_SCHEMA = "table_name string, column_position int, column_name string, data_type string, is_nullable boolean"


def _settings_sql(settings: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_sql_string(key)} = {quote_sql_string(value)}"
        for key, value in settings.items()
    )


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema if it does not exist, storing its managed tables under ``location``."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_name(name)} LOCATION {quote_sql_string(location)}"
    )


def drop_schema(spark: SparkSession, name: str) -> None:
    """Drop a schema with its tables and views."""
    spark.sql(f"DROP SCHEMA IF EXISTS {quote_name(name)} CASCADE")


def drop(spark: SparkSession, name: str) -> None:
    """Drop the table or view ``name`` if it exists."""
    if spark.catalog.tableExists(name):
        object_type = (
            "VIEW"
            if spark.catalog.getTable(name).tableType in ("VIEW", "TEMPORARY")
            else "TABLE"
        )
        spark.sql(f"DROP {object_type} IDENTIFIER(:name)", args={"name": name})


def save_table(
    df: DataFrame,
    name: str,
    *,
    path: str | None = None,
    mode: SaveMode = "overwrite",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as a Parquet table: external if ``path`` is given, otherwise managed.

    If the table exists, ``mode`` determines whether to overwrite it, append to it, skip the write or fail.
    """
    writer = (
        df.write.format("parquet").mode(SAVE_MODES[mode]).partitionBy(*partition_by)
    )
    (writer.option("path", path) if path else writer).saveAsTable(name)


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    *,
    path: str | None = None,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create or replace a table: external over the files at ``path`` if given, otherwise empty and managed.

    Existing partitions under ``path`` are discovered without reading or rewriting their data.
    """
    clauses = [
        f"CREATE TABLE IDENTIFIER(:name) ({as_struct(schema).toNullable().toDDL()})",
        f"USING {quote_name(file_format)}",
        options and f"OPTIONS ({_settings_sql(options)})",
        partition_by and f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})",
        path and f"LOCATION {quote_sql_string(FileSystem(spark, path).qualify(path))}",
        comment and f"COMMENT {quote_sql_string(comment)}",
        properties and f"TBLPROPERTIES ({_settings_sql(properties)})",
    ]
    drop(spark, name)
    spark.sql(" ".join(filter(None, clauses)), args={"name": name})
    if path and partition_by:
        spark.catalog.recoverPartitions(name)


def register_source(spark: SparkSession, name: str, data_dir: str, source: str) -> None:
    """Register the source table ``source`` as the external table ``name``. Fails if the source is missing."""
    create_table(
        spark,
        name,
        read_table(spark, data_dir, source).schema,
        path=table_path(data_dir, source),
    )


def insert(df: DataFrame, name: str, *, overwrite: bool = False) -> None:
    """Insert ``df`` into an existing table, optionally overwriting its rows. Columns are matched by name."""
    columns = df.sparkSession.table(name).columns
    df.select(*map(quote_name, columns)).write.insertInto(name, overwrite=overwrite)


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent view, which runs ``query`` each time it is read."""
    spark.sql(f"CREATE OR REPLACE VIEW IDENTIFIER({quote_sql_string(name)}) AS {query}")


def set_comment(spark: SparkSession, name: str, comment: str) -> None:
    """Set a table's comment."""
    spark.sql(
        f"COMMENT ON TABLE IDENTIFIER(:name) IS {quote_sql_string(comment)}",
        args={"name": name},
    )


def rewrite_table(
    spark: SparkSession,
    name: str,
    base_dir: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite an external table under the same name, applying ``transform`` to its rows and columns.

    Parquet tables do not support deleting rows or reordering or renaming columns, so the result is written to
    a new subdirectory of ``base_dir`` before the table is pointed at it. The old files are left in place.
    """
    transformed_df = transform(spark.table(name))
    comment = spark.catalog.getTable(name).description
    path = f"{base_dir}/{uuid.uuid4().hex[:12]}"
    transformed_df.write.parquet(path)
    create_table(spark, name, transformed_df.schema, path=path, comment=comment)


def list_columns(spark: SparkSession, schema: str) -> DataFrame:
    """Return one row per column of each table and view in ``schema``, with 1-based positions."""
    tables = (
        spark.sql(f"SHOW TABLES IN {quote_name(schema)}")
        .where("NOT isTemporary")
        .collect()
    )
    columns = [
        (
            table.tableName,
            position,
            field.name,
            field.dataType.simpleString(),
            field.nullable,
        )
        for table in tables
        for position, field in enumerate(
            spark.table(f"{schema}.{quote_name(table.tableName)}").schema, start=1
        )
    ]
    return create_literal_df(spark, columns, COLUMN_LISTING_SCHEMA)


def collect_statistics(spark: SparkSession, name: str, columns: Sequence[str]) -> None:
    """Compute statistics for ``columns`` in one table scan and store them in the catalog. Rerun after each load."""
    spark.catalog.refreshTable(name)
    columns_sql = ", ".join(map(quote_name, columns))
    spark.sql(
        f"ANALYZE TABLE IDENTIFIER(:name) COMPUTE STATISTICS FOR COLUMNS {columns_sql}",
        args={"name": name},
    )


def read_statistics(
    spark: SparkSession, name: str, columns: Sequence[str]
) -> DataFrame:
    """Return the stored statistics for ``columns``, one row per column. Spark stores no min or max for strings."""

    def get_statistic(stat_name: str) -> Column:
        raw_value = F.max(when(col("info_name") == stat_name, col("info_value")))
        return nullif(raw_value, lit("NULL"))

    def describe(quoted_column: str = "") -> DataFrame:
        return spark.sql(
            f"DESCRIBE TABLE EXTENDED IDENTIFIER(:name) {quoted_column}",
            args={"name": name},
        )

    row_count = regexp_extract("data_type", r"(\d+) rows", 1).try_cast("bigint")
    table_row_count = (
        describe().where("col_name = 'Statistics'").agg(F.max(row_count)).scalar()
    )
    column_stats = union_all(
        describe(quote_name(column)).withColumn("column_name", lit(column))
        for column in columns
    )
    return (
        column_stats.groupBy("column_name")
        .agg(
            get_statistic("num_nulls").cast("bigint").alias("null_count"),
            get_statistic("min").alias("min_value"),
            get_statistic("max").alias("max_value"),
            get_statistic("distinct_count").cast("bigint").alias("distinct_estimate"),
        )
        .select(
            "column_name",
            table_row_count.alias("row_count"),
            "null_count",
            "min_value",
            "max_value",
            "distinct_estimate",
        )
    )
