"""Load CSV files into database tables and export database tables to files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    element_at,
    format_string,
    left,
    lit,
    lower,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructField

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.fields import strict_cast
from tillhouse.functions.quoting import quote_name
from tillhouse.operators.aggregates import iter_distinct_pages
from tillhouse.operators.profiling import count_missing
from tillhouse.operators.schemas import conform_to_schema
from tillhouse.plans.lake.layouts import DATASETS_FOLDER, PRODUCT_FIELDS, PRODUCTS_FILE
from tillhouse.session import is_local_mode
from tillhouse.sources.csv_records import (
    read_csv_file,
    read_header,
    build_string_schema,
)
from tillhouse.sources.database import (
    CatalogDatabase,
    Database,
    JdbcDatabase,
    create_embedded_database,
)
from tillhouse.sources.files import SOURCE_FILE, list_files
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.formats import read_files, write_files
from tillhouse.sources.landing import original_name, unpack_folder
from tillhouse.sources.tables import as_struct, create_empty_df, read_table
from tillhouse.workspace import Workspace

log = logging.getLogger(__name__)

PRODUCT_WIDTHS = {"product_name": 200, "category": 100}
MAX_CONCURRENT_FILES = 10
FILE_RETRIES = 2
LOAD_REPORT_SCHEMA = """
    table_name string, stored_as string, column_position int, column_name string, row_count bigint, null_count bigint"""


def create_default_database(workspace: Workspace) -> Database:
    """Create the database to use when the caller does not specify one.

    Local mode uses an embedded JDBC database, since all tasks share one process. Cluster executors
    cannot open an embedded database, so a catalog schema is used instead.
    """
    if is_local_mode(workspace.spark) and workspace.root.startswith("file:"):
        return create_embedded_database(
            workspace.spark, workspace.path("database").removeprefix("file:")
        )
    return CatalogDatabase(workspace.spark, workspace.schema("database"))


def _resolve_database(
    spark: SparkSession, database: str | Database | None
) -> Database | None:
    """Wrap a JDBC URL in a ``JdbcDatabase``; return any other value unchanged."""
    return JdbcDatabase(spark, database) if isinstance(database, str) else database


def cast_text_columns(
    df: DataFrame, schema: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Cast string columns to the types in ``schema``, matching them by name.

    Values that cannot be cast become null, and strings are truncated to their column's maximum length.
    """

    def cast_field(field: StructField) -> Column:
        value = strict_cast(quote_name(field.name), field.dataType.simpleString())
        return (
            left(value, lit(max_lengths[field.name]))
            if field.name in max_lengths
            else value
        ).alias(field.name)

    target_schema = as_struct(schema)
    return conform_to_schema(df, build_string_schema(target_schema.names)).select(
        *map(cast_field, target_schema)
    )


def copy_csv_to_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    database: str | Database | None = None,
    table: str = "products",
) -> DataFrame:
    """Append the product file in the landing area to a database table and read the table back.

    ``database`` is a JDBC URL or a ``Database`` and defaults to a private database. The table is created if it
    does not exist. No records are dropped: values that cannot be cast become null.
    """
    workspace = Workspace(spark, output)
    database = _resolve_database(spark, database) or create_default_database(workspace)
    path = f"{unpack_folder(spark, data_dir, DATASETS_FOLDER, ending=PRODUCTS_FILE)}/{PRODUCTS_FILE}"
    if FileSystem(spark, path).exists(path):
        products = cast_text_columns(
            read_csv_file(spark, path), PRODUCT_FIELDS, PRODUCT_WIDTHS
        )
    else:
        log.warning("The landing area has no %s, so no product is added", PRODUCTS_FILE)
        products = create_empty_df(spark, PRODUCT_FIELDS)
    database.append(products, table)
    return database.read(table, split_by="product_id")


def export_table(
    database: Database, table: str, target: str, *, split_by: str | None = None
) -> DataFrame:
    """Write the committed rows of a database table to the ``target`` folder as JSON Lines and read them back."""
    return write_files(database.read(table, split_by=split_by), target, "json")


def copy_table_to_json(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    database: str | Database | None = None,
    table: str = "retail_customers",
    split_by: str | None = "customer_id",
) -> DataFrame:
    """Export a database table to a JSON Lines folder and read the export back.

    If ``database`` is omitted, the source table of the same name is first loaded into a private database.
    """
    database = _resolve_database(spark, database)
    if database is None:
        database = create_default_database(Workspace(spark))
        database.reload(read_table(spark, data_dir, table), table)
    return export_table(
        database,
        table,
        Workspace(spark, output).path(f"{table}_json"),
        split_by=split_by,
    )


@dataclass(frozen=True)
class CsvFile:
    """A CSV file's ``path``, its ``name`` without the extension, and its target ``table``."""

    path: str
    name: str
    table: str


def list_csv_files(
    spark: SparkSession, folder: str, database: Database
) -> Iterator[list[CsvFile]]:
    """Yield the .csv files directly in ``folder``, one page at a time.

    Each table is named after its file. If the name is invalid in the database or collides case-insensitively with
    an earlier file's, it is sanitized and given a checksum suffix to keep it distinct.
    """
    name = regexp_replace(SOURCE_FILE, r"\.csv\z", "")
    is_first = name == F.min(name).over(Window.partitionBy(lower(name)))
    sanitized_name = format_string(
        "t_%.40s_%08x", regexp_replace(lower(name), "[^a-z0-9]+", "_"), crc32(name)
    )
    table = when(name.rlike(rf"\A{database.table_names}\z") & is_first, name).otherwise(
        sanitized_name
    )
    for page in iter_distinct_pages(
        list_files(spark, folder, ending=".csv"), concat_ws("/", name, table)
    ):
        yield [
            CsvFile(f"{folder}/{stem}.csv", stem, table)
            for stem, table in (entry.split("/") for entry in page)
        ]


def _load_file(
    spark: SparkSession, file: CsvFile, database: Database, retries: int
) -> list[str | None]:
    """Append one file to its table and return its header. Appends are atomic, so retries do not create duplicates."""
    try:
        header = read_header(spark, file.path)
        database.append(read_csv_file(spark, file.path, header), file.table)
    except (Py4JJavaError, PySparkException, OSError, RuntimeError):
        if not retries:
            raise
        log.warning("Loading %s failed; trying again", file.path, exc_info=True)
        return _load_file(spark, file, database, retries - 1)
    return header


def for_each_file(
    spark: SparkSession,
    folder: str,
    database: Database,
    load_fn: Callable[[CsvFile], DataFrame],
    report_schema: str,
) -> DataFrame:
    """Call ``load_fn`` on each file from ``list_csv_files`` and combine its reports, which must match ``report_schema``.

    Each file has its own schema and so runs as a separate Spark job, up to ``MAX_CONCURRENT_FILES`` at once. Reports
    are written to a scratch folder and read back, so the query plan does not grow with the number of files.
    """
    scratch = Workspace(spark)
    FileSystem(spark, scratch.root).make_folder(scratch.path("reports"))

    def load_and_report(file: CsvFile) -> None:
        load_fn(file).write.parquet(scratch.new_path("reports"))

    for page in list_csv_files(spark, folder, database):
        map_concurrently(spark, load_and_report, page, at_most=MAX_CONCURRENT_FILES)
    return read_files(
        spark, scratch.path("reports"), schema=report_schema, recursiveFileLookup=True
    )


def load_csv_folder(spark: SparkSession, folder: str, database: Database) -> DataFrame:
    """Append each .csv file directly in ``folder`` to its table and return row and null counts per column.

    Tables are created from the file header, with string columns. A failed load is retried up to ``FILE_RETRIES`` times.
    ``stored_as`` differs from ``table_name`` when the table could not be named after its file.
    """

    def load_and_profile(file: CsvFile) -> DataFrame:
        header = lit(_load_file(spark, file, database, FILE_RETRIES)).cast(
            "array<string>"
        )
        return count_missing(database.read(file.table)).select(
            lit(file.name).alias("table_name"),
            lit(file.table).alias("stored_as"),
            "column_position",
            element_at(header, col("column_position")).alias("column_name"),
            "row_count",
            "null_count",
        )

    return for_each_file(spark, folder, database, load_and_profile, LOAD_REPORT_SCHEMA)


def copy_folder_to_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    database: str | Database | None = None,
) -> DataFrame:
    """Load each CSV file in the datasets folder into its own table and return row and null counts per column.

    Tables are written to ``database``, which defaults to the datasets catalog schema. The renamed_tables report
    lists any table that could not be named after its file.
    """
    workspace = Workspace(spark, output)
    database = _resolve_database(spark, database) or CatalogDatabase(
        spark, workspace.schema("datasets")
    )
    report = load_csv_folder(
        spark, unpack_folder(spark, data_dir, DATASETS_FOLDER, ending=".csv"), database
    )
    report = report.withColumn("table_name", original_name("table_name"))
    renamed_tables = report.where(
        "stored_as <> table_name AND column_position = 1"
    ).select("table_name", "stored_as")
    workspace.write_reports(renamed_tables=renamed_tables)
    return report.drop("stored_as")
