"""Convert raw strings to typed values through CSV schema inference and multi-format date parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayofmonth,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tillhouse.functions.quoting import named
from tillhouse.functions.time_formats import TimeType, matched_format, parse_time
from tillhouse.operators.joins import union_all
from tillhouse.plans.api.recording import COMMENT, recorded_source
from tillhouse.plans.lake.databases import CsvFile, for_each_file
from tillhouse.plans.lake.layouts import (
    CUSTOMER_FIELDS,
    CUSTOMER_FOLDER,
    DATASETS_FOLDER,
    SALES_FIELDS,
    SALES_FOLDER,
)
from tillhouse.sources.csv_inference import (
    DATE_FORMATS,
    TIME_FORMATS,
    CsvDialect,
    read_inferred_csv,
)
from tillhouse.sources.csv_records import (
    extract_file_records,
    parse_records,
    read_header,
    build_string_schema,
)
from tillhouse.sources.database import CatalogDatabase, Database
from tillhouse.sources.landing import original_name, landing_lines, unpack_folder
from tillhouse.sources.tables import as_struct, create_literal_df
from tillhouse.sources.web import fetch_json
from tillhouse.workspace import Workspace

KNOWN_FORMATS = (*DATE_FORMATS, *TIME_FORMATS, "yyyy-MM-ddTHH:mm:ssZ")

_COLUMN_METADATA_SCHEMA = (
    "file_name string, column_position int, column_name string, column_type string"
)
_COLUMN_STATS_SCHEMA = """
    row_count bigint, null_count bigint, distinct_count bigint, min_number double, max_number double,
    min_date date, max_date date"""


def _profile_columns(df: DataFrame) -> DataFrame:
    """Compute statistics per column_position for a non-empty DataFrame, pre-aggregating by value."""

    def build_value_struct(name: str, dtype: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        value = named(name) + 0.0 if dtype == "double" else named(name)
        numeric_value = value if dtype in ("bigint", "double") else lit(None)
        date_value = value if dtype == "date" else lit(None)
        return struct(value, numeric_value, date_value).cast(
            "struct<text: string, number: double, day: date>"
        )

    value_structs = array(
        *[build_value_struct(name, dtype) for name, dtype in df.dtypes]
    )
    values = df.select(posexplode(value_structs).alias("place", "cell")).select(
        "place", "cell.*"
    )
    value_counts = values.groupBy(*values.columns).count()
    return value_counts.groupBy((col("place") + 1).alias("column_position")).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(isnull("text"), col("count"))).alias("null_count"),
        count("text").alias("distinct_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
    )


def load_inferred_folder(
    spark: SparkSession, folder: str, database: Database, dialect: CsvDialect
) -> DataFrame:
    """Overwrite one typed table per .csv file directly in ``folder`` and profile the stored columns."""

    def load_and_profile(file: CsvFile) -> DataFrame:
        header = read_header(spark, file.path, dialect.delimiter)
        database.reload(
            read_inferred_csv(spark, file.path, dialect, header), file.table
        )
        table_df = database.read(file.table)
        column_metadata = [
            (f"{file.name}.csv", position, column_name, dtype.removesuffix("_ntz"))
            for position, (column_name, (_, dtype)) in enumerate(
                zip(header, table_df.dtypes), start=1
            )
        ]
        profile = create_literal_df(
            spark, column_metadata, _COLUMN_METADATA_SCHEMA
        ).join(_profile_columns(table_df), "column_position", "left")
        return profile.fillna(0, ["row_count", "null_count", "distinct_count"])

    return for_each_file(
        spark,
        folder,
        database,
        load_and_profile,
        f"{_COLUMN_METADATA_SCHEMA}, {_COLUMN_STATS_SCHEMA}",
    )


def csv_inferred_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    delimiter: str = ",",
    null_word: str = "NA",
    trim: bool = True,
    date_formats: Sequence[str] = DATE_FORMATS,
    time_formats: Sequence[str] = TIME_FORMATS,
) -> DataFrame:
    """Load each CSV file in the datasets folder into a table with an inferred schema and profile its columns.

    A column's type is the first of bigint, double, date, timestamp and boolean that fits all its values, falling
    back to string. Tables are written to the typed_datasets catalog schema and overwritten on rerun.
    """
    database = CatalogDatabase(spark, Workspace(spark, output).schema("typed_datasets"))
    dialect = CsvDialect(delimiter, null_word, trim, date_formats, time_formats)
    folder = unpack_folder(spark, data_dir, DATASETS_FOLDER, ending=".csv")
    return load_inferred_folder(spark, folder, database, dialect).withColumn(
        "file_name", original_name("file_name")
    )


def dates_by_format(
    spark: SparkSession,
    data_dir: str,
    *,
    formats: Sequence[str] = KNOWN_FORMATS,
    as_type: TimeType = "timestamp",
) -> DataFrame:
    """Parse the date of every raw sale, raw customer and fetched comment using the first matching format.

    This recovers the day-first dates that the strict loads convert to null. Surrounding spaces are trimmed. Rows
    whose value matches no format or is not a valid calendar date are kept with null results.
    """

    def extract_raw_dates(lines: DataFrame, schema_ddl: str) -> DataFrame:
        key_field, *other_fields = as_struct(schema_ddl)
        schema = as_struct(
            f"{key_field.name} bigint, {build_string_schema([field.name for field in other_fields]).toDDL()}"
        )
        return parse_records(extract_file_records(lines), schema).select(
            key_field.name, other_fields[-1].name
        )

    recording = recorded_source(spark, data_dir, "comments")
    comments = fetch_json(
        recording, recording.requests("url"), f"array<{COMMENT}>"
    ).select(inline("document"))
    customer_lines = landing_lines(
        spark, data_dir, CUSTOMER_FOLDER, subfolders=True, ending=".csv"
    )
    sources = {
        "sales": extract_raw_dates(
            landing_lines(spark, data_dir, SALES_FOLDER, ending=".csv"), SALES_FIELDS
        ),
        "customer": extract_raw_dates(customer_lines, CUSTOMER_FIELDS),
        "comments": comments.select("id", "updated_at"),
    }
    records = union_all(
        df.select(lit(name), "*").toDF("source", "source_id", "date_text")
        for name, df in sources.items()
    )
    date_text = F.trim("date_text")
    parsed_columns = {
        "matched_format": matched_format(date_text, formats),
        "parsed_at": parse_time(date_text, formats, as_type),
    }
    return records.withColumns(parsed_columns).withColumn(
        "day_of_month", dayofmonth("parsed_at")
    )
