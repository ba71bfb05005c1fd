"""Parse dirty CSV into typed records without silently dropping malformed lines.

The first line of a file is its header. Every later line is one record, unless it is empty or only spaces. An
empty or missing field is null, extra fields are ignored, and a field that cannot be parsed as its declared
type is also null. In addition to the schema columns, each record has its ``raw_line`` and a ``defect``, which
is null unless the record has the wrong number of fields or a type mismatch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    min_by,
    posexplode,
    split,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.fields import split_line_sql, strict_cast_sql, unquote_sql
from tillhouse.functions.quoting import quote_name, quote_sql_string
from tillhouse.operators.joins import lookup_join
from tillhouse.sources import catalog
from tillhouse.sources.files import SOURCE_FILE, scan_folder
from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.tables import as_struct

OnMalformed = Literal["keep", "drop", "fail"]

RAW_LINE, DEFECT = "raw_line", "defect"

# Spark's CSV source skips lines that only look blank, so lines are read as text. The header is then the first
# line of a file's first split, and a large file can still be read in parallel.
_IS_RECORD = f"NOT _is_header AND trim({RAW_LINE}) <> ''"


def _is_run_start(key: Column) -> Column:
    """Return whether the bigint ``key`` differs from the previous row's value in the same task."""

    @arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keys = pa.nulls(1, pa.int64())
        for batch in batches:
            keys = pa.concat_arrays([keys[-1:], batch])
            yield pc.not_equal(keys[1:], keys[:-1]).fill_null(True)

    # Mark the UDF nondeterministic so filter pushdown cannot remove rows before they are compared.
    return differs_from_previous.asNondeterministic()(key)


def _extract_record_lines(text_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select raw_line and ``passthrough_columns`` from a text scan, skipping headers and empty or space-only lines.

    A window would shuffle and sort all the text to find the headers. This avoids the shuffle, and only a hash
    identifying each line's file split is sent to Python.
    """
    split_offset = col("_metadata.file_block_start")
    is_header = (split_offset == 0) & _is_run_start(
        xxhash64("_metadata.file_path", split_offset)
    )
    lines = text_df.select(
        col("value").alias(RAW_LINE),
        *passthrough_columns,
        is_header.alias("_is_header"),
    )
    return lines.where(_IS_RECORD).drop("_is_header")


def _record_lines_sql(lines_table: str) -> str:
    """Build SQL for a text table's record lines. Uses a window because persistent views cannot call Python UDFs."""
    lines_query = f"""
        SELECT value AS {RAW_LINE}, _metadata.file_path AS _file, _metadata.file_block_start AS _split,
            monotonically_increasing_id() AS _order
        FROM {lines_table}"""
    is_header = "_split = 0 AND row_number() OVER (PARTITION BY _file, _split ORDER BY _order) = 1"
    return f"SELECT {RAW_LINE} FROM (SELECT {RAW_LINE}, {is_header} AS _is_header FROM ({lines_query})) WHERE {_IS_RECORD}"


def _parsing_steps(
    schema: StructType, passthrough_columns: Sequence[str], delimiter: str = ","
) -> list[list[str]]:
    """Build four SQL select lists that split raw_line, unquote its fields, cast them, and derive the defect column."""
    passthrough_columns, names = [quote_name(name) for name in passthrough_columns], [
        quote_name(name) for name in schema.names
    ]
    unquote_exprs, cast_exprs = [], []
    defect_cases = [
        f"WHEN _width <> {len(schema)} THEN 'expected {len(schema)} fields but found ' || _width"
    ]
    for index, (field, name) in enumerate(zip(schema, names)):
        text_column = f"_text_{index}"
        unquote_exprs.append(
            f"{unquote_sql(f'get(_fields, {index})')} AS {text_column}"
        )
        cast_exprs.append(
            f"{strict_cast_sql(text_column, field.dataType.simpleString())} AS {name}"
        )
        if not isinstance(field.dataType, StringType):
            error_message = quote_sql_string(f"{field.name} is mistyped")
            defect_cases.append(
                f"WHEN {text_column} IS NOT NULL AND {name} IS NULL THEN {error_message}"
            )
    return [
        # The generator blocks filter pushdown, which would re-split the line for every field a filter references.
        [
            *passthrough_columns,
            f"explode(array({split_line_sql(RAW_LINE, delimiter)})) AS _fields",
        ],
        [*passthrough_columns, "size(_fields) AS _width", *unquote_exprs],
        ["*", *cast_exprs],
        [
            *passthrough_columns,
            *names,
            f"CASE {' '.join(defect_cases)} END AS {DEFECT}",
        ],
    ]


def _record_filter_sql(on_malformed: OnMalformed) -> str:
    """Return the SQL filter condition for the given ``on_malformed`` mode."""
    conditions = {
        "keep": "true",
        "drop": f"{DEFECT} IS NULL",
        "fail": f"IF({DEFECT} IS NULL, true, raise_error(concat('malformed record, ', {DEFECT}, ': ', {RAW_LINE})))",
    }
    if on_malformed not in conditions:
        raise ValueError(f"on_malformed must be one of {sorted(conditions)}")
    return conditions[on_malformed]


def parse_records(
    lines: DataFrame,
    schema: StructType | str,
    *,
    on_malformed: OnMalformed = "keep",
    delimiter: str = ",",
) -> DataFrame:
    """Parse raw_line by position into the columns of ``schema``, and append them along with the defect column."""
    for step in _parsing_steps(as_struct(schema), lines.columns, delimiter):
        lines = lines.selectExpr(*step)
    return lines.where(_record_filter_sql(on_malformed))


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    *,
    subfolders: bool = False,
    on_malformed: OnMalformed = "keep",
) -> DataFrame:
    """Read the .csv files in ``folder``, tagging each record with its source_file."""
    text_df = scan_folder(
        spark, spark.read.format("text"), folder, ending=".csv", subfolders=subfolders
    )
    return parse_records(
        _extract_record_lines(text_df, SOURCE_FILE), schema, on_malformed=on_malformed
    )


def split_fields(line_column: str, delimiter: str = ",") -> Column:
    """Split the CSV line in ``line_column`` into an array of unquoted fields."""
    return expr(
        f"transform({split_line_sql(line_column, delimiter)}, field -> {unquote_sql('field')})"
    )


def build_string_schema(names: Sequence[str]) -> StructType:
    """Build a schema with a string field for each of ``names``."""
    return StructType([StructField(name, StringType()) for name in names])


def read_header(
    spark: SparkSession, path: str, delimiter: str = ","
) -> list[str | None]:
    """Return the fields of a CSV file's first line without normalizing them."""
    first_split = spark.read.text(escape_glob(path)).where(
        "_metadata.file_block_start = 0"
    )
    first_line = first_split.select(split_fields("value", delimiter)).first()
    return first_line[0] if first_line else []


def read_csv_file(
    spark: SparkSession,
    path: str,
    header: Sequence[str | None] | None = None,
    *,
    delimiter: str = ",",
) -> DataFrame:
    """Read one CSV file with one string column per ``header`` field and no metadata columns.

    A column whose header is empty or duplicates an earlier one (case-insensitively) is named after its position.
    """
    names: list[str] = []
    for position, header_name in enumerate(
        read_header(spark, path, delimiter) if header is None else header, start=1
    ):
        is_valid = header_name and header_name.lower() not in map(str.lower, names)
        names.append(header_name if is_valid else f"_column_{position}")
    lines = _extract_record_lines(spark.read.text(escape_glob(path)))
    positional_names = [f"_field_{index}" for index in range(len(names))]
    return (
        parse_records(lines, build_string_schema(positional_names), delimiter=delimiter)
        .select(*positional_names)
        .toDF(*names)
    )


def create_csv_table(
    spark: SparkSession,
    name: str,
    lines_table: str,
    folder: str,
    schema: StructType | str,
    *,
    on_malformed: OnMalformed = "drop",
) -> None:
    """Create the view ``name``, typed by ``schema``, over the .csv files in ``folder`` and its subfolders.

    Any existing definition is replaced. The files are registered in place as the external table ``lines_table``,
    and ``name`` is a persistent view that parses its lines. Declaring the types on the table itself would make
    the set of malformed records depend on which columns a query selects.
    """
    schema = as_struct(schema)
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
    location = escape_glob(folder)
    catalog.create_table(
        spark,
        lines_table,
        "value string",
        path=location,
        file_format="text",
        options=options,
    )
    query = _record_lines_sql(lines_table)
    for step in _parsing_steps(schema, [RAW_LINE]):
        query = f"SELECT {', '.join(step)} FROM ({query})"
    columns = ", ".join(map(quote_name, schema.names))
    catalog.create_view(
        spark,
        name,
        f"SELECT {columns} FROM ({query}) WHERE {_record_filter_sql(on_malformed)}",
    )


def explode_csv_documents(df: DataFrame, document_column: str) -> DataFrame:
    """Replace ``document_column``, which holds whole CSV documents, with one raw_line row per record."""
    passthrough_columns = [name for name in df.columns if name != document_column]
    lines = df.select(
        *passthrough_columns,
        posexplode(split(document_column, r"\r?\n")).alias("_place", RAW_LINE),
    )
    return lines.where((col("_place") > 0) & (trim(RAW_LINE) != "")).drop("_place")


def extract_file_records(lines: DataFrame, *, with_headers: bool = False) -> DataFrame:
    """Return the record lines of landing files as folder, file_name, line_no, raw_line and the ``header`` fields.

    ``with_headers`` keeps each header as a row with a null raw_line, so header-only files are included.
    """
    file_keys = ["folder", "file_name"]
    headers = lines.groupBy(*file_keys).agg(
        F.min("line_no").alias("header_line_no"),
        min_by("line_text", "line_no").alias("header"),
    )
    joined_df = lookup_join(
        lines, headers.withColumn("header", split_fields("header")), file_keys, "inner"
    )
    is_header = col("line_no") == col("header_line_no")
    filtered_df = joined_df.where(
        when(is_header, with_headers).otherwise(trim("line_text") != "")
    )
    return filtered_df.select(
        *file_keys,
        "line_no",
        when(~is_header, col("line_text")).alias(RAW_LINE),
        "header",
    )


def explode_file_cells(lines: DataFrame) -> DataFrame:
    """Return one row per record and header field: folder, file_name, column_position, column_name and text.

    Each column also gets one null cell for the header row, so columns without values are included.
    """
    records = extract_file_records(lines, with_headers=True).withColumn(
        "fields", expr(split_line_sql(RAW_LINE))
    )
    return records.select(
        "*", posexplode("header").alias("place", "column_name")
    ).select(
        "folder",
        "file_name",
        (col("place") + 1).alias("column_position"),
        "column_name",
        expr(unquote_sql("get(fields, place)")).alias("text"),
    )
