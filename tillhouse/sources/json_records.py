"""Read JSON files with an explicit schema and corrupt record handling, and write large JSON documents."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    raise_error,
    size,
    struct,
    substr,
    to_json,
    when,
)

from tillhouse.checkpoints import materialize_with_metric
from tillhouse.functions.dates import EXACT_TIME_FORMATS
from tillhouse.operators.nested import parse_json
from tillhouse.sources.csv_records import RAW_LINE, OnMalformed
from tillhouse.sources.files import SOURCE_FILE, scan_folder
from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.tables import create_literal_df


def read_json_lines(
    spark: SparkSession, folder: str, schema: str, *, on_corrupt: OnMalformed = "keep"
) -> DataFrame:
    """Return one row per non-blank line: source_file, line_order, raw_line and ``document``, a struct of ``schema``.

    Corrupt lines have a null document; ``on_corrupt`` controls whether to keep them, drop them or fail the job.
    ``line_order`` orders the lines within a file, but its values are not stable across reads.
    """
    line_order = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    raw_df = scan_folder(spark, spark.read.format("text"), folder)
    lines_df = raw_df.select(
        SOURCE_FILE, line_order.alias("line_order"), col("value").alias(RAW_LINE)
    )
    parsed_df = parse_json(lines_df.where(col(RAW_LINE).rlike(r"\S")), RAW_LINE, schema)
    is_valid = col("document").isNotNull()
    error_message = concat(lit("corrupt JSON in "), SOURCE_FILE, lit(": "), RAW_LINE)
    valid_or_raise = when(is_valid, True).otherwise(raise_error(error_message))
    filters_by_mode = {"keep": lit(True), "drop": is_valid, "fail": valid_or_raise}
    if on_corrupt not in filters_by_mode:
        raise ValueError(f"on_corrupt must be one of {sorted(filters_by_mode)}")
    return parsed_df.where(filters_by_mode[on_corrupt])


def read_json_documents(
    spark: SparkSession, folder: str, record_schema: str
) -> DataFrame:
    """Parse each file as one JSON document, returning a row of source_file and ``records`` (null if corrupt).

    A document is an array of records or a single record. Files are read in parallel but are not splittable.
    """
    files_df = scan_folder(
        spark, spark.read.format("text").option("wholetext", True), folder
    )
    is_single = col("value").rlike(r"\A\s*\{")
    array_json = when(is_single, concat(lit("["), "value", lit("]"))).otherwise(
        col("value")
    )
    normalized_df = files_df.withColumns({"text": array_json, "is_single": is_single})
    parsed_df = parse_json(normalized_df, "text", f"array<{record_schema}>")
    # Reject comma-separated top-level objects: they are invalid JSON but parse once wrapped in brackets.
    is_one_document = ~col("is_single") | (size("document") == 1)
    return parsed_df.select(
        SOURCE_FILE, when(is_one_document, col("document")).alias("records")
    )


def write_json_array(
    df: DataFrame, folder: str, root_key: str, sort_key: str
) -> DataFrame:
    """Write ``df`` as one JSON document ``{root_key: [...]}``, ordered by the unique ``sort_key``, and read it back.

    Concatenating the part files in name order yields the document, so the write is distributed and no task
    holds the entire document. Each row is written on its own line.
    """
    json_df = df.select(
        sort_key, to_json(struct("*"), EXACT_TIME_FORMATS).alias("json")
    )
    elements_df, min_key = materialize_with_metric(json_df, F.min(sort_key))
    separator = when(col(sort_key) == lit(min_key), " ").otherwise(",")
    lines_df = elements_df.select(
        lit(1).alias("section"), sort_key, concat(separator, "json").alias("value")
    )
    envelope_rows = [(0, f"{{{json.dumps(root_key)}:["), (2, "]}")]
    document_df = lines_df.unionByName(
        create_literal_df(df.sparkSession, envelope_rows, "section int, value string"),
        True,
    )
    document_df.orderBy("section", sort_key).select("value").write.mode(
        "overwrite"
    ).text(folder)

    written_df = df.sparkSession.read.text(escape_glob(folder)).where(
        left("value", lit(1)).isin(" ", ",")
    )
    element = from_json(
        substr("value", lit(2)), df.schema.toNullable(), EXACT_TIME_FORMATS
    )
    return written_df.select(inline(array(element)))
