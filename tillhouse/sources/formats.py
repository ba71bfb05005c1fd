"""Read and write CSV, JSON Lines, Avro, ORC and Parquet, with options that give a lossless round trip."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType

from tillhouse.functions.dates import EXACT_TIME_FORMATS
from tillhouse.functions.quoting import named
from tillhouse.sources.catalog import SAVE_MODES, SaveMode
from tillhouse.sources.filesystem import escape_glob


@dataclass(frozen=True)
class FileFormat:
    """A file format's Spark data source, default compression codec and read/write options."""

    source: str
    codec: str
    options: Mapping[str, str] = field(default_factory=dict)
    holds_nested: bool = True


FORMATS = {
    "csv": FileFormat(
        "csv",
        "gzip",
        {
            **EXACT_TIME_FORMATS,
            "header": "true",
            "nullValue": "NULL",
            "escape": '"',
            "multiLine": "true",
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
        holds_nested=False,
    ),
    "json": FileFormat("json", "none", EXACT_TIME_FORMATS),
    # The class ships with Spark; the short name "avro" is registered only by an optional package.
    "avro": FileFormat("org.apache.spark.sql.avro.AvroFileFormat", "snappy"),
    "orc": FileFormat("orc", "snappy"),
    "parquet": FileFormat("parquet", "snappy"),
}


def get_supported_schema(schema: StructType, file_format: str) -> StructType:
    """Return ``schema`` with only the columns whose types ``file_format`` supports."""
    if FORMATS[file_format].holds_nested:
        return schema
    nested_types = (ArrayType, MapType, StructType)
    return StructType(
        [column for column in schema if not isinstance(column.dataType, nested_types)]
    )


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    mode: SaveMode = "overwrite",
    codec: str | None = None,
    partition_by: Sequence[str] = (),
    **options: Any,
) -> DataFrame:
    """Write ``df`` to the folder ``path`` and return the folder read back as a DataFrame.

    There is no shuffle, so each task writes a file for each of its ``partition_by`` values. For
    high-cardinality partition columns, rebalance first with ``df.hint("rebalance", ...)``.
    """
    format_spec = FORMATS[file_format]
    writer = df.write.format(format_spec.source).options(
        **{**format_spec.options, **options}
    )
    writer.option("compression", codec or format_spec.codec).partitionBy(
        *partition_by
    ).save(path, mode=SAVE_MODES[mode])
    written_df = read_files(df.sparkSession, path, file_format, df.schema, **options)
    return written_df.select(*map(named, df.columns))


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options: Any,
) -> DataFrame:
    """Read a folder of ``file_format`` files, detecting the compression codec automatically.

    Without a ``schema``, binary formats use their embedded schema, and text formats are read twice to infer it.
    """
    format_spec = FORMATS[file_format]
    reader = spark.read.format(format_spec.source).options(
        **{**format_spec.options, **options}
    )
    reader = (
        reader.option("inferSchema", True) if schema is None else reader.schema(schema)
    )
    return reader.load(escape_glob(path))


def read_merged_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read all Parquet files under ``path`` with schema merging; missing columns are null."""
    return read_files(
        spark, path, "parquet", mergeSchema=True, recursiveFileLookup=True
    )


def read_avro_as(
    spark: SparkSession, path: str, reader_schema: Mapping[str, Any]
) -> DataFrame:
    """Read all Avro files under ``path`` with ``reader_schema``, using its defaults for missing fields."""
    return read_files(
        spark,
        path,
        "avro",
        avroSchema=json.dumps(reader_schema),
        recursiveFileLookup=True,
    )
