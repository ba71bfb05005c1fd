"""Copy CSV data from files and HTTP sources to JSON Lines, leaving values unchanged."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, isnull

from tillhouse.checkpoints import materialize
from tillhouse.plans.api.recording import recorded_source
from tillhouse.plans.lake.layouts import CUSTOMER_COLUMNS, CUSTOMER_FOLDER
from tillhouse.sources.csv_records import (
    DEFECT,
    explode_csv_documents,
    parse_records,
    read_csv_folder,
    build_string_schema,
)
from tillhouse.sources.files import SOURCE_FILE, below
from tillhouse.sources.formats import write_files
from tillhouse.sources.landing import original_name, unpack_folder
from tillhouse.sources.tables import create_literal_df
from tillhouse.sources.web import ResponseSource, fetch
from tillhouse.workspace import Workspace


def copy_csv_files(
    spark: SparkSession,
    source: str,
    target: str,
    columns: Sequence[str],
    *,
    subfolders: bool = True,
    origin: Column | None = None,
) -> DataFrame:
    """Copy the CSV files in the ``source`` folder to JSON Lines at ``target``, as strings, and read them back.

    Each record's source_file is its path starting at the ``source`` folder name, unless ``origin`` overrides it.
    The target is fully overwritten, so retries do not create duplicates.
    """
    if origin is None:
        origin = below(posixpath.basename(source.rstrip("/")), SOURCE_FILE)
    records = read_csv_folder(
        spark, source, build_string_schema(columns), subfolders=subfolders
    )
    return write_files(
        records.select(origin.alias(SOURCE_FILE), *columns), target, "json"
    )


def copy_csv_to_json(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    subfolders: bool = True,
) -> DataFrame:
    """Copy the customer files in the landing area to JSON Lines, tagging each record with its source file.

    All fields remain strings, so invalid ids and dates pass through unchanged. The output folder is customer_json.
    """
    workspace = Workspace(spark, output)
    source = unpack_folder(
        spark, data_dir, CUSTOMER_FOLDER, ending=".csv", subfolders=subfolders
    )
    origin = below(CUSTOMER_FOLDER, original_name(SOURCE_FILE))
    target = workspace.path("customer_json")
    return copy_csv_files(
        spark, source, target, CUSTOMER_COLUMNS, subfolders=subfolders, origin=origin
    )


@dataclass(frozen=True)
class CopyReport:
    """Result of a copy from an HTTP source. ``rows_read`` equals ``rows_copied`` plus ``rows_skipped``."""

    copied: DataFrame
    unanswered: DataFrame
    rows_read: int
    rows_copied: int
    rows_skipped: int


def copy_web_csv(
    source: ResponseSource, requests: DataFrame, target: str, columns: Sequence[str]
) -> CopyReport:
    """Fetch CSV from each URL and write it to ``target`` as JSON Lines, skipping records with the wrong field count."""
    responses = materialize(fetch(source, requests).select("url", "body"))
    observation = Observation()
    records = parse_records(
        explode_csv_documents(responses, "body"), build_string_schema(columns)
    )
    observed_records = records.observe(
        observation, count("*").alias("read"), count(DEFECT).alias("skipped")
    )
    copied = write_files(
        observed_records.where(isnull(DEFECT)).select("url", *columns), target, "json"
    )
    rows_read = observation.get["read"]
    rows_copied = copied.count()
    rows_skipped = observation.get["skipped"]
    if rows_copied + rows_skipped != rows_read:
        raise RuntimeError(
            f"{rows_read} rows were read, but {rows_copied} copied and {rows_skipped} skipped"
        )
    return CopyReport(
        copied,
        responses.where("body IS NULL").select("url"),
        rows_read,
        rows_copied,
        rows_skipped,
    )


def copy_skip_bad_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    source: ResponseSource | None = None,
) -> DataFrame:
    """Copy the API's customer exports to JSON Lines, skipping rows that do not match the header.

    Row counts are written to the copy_report folder, and URLs that returned no response body to unanswered_urls.
    """
    workspace = Workspace(spark, output)
    recording = recorded_source(spark, data_dir, "customers_csv")
    target = workspace.path("customer_exports")
    report = copy_web_csv(
        source or recording, recording.requests("url"), target, CUSTOMER_COLUMNS
    )
    counts = [(report.rows_read, report.rows_copied, report.rows_skipped)]
    workspace.write_reports(
        copy_report=create_literal_df(
            spark, counts, "rows_read bigint, rows_copied bigint, rows_skipped bigint"
        ),
        unanswered_urls=report.unanswered,
    )
    return report.copied
