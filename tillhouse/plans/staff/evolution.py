"""Ingest staff batches with schema evolution."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.text import percent_decode
from tillhouse.sources.files import path_below
from tillhouse.sources.formats import read_avro_as, read_merged_parquet, write_files
from tillhouse.sources.store import TableStore
from tillhouse.workspace import Workspace

# Reader schema for the Avro archive. Files written before the city field was added resolve to its default.
STAFF_READER_SCHEMA = {
    "type": "record",
    "name": "Staff",
    "fields": [
        {"name": "record_id", "type": ["long", "null"]},
        {"name": "emp_id", "type": ["long", "null"]},
        {"name": "full_name", "type": ["string", "null"]},
        {"name": "department", "type": ["string", "null"]},
        {"name": "salary", "type": ["double", "null"]},
        {"name": "city", "type": ["string", "null"], "default": "Unknown"},
    ],
}


def append_batches(
    store: TableStore, batches: Iterable[DataFrame], *, evolve: bool = False
) -> DataFrame:
    """Append ``batches`` in order to the store's ``staff_records`` table and return its contents.

    The first batch creates the table. A later batch with an unknown column is rejected and leaves the table
    unchanged, unless ``evolve`` enables schema evolution to add that column.
    """
    for batch in batches:
        with store.commit() as commit:
            commit.append("staff_records", batch, evolve=evolve)
    return store.read("staff_records")


def archive_as_avro(
    workspace: Workspace,
    batches: Mapping[str, DataFrame],
    reader_schema: Mapping[str, Any] = STAFF_READER_SCHEMA,
) -> DataFrame:
    """Write each named batch as Avro with its own schema, then read the whole archive using ``reader_schema``."""
    archive_path = workspace.path("staff_avro")

    def write_batch(name: str) -> None:
        write_files(
            batches[name],
            f"{archive_path}/{name}",
            "avro",
            recordName=reader_schema["name"],
        )

    map_concurrently(workspace.spark, write_batch, batches)
    return read_avro_as(workspace.spark, archive_path, reader_schema)


def read_batches(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the Parquet batches in the subdirectories of ``base_path`` in place, with the batch name in ``delivery``.

    Schemas are inferred from the files and merged by column name. Columns missing from a batch are null in its rows.
    """
    batch_name = percent_decode(substring_index(path_below(spark, base_path), "/", 1))
    return read_merged_parquet(spark, base_path).select(
        batch_name.alias("delivery"), "*"
    )


def archive_as_parquet(
    workspace: Workspace, batches: Mapping[str, DataFrame]
) -> DataFrame:
    """Write each named batch as Parquet with its own schema, then read the whole archive."""
    archive_path = workspace.path("staff_parquet")
    map_concurrently(
        workspace.spark,
        lambda name: write_files(batches[name], f"{archive_path}/{name}"),
        batches,
    )
    return read_batches(workspace.spark, archive_path)
