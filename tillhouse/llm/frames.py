"""Spark helpers shared by the operators: Arrow UDFs, row keys and materialization of intermediate results."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from tillhouse.checkpoints import materialize, materialize_with_metric
from tillhouse.functions.quoting import named
from tillhouse.llm.ragged import slice_by_weight
from tillhouse.operators.joins import Lookup
from tillhouse.sources.formats import write_files
from tillhouse.sources.tables import as_struct
from tillhouse.workspace import Workspace

BATCH_BYTES = 4 * 1024 * 1024
SLICE_BYTES = 1024 * 1024
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Dictionary encoding does not help with hashes, and small row groups let many tasks read one file in parallel.
_SCRATCH_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 * 1024 * 1024,
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default suits short rows. With documents it uses hundreds of megabytes of off-heap memory per task.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, str(BATCH_BYTES * 7 // 8))


def sanitize_text(column: str) -> Column:
    """Replace nulls in ``column`` with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(named(column), lit("")))


def slice_text_batch(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of at most ``max_bytes``. An oversized text gets its own slice."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), max_bytes)


def _release_memory() -> None:
    """Release unused memory to the OS. Spark reuses workers, so each would otherwise retain its peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def make_text_udf(
    batch_func: Callable[[pa.Array], Mapping[str, Any]],
    fields: str,
    *,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[str], Column]:
    """Wrap ``batch_func``, which maps a batch of texts to columns, in an Arrow UDF called with a text column name.

    The UDF returns a struct of ``fields``. ``batch_func`` receives non-null texts in slices limited by ``max_bytes``.
    """
    limit_arrow_batch_size(SparkSession.active())
    schema = as_struct(fields)
    arrow_fields = list(to_arrow_type(schema))

    def process_slice(texts: pa.Array) -> pa.Array:
        columns = batch_func(texts)
        return pa.StructArray.from_arrays(
            [pa.array(columns[field.name], field.type) for field in arrow_fields],
            fields=arrow_fields,
        )

    @arrow_udf(schema)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                process_slice(texts[batch_slice])
                for batch_slice in slice_text_batch(texts, max_bytes)
            ]
        )
        _release_memory()
        return results

    return lambda column: process_batch(sanitize_text(column))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return ``base_name``, appending underscores until it does not collide with a column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    field_names = rows.select(struct_column).schema[0].dataType.names
    return rows.withColumns({name: struct_column[name] for name in field_names})


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key of ``id`` and text hash that identifies a row even if its id is null or duplicated."""
    return struct(
        named(id_column).alias("id"), xxhash64(named(text_column)).alias("text_hash")
    )


def join_results(
    rows: DataFrame,
    join_key: Column,
    results_df: DataFrame,
    defaults: Mapping[str, Column],
) -> DataFrame:
    """Left join ``results_df``, which has one row per ``key``, replacing existing columns with the same names.

    Unmatched rows get the value from ``defaults``, or null if the column has no default.
    """
    result_columns = [name for name in results_df.columns if name != "key"]
    key_alias = unique_column_name(rows, "_key")
    result_alias = unique_column_name(rows, "_found")
    lookup_df = store(
        results_df.select(
            col("key").alias(key_alias), struct(*result_columns).alias(result_alias)
        )
    )
    joined_df = Lookup(lookup_df, [key_alias], is_stored=True).attach_to(
        rows.withColumn(key_alias, join_key)
    )
    filled_columns = {
        name: coalesce(col(result_alias)[name], defaults.get(name, lit(None)))
        for name in result_columns
    }
    return joined_df.withColumns(filled_columns).drop(key_alias, result_alias)


@contextlib.contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def store(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and delete the upstream shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        # Spark reads the setting when a DataFrame is created, not when it is executed.
        return materialize(rows.select("*"))


def store_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and compute the aggregate ``metric`` in the same pass."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize_with_metric(rows, metric)


@contextlib.contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Write ``rows`` to a temporary subdirectory of the shared directory and delete it on exit.

    Use this for large intermediate results, since a checkpoint stays on disk until it is garbage collected.
    """
    workspace = Workspace(rows.sparkSession)
    try:
        with _shuffle_cleanup_enabled(rows.sparkSession):
            materialized_df = write_files(
                rows, workspace.path("rows"), **_SCRATCH_PARQUET_OPTIONS
            )
        yield materialized_df
    finally:
        workspace.clean_up()
