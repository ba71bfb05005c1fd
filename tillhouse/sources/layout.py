"""Optimize file layout with bucketing, partitioning, compaction and clustering, without changing the data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    left,
    lit,
    regexp_replace,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.concurrency import map_concurrently, run_concurrently
from tillhouse.functions.quoting import as_column
from tillhouse.operators.cuts import RangeBoundaries
from tillhouse.sources.filesystem import FileSystem, escape_glob
from tillhouse.sources.formats import read_files, write_files
from tillhouse.sources.tables import create_empty_df

MEGABYTE = 1024 * 1024
SMALL_FILE_BYTES = 2 * MEGABYTE
LARGE_FILE_BYTES = 128 * MEGABYTE
MAX_BLOOM_FILTER_BYTES = 64 * MEGABYTE

# Target this many files even for small tables, to allow parallel reads and data skipping.
MIN_FILES = 16
ROWS_PER_CLUSTER = 4_000_000
STEPS_PER_CLUSTER = 16


def save_bucketed(df: DataFrame, table_name: str, key: str, num_buckets: int) -> None:
    """Overwrite the managed table ``table_name`` with ``df``, bucketed and sorted by ``key``.

    Tables with the same bucketing join and aggregate on the key without a shuffle. Rows are rebalanced by
    bucket first, which gives one file per bucket, or several for a bucket skewed by a hot key.
    """
    rebalanced_df = df.hint("rebalance", num_buckets, key)
    rebalanced_df.write.format("parquet").mode("overwrite").bucketBy(
        num_buckets, key
    ).sortBy(key).saveAsTable(table_name)


def partition_label(value: Column | str) -> Column:
    """Return a path-safe partition label: a readable, sanitized prefix plus a hash to avoid collisions.

    Spark's default partition names do not distinguish null from the empty string, and fail on values that the
    file system cannot encode or distinguish.
    """
    text = as_column(value).cast("string")
    prefix = left(regexp_replace(text, "[^A-Za-z0-9]+", "_"), lit(40))
    return coalesce(concat(prefix, lit("-"), F.hex(xxhash64(text))), lit("null"))


def write_partitioned_by_value(df: DataFrame, path: str, column: str) -> DataFrame:
    """Overwrite ``path`` with one partition per value of ``column``, and read the full table back."""
    partition_column = f"{column}_folder"
    rebalanced_df = df.hint("rebalance", column).withColumn(
        partition_column, partition_label(column)
    )
    return write_files(rebalanced_df, path, partition_by=[partition_column]).drop(
        partition_column
    )


def read_partition(
    spark: SparkSession, path: str, schema: str, column: str, value: str | None
) -> DataFrame:
    """Read the rows ``write_partitioned_by_value`` wrote for ``value``, without listing or opening other partitions."""
    partition_value = lit(value).cast("string")
    partition_path = f"{path}/{column}_folder={spark.range(1).select(partition_label(partition_value)).first()[0]}"
    if not FileSystem(spark, path).exists(partition_path):
        return create_empty_df(spark, schema)
    return read_files(spark, partition_path, schema=schema).where(
        col(column).eqNullSafe(partition_value)
    )


@dataclass(frozen=True)
class FolderSize:
    """File count, total bytes and row count of a Parquet folder."""

    files: int
    bytes: int
    rows: int


def _count_files_and_bytes(spark: SparkSession, folder: str) -> tuple[int, int]:
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(folder))
    )
    return tuple(files_df.agg(count("*"), zeroifnull(F.sum("length"))).first())


def compact_folder(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    file_bytes: int | None = None,
    partition_by: Sequence[str] = (),
) -> tuple[FolderSize, FolderSize]:
    """Compact the Parquet folder ``source`` into files of about ``file_bytes`` at ``target``.

    The default file size scales with the folder size, up to 128 MB. Small files are coalesced, so there is
    no shuffle and the file count never increases. Partitioning the output with ``partition_by`` does
    require a shuffle. ``source`` is not modified. Returns the sizes before and after.
    """
    source_prefix, target_prefix = (
        f"{FileSystem(spark, path).qualify(path)}/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError("the compacted folder must lie apart from its source")
    num_files, total_bytes = _count_files_and_bytes(spark, source)
    if not num_files:
        FileSystem(spark, target).make_folder(target)
        return FolderSize(0, 0, 0), FolderSize(0, 0, 0)

    source_df = read_files(spark, source)
    file_bytes = file_bytes or min(
        max(math.ceil(total_bytes / MIN_FILES), SMALL_FILE_BYTES), LARGE_FILE_BYTES
    )
    num_partitions = min(math.ceil(total_bytes / file_bytes), num_files)
    if partition_by:
        # Range partitioning keeps a small partition in one task, and the hash spreads a large one across several.
        repartitioned_df = source_df.repartitionByRange(
            num_partitions, *partition_by, xxhash64(*source_df.columns)
        )
    else:
        repartitioned_df = source_df.coalesce(num_partitions)
    compacted_df = write_files(repartitioned_df, target, partition_by=partition_by)
    rows_before, rows_after, target_stats = run_concurrently(
        spark,
        source_df.count,
        compacted_df.count,
        lambda: _count_files_and_bytes(spark, target),
    )
    if rows_after != rows_before:
        raise RuntimeError(
            f"{source} has {rows_before} rows, but its compacted copy has {rows_after}"
        )
    return FolderSize(num_files, total_bytes, rows_before), FolderSize(
        *target_stats, rows_after
    )


def cluster_rows(
    df: DataFrame, columns: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Cluster ``df`` into ``num_partitions`` balanced partitions, each covering a narrow range of all ``columns``.

    The columns are binned by quantile to form a grid, so no wide-ranging or skewed column dominates. Rows are
    range-partitioned along a serpentine space-filling curve through the grid. Unlike a Z-order curve it is
    continuous, so locality is preserved wherever the partition boundaries fall. A row hash breaks ties, so a
    large group of equal values can span several partitions.
    """
    if not 2 <= len(columns) <= 3:
        raise ValueError(
            "cluster on two or three columns; with more, no column keeps a narrow range"
        )
    row_count = df.count()
    num_partitions = num_partitions or max(
        MIN_FILES, math.ceil(row_count / ROWS_PER_CLUSTER)
    )
    # The last column varies fastest along the curve, so finer bins there let a partition boundary fall anywhere.
    bin_counts = dict.fromkeys(columns, round(num_partitions ** (1 / len(columns))))
    bin_counts[columns[-1]] *= STEPS_PER_CLUSTER
    grid = map_concurrently(
        df.sparkSession,
        lambda name: RangeBoundaries(df, [name], bin_counts[name], row_count),
        columns,
    )

    indexed_df = df.withColumn("_path", lit(0).cast("bigint"))
    curve_index = col("_path")
    bin_index = col("_step")
    for boundaries in grid:
        offset = when(curve_index % 2 == 0, bin_index).otherwise(
            boundaries.count - bin_index
        )
        indexed_df = (
            boundaries.locate(indexed_df, "_step")
            .withColumn("_path", curve_index * (boundaries.count + 1) + offset)
            .drop("_step")
        )
    repartitioned_df = indexed_df.repartitionByRange(
        num_partitions, curve_index, xxhash64(*df.columns)
    )
    return repartitioned_df.sortWithinPartitions(curve_index).drop("_path")


def collect_file_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per file backing ``df``: its name, size, row count and the min/max of each of ``columns``."""
    min_max_aggs = [
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in columns
        for agg_func in (F.min, F.max)
    ]
    with_metadata_df = df.select(
        *columns, "_metadata.file_path", "_metadata.file_name", "_metadata.file_size"
    )
    stats_df = with_metadata_df.groupBy("file_path", "file_name", "file_size").agg(
        count("*").alias("row_count"), *min_max_aggs
    )
    return stats_df.drop("file_path")


def write_with_bloom_filter(
    df: DataFrame,
    path: str,
    column: str,
    *,
    false_positive_rate: float = 0.1,
    expected_values: int = 1_000_000,
) -> DataFrame:
    """Overwrite ``path`` with Parquet files that have a Bloom filter on ``column``, and read them back.

    Spark uses the filter to skip row groups for ``=`` and ``IN`` predicates. The false positive rate only
    holds up to ``expected_values`` distinct values, so each file is capped at that many rows.
    """
    options = {
        "maxRecordsPerFile": expected_values,
        "parquet.bloom.filter.max.bytes": MAX_BLOOM_FILTER_BYTES,
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": false_positive_rate,
        f"parquet.bloom.filter.expected.ndv#{column}": expected_values,
        # Parquet omits the Bloom filter for fully dictionary-encoded column chunks.
        f"parquet.enable.dictionary#{column}": False,
    }
    return write_files(df, path, **options)
