"""Joins that handle skewed keys.

A plain join of two stored tables does not need these helpers: Spark knows their sizes, and adaptive query
execution (AQE) splits skewed partitions. Neither applies to a side that was just aggregated on the join key,
whose size is unknown and whose partitioning is already fixed. Use a ``Lookup`` in that case.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tillhouse.checkpoints import materialize, materialize_with_metric
from tillhouse.functions.quoting import named

BROADCAST_BYTES = 32 * 1024 * 1024
MAX_HOT_KEYS = 1_000
HOT_KEY_ROWS = 5_000
HOT_KEY_SAMPLE_FRACTION = 0.01
ROWS_PER_SALT = 500
MAX_SALTS = 10_000
COPIES_PER_TASK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, but with null-safe equality. Each join key column appears once."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how.startswith(("right", "full", "outer")):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of a row in a hash table."""
    size = lit(16 + 16 * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += coalesce(octet_length(named(field.name).cast("string")), lit(0))
    return size


def _find_hot_keys(
    frequencies: DataFrame, keys: Sequence[str], row_count: Column
) -> DataFrame | None:
    """Return the top keys with at least ``HOT_KEY_ROWS`` rows and their salt counts (``_salts``), or None if none qualify."""
    top_keys = (
        frequencies.where(row_count >= HOT_KEY_ROWS)
        .orderBy(row_count.desc())
        .limit(MAX_HOT_KEYS)
    )
    num_salts = least(ceil(row_count / ROWS_PER_SALT), lit(MAX_SALTS)).alias("_salts")
    hot_keys, num_hot_keys = materialize_with_metric(
        top_keys.select(*keys, num_salts), F.count("*")
    )
    return broadcast(hot_keys) if num_hot_keys else None


class Lookup:
    """A lookup ``table`` with one row per key, materialized and sized once for reuse across joins.

    A table up to ``broadcast_bytes`` is broadcast to avoid a shuffle. Otherwise both sides are shuffled, and each
    hot key is salted across many tasks, with its lookup row replicated to all of them. The choice of hot keys does
    not affect the result. They are detected by sampling the input, unless ``rows_per_key`` names a table column
    with each key's input row count. Set it when the input is expensive, so that it is computed only once.

    Set ``is_stored`` for an already stored table to estimate its size without checkpointing it.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        *,
        null_safe: bool = False,
        is_stored: bool = False,
        rows_per_key: str | None = None,
        broadcast_bytes: int | None = None,
    ):
        size_expr = F.sum(_estimate_row_bytes(table.schema))
        self.table, size = (
            (table, table.agg(size_expr).first()[0])
            if is_stored
            else materialize_with_metric(table, size_expr)
        )
        self.is_empty = not size
        self._is_small = self.is_empty or size <= (
            BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
        )
        self._keys = list(on)
        self._null_safe = null_safe
        self._rows_per_key = rows_per_key

    def attach_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` must be left, inner, semi or anti."""
        if how not in ("left", "inner", "semi", "anti"):
            raise ValueError(f"a lookup cannot make a {how} join")
        keys = self._keys

        def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
            return (
                null_safe_join(left, right, on, how)
                if self._null_safe
                else left.join(right, on, how)
            )

        if self._is_small:
            return join(df, broadcast(self.table), keys)
        if self._rows_per_key:
            hot_keys = _find_hot_keys(self.table, keys, col(self._rows_per_key))
        else:
            sample_counts = (
                df.sample(fraction=HOT_KEY_SAMPLE_FRACTION, seed=0)
                .groupBy(*keys)
                .agg(F.count("*").alias("_rows"))
            )
            hot_keys = _find_hot_keys(
                sample_counts, keys, col("_rows") / HOT_KEY_SAMPLE_FRACTION
            )
        if hot_keys is None:
            return join(df, self.table, keys)

        # Derive the salt from the input partition id and numeric columns so it is stable across task retries.
        numeric_cols = [
            named(field.name)
            for field in df.schema
            if isinstance(field.dataType, NumericType)
        ]
        num_salts = coalesce("_salts", lit(1))
        hashed = df.withColumn("_salt", xxhash64(spark_partition_id(), *numeric_cols))
        salted = null_safe_join(hashed, hot_keys, keys, "left").withColumn(
            "_salt", pmod("_salt", num_salts)
        )
        replicated = null_safe_join(self.table, hot_keys, keys, "left").withColumn(
            "_salt", _explode_range(num_salts)
        )
        return join(
            salted.drop("_salts"),
            replicated.drop("_salts").hint("merge"),
            [*keys, "_salt"],
        ).drop("_salt")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``table`` that has one row per key, using a single-use ``Lookup``."""
    return Lookup(table, on, null_safe=null_safe).attach_to(df, how)


def flag_matches(
    df: DataFrame, other: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key occurs in ``other``, like SQL's ``EXISTS``."""
    other_keys = other.select(*on).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, other_keys, on).select(
        *map(named, df.columns), col(flag_col).isNotNull().alias(flag_col)
    )


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column,
    salts: int = 20,
) -> DataFrame:
    """Perform an inner or left join that distributes each key of ``skewed`` across ``salts`` tasks.

    Unlike a ``Lookup``, this allows multiple rows per key in ``other``, at the cost of replicating that side once
    per salt. ``spread_by`` should vary within a key and be deterministic across task retries: use a row id,
    for example, rather than a random number.
    """
    if how not in ("inner", "left"):
        raise ValueError(
            f"a salted {how} join would repeat the unmatched rows of the copied side"
        )
    if salts < 1:
        raise ValueError("salts must be at least 1")
    salted = skewed.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(salts)).cast("int")
    )
    replicated = other.withColumn("_salt", _explode_range(lit(salts)))
    # Force a sort-merge join: Spark's size estimate ignores the replication and could trigger a broadcast.
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    pairs_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """Perform a null-safe inner join of distinct rows, distributing keys with high fan-out across many tasks.

    AQE splits a join by input size and cannot detect that N rows joined to M rows produce N * M. For such keys,
    both sides are split into chunks, and each pair of chunks is joined under its own salt.
    """
    join_key = struct(*on).cast(left.select(*on).schema.toNullable())
    left, right = materialize(left.withColumn("_key", join_key)), materialize(
        right.withColumn("_key", join_key).drop(*on)
    )
    tagged_keys = union_all(
        df.select("_key", lit(df is left).alias("_is_left")) for df in (left, right)
    )
    pair_count = count_if("_is_left").cast("double") * count_if(~col("_is_left"))
    chunk_counts = tagged_keys.groupBy("_key").agg(
        ceil(sqrt(pair_count / pairs_per_task)).alias("_chunks")
    )
    hot_keys = Lookup(chunk_counts.where("_chunks > 1"), ["_key"])
    if hot_keys.is_empty:
        return left.join(right, "_key").drop("_key")

    def add_salts(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        num_chunks = coalesce("_chunks", lit(1))
        salted = hot_keys.attach_to(df).withColumn(
            salt_col, pmod(xxhash64(*map(named, df.columns)), num_chunks)
        )
        replicated = salted.withColumn(replica_col, _explode_range(num_chunks)).drop(
            "_chunks"
        )
        # An explicit partition count prevents AQE from coalescing partitions whose input is small.
        return replicated.repartition(_shuffle_partitions(df), *keys)

    keys = ["_key", "_row", "_column"]
    return (
        add_salts(left, "_row", "_column")
        .join(add_salts(right, "_column", "_row").hint("merge"), keys)
        .drop(*keys)
    )


def repeat_rows(
    df: DataFrame, count_col: str, *, chunk: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    A row with more than ``chunk`` copies is expanded across multiple tasks.
    """
    num_copies = col(count_col).cast("bigint")
    chunk_starts = sequence(lit(0), num_copies - 1, lit(chunk))
    chunks = df.where(num_copies > 0).withColumn("_start", explode(chunk_starts))
    copies_in_chunk = least(num_copies - col("_start"), lit(chunk)).cast("int")
    return (
        chunks.repartition(_shuffle_partitions(df), *map(named, chunks.columns))
        .withColumn("_copy", explode(array_repeat(lit(True), copies_in_chunk)))
        .drop(count_col, "_start", "_copy")
    )
