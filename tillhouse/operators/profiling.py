"""Data profiling for any table: missing values, duplicates, distributions and type inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    explode,
    inline,
    isnan,
    lit,
    ltrim,
    percentile_approx,
    pmod,
    spark_partition_id,
    split,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from tillhouse.checkpoints import materialize
from tillhouse.functions.fields import strict_cast
from tillhouse.functions.numbers import rounded_percent
from tillhouse.functions.quoting import named
from tillhouse.operators.aggregates import global_aggregate
from tillhouse.operators.joins import lookup_join, union_all

BUNDLES = 256

# Candidate types for a string column, narrowest first, mapped to the output column that counts castable values.
CANDIDATE_TYPES = {
    "bigint": "whole_count",
    "double": "number_count",
    "date": "date_count",
    "boolean": "boolean_count",
}


def count_per_table(tables: Mapping[str, DataFrame], *counts: Column) -> DataFrame:
    """Compute the ``counts`` aggregates per table_name for tables that share the same columns.

    All tables are counted in a single aggregation. Empty tables report zeros.
    """
    combined_df = union_all(
        df.withColumn("table_name", lit(name)) for name, df in tables.items()
    )
    table_names = combined_df.sparkSession.tvf.explode(lit(list(tables))).toDF(
        "table_name"
    )
    return table_names.join(
        combined_df.groupBy("table_name").agg(*counts), "table_name", "left"
    ).fillna(0)


def count_missing(df: DataFrame) -> DataFrame:
    """Return one row per column with row_count, null_count, nan_count and null_pct, computed in a single pass."""

    def build_counts(position: int, field: StructField) -> Column:
        value = named(field.name)
        is_nan = (
            isnan(value)
            if isinstance(field.dataType, (DoubleType, FloatType))
            else lit(False)
        )
        return struct(
            lit(position).alias("column_position"),
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(is_nan).alias("nan_count"),
        )

    count_exprs = [
        build_counts(position, field)
        for position, field in enumerate(df.schema, start=1)
    ]
    profile = df.agg(array(*count_exprs).alias("columns")).select(inline("columns"))
    return profile.withColumn(
        "null_pct", try_divide(F.col("null_count") * 100, "row_count")
    )


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its total (duplicate_count) and distinct (distinct_rows) row counts.

    Most keys are unique, so keys are counted first and full rows are compared only for duplicate keys.
    """
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(count("*").alias("duplicate_count"))
        .where("duplicate_count > 1")
    )
    distinct_df = lookup_join(
        df, duplicate_keys, keys, "inner", null_safe=True
    ).distinct()
    return distinct_df.groupBy(*keys, "duplicate_count").agg(
        count("*").alias("distinct_rows")
    )


def bucket_distribution(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Return the row distribution by integer ``key`` modulo ``buckets``. Null keys form their own bucket."""
    bucket = pmod(key, lit(buckets)).cast("int").alias("bucket_no")
    counts = df.groupBy(bucket).agg(count("*").alias("record_count"))
    percent = rounded_percent("record_count", global_aggregate(df, count("*")))
    return counts.withColumn("percent_of_total", percent.cast("decimal(10,2)"))


def summarize_numeric_columns(
    df: DataFrame, columns: Sequence[str], *, accuracy: int = 2_500
) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and quartiles in a single pass.

    Quartiles are approximated from bounded-size sketches, with a rank error of at most 2n / ``accuracy``. Input
    partitions are pre-aggregated into ``BUNDLES`` groups, each of which emits ``accuracy`` evenly spaced quantiles.
    """
    grid = split(
        lit(" ".join(str((step + 0.5) / accuracy) for step in range(accuracy))), " "
    ).cast("array<double>")

    def build_stats(name: str) -> Column:
        value = named(name).cast("double")
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n"),
            F.sum(named(name)).cast("double").alias("total"),
            var_pop(value).alias("variance"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            percentile_approx(value, grid, accuracy).alias("quantiles"),
        )

    grouped_df = df.groupBy(spark_partition_id() % BUNDLES).agg(
        array(*map(build_stats, columns)).alias("columns")
    )
    partial_stats = materialize(grouped_df.select(inline("columns")).where("n > 0"))
    window = Window.partitionBy("column_name")
    n = F.col("n")
    mean_delta = F.col("total") / n - F.sum("total").over(window) / F.sum(n).over(
        window
    )
    moments = (
        partial_stats.withColumn(
            "squares", n * (F.col("variance") + mean_delta * mean_delta)
        )
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("value_count"),
            (F.sum("total") / F.sum(n)).alias("mean_value"),
            sqrt(try_divide(F.sum("squares"), F.sum(n) - 1)).alias("stddev_value"),
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
        )
    )
    quantiles = partial_stats.select(
        "column_name", n, explode("quantiles").alias("value")
    )
    cdf = quantiles.withColumn(
        "share", F.sum(n).over(window.orderBy("value")) / F.sum(n).over(window)
    )
    quartiles = [
        F.min(when(F.col("share") >= p / 100, F.col("value"))).alias(f"p{p}")
        for p in (25, 50, 75)
    ]
    column_names = df.sparkSession.tvf.explode(lit(list(columns))).toDF("column_name")
    stats = moments.join(cdf.groupBy("column_name").agg(*quartiles), "column_name")
    summary = column_names.join(stats, "column_name", "left")
    return summary.select(*summary.drop("max_value").columns, "max_value").fillna(
        {"value_count": 0}
    )


def infer_types(df: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """For each key, count the values in column ``text`` castable to each candidate type and add inferred_type.

    The inferred type is the first candidate that accepts every value, or "string" if none does or all values are null.
    """
    # Checking the first character lets most strings skip all but one pattern match.
    has_numeric_prefix = F.ascii(ltrim(text)).between(ord("-"), ord("9"))

    def try_cast(data_type: str) -> Column:
        return when(
            has_numeric_prefix == (data_type != "boolean"), strict_cast(text, data_type)
        )

    counts = df.groupBy(*keys).agg(
        count(text).alias("value_count"),
        *[
            count(try_cast(data_type)).alias(col)
            for data_type, col in CANDIDATE_TYPES.items()
        ],
    )
    total = F.col("value_count")
    matches = [
        when((total > 0) & (F.col(col) == total), data_type)
        for data_type, col in CANDIDATE_TYPES.items()
    ]
    return counts.withColumn("inferred_type", coalesce(*matches, lit("string")))
