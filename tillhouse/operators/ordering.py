"""Row numbering, ranking, pagination and top-N queries that avoid processing a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    get,
    lit,
    rank,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillhouse.checkpoints import materialize_with_metric
from tillhouse.functions.numbers import integer_divide
from tillhouse.functions.quoting import as_column, named
from tillhouse.operators.aggregates import global_aggregate
from tillhouse.operators.windows import SlicedWindow, descending_sort_keys

SHALLOW_PAGE_ROWS = 1_000


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the 1-based ``row_number`` within each group as the bigint column ``name``."""
    return SlicedWindow(df, order_by, partition_by).with_columns(running={name: lit(1)})


def with_global_rank(
    subset_df: DataFrame, df: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each ``subset_df`` row's 1-based rank within ``df``. ``order_by`` must not produce ties.

    For a small subset, this avoids sorting ``df`` by counting the rows between consecutive subset keys. Above
    ``SHALLOW_PAGE_ROWS`` subset rows, numbering all of ``df`` is cheaper and gives the same result.
    """
    sort_key = struct(
        *[as_column(col).alias(f"_order_{i}") for i, col in enumerate(order_by)]
    ).alias("_by")
    subset_df, subset_count = materialize_with_metric(
        subset_df.select("*", sort_key), count("*")
    )
    if subset_count > SHALLOW_PAGE_ROWS:
        return subset_df.join(
            with_row_number(df.select(sort_key), name, ["_by"]), "_by"
        ).drop("_by")
    bounds_df = df.select(
        sort_key,
        global_aggregate(subset_df, sort_array(collect_list("_by"))).alias("_marks"),
    )
    in_range_df = bounds_df.where(F.col("_by") <= try_element_at("_marks", lit(-1)))
    bucketed_df = in_range_df.select(
        get(F.filter("_marks", lambda bound: bound >= F.col("_by")), 0).alias("_by")
    )
    ranks = (
        bucketed_df.groupBy("_by")
        .count()
        .select("_by", F.sum("count").over(Window.orderBy("_by")).alias(name))
    )
    return subset_df.join(broadcast(ranks), "_by").drop("_by")


def value_ranks(
    df: DataFrame,
    name: str,
    value_col: str,
    partition_by: Sequence[str] = (),
    *,
    descending: bool = False,
) -> DataFrame:
    """Return one row per group and distinct ``value_col``, with its rank in ``name`` and row count in ``ties``.

    For low-cardinality columns such as prices, the result is a small lookup table that can be joined back
    without sorting or shuffling the input.
    """
    counts = df.groupBy(*partition_by, value_col).agg(count("*").alias("ties"))
    window = SlicedWindow(
        counts,
        descending_sort_keys(value_col) if descending else [value_col],
        partition_by,
    )
    cumulative_df = window.with_columns(running={"_through": F.col("ties")})
    return cumulative_df.select(
        *partition_by,
        value_col,
        (F.col("_through") - F.col("ties") + 1).alias(name),
        "ties",
    )


def with_distribution_ranks(
    df: DataFrame, value_col: str, *, tie_break: Sequence[str], tiles: int
) -> DataFrame:
    """Add ``ntile``, ``percent_rank`` and ``cume_dist`` of ``value_col`` over all rows, following SQL semantics."""
    window = SlicedWindow(df, [value_col], tie_break=tie_break)
    row_count = window.row_count

    # The first ``remainder`` tiles each get one extra row.
    tile_size, remainder = divmod(row_count, tiles)
    row_index = F.col("row_number") - 1
    tile = when(
        row_index < remainder * (tile_size + 1),
        integer_divide(row_index, tile_size + 1),
    ).otherwise(integer_divide(row_index - remainder, max(tile_size, 1)))
    return window.with_ranks().select(
        *map(named, df.columns),
        (tile + 1).cast("int").alias("ntile"),
        ((F.col("rank") - 1) / max(row_count - 1, 1)).alias("percent_rank"),
        (F.col("last_tie") / max(row_count, 1)).alias("cume_dist"),
    )


def get_page(
    df: DataFrame, order_by: Sequence[Column | str], skip: int, size: int
) -> DataFrame:
    """Return ``size`` rows at offset ``skip`` in ascending ``order_by`` order, with a bigint row number in ``place``.

    Shallow pages use a per-task top-N. For deep pages that would send too many rows to a single task, so all
    rows are numbered with a ``SlicedWindow`` instead.
    """
    if skip < 0 or size < 0:
        raise ValueError("skip and size must not be negative")
    if skip + size <= SHALLOW_PAGE_ROWS:
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        numbered_df = (
            df.orderBy(*order_by).limit(skip + size).withColumn("place", row_number)
        )
    else:
        numbered_df = with_row_number(df, "place", order_by)
    return numbered_df.where(F.col("place").between(skip + 1, skip + size))


def top_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    *,
    keep_ties: bool = False,
    name: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their rank in column ``name``.

    Spark applies the group limit within each task before the shuffle, so skewed groups are not a bottleneck.
    """
    rank_expr = rank() if keep_ties else F.row_number()
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, rank_expr.over(window)).where(F.col(name) <= limit)
