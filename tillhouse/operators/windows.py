"""Ordered window functions that stay parallel when the partition key is skewed or absent.

A standard window sorts each group in a single task. This module range-partitions the rows into slices of roughly
equal size, so a large group spans many slices, and evaluates a standard window within each slice. The rows
are shuffled once. Slice boundaries are handled in two ways:

* Sums and ranks add offsets for the other slices, taken from a lookup table with at most four rows per slice.
* Functions that read neighbouring rows use overlap rows replicated across each boundary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillhouse.checkpoints import materialize_with_metric
from tillhouse.functions.numbers import add_ignore_nulls
from tillhouse.functions.quoting import as_column, named
from tillhouse.operators.cuts import RangeBoundaries

ROWS_PER_SLICE = 2_000_000
BROADCAST_SLICES = 20_000


def descending_sort_keys(column: Column | str) -> list[Column]:
    """Return keys that, when sorted ascending, order a numeric column descending with nulls last."""
    value = as_column(column)
    return [value.isNull(), -value]


class SlicedWindow:
    """A window over ``df``, partitioned by ``partition_by`` and sorted by ``order_by`` ascending, nulls first.

    Rows with equal ``order_by`` values are ties and are ordered by ``tie_break``. ``reach`` is the maximum number
    of preceding and following rows that the ``nearby`` functions of ``with_columns`` may read.

    The input is read several times, so it is checkpointed first. A plain scan can skip the checkpoint by providing
    ``row_id``: an expression that is deterministic across reads and mostly unique, so that a slice boundary
    can fall within a run of duplicate rows.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        partition_by: Sequence[str] = (),
        *,
        tie_break: Sequence[str] = (),
        reach: tuple[int, int] = (1, 1),
        row_id: Column | None = None,
        slices: int | None = None,
    ):
        self._columns = df.columns
        if row_id is None:
            indexed_df = df.withColumn("_row", monotonically_increasing_id())
            indexed_df, self.row_count = materialize_with_metric(indexed_df, count("*"))
        else:
            indexed_df = df.withColumn("_row", row_id)
            self.row_count = df.count()

        parallelism = df.sparkSession.sparkContext.defaultParallelism
        slices = slices or max(parallelism, math.ceil(self.row_count / ROWS_PER_SLICE))
        self._groups = list(partition_by)
        self._order = [f"_order_{i}" for i in range(len(order_by))]
        self._line_up = [*self._order, *tie_break, "_row"]

        # Boundary margins are distinct sampled rows, so they span at least ``reach`` rows.
        self._margins = (-reach[0], reach[1])
        keyed_df = indexed_df.withColumns(
            dict(zip(self._order, map(as_column, order_by)))
        )
        range_key = [*self._groups, *self._line_up]
        self._cuts = RangeBoundaries(
            keyed_df,
            range_key,
            slices,
            self.row_count,
            margins=self._margins,
            distinct=True,
        )
        self._rows = self._cuts.locate(keyed_df, "_slice")

    def with_columns(
        self,
        *,
        running: Mapping[str, Column] | None = None,
        through_ties: Mapping[str, Column] | None = None,
        nearby: Callable[[WindowSpec], Mapping[str, Column]] | None = None,
    ) -> DataFrame:
        """Return the input with window columns added.

        ``running`` defines cumulative sums through the current row, like a ROWS frame. ``through_ties`` defines
        cumulative sums that also include the row's ties, like a RANGE frame. ``nearby`` receives the ordered
        window spec and returns columns such as ``lag``, ``lead`` or a moving average.
        """
        row_window = self._in_slice(self._line_up)
        range_window = self._in_slice(self._order)
        running_window = row_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_original = col("_host") == col("_slice")
        # Apply the more specific ordering first so that both windows share one sort.
        local_cols = dict(nearby(row_window)) if nearby else {}
        totals, offsets = {}, {}
        for name, value in (running or {}).items():
            local_cols[name] = F.sum(when(is_original, value)).over(running_window)
            totals[name] = F.sum(value)
            offsets[name] = self._in_earlier_slices(name)
        for name, value in (through_ties or {}).items():
            local_cols[name] = F.sum(when(is_original, value)).over(range_window)
            totals[name] = F.sum(value)
            offsets[name] = add_ignore_nulls(
                self._in_earlier_slices(name), self._in_other_ties(name, later=True)
            )

        result = (
            self._hosted(with_copies=nearby is not None)
            .withColumns(local_cols)
            .where(is_original)
        )
        if totals:
            result = self._add_outside(result, self._pieces(totals), offsets)
        return result.select(*map(named, self._columns), *local_cols)

    def with_ranks(self) -> DataFrame:
        """Add bigint row_number, rank, dense_rank and last_tie (the highest row_number among the row's ties)."""
        range_window = self._in_slice(self._order)
        local_cols = {
            "row_number": row_number().over(self._in_slice(self._line_up)),
            "rank": rank().over(range_window),
            "dense_rank": dense_rank().over(range_window),
            "last_tie": count("*").over(range_window),
        }
        segments = self._pieces(
            {"_rows": count("*"), "_values": count_distinct(struct(*self._order))}
        )
        segments = segments.withColumn(
            "_later_ties", zeroifnull(self._in_other_ties("_rows", later=True))
        )
        row_offset = zeroifnull(self._in_earlier_slices("_rows"))
        offsets = {
            "row_number": row_offset,
            "rank": row_offset - zeroifnull(self._in_other_ties("_rows", later=False)),
            # Count a value that spans multiple slices only once, in its last slice.
            "dense_rank": self._in_earlier_slices(
                col("_values") - (col("_later_ties") > 0).cast("int")
            ),
            "last_tie": row_offset + col("_later_ties"),
        }
        ranked_df = self._add_outside(
            self._hosted(with_copies=False).withColumns(local_cols), segments, offsets
        )
        return ranked_df.select(*map(named, self._columns), *local_cols)

    def _hosted(self, *, with_copies: bool) -> DataFrame:
        """Repartition by slice (partition ID in ``_host``), optionally replicating margin rows to adjacent slices."""
        partition_id = slice_id = col("_slice")
        if with_copies:
            bounds, (below, above) = self._cuts, self._margins
            near_upper = (slice_id < bounds.count) & (
                bounds.key >= bounds.margin(slice_id, below)
            )
            near_lower = (slice_id > 0) & coalesce(
                bounds.key < bounds.margin(slice_id - 1, above), lit(True)
            )
            partition_id = explode(
                sequence(
                    slice_id - near_lower.cast("int"), slice_id + near_upper.cast("int")
                )
            )
        return self._rows.withColumn("_host", partition_id).repartitionById(
            self._cuts.count + 1, "_host"
        )

    def _in_slice(self, order_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*self._groups, "_host").orderBy(*order_by)

    def _piece(self) -> Column:
        """Return the row's segment ID, or null. A segment is a part of a slice that may continue in another slice.

        Segments 0 and 1 hold the rows tied with the slice's lower and upper boundaries. Segments 2 and 3 hold the
        remaining rows of those boundaries' groups. All other groups are fully contained in the slice.
        """
        bound_ids = (col("_slice") - 1, col("_slice"))
        tie_cols = [*self._groups, *self._order]
        matches = [
            self._cuts.agrees_with(i, columns)
            for columns in (tie_cols, self._groups)
            for i in bound_ids
        ]
        return col("_slice") * 4 + coalesce(
            *[when(match, segment) for segment, match in enumerate(matches)]
        )

    def _pieces(self, totals: Mapping[str, Column]) -> DataFrame:
        """Aggregate ``totals`` per segment. For segments of tied rows, ``_ties`` holds their shared sort key."""
        segmented_df = self._rows.withColumn("_piece", self._piece()).where(
            isnotnull("_piece")
        )
        tie_key = when(col("_piece") % 4 < 2, struct(*self._order)).alias("_ties")
        aggregates = [total.alias(name) for name, total in totals.items()]
        return segmented_df.groupBy("_piece", "_slice", *self._groups, tie_key).agg(
            *aggregates
        )

    def _in_earlier_slices(self, total_col: Column | str) -> Column:
        """Sum ``total_col`` over the group's segments in preceding slices."""
        window = Window.partitionBy(*self._groups).orderBy("_slice")
        return F.sum(total_col).over(window.rangeBetween(Window.unboundedPreceding, -1))

    def _in_other_ties(self, total_col: str, *, later: bool) -> Column:
        """Sum ``total_col`` over segments with the same tie key in following (if ``later``) or preceding slices."""
        window = Window.partitionBy(*self._groups, "_ties").orderBy(
            desc("_slice") if later else asc("_slice")
        )
        return when(
            isnotnull("_ties"),
            F.sum(total_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )

    def _add_outside(
        self, df: DataFrame, segments: DataFrame, offsets: Mapping[str, Column]
    ) -> DataFrame:
        """Add the ``offsets`` contributed by other slices to the corresponding slice-local columns."""
        offset_cols = [
            value.alias(f"_outside_{name}") for name, value in offsets.items()
        ]
        offset_df = segments.select(
            col("_slice").alias("_host"), "_piece", *offset_cols
        )
        # Each slice has at most four segments. With very many slices, shuffle so each receives only its own offsets.
        offset_df = (
            broadcast(offset_df)
            if self._cuts.count < BROADCAST_SLICES
            else offset_df.hint("shuffle_hash")
        )
        joined_df = df.withColumn("_piece", self._piece()).join(
            offset_df, ["_host", "_piece"], "left"
        )
        return joined_df.withColumns(
            {name: add_ignore_nulls(name, f"_outside_{name}") for name in offsets}
        )
