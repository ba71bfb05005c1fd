"""Compute boundaries that partition rows into ranges of roughly equal size.

``repartitionByRange`` resamples its boundaries on every run and does not expose a row's range. These
boundaries are computed once, so multiple passes over the same rows use the same ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    from_json,
    get,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.dates import EXACT_TIME_FORMATS
from tillhouse.operators.nested import with_computed_once

SAMPLES_PER_RANGE = 100
SAMPLES_PER_TASK = 200_000


def _array_literal(json_values: Sequence[str], element_type: StructType) -> Column:
    """Build a single constant array from JSON-encoded structs, regardless of their number or field types."""
    return from_json(
        lit(f"[{','.join(json_values)}]"), ArrayType(element_type), EXACT_TIME_FORMATS
    )


class RangeBoundaries:
    """Ascending boundaries on ``columns`` that split the ``row_count`` rows of ``df`` into at most ``num_ranges`` ranges.

    Boundaries are actual row keys, from a sample of about ``SAMPLES_PER_RANGE`` rows per range. Sampling
    affects only how balanced the ranges are. With ``distinct``, the sampled keys are deduplicated. For each
    offset in ``margins``, the sampled key at that offset from every boundary is also stored. A large sample is
    sorted across several tasks, each of which selects the boundaries for its own partition.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        num_ranges: int,
        row_count: int,
        *,
        margins: Sequence[int] = (),
        distinct: bool = False,
    ):
        stride = max(
            1, min(SAMPLES_PER_RANGE, row_count // num_ranges), *map(abs, margins)
        )
        fraction = min(1.0, num_ranges * stride / max(row_count, 1))
        sample = df.select(struct(*columns).alias("key")).sample(
            fraction=fraction, seed=0
        )
        num_partitions = math.ceil(num_ranges * stride / SAMPLES_PER_TASK)
        sorted_keys = sort_array(
            collect_set("key") if distinct else collect_list("key")
        ).alias("keys")
        if num_partitions > 1:
            keys_df = (
                sample.repartitionByRange(num_partitions, "key")
                .groupBy(spark_partition_id())
                .agg(sorted_keys)
            )
        else:
            keys_df = sample.agg(sorted_keys)

        def select_points(offset: int) -> Column:
            def is_selected(_: Column, index: Column) -> Column:
                boundary_pos = index - offset
                return (
                    (boundary_pos > 0)
                    & (boundary_pos % stride == 0)
                    & (boundary_pos + max(offsets) < size("keys"))
                )

            return transform(
                F.filter("keys", is_selected),
                lambda key: to_json(key, EXACT_TIME_FORMATS),
            )

        offsets = (0, *margins)
        points_df = keys_df.select(
            get("keys", 0).alias("least"),
            array(*map(select_points, offsets)).alias("points"),
        )
        partition_points = [
            row.points
            for row in points_df.orderBy("least").limit(num_partitions).collect()
        ]
        self._points = {
            offset: [point for points in partition_points for point in points[i]][
                : num_ranges - 1
            ]
            for i, offset in enumerate(offsets)
        }
        self._key_type = sample.schema.toNullable()["key"].dataType
        self.key = struct(*columns).cast(self._key_type)
        self.count = len(self._points[0])

    def margin(self, index: Column, offset: int) -> Column:
        """Return the sampled key at ``offset`` from the boundary at zero-based ``index``, or null if there is none."""
        return get(_array_literal(self._points[offset], self._key_type), index)

    def agrees_with(self, index: Column, columns: Sequence[str]) -> Column:
        """Check whether the row equals the boundary at ``index`` on ``columns``, treating nulls as equal."""
        if not columns:
            return lit(True)
        subkey_type = StructType([self._key_type[name] for name in columns])
        return get(_array_literal(self._points[0], subkey_type), index) == struct(
            *columns
        ).cast(subkey_type)

    def locate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with each row's range index: the number of boundaries at or below its key.

        Runs a binary search with one projection per step, each of which finds the next bit of the index.
        A step embeds only the boundaries it can probe, so each boundary is sent to a task once.
        """
        range_idx = col("_found")
        df = df.withColumns({"_key": self.key, "_found": lit(0)})
        for bit in reversed(range(self.count.bit_length())):
            probes = _array_literal(
                self._points[0][2**bit - 1 :: 2 ** (bit + 1)], self._key_type
            )
            df = df.withColumn(
                "_found",
                2 * range_idx
                + when(get(probes, range_idx) <= col("_key"), 1).otherwise(0),
            )
        return with_computed_once(df, output_col, range_idx).drop("_key", "_found")
