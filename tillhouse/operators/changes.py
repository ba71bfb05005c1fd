"""Change data capture (CDC): derive a change feed from two states of a keyed table, or replay one into a state.

A feed has the table's columns plus change_type and, once committed, commit_version, commit_ts and
commit_operation. Each update produces two rows: a preimage and a postimage.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.quoting import named
from tillhouse.operators.aggregates import max_row_per_key

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
FEED_COLUMNS = ("change_type", "commit_version", "commit_ts", "commit_operation")


def join_states(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two table states into ``before`` and ``after`` row structs, null where the key is absent.

    Both states must have the same columns and one row per non-null key.
    """
    row_struct = struct(*map(named, before.columns))
    left = before.select(*keys, row_struct.alias("before"))
    right = after.select(*keys, row_struct.alias("after"))
    return left.join(right, list(keys), "full").select("before", "after")


def change_images(before: Column, after: Column) -> list[Column]:
    """Build the two possible change records from row ``before`` to row ``after``, as (change_type, image) structs.

    Each is null where it does not apply. Rows compare field by field: null equals null, and NaN equals NaN.
    """
    is_changed = ~before.eqNullSafe(after)

    def build_change(
        image: Column, other_image: Column, unmatched_type: str, matched_type: str
    ) -> Column:
        change_type = when(other_image.isNull(), unmatched_type).otherwise(matched_type)
        return when(
            is_changed & image.isNotNull(),
            struct(change_type.alias("change_type"), image.alias("image")),
        )

    return [
        build_change(before, after, DELETE, PREIMAGE),
        build_change(after, before, INSERT, POSTIMAGE),
    ]


def explode_changes(
    pairs: DataFrame, changes: Sequence[Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode the non-null ``changes`` structs into rows with the ``keep`` columns, the image fields and change_type."""
    exploded = pairs.select(*keep, explode(array(*changes)).alias("_change"))
    return exploded.where("_change IS NOT NULL").select(
        *keep, "_change.image.*", "_change.change_type"
    )


def diff_states(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changes that turn the state ``before`` into the state ``after``."""
    return explode_changes(
        join_states(before, after, keys), change_images(col("before"), col("after"))
    )


def diff_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    snapshot_col: str,
    snapshot_ids: Sequence[Any],
) -> DataFrame:
    """Return the changes between consecutive snapshots, tagged with the later snapshot's id in ``snapshot_col``.

    ``snapshot_ids`` lists all snapshots in order, including empty ones. Duplicate keys within a snapshot resolve
    to the greatest row. A single aggregation pivots each key's rows across all snapshots, avoiding a join per pair.
    """
    columns = [named(name) for name in snapshots.columns if name != snapshot_col]
    if len(snapshot_ids) < 2:
        return snapshots.select(
            snapshot_col, *columns, lit(INSERT).alias("change_type")
        ).limit(0)

    def get_image(snapshot_id: Any) -> Column:
        return F.max(when(col(snapshot_col) == lit(snapshot_id), struct(*columns)))

    transitions = [
        struct(
            lit(next_id).alias(snapshot_col),
            get_image(prev_id).alias("before"),
            get_image(next_id).alias("after"),
        )
        for prev_id, next_id in itertools.pairwise(snapshot_ids)
    ]
    pairs = (
        snapshots.groupBy(*keys)
        .agg(array(*transitions).alias("_steps"))
        .select(inline("_steps"))
    )
    return explode_changes(
        pairs, change_images(col("before"), col("after")), keep=[snapshot_col]
    )


def with_commit_metadata(
    changes: DataFrame, version: int, timestamp: Column, operation: str
) -> DataFrame:
    """Add a commit's version, timestamp and operation to ``changes``."""
    return changes.withColumns(
        {
            "commit_version": lit(version).cast("bigint"),
            "commit_ts": timestamp,
            "commit_operation": lit(operation),
        }
    )


def change_order() -> list[Column]:
    """Return the sort columns for a key's changes. Within a version, precedence is delete > update > insert."""
    change_type = col("change_type")
    return [
        col("commit_version"),
        when(change_type == DELETE, 2).when(change_type == POSTIMAGE, 1).otherwise(0),
    ]


def latest_changes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, which may be a delete."""
    return max_row_per_key(
        feed.where(col("change_type") != PREIMAGE), keys, change_order()
    )


def replay_changes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the table state after applying all changes in ``feed``."""
    return (
        latest_changes(feed, keys)
        .where(col("change_type") != DELETE)
        .drop(*FEED_COLUMNS)
    )


def diff_to_version(feed: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """Return the changes that roll the feed's final state back to its state at ``version``.

    Both states are computed in one aggregation, so the feed is read and shuffled once.
    """
    columns = [named(name) for name in feed.columns if name not in FEED_COLUMNS]
    image = when(col("change_type") != DELETE, struct(*columns))
    sort_key = struct(*change_order())
    pairs = (
        feed.where(col("change_type") != PREIMAGE)
        .groupBy(*keys)
        .agg(
            max_by(image, sort_key).alias("before"),
            max_by(image, when(col("commit_version") <= version, sort_key)).alias(
                "after"
            ),
        )
    )
    return explode_changes(pairs, change_images(col("before"), col("after")))


def summarize_commits(feed: DataFrame) -> DataFrame:
    """Return one row per version with its timestamp, operation, change counts and resulting table row count."""
    change_type = col("change_type")
    commits = feed.groupBy("commit_version").agg(
        F.max("commit_ts").alias("commit_ts"),
        F.max("commit_operation").alias("commit_operation"),
        count_if(change_type == INSERT).alias("rows_inserted"),
        count_if(change_type == POSTIMAGE).alias("rows_updated"),
        count_if(change_type == DELETE).alias("rows_deleted"),
    )
    # An unpartitioned window is safe here: it sees one row per version, regardless of commit size.
    window = Window.orderBy("commit_version")
    return commits.withColumn(
        "table_rows", F.sum(col("rows_inserted") - col("rows_deleted")).over(window)
    )
