"""A versioned, keyed table with time travel and a change data feed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from tillhouse.functions.dates import to_naive_utc, utc_timestamp_literal
from tillhouse.operators.changes import (
    FEED_COLUMNS,
    change_images,
    join_states,
    with_commit_metadata,
    explode_changes,
)
from tillhouse.operators.mutations import holds, update_where
from tillhouse.operators.schemas import merge_schemas, conform_to_schema
from tillhouse.sources.history import get_version_as_of
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import create_empty_df


class VersionedTable:
    """A table where every operation commits one version: a new snapshot and its change records.

    It requires a dedicated store, and all input rows must have unique, non-null ``keys``. Each operation pairs
    the before and after images of every row, and a single write produces both the snapshot and the change
    records from those pairs. Updates and deletes therefore need no shuffle, and other operations need one
    join. Each operation returns the committed version number.
    """

    _TABLE = "versions"

    def __init__(self, store: TableStore, keys: Sequence[str]):
        self._store = store
        self._keys = list(keys)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot at ``version``."""
        snapshot_df = self._store.read(
            self._TABLE,
            version=version,
            only=lambda partition: not partition["is_change"],
        )
        return snapshot_df.drop("is_change", *FEED_COLUMNS)

    def read_at(self, timestamp: dt.datetime) -> DataFrame:
        """Read the snapshot as of ``timestamp``. The result is empty if that precedes the first version."""
        version = get_version_as_of(self.versions(), timestamp)
        return self.read(0).limit(0) if version is None else self.read(version)

    def changes(self, since: int = 0) -> DataFrame:
        """Read the change feed starting at version ``since``, inclusive."""

        def partition_filter(partition: dict[str, int]) -> bool:
            return partition["is_change"] == 1 and partition["commit_version"] >= since

        return self._store.read(self._TABLE, only=partition_filter).drop("is_change")

    def versions(self) -> DataFrame:
        """Return one row per version, including no-op commits, with its operation and timestamp."""
        return self._store.notes_by_version("operation string, time string").select(
            "commit_version",
            col("operation").alias("commit_operation"),
            col("time").cast("timestamp_ntz").alias("commit_ts"),
        )

    def overwrite(self, df: DataFrame, timestamp: dt.datetime) -> int:
        """Replace all rows, creating the table if it does not exist."""
        return self._commit(self._paired_with(df), "WRITE", timestamp)

    def upsert(
        self, df: DataFrame, timestamp: dt.datetime, *, evolve: bool = False
    ) -> int:
        """Replace rows with matching keys and insert the rest. With ``evolve``, add new columns to the schema."""
        pairs_df = self._paired_with(df, evolve=evolve)
        return self._commit(
            pairs_df.withColumn("after", coalesce("after", "before")),
            "MERGE",
            timestamp,
        )

    def apply(
        self,
        operation: str,
        transform: Callable[[DataFrame], DataFrame],
        timestamp: dt.datetime,
    ) -> int:
        """Apply ``transform``, for example a multi-clause ``merge``, to the current rows and commit the result."""
        return self._commit(
            self._paired_with(transform(self.read())), operation, timestamp
        )

    def restore(self, version: int, timestamp: dt.datetime) -> int:
        """Restore the snapshot at ``version`` by committing it as a new version."""
        return self.apply("RESTORE", lambda current_df: self.read(version), timestamp)

    def update(
        self,
        condition: Column,
        assignments: Mapping[str, Column],
        timestamp: dt.datetime,
    ) -> int:
        """Update non-key columns in the rows that match ``condition``."""
        if set(assignments) & set(self._keys):
            raise ValueError(
                "a key cannot be updated; delete the row and insert it anew"
            )
        current_df = self.read()
        row = struct(*current_df.columns)
        updated_df = update_where(
            current_df.withColumn("_before", row), condition, assignments
        )
        return self._commit(
            updated_df.select(col("_before").alias("before"), row.alias("after")),
            "UPDATE",
            timestamp,
        )

    def delete(self, condition: Column, timestamp: dt.datetime) -> int:
        """Delete the rows that match ``condition``."""
        current_df = self.read()
        row = struct(*current_df.columns)
        pairs_df = current_df.select(
            row.alias("before"), when(~holds(condition), row).alias("after")
        )
        return self._commit(pairs_df, "DELETE", timestamp)

    def _paired_with(self, df: DataFrame, *, evolve: bool = False) -> DataFrame:
        current_df = (
            self.read()
            if self._store.has(self._TABLE)
            else create_empty_df(self._store.spark, df.schema.toNullable())
        )
        schema = merge_schemas(current_df.schema, df.schema, evolve=evolve)
        return join_states(
            conform_to_schema(current_df, schema),
            conform_to_schema(df, schema),
            self._keys,
        )

    def _commit(
        self, pairs_df: DataFrame, operation: str, timestamp: dt.datetime
    ) -> int:
        before, after = col("before"), col("after")
        null_change_type = lit(None).cast("string").alias("change_type")
        snapshot_row = when(
            after.isNotNull(), struct(null_change_type, after.alias("image"))
        )
        exploded_df = explode_changes(
            pairs_df, [snapshot_row, *change_images(before, after)]
        )
        versioned_df = with_commit_metadata(
            exploded_df,
            self._store.version + 1,
            utc_timestamp_literal(timestamp),
            operation,
        )
        output_df = versioned_df.withColumn(
            "is_change", isnotnull("change_type").cast("int")
        )
        with self._store.commit(
            operation=operation, time=to_naive_utc(timestamp).isoformat()
        ) as commit:
            commit.drop_partitions(
                self._TABLE, lambda partition: not partition["is_change"]
            )
            commit.append(
                self._TABLE,
                output_df,
                partition_by=["commit_version", "is_change"],
                evolve=True,
            )
        return self._store.version
