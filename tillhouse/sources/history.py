"""Change history for a keyed table, supporting time travel and restore.

The history is the change feed from ``operators.changes``, stored as a regular table partitioned by version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import utc_timestamp_literal
from tillhouse.operators import changes
from tillhouse.operators.aggregates import global_aggregate
from tillhouse.sources.store import TableStore

DEFAULT_RETENTION = dt.timedelta(hours=168)


class VersionExpired(LookupError):
    """The requested version is older than the retained history."""


def get_version_as_of(changes_df: DataFrame, timestamp: dt.datetime) -> int | None:
    """Return the latest version in ``changes_df`` committed at or before ``timestamp``, or None."""
    return (
        changes_df.where(col("commit_ts") <= utc_timestamp_literal(timestamp))
        .agg(F.max("commit_version"))
        .first()[0]
    )


class ChangeHistory:
    """Persisted change feed for a table with the primary key ``keys``. The table itself is stored elsewhere."""

    _TABLE = "changes"

    def __init__(self, store: TableStore, keys: Sequence[str]):
        self._store = store
        self._keys = list(keys)

    @property
    def latest_version(self) -> int:
        """The latest stored version, or -1 if the history is empty."""
        return self._store.notes().get("latest_version", -1)

    def _require_retained(self, version: int | None) -> None:
        oldest_version = self._store.notes().get("oldest_version")
        if oldest_version is not None and (version is None or version < oldest_version):
            raise VersionExpired(
                f"the history before version {oldest_version} has expired"
            )

    def _versions(
        self, first: float = float("-inf"), last: float = float("inf")
    ) -> DataFrame:
        return self._store.read(
            self._TABLE,
            only=lambda partition: first <= partition["commit_version"] <= last,
        )

    def record(self, changes_df: DataFrame) -> None:
        """Append the versions in ``changes_df`` that are newer than the last version recorded from the feed.

        Fails without committing if a restore has since used one of those version numbers.
        """
        recorded_version, num_existing_partitions = (
            self._store.notes().get("recorded_version", -1),
            0,
        )
        with self._store.commit() as commit:
            if self._store.has(self._TABLE):
                changes_df = changes_df.where(col("commit_version") > recorded_version)
                num_existing_partitions = len(commit.partitions(self._TABLE))
            commit.append(self._TABLE, changes_df, partition_by=["commit_version"])
            new_versions = [
                partition["commit_version"]
                for partition in commit.partitions(self._TABLE)[
                    num_existing_partitions:
                ]
            ]
            if (
                num_existing_partitions
                and new_versions
                and min(new_versions) <= self.latest_version
            ):
                raise ValueError(
                    f"version {min(new_versions)} of the feed clashes with a restore of that number"
                )
            commit.notes["recorded_version"] = max(
                new_versions, default=recorded_version
            )
            commit.notes["latest_version"] = max(
                new_versions, default=self.latest_version
            )

    def feed(self) -> DataFrame:
        """Return the change feed for all retained versions."""
        return self._versions()

    def since(self, version: int) -> DataFrame:
        """Return the changes from ``version`` onward, pruning the partitions of earlier versions."""
        # After expiry, the oldest retained version holds a compacted snapshot instead of its original changes.
        self._require_retained(version - 1)
        return self._versions(first=version)

    def as_of_version(self, version: int) -> DataFrame:
        """Return the table snapshot as of ``version``."""
        self._require_retained(version)
        return changes.replay_changes(self._versions(last=version), self._keys)

    def as_of_time(self, timestamp: dt.datetime) -> DataFrame:
        """Return the table snapshot as of ``timestamp``; empty if that precedes the first version."""
        version = get_version_as_of(self.feed(), timestamp)
        self._require_retained(version)
        return self.as_of_version(-1 if version is None else version)

    def restore(self, version: int, timestamp: dt.datetime) -> int:
        """Restore the table to ``version`` by committing the diff, and return the new version."""
        self._require_retained(version)
        new_version = self.latest_version + 1
        diff_df = changes.diff_to_version(self.feed(), self._keys, version)
        commit_df = changes.with_commit_metadata(
            diff_df, new_version, utc_timestamp_literal(timestamp), "RESTORE"
        )
        with self._store.commit(latest_version=new_version) as commit:
            commit.append(self._TABLE, commit_df, partition_by=["commit_version"])
        return new_version

    def expire(
        self, timestamp: dt.datetime, retention: dt.timedelta = DEFAULT_RETENTION
    ) -> None:
        """Compact the versions up to ``timestamp - retention`` into a snapshot, stored as inserts at the last of them.

        Later versions are not rewritten, and readers see the old history until the compaction commits.
        """
        base_version = get_version_as_of(self.feed(), timestamp - retention)
        if base_version is None or base_version == self._store.notes().get(
            "oldest_version"
        ):
            return
        inserts_df = self.as_of_version(base_version).withColumn(
            "change_type", lit(changes.INSERT)
        )
        snapshot_df = changes.with_commit_metadata(
            inserts_df,
            base_version,
            global_aggregate(
                self._versions(base_version, base_version), F.max("commit_ts")
            ),
            "WRITE",
        )
        with self._store.commit(oldest_version=base_version) as commit:
            commit.drop_partitions(
                self._TABLE,
                lambda partition: partition["commit_version"] <= base_version,
            )
            commit.append(self._TABLE, snapshot_df, partition_by=["commit_version"])
