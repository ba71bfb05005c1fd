"""Upsert batches into a large table at an amortized cost proportional to batch size, regardless of key distribution.

Each batch is appended as pending rows, which are merged with the base rows on read. The table is fully compacted only
when pending rows reach a set fraction of the base rows, which keeps amortized write amplification constant.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.joins import Lookup
from tillhouse.sources.store import Commit, TableStore

MAX_PENDING_RATIO = 0.25
# At this limit, the small pending folders are compacted into one without rewriting the base rows.
MAX_PENDING_FOLDERS = 64
_PENDING_COLUMN = "is_pending"


def _is_pending(folder: dict[str, int]) -> bool:
    return folder[_PENDING_COLUMN] == 1


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table stored as ``name`` in a table store.

    ``winners`` must deduplicate any subset of its rows to one row per ``key``, regardless of input order.
    """

    name: str
    key: str
    winners: Callable[[DataFrame], DataFrame]

    def versions(self, source: TableStore | Commit) -> DataFrame:
        """Return all stored row versions, including any superseded by pending rows."""
        return source.read(self.name).drop(_PENDING_COLUMN)

    def read(self, source: TableStore | Commit) -> DataFrame:
        """Return the current row for each key. Only keys with pending rows are deduplicated."""
        pending_df = source.read(self.name, only=_is_pending)
        if not pending_df.inputFiles():
            return self.versions(source)
        pending_keys = Lookup(pending_df.select(self.key).distinct(), [self.key])
        unmatched_df, matched_df = (
            pending_keys.attach_to(self.versions(source), how)
            for how in ("anti", "semi")
        )
        return unmatched_df.unionByName(self.winners(matched_df))

    def replace(self, commit: Commit, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        base_count = commit.overwrite(
            self.name,
            df.withColumn(_PENDING_COLUMN, lit(0)),
            partition_by=[_PENDING_COLUMN],
        )
        commit.notes[f"rows of {self.name}"] = [base_count, 0]

    def upsert(self, commit: Commit, batch_df: DataFrame) -> bool:
        """Upsert ``batch_df`` and return whether the entire table was rewritten."""
        base_count, pending_count = commit.notes.get(f"rows of {self.name}", [0, 0])
        if (
            not base_count
            or pending_count + batch_df.count() >= MAX_PENDING_RATIO * base_count
        ):
            self.replace(
                commit,
                self.winners(
                    batch_df.unionByName(self.versions(commit))
                    if base_count
                    else batch_df
                ),
            )
            return True
        if sum(map(_is_pending, commit.partitions(self.name))) >= MAX_PENDING_FOLDERS:
            batch_df = batch_df.unionByName(
                commit.read(self.name, only=_is_pending).drop(_PENDING_COLUMN)
            )
            pending_count = 0
            commit.drop_partitions(self.name, _is_pending)
        appended_count = commit.append(
            self.name,
            self.winners(batch_df).withColumn(_PENDING_COLUMN, lit(1)),
            partition_by=[_PENDING_COLUMN],
        )
        commit.notes[f"rows of {self.name}"] = [
            base_count,
            pending_count + appended_count,
        ]
        return False
