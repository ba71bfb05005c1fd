"""Audit log of each load's target table, operation, timestamp and row count."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillhouse.functions.dates import utc_timestamp_literal
from tillhouse.sources.store import Commit
from tillhouse.sources.tables import create_literal_df

AUDIT_TABLE = "audit_log"
AUDIT_COLUMNS = "audit_id bigint, table_name string, operation string, rows_affected bigint, executed_at timestamp_ntz"


def record_audit(
    spark: SparkSession,
    commit: Commit,
    operation: str,
    row_counts: Mapping[str, int],
    executed_at: dt.datetime,
) -> None:
    """Append one audit entry per table to ``commit``, so the entries are committed atomically with the writes."""
    first_id = commit.notes.get("last_audit_id", 0) + 1
    entries = [
        (audit_id, table_name, operation, row_count, utc_timestamp_literal(executed_at))
        for audit_id, (table_name, row_count) in enumerate(
            row_counts.items(), start=first_id
        )
    ]
    commit.append(AUDIT_TABLE, create_literal_df(spark, entries, AUDIT_COLUMNS))
    commit.notes["last_audit_id"] = first_id + len(entries) - 1
