"""Compare full customer extracts across load dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tillhouse.operators.aggregates import iter_distinct_values
from tillhouse.operators.changes import diff_snapshots
from tillhouse.operators.joins import many_to_many_join, repeat_rows
from tillhouse.sources.tables import read_table

TRACKED_COLUMNS = ("customer_name", "email", "phone", "country")
CONTACT_COLUMNS = ("customer_id", "email", "phone")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and update pre- and post-images between consecutive customer extracts.

    This derives a change feed from a source that only provides full extracts. Conflicting rows for an id
    within one extract are deduplicated by keeping the greatest row.
    """
    extracts = read_table(spark, data_dir, "customer_extracts")
    snapshots = extracts.where(isnotnull("customer_id")).select(
        "load_date", "customer_id", *TRACKED_COLUMNS
    )
    changes = diff_snapshots(
        snapshots,
        ["customer_id"],
        "load_date",
        list(iter_distinct_values(extracts, "load_date")),
    )
    return changes.select("load_date", "customer_id", "change_type", *TRACKED_COLUMNS)


def contact_match_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the earliest and latest extracts on id, email and phone using null-safe equality.

    Duplicate rows fan out. They are counted before the join and expanded across tasks afterwards, so a heavily
    duplicated key does not skew a single task. A contact with many distinct names is also spread across tasks.
    """
    extracts = read_table(spark, data_dir, "customer_extracts")
    earliest_date, latest_date = extracts.agg(
        F.min("load_date"), F.max("load_date")
    ).first()

    def count_contacts(load_date: dt.date | None, prefix: str) -> DataFrame:
        snapshot = extracts.where(col("load_date") == lit(load_date))
        name_col = col("customer_name").alias(f"{prefix}_name")
        return snapshot.groupBy(*CONTACT_COLUMNS, name_col).agg(
            count("*").alias(f"{prefix}_copies")
        )

    matches = many_to_many_join(
        count_contacts(earliest_date, "old"),
        count_contacts(latest_date, "new"),
        CONTACT_COLUMNS,
    )
    pair_count = (col("old_copies") * col("new_copies")).alias("pairs")
    return repeat_rows(
        matches.select(*CONTACT_COLUMNS, "old_name", "new_name", pair_count), "pairs"
    )
