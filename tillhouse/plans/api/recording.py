"""API record schemas and helpers for replaying recorded traffic in place of the live service."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnotnull, lit

from tillhouse.checkpoints import materialize_with_metric
from tillhouse.sources.tables import read_table
from tillhouse.sources.web import OK, RecordedSource, RetryPolicy

USER_SCHEMA = """struct<
    id: bigint, name: string, username: string, email: string, phone: string, website: string,
    address: struct<street: string, suite: string, city: string, zipcode: string>>"""
POST_SCHEMA = "struct<id: bigint, userId: bigint, title: string, body: string>"
TODO_ITEM_SCHEMA = (
    "struct<id: bigint, userId: bigint, title: string, completed: boolean>"
)
COMMENT = "struct<id: bigint, postId: bigint, body: string, updated_at: string>"
COUNTRY_SCHEMA = """struct<
    name: struct<common: string, official: string>, capital: array<string>, region: string, subregion: string,
    population: bigint, area: double, languages: map<string, string>,
    currencies: map<string, struct<name: string>>>"""


def recorded_attempts(
    spark: SparkSession, data_dir: str, endpoint: str | None = None
) -> DataFrame:
    """Read the recorded traffic, one row per URL and attempt, optionally filtered to ``endpoint``."""
    attempts = read_table(spark, data_dir, "api_responses")
    return attempts.where(col("endpoint") == endpoint) if endpoint else attempts


def replay_attempts(
    attempts: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> RecordedSource:
    """Build a source that replays ``attempts``. Its requests include feed_id, page_no, day and ``answered``."""
    within_attempt_limit = col("attempt").between(1, policy.max_attempts)
    details = {
        "feed_id": col("feed_id"),
        "page_no": col("page_no"),
        "day": col("fetched_at").cast("date"),
        "answered": within_attempt_limit
        & col("http_status").eqNullSafe(OK)
        & isnotnull("body"),
    }
    return RecordedSource.from_attempts(attempts, policy, details=details)


def recorded_source(
    spark: SparkSession, data_dir: str, endpoint: str
) -> RecordedSource:
    """Build a source that replays the recorded traffic for ``endpoint``."""
    return replay_attempts(recorded_attempts(spark, data_dir, endpoint))


def split_by_day(source: RecordedSource) -> dict[dt.date, RecordedSource]:
    """Return one source per recorded day, oldest first. The traffic is grouped by URL once and reused for all days."""
    logs, days = materialize_with_metric(source.logs, collect_set("day"))
    return {
        day: RecordedSource(logs.where(col("day") == lit(day)), source.policy)
        for day in sorted(days)
    }
