"""Sync stored tables from the API in daily, idempotent runs."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    translate,
    when,
)

from tillhouse.checkpoints import materialize, materialize_with_metric
from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import (
    DEFAULT_RUN_TIME,
    to_naive_utc,
    utc_timestamp_literal,
)
from tillhouse.functions.fields import strict_cast
from tillhouse.operators.aggregates import max_row_per_key
from tillhouse.operators.joins import union_all
from tillhouse.operators.mutations import upsert
from tillhouse.plans.api.recording import (
    COMMENT,
    POST_SCHEMA,
    recorded_attempts,
    recorded_source,
    replay_attempts,
    split_by_day,
)
from tillhouse.sources.store import TableStore
from tillhouse.sources.web import (
    HttpSource,
    RecordedSource,
    ResponseSource,
    fetch_json,
    build_request_report,
)
from tillhouse.workspace import Workspace

POSTS_SCHEMA = (
    "post_id bigint, user_id bigint, title string, body string, ingested_on date"
)
COMMENTS_SCHEMA = "feed_id bigint, comment_id bigint, post_id bigint, body string, updated_at timestamp_ntz, ingested_on date"
WATERMARKS_SCHEMA = "feed_id bigint, mark timestamp_ntz"
INITIAL_WATERMARK = dt.datetime(1970, 1, 1)


def _pending_days(
    recording: RecordedSource, store: TableStore
) -> dict[dt.date, RecordedSource]:
    """Return the recorded source for each day not yet loaded into ``store``, oldest first."""
    last_loaded_day = store.notes().get("day", "")
    return {
        day: daily_source
        for day, daily_source in split_by_day(recording).items()
        if day.isoformat() > last_loaded_day
    }


def upsert_posts(
    store: TableStore,
    source: ResponseSource,
    requests: DataFrame,
    ingestion_date: dt.date,
) -> DataFrame:
    """Fetch ``requests`` and upsert the posts by id into the store's ``posts`` table.

    Duplicate ids resolve to the most recently fetched record. Returns the outcome of each request.
    """
    responses = materialize(fetch_json(source, requests, f"array<{POST_SCHEMA}>"))
    records = responses.select(
        "url", "fetched_at", posexplode("document").alias("position", "post")
    ).select(
        col("post.id").alias("post_id"),
        col("post.userId").alias("user_id"),
        "post.title",
        "post.body",
        lit(ingestion_date).alias("ingested_on"),
        struct("fetched_at", "url", "position").alias("arrival"),
    )
    latest_posts = max_row_per_key(
        records.where(col("post_id").isNotNull()), ["post_id"], ["arrival"]
    ).drop("arrival")
    with store.commit(day=ingestion_date.isoformat()) as commit:
        commit.overwrite(
            "posts",
            upsert(
                store.read_or_empty("posts", POSTS_SCHEMA), latest_posts, ["post_id"]
            ),
        )
    return build_request_report(responses)


def api_posts_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    source: ResponseSource | None = None,
) -> DataFrame:
    """Fetch each user's posts in daily batches and upsert them, keeping one row per post id.

    A live ``source`` limits concurrent requests through its ``max_in_flight``. The post_requests report
    distinguishes users whose request failed from users with no posts; posts_per_user counts the stored posts.
    """
    workspace = Workspace(spark, output)
    store = workspace.store("posts")
    request_reports = [
        upsert_posts(
            store, source or daily_source, daily_source.requests("url", "feed_id"), day
        )
        for day, daily_source in _pending_days(
            recorded_source(spark, data_dir, "user_posts"), store
        ).items()
    ]
    posts = store.read_or_empty("posts", POSTS_SCHEMA)
    if request_reports:
        workspace.write_reports(
            post_requests=union_all(request_reports).withColumnRenamed(
                "feed_id", "user_id"
            ),
            posts_per_user=posts.groupBy("user_id").agg(count("*").alias("post_count")),
        )
    return posts


def posts_per_user(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    source: ResponseSource | None = None,
    max_in_flight: int | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Fetch, store and count each user's posts, distinguishing failed requests from users with no posts.

    Posts are upserted into the user_posts store and retained even if later responses omit them. A post is attributed
    to its user_id, and a request to the user of its first attempt. ``max_in_flight`` overrides a live source's
    concurrency limit.
    """
    store = Workspace(spark, output).store("user_posts")
    attempts = recorded_attempts(spark, data_dir, "user_posts")
    recording = replay_attempts(attempts)
    if max_in_flight and isinstance(source, HttpSource):
        source = dataclasses.replace(source, max_in_flight=max_in_flight)
    request_report = upsert_posts(
        store,
        source or recording,
        recording.requests("url"),
        to_naive_utc(run_time).date(),
    )

    user_by_url = attempts.groupBy("url").agg(
        min_by("feed_id", "attempt").alias("user_id")
    )
    requests = request_report.join(user_by_url, "url").select("user_id", "result")
    events = requests.unionByName(
        store.read("posts").select("user_id", "post_id"), allowMissingColumns=True
    )
    counts = events.groupBy("user_id").agg(
        count("post_id").alias("post_count"),
        count("result").alias("request_count"),
        count_if(col("result").isin("failed", "unreadable")).alias("failed_requests"),
    )
    status = when(col("post_count") > 0, "has_posts").when(
        col("failed_requests") > 0, "failed"
    )
    return counts.withColumn("user_status", status.otherwise("no_posts"))


def append_new_comments(
    store: TableStore,
    source: ResponseSource,
    requests: DataFrame,
    ingestion_date: dt.date,
    *,
    since_parameter: str | None = None,
) -> int:
    """Fetch ``requests``, append the comments updated after their feed's watermark, and return the appended count.

    The comments and the updated watermarks are committed atomically; nothing is committed if there are
    no new comments. If the API supports server-side filtering, ``since_parameter`` names the query
    parameter used to send each feed's watermark.
    """
    watermarks = store.read_or_empty("marks", WATERMARKS_SCHEMA)
    feed_requests = requests.where(col("feed_id").isNotNull()).join(
        watermarks, "feed_id", "left"
    )
    feed_requests = feed_requests.withColumn(
        "mark", coalesce("mark", utc_timestamp_literal(INITIAL_WATERMARK))
    )
    if since_parameter:
        separator = when(col("url").contains("?"), "&").otherwise("?")
        since = translate(col("mark").cast("string"), " ", "T")
        feed_requests = feed_requests.withColumn(
            "url", concat("url", separator, lit(f"{since_parameter}="), since, lit("Z"))
        )

    new_comments = (
        fetch_json(source, feed_requests, f"array<{COMMENT}>")
        .select("feed_id", "mark", inline("document"))
        .withColumnsRenamed({"id": "comment_id", "postId": "post_id"})
        .withColumns(
            {
                "updated_at": strict_cast("updated_at", "timestamp_ntz", padded=False),
                "ingested_on": lit(ingestion_date),
            }
        )
        .where("updated_at > mark")
        .drop("mark")
    )
    new_comments, row_count = materialize_with_metric(new_comments, count("*"))
    if row_count:
        watermark_candidates = watermarks.unionByName(
            new_comments.select("feed_id", col("updated_at").alias("mark"))
        )
        with store.commit(day=ingestion_date.isoformat()) as commit:
            run_concurrently(
                store.spark,
                lambda: commit.append("comments", new_comments),
                lambda: commit.overwrite(
                    "marks",
                    watermark_candidates.groupBy("feed_id").agg(
                        F.max("mark").alias("mark")
                    ),
                ),
            )
    return row_count


def api_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    source: ResponseSource | None = None,
) -> DataFrame:
    """Poll the comment feeds in daily batches and append only comments updated after each feed's stored watermark.

    The watermark is the latest updated_at loaded, not the poll time. An edited comment is therefore appended
    again, while one that is resent, backdated or has no parseable timestamp is skipped.
    """
    store = Workspace(spark, output).store("comments")
    for day, daily_source in _pending_days(
        recorded_source(spark, data_dir, "comments"), store
    ).items():
        append_new_comments(
            store, source or daily_source, daily_source.requests("url", "feed_id"), day
        )
    return store.read_or_empty("comments", COMMENTS_SCHEMA)
