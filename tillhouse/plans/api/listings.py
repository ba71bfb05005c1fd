"""Ingest API list endpoints that use single responses, page-number pagination or cursor pagination.

Requests are derived from the recorded traffic. Responses are replayed from it unless a job is given another ``source``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    min_by,
    posexplode,
    struct,
)

from tillhouse.checkpoints import materialize
from tillhouse.operators.nested import flatten_structs
from tillhouse.plans.api.recording import (
    POST_SCHEMA,
    TODO_ITEM_SCHEMA,
    USER_SCHEMA,
    recorded_attempts,
    recorded_source,
    replay_attempts,
)
from tillhouse.sources.formats import write_files
from tillhouse.sources.paging import read_linked_pages, read_numbered_pages
from tillhouse.sources.web import (
    HttpSource,
    ResponseSource,
    RetryPolicy,
    fetch_json,
    fetch_outcomes,
    build_request_report,
)
from tillhouse.workspace import Workspace


def api_users_flatten(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    source: ResponseSource | None = None,
) -> DataFrame:
    """Fetch user records, flatten their addresses and write request outcomes to the user_requests directory.

    Failed requests and invalid JSON responses produce no rows. The report distinguishes them from valid but
    empty responses.
    """
    replay_source = recorded_source(spark, data_dir, "users")
    responses = materialize(
        fetch_json(
            source or replay_source,
            replay_source.requests("url"),
            f"array<{USER_SCHEMA}>",
        )
    )
    Workspace(spark, output).write_reports(
        user_requests=build_request_report(responses)
    )
    users = flatten_structs(
        responses.select("url", posexplode("document").alias("record_pos", "user"))
    )
    return users.select(
        "url",
        "record_pos",
        "user_id",
        col("user_name").alias("full_name"),
        col("user_email").alias("email"),
        col("user_address_city").alias("city"),
        col("user_address_zipcode").alias("zipcode"),
        col("user_website").alias("website"),
    )


def api_paged_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    source: ResponseSource | None = None,
    first_wave: int = 16,
) -> DataFrame:
    """Ingest posts from feeds that paginate successfully to an empty page. Report the other feeds in failed_feeds.

    ``first_wave`` is the number of pages requested per feed in the first batch; keep it low for a live source.
    """
    replay_source = replay_attempts(
        recorded_attempts(spark, data_dir, "posts").dropna(
            subset=["feed_id", "page_no"]
        )
    )
    # If multiple URLs map to the same page, prefer the lowest one with a successful response.
    page_urls = materialize(
        replay_source.requests()
        .groupBy("feed_id", "page_no")
        .agg(min_by("url", struct(~col("answered"), "url")).alias("url"))
    )

    def add_url(pages: DataFrame) -> DataFrame:
        default_url = format_string("/posts?feed=%d&_page=%d", "feed_id", "page_no")
        return pages.join(page_urls, ["feed_id", "page_no"], "left").withColumn(
            "url", coalesce("url", default_url)
        )

    feeds = page_urls.select("feed_id").distinct()
    result = read_numbered_pages(
        source or replay_source, feeds, add_url, POST_SCHEMA, first_wave=first_wave
    )
    Workspace(spark, output).write_reports(failed_feeds=result.failures)
    posts = result.records.select("feed_id", "page_no", "record_pos", "record.*")
    return posts.withColumnsRenamed({"id": "post_id", "userId": "user_id"})


def api_cursor_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    source: HttpSource | None = None,
) -> DataFrame:
    """Ingest to-do items by following next-page links. Report incomplete page chains in failed_chains.

    Pagination stops when a page has no next link or links to a visited page. A chain with a missing or unreadable
    page produces no rows, since partial results could be mistaken for complete ones.
    """
    attempts = recorded_attempts(spark, data_dir, "todos")
    source = source or replay_attempts(attempts)
    result = read_linked_pages(
        source, attempts.where(col("page_no") == 1), TODO_ITEM_SCHEMA
    )
    Workspace(spark, output).write_reports(failed_chains=result.failures)
    items = result.records.select("start_url", "hop", "record_pos", "record.*")
    return items.withColumnsRenamed({"id": "todo_id", "userId": "user_id"})


def api_fetch_retry(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    max_attempts: int = 3,
    wait_base: int = 2,
    base_url: str | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fetch every recorded URL with retries and return the outcome of each request.

    If ``base_url`` is set, requests are sent to that live service with ``headers``. The outcomes, including
    successful response bodies, are written to the ``responses`` directory.
    """
    policy = RetryPolicy(max_attempts, wait_base)
    replay_source = replay_attempts(recorded_attempts(spark, data_dir), policy)
    source = (
        HttpSource(base_url, headers or {}, policy=policy)
        if base_url
        else replay_source
    )
    outcomes = fetch_outcomes(source, replay_source.requests("url"))
    return write_files(outcomes, Workspace(spark, output).path("responses")).drop(
        "body"
    )
