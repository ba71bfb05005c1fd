"""Fetch a DataFrame of URLs from a live HTTP service or from recorded responses.

A request is a row with a ``url`` column; its other columns are passed through. A source adds a log of the
attempts it made, and all downstream processing is a regular Spark query on that log.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import Any, Protocol
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from tillhouse.checkpoints import materialize
from tillhouse.operators.nested import parse_json

ATTEMPT_SCHEMA = "struct<attempt: int, fetched_at: timestamp_ntz, http_status: int, retry_after: int, body: string>"

OK = 200
FIRST_CLIENT_ERROR = 400
TOO_MANY_REQUESTS = 429
FIRST_SERVER_ERROR = 500

# Responses are much larger than requests, so keep batches small to limit memory use per task.
RESPONSES_PER_BATCH = 100


@dataclass(frozen=True)
class RetryPolicy:
    """Retry connection failures, HTTP 429 and server errors, up to ``max_attempts`` attempts in total.

    The backoff after attempt n is ``wait_base ** n`` seconds, unless a 429 response sets Retry-After.
    """

    max_attempts: int = 3
    wait_base: int = 2

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")

    @property
    def waits(self) -> list[int]:
        """The backoff in seconds after each attempt except the last."""
        return [self.wait_base**attempt for attempt in range(1, self.max_attempts)]


class ResponseSource(Protocol):
    """Interface for sources of HTTP responses."""

    policy: RetryPolicy

    def send(self, requests_df: DataFrame) -> DataFrame:
        """Add an ``attempts`` column to ``requests_df``: an array of ``ATTEMPT_SCHEMA`` in attempt order."""


@dataclass(frozen=True)
class RecordedSource:
    """Replays recorded responses without sleeping. ``logs`` has one row per URL, with its ``attempts``."""

    logs: DataFrame
    policy: RetryPolicy

    @classmethod
    def from_attempts(
        cls,
        attempts_df: DataFrame,
        policy: RetryPolicy = RetryPolicy(),
        *,
        details: Mapping[str, Column] | None = None,
    ) -> RecordedSource:
        """Create a source from ``attempts_df``, which has one row per URL and attempt.

        ``details`` defines extra columns for each request, taken from its first attempt with status 200, or
        from its first attempt if none succeeded.
        """
        attempt_no = col("attempt")
        is_within_limit = attempt_no.between(1, policy.max_attempts)
        is_success = is_within_limit & (col("http_status") == OK)
        sort_key = when(is_success, attempt_no).otherwise(
            F.abs(attempt_no.cast("bigint")) + policy.max_attempts + 1
        )
        attempt = when(
            is_within_limit,
            struct("attempt", "fetched_at", "http_status", "retry_after", "body"),
        )
        logs_df = attempts_df.groupBy("url").agg(
            *[
                min_by(value, sort_key).alias(name)
                for name, value in (details or {}).items()
            ],
            sort_array(collect_list(attempt)).alias("attempts"),
        )
        return cls(logs_df, policy)

    def send(self, requests_df: DataFrame) -> DataFrame:
        """Join ``requests_df`` to the recorded attempts. Unmatched URLs get an empty array."""
        columns = requests_df.columns
        if set(columns) <= set(self.logs.columns) and requests_df.sameSemantics(
            self.requests(*columns)
        ):
            return self.logs.select(*columns, "attempts")
        joined_df = requests_df.join(self.logs.select("url", "attempts"), "url", "left")
        return joined_df.withColumn("attempts", coalesce("attempts", array()))

    def requests(self, *columns: str) -> DataFrame:
        """Return the recorded requests with the given ``columns``, or by default the URL and all detail columns.

        Passing the result to ``send`` avoids a join.
        """
        return self.logs.select(*(columns or self.logs.drop("attempts").columns))


@dataclass(frozen=True)
class HttpSource:
    """Fetches responses from a live service, resolving relative URLs against ``base_url``.

    Requests are partitioned across ``max_in_flight`` tasks, each of which sends them sequentially and sleeps
    ``pause_seconds`` in between. ``headers`` and ``parameters`` hold the credentials: they are sent only to
    the host of ``base_url`` and are never written to a column. Redirects are disabled for requests with
    headers, to avoid leaking them. ``open_session`` overrides the ``requests.Session`` factory.
    """

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    parameters: Mapping[str, str] = field(default_factory=dict, repr=False)
    policy: RetryPolicy = RetryPolicy()
    max_in_flight: int = 5
    timeout_seconds: float = 10
    pause_seconds: float = 0
    open_session: Callable[[], Any] | None = None

    def send(self, requests_df: DataFrame) -> DataFrame:
        """Send the requests eagerly. The result is checkpointed so that downstream actions do not resend them."""
        attempts_type = DataType.fromDDL(f"array<{ATTEMPT_SCHEMA}>")
        schema = StructType(
            [*requests_df.schema.fields, StructField("attempts", attempts_type)]
        )
        connect = self._connector()
        arrow_type = to_arrow_type(attempts_type)

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with connect() as fetch_url:
                for batch in batches:
                    for offset in range(0, len(batch), RESPONSES_PER_BATCH):
                        chunk = batch.slice(offset, RESPONSES_PER_BATCH)
                        attempt_logs = [
                            fetch_url(url) if url else []
                            for url in chunk["url"].to_pylist()
                        ]
                        yield chunk.append_column(
                            "attempts", pa.array(attempt_logs, arrow_type)
                        )

        return materialize(
            requests_df.repartition(self.max_in_flight, "url").mapInArrow(
                send_batches, schema
            )
        )

    def follow(self, start_urls_df: DataFrame, next_key: str) -> DataFrame:
        """Paginate from each ``url`` in ``start_urls_df``, returning start_url, hop, url and attempts per page.

        A single task fetches all pages for a start URL, so this is one Spark job regardless of page count, and
        only linked pages are requested. Pagination stops when a page has no link under ``next_key`` or links
        to a page already visited.
        """
        schema = StructType.fromDDL(
            f"start_url string, hop int, url string, attempts array<{ATTEMPT_SCHEMA}>"
        )
        connect = self._connector()
        arrow_schema = to_arrow_schema(schema)

        def get_next_url(attempt: dict[str, Any]) -> str | None:
            try:
                next_url = (
                    json.loads(attempt["body"])[next_key]
                    if attempt["http_status"] == OK
                    else None
                )
            except (ValueError, LookupError, TypeError):
                return None
            return next_url if isinstance(next_url, str) else None

        def fetch_pages(
            fetch_url: Callable[[str], list], start_url: str | None
        ) -> Iterator[dict[str, Any]]:
            url, seen = start_url, set()
            while url and url not in seen:
                seen.add(url)
                attempts = fetch_url(url)
                yield {
                    "start_url": start_url,
                    "hop": len(seen),
                    "url": url,
                    "attempts": attempts,
                }
                url = get_next_url(attempts[-1])

        def paginate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with connect() as fetch_url:
                urls = (url for batch in batches for url in batch["url"].to_pylist())
                pages = (page for url in urls for page in fetch_pages(fetch_url, url))
                while rows := list(itertools.islice(pages, RESPONSES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return materialize(
            start_urls_df.repartition(self.max_in_flight, "url").mapInArrow(
                paginate_batches, schema
            )
        )

    def _connector(self) -> Callable[[], AbstractContextManager[Callable[[str], list]]]:
        """Return a context manager factory that gives each task a function to fetch a URL and return its attempts.

        The closure captures only plain values, so executors do not need to import this package.
        """
        base_url = self.base_url
        open_session = self.open_session
        backoff_delays = self.policy.waits
        auth_kwargs = {
            "headers": dict(self.headers),
            "params": dict(self.parameters),
            "allow_redirects": not self.headers,
        }
        timeout = self.timeout_seconds
        pause = self.pause_seconds

        def fetch_once(session: Any, url: str) -> dict[str, Any]:
            record = {
                "fetched_at": dt.datetime.now(dt.UTC).replace(tzinfo=None),
                "http_status": None,
            }
            try:
                absolute_url = urljoin(base_url, url)
                is_same_origin = urlsplit(absolute_url)[:2] == urlsplit(base_url)[:2]
                response = session.get(
                    absolute_url,
                    timeout=timeout,
                    **(auth_kwargs if is_same_origin else {}),
                )
            except (OSError, ValueError):
                return record
            retry_after_header = response.headers.get("Retry-After", "")
            retry_after = (
                int(retry_after_header) if retry_after_header.isdecimal() else None
            )
            return {
                **record,
                "http_status": response.status_code,
                "retry_after": retry_after,
                "body": response.text,
            }

        def fetch_with_retries(session: Any, url: str) -> list[dict[str, Any]]:
            attempts = []
            for attempt_no, backoff in enumerate([*backoff_delays, None], start=1):
                attempts.append({"attempt": attempt_no, **fetch_once(session, url)})
                status = attempts[-1]["http_status"]
                retry_after = attempts[-1].get("retry_after")
                is_retryable = (
                    status is None
                    or status == TOO_MANY_REQUESTS
                    or status >= FIRST_SERVER_ERROR
                )
                if backoff is None or not is_retryable:
                    break
                time.sleep(
                    retry_after
                    if status == TOO_MANY_REQUESTS and retry_after is not None
                    else backoff
                )
            time.sleep(pause)
            return attempts

        @contextmanager
        def connect() -> Iterator[Callable[[str], list]]:
            import requests as http

            with (open_session or http.Session)() as session:
                yield lambda url: fetch_with_retries(session, url)

        return connect


def _extract_responses(logs_df: DataFrame) -> DataFrame:
    first_success = get(
        F.filter("attempts", lambda attempt: attempt["http_status"] == OK), 0
    )
    return logs_df.withColumn("answer", first_success).select(
        *logs_df.drop("attempts").columns, "answer.fetched_at", "answer.body"
    )


def fetch(source: ResponseSource, requests_df: DataFrame) -> DataFrame:
    """Fetch each request, adding ``body`` and ``fetched_at`` from its first HTTP 200 response, or nulls if none."""
    return _extract_responses(source.send(requests_df))


def parse_json_responses(logs_df: DataFrame, schema: str) -> DataFrame:
    """Replace ``attempts`` with ``fetched_at``, the parsed ``document``, and a ``fault`` if the document is null.

    The fault is "failed" if the request got no successful response and "unreadable" if the body is not JSON
    matching ``schema``. An empty result is not an error.
    """
    parsed_df = parse_json(_extract_responses(logs_df), "body", schema)
    failure_reason = when(col("body").isNull(), "failed").when(
        col("document").isNull(), "unreadable"
    )
    return parsed_df.withColumn("fault", failure_reason).drop("body")


def fetch_json(
    source: ResponseSource, requests_df: DataFrame, schema: str
) -> DataFrame:
    """Send the requests and parse the responses with ``parse_json_responses``."""
    return parse_json_responses(source.send(requests_df), schema)


def build_request_report(responses_df: DataFrame) -> DataFrame:
    """Classify each ``fetch_json`` request for a JSON array as "failed", "unreadable", "empty" or "ok"."""
    record_count = array_size("document")
    result = coalesce("fault", when(record_count == 0, "empty").otherwise("ok"))
    return responses_df.withColumns(
        {"result": result, "record_count": record_count}
    ).drop("document", "fault")


def _is_terminal(attempt: Column) -> Column:
    """Return whether ``attempt`` has a non-retryable HTTP status."""
    return (attempt["http_status"] < FIRST_SERVER_ERROR) & (
        attempt["http_status"] != TOO_MANY_REQUESTS
    )


def _get_attempt(attempt_no: Column | int) -> Column:
    return get(
        F.filter("attempts", lambda attempt: attempt["attempt"] == attempt_no), 0
    )


def fetch_outcomes(source: ResponseSource, requests_df: DataFrame) -> DataFrame:
    """Send the requests and return the outcome of each under the source's retry policy.

    Adds outcome ("ok", "refused" or "exhausted"), attempts, final_status, wait_seconds and, for successful
    requests, body. An attempt missing from the log counts as a connection failure.
    """
    attempt_count = col("_made")
    last_attempt = col("_last")
    first_terminal_no = get(F.filter("attempts", _is_terminal), 0)["attempt"]
    completed_df = (
        source.send(requests_df)
        .withColumn(
            "_made", coalesce(first_terminal_no, lit(source.policy.max_attempts))
        )
        .withColumn("_last", _get_attempt(attempt_count))
    )

    wait_seconds = lit(0).cast("bigint")
    for attempt_no, backoff in enumerate(source.policy.waits, start=1):
        attempt = _get_attempt(attempt_no)
        retry_after = when(
            attempt["http_status"] == TOO_MANY_REQUESTS, attempt["retry_after"]
        )
        wait_seconds += when(
            attempt_count > attempt_no, coalesce(retry_after, lit(backoff))
        ).otherwise(0)

    is_success = last_attempt["http_status"] < FIRST_CLIENT_ERROR
    return completed_df.select(
        *requests_df.columns,
        when(is_success, "ok")
        .when(_is_terminal(last_attempt), "refused")
        .otherwise("exhausted")
        .alias("outcome"),
        attempt_count.alias("attempts"),
        last_attempt["http_status"].alias("final_status"),
        wait_seconds.alias("wait_seconds"),
        when(is_success, last_attempt["body"]).alias("body"),
    )
