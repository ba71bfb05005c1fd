"""Tests for HTTP source retries, pagination and credential handling, using a mock session instead of the network."""

from __future__ import annotations

import collections
import contextlib
import json
from types import SimpleNamespace

from pyspark import TaskContext
from pyspark.sql.functions import count, count_distinct, format_string

from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tillhouse.plans.api import api_cursor_ingest
from tillhouse.plans.api.recording import recorded_source
from tillhouse.sources.paging import read_linked_pages, read_numbered_pages
from tillhouse.sources.web import (
    HttpSource,
    RetryPolicy,
    fetch,
    fetch_json,
    fetch_outcomes,
    build_request_report,
)

BASE_URL = "https://service.example"


def make_mock_http_source(handler, **options):
    """Build a source whose session calls ``handler(path, attempt, credentials)`` for the status, body and headers."""

    def open_session():
        attempts = collections.Counter()

        def get(url, timeout, **credentials):
            attempts[url] += 1
            status, body, headers = handler(
                url.removeprefix(BASE_URL), attempts[url], credentials
            )
            if status is None:
                raise ConnectionError(url)
            return SimpleNamespace(status_code=status, text=body, headers=headers)

        return contextlib.nullcontext(SimpleNamespace(get=get))

    return HttpSource(
        BASE_URL, policy=RetryPolicy(wait_base=0), open_session=open_session, **options
    )


def test_retries_only_transient_errors(table):
    statuses = {"/ok": [200], "/gone": [404], "/busy": [429, 200]}
    statuses |= {"/flaky": [None, 503, 204], "/down": [500, 500, None]}
    source = make_mock_http_source(
        lambda path, attempt, _: (
            statuses[path][attempt - 1],
            "text",
            {"Retry-After": "1"},
        )
    )
    assert collect_sorted_rows(
        fetch_outcomes(source, table("url string", *zip(statuses)))
    ) == [
        ("/busy", "ok", 2, 200, 1, "text"),
        ("/down", "exhausted", 3, None, 0, None),
        ("/flaky", "ok", 3, 204, 0, "text"),
        ("/gone", "refused", 1, 404, 0, None),
        ("/ok", "ok", 1, 200, 0, "text"),
    ]


def test_report_distinguishes_failed_malformed_and_empty_responses(table):
    responses = {
        "/ok": (200, "[1, 2]"),
        "/empty": (200, "[]"),
        "/unreadable": (200, "[1,"),
        "/failed": (403, "[]"),
    }
    source = make_mock_http_source(lambda path, *_: (*responses[path], {}))
    report_df = build_request_report(
        fetch_json(source, table("url string", *zip(responses)), "array<int>")
    )
    assert collect_sorted_rows(report_df.select("url", "result")) == sorted(
        (url, url[1:]) for url in responses
    )


def test_credentials_are_sent_only_to_configured_service(table):
    # The token is a dummy test value.
    auth_headers = {"Authorization": "Bearer made-up"}
    expected_kwargs = {"headers": auth_headers, "params": {}, "allow_redirects": False}
    source = make_mock_http_source(
        lambda path, _, credentials: (200, json.dumps(credentials), {}),
        headers=auth_headers,
    )
    responses_df = fetch(
        source, table("url string", ("/own",), ("https://elsewhere.example/a",))
    )
    assert {row.url: json.loads(row.body) for row in responses_df.collect()} == {
        "/own": expected_kwargs,
        "https://elsewhere.example/a": {},
    }
    assert "made-up" not in repr(source)


def test_limits_concurrent_requests_and_retries_failed_task(spark):
    def handle_request(path, *_):
        task_context = TaskContext.get()
        if path == "/7" and task_context.attemptNumber() == 0:
            raise RuntimeError("the executor is lost")
        return 200, str(task_context.partitionId()), {}

    responses_df = fetch(
        make_mock_http_source(handle_request, max_in_flight=2),
        spark.range(50).selectExpr("concat('/', id) AS url"),
    )
    assert collect_sorted_rows(
        responses_df.agg(count("*"), count_distinct("url"), count_distinct("body"))
    ) == [(50, 50, 2)]


def test_numbered_pagination_stops_at_first_empty_page(table):
    page_counts = {1: 0, 2: 2, 3: 9, 4: 9}

    def handle_request(path, *_):
        feed, page = map(int, path[1:].split("/"))
        return (
            (404 if (feed, page) == (4, 5) else 200),
            json.dumps([] if page == page_counts[feed] + 1 else [page]),
            {},
        )

    def add_url(pages_df):
        return pages_df.withColumn("url", format_string("/%d/%d", "feed_id", "page_no"))

    result = read_numbered_pages(
        make_mock_http_source(handle_request),
        table("feed_id int", *zip(page_counts)),
        add_url,
        "int",
    )
    expected = [
        (feed, page, 0, page)
        for feed in (2, 3)
        for page in range(1, page_counts[feed] + 1)
    ]
    assert collect_sorted_rows(result.records) == expected
    assert collect_sorted_rows(result.failures) == [(4, 5, "failed")]


def test_linked_pagination_job_count_is_independent_of_page_count(spark, table):
    def count_jobs(page_count):
        def handle_request(path, *_):
            feed, page = path[1], int(path[2:])
            next_url = f"/{feed}{page % page_count + 1}"
            return (
                (500 if path == "/b3" else 200),
                json.dumps({"results": [page], "next": next_url}),
                {},
            )

        spark.sparkContext.setJobGroup(f"chains of {page_count}", "")
        result = read_linked_pages(
            make_mock_http_source(handle_request),
            table("url string", ("/a1",), ("/b1",)),
            "int",
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert collect_sorted_rows(result.records) == [
            ("/a1", page, 0, page) for page in range(1, page_count + 1)
        ]
        assert collect_sorted_rows(result.failures) == [("/b1", "/b3", "failed")]
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"chains of {page_count}"
            )
        )

    assert count_jobs(4) == count_jobs(250)


def test_live_cursor_ingest_does_not_request_unlinked_pages(spark, data_folder):
    def handle_request(path, *_):
        assert path != "/orphan"
        return (
            200,
            json.dumps(
                {
                    "results": [{"id": len(path)}],
                    "next": "/second" if path == "/first" else None,
                }
            ),
            {},
        )

    recorded = [
        {"url": url, "endpoint": "todos", "page_no": page}
        for url, page in (("/first", 1), ("/orphan", None))
    ]
    items_df = api_cursor_ingest(
        spark,
        data_folder(api_responses=recorded),
        source=make_mock_http_source(handle_request),
    )
    assert collect_sorted_rows(items_df.select("start_url", "hop", "todo_id")) == [
        ("/first", 1, 6),
        ("/first", 2, 7),
    ]


def test_recorded_source_replays_own_requests_without_join(spark, sample_data):
    source = recorded_source(spark, sample_data, "users")
    direct_df = fetch(source, source.requests("url"))
    joined_df = fetch(source, source.requests("url").distinct())
    assert "Join" not in get_physical_plan(direct_df)
    assert_same_rows(direct_df, joined_df)
