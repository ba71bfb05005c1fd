"""Tests that daily API ingestion jobs are idempotent and report failures."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.support import assert_same_rows, list_data_files, collect_sorted_rows
from tillhouse.plans import api
from tillhouse.plans.api.recording import replay_attempts
from tillhouse.plans.api.syncing import append_new_comments, upsert_posts
from tillhouse.sources.store import Commit
from tillhouse.sources.tables import SCHEMAS

MONDAY = dt.date(2026, 6, 1)
TUESDAY = dt.date(2026, 6, 2)


@pytest.fixture
def answering(table):
    """Return a factory for stub API sources that respond with ``records`` for a single URL."""

    def make_source(records, url="/feed"):
        attempt = (
            url,
            1,
            "any",
            1,
            None,
            dt.datetime(2026, 6, 1),
            200,
            None,
            json.dumps(records),
        )
        return replay_attempts(table(SCHEMAS["api_responses"], attempt))

    return make_source


@pytest.fixture
def requests(table):
    return table("url string, feed_id bigint", ("/feed", 1))


def make_comment(comment_id, hour):
    return {"id": comment_id, "updated_at": f"2026-06-01T{hour:02d}:00:00Z"}


def test_upsert_posts_is_idempotent(store, answering, requests):
    upsert_posts(
        store,
        answering([{"id": 1, "title": "a"}, {"id": 2, "title": "b"}]),
        requests,
        MONDAY,
    )
    for _ in range(2):
        upsert_posts(
            store,
            answering([{"id": 2, "title": "c"}, {"id": 2}, {"title": "no id"}]),
            requests,
            TUESDAY,
        )
        posts_df = store.read("posts").select("post_id", "title", "ingested_on")
        assert collect_sorted_rows(posts_df) == [(1, "a", MONDAY), (2, None, TUESDAY)]


def test_run_without_new_comments_writes_nothing(store, answering, requests):
    assert (
        append_new_comments(store, answering([make_comment(1, 10)]), requests, MONDAY)
        == 1
    )
    files_before = list_data_files(store.root)
    assert (
        append_new_comments(
            store,
            answering([make_comment(1, 10), make_comment(2, 9)]),
            requests,
            TUESDAY,
        )
        == 0
    )
    assert (list_data_files(store.root), store.version) == (files_before, 0)


def test_watermark_commits_atomically_with_rows_and_is_sent_to_api(
    store, answering, requests, monkeypatch
):
    append_new_comments(store, answering([make_comment(1, 10)]), requests, MONDAY)
    incremental_source = answering(
        [make_comment(2, 11)], "/feed?since=2026-06-01T10:00:00Z"
    )
    original_append = Commit.append

    def fail_comments_append(commit, table, df, **options):
        if table == "comments":
            raise OSError("the disk is full")
        return original_append(commit, table, df, **options)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk is full"):
        patch.setattr(Commit, "append", fail_comments_append)
        append_new_comments(
            store, incremental_source, requests, TUESDAY, since_parameter="since"
        )
    assert collect_sorted_rows(store.read("marks")) == [
        (1, dt.datetime(2026, 6, 1, 10))
    ]

    assert (
        append_new_comments(
            store, incremental_source, requests, TUESDAY, since_parameter="since"
        )
        == 1
    )
    assert collect_sorted_rows(store.read("comments").select("comment_id")) == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("job", [api.api_posts_upsert, api.api_incremental_load])
def test_rerun_is_noop(spark, awkward_data, output, job):
    first_result = job(spark, awkward_data, output=output).toArrow()
    files_before = list_data_files(output)
    assert_same_rows(job(spark, awkward_data, output=output), first_result)
    assert list_data_files(output) == files_before


@pytest.mark.parametrize(
    ("job", "report", "key"),
    [
        (api.api_paged_ingest, "failed_feeds", "feed_id"),
        (api.api_cursor_ingest, "failed_chains", "start_url"),
    ],
)
def test_failed_pagination_is_reported_and_yields_no_rows(
    spark, awkward_data, output, job, report, key
):
    records_df = job(spark, awkward_data, output=output)
    failures_df = spark.read.parquet(f"{output}/{report}")
    assert not failures_df.isEmpty()
    assert records_df.join(failures_df, key, "semi").isEmpty()


def test_countries_publish_overwrites_table_with_different_schema(
    spark, awkward_data, output
):
    spark.sql("CREATE SCHEMA api")
    spark.range(3).write.saveAsTable("api.countries")
    countries_df = api.api_countries_publish(spark, awkward_data, output=output)
    reported_count_df = (
        spark.read.parquet(f"{output}/country_requests").groupBy().sum("record_count")
    )
    assert "id" not in spark.table("api.countries").columns
    assert collect_sorted_rows(reported_count_df) == [(countries_df.count(),)]


def test_retry_policy_is_configurable_and_response_bodies_are_stored(
    spark, sample_data, output
):
    outcomes_df = api.api_fetch_retry(
        spark, sample_data, output=output, max_attempts=2, wait_base=1000
    )
    assert collect_sorted_rows(
        outcomes_df.groupBy().max("attempts", "wait_seconds")
    ) == [(2, 1000)]
    responses_df = spark.read.parquet(f"{output}/responses").where("body IS NOT NULL")
    assert collect_sorted_rows(responses_df.select("outcome").distinct()) == [("ok",)]
