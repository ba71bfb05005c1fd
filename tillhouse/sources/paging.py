"""Read many paginated API feeds in parallel.

The page count is not known in advance, so numbered pages are fetched in batches. Each batch is one Spark job
over all unfinished feeds, and is checkpointed before the next one is planned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    min_by,
    nullif,
    posexplode,
    sequence,
    size,
    when,
)

from tillhouse.checkpoints import materialize, materialize_with_metric
from tillhouse.functions.quoting import quote_name
from tillhouse.operators.joins import Lookup, union_all
from tillhouse.operators.links import traverse_chains
from tillhouse.sources.web import (
    HttpSource,
    RecordedSource,
    ResponseSource,
    fetch_json,
    parse_json_responses,
)

MAX_PAGES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class PaginationResult:
    """The ``records`` of fully read feeds, and the ``failures`` of the rest.

    A failed feed contributes no records, since partial results could be mistaken for complete ones.
    """

    records: DataFrame
    failures: DataFrame


def read_numbered_pages(
    source: ResponseSource,
    feeds_df: DataFrame,
    add_url: Callable[[DataFrame], DataFrame],
    record_schema: str,
    *,
    first_wave: int = 2,
) -> PaginationResult:
    """Read each ``feed_id`` in ``feeds_df`` from page 1 until a page returns an empty array.

    ``add_url`` adds a url column to rows of feed_id and page_no. The first batch requests ``first_wave`` pages
    per feed and each later batch doubles that count, so a long feed needs few batches and at most half of
    the requests go past its last page.

    Records have feed_id, page_no, record_pos and ``record``; failures have feed_id, page_no and fault.
    """
    page_dfs, stop_page_dfs = [], []
    pending_df = feeds_df.select("feed_id")
    start_page = 1
    batch_size = first_wave
    while True:
        page_numbers = explode(
            sequence(lit(start_page), lit(start_page + batch_size - 1))
        )
        requests_df = add_url(pending_df.withColumn("page_no", page_numbers))
        batch_df = materialize(
            fetch_json(source, requests_df, f"array<{record_schema}>")
        )
        stop_page = when(
            col("fault").isNotNull() | (size("document") == 0), col("page_no")
        )
        first_stop_aggs = F.min(stop_page).alias("stop_page"), min_by(
            "fault", stop_page
        ).alias("fault")
        status_df = batch_df.groupBy("feed_id").agg(*first_stop_aggs)
        status_df, num_pending = materialize_with_metric(
            status_df, count_if(col("stop_page").isNull())
        )
        page_dfs.append(
            batch_df.select("feed_id", "page_no", "document").where(
                size("document") > 0
            )
        )
        stop_page_dfs.append(status_df.where("stop_page IS NOT NULL"))
        if not num_pending:
            break
        pending_df = status_df.where("stop_page IS NULL").select("feed_id")
        start_page = start_page + batch_size
        batch_size = min(2 * batch_size, MAX_PAGES_PER_BATCH)

    final_status_df = union_all(stop_page_dfs)
    completed_df = (
        union_all(page_dfs)
        .join(final_status_df.where("fault IS NULL"), "feed_id")
        .where("page_no < stop_page")
    )
    return PaginationResult(
        completed_df.select(
            "feed_id", "page_no", posexplode("document").alias("record_pos", "record")
        ),
        final_status_df.where("fault IS NOT NULL").select(
            "feed_id", col("stop_page").alias("page_no"), "fault"
        ),
    )


def read_linked_pages(
    source: HttpSource | RecordedSource,
    start_urls_df: DataFrame,
    record_schema: str,
    *,
    results_key: str = "results",
    next_key: str = "next",
) -> PaginationResult:
    """Follow next-page links from each ``url`` in ``start_urls_df`` until the last page or a cycle is reached.

    A live source must fetch a page to get its next link, so each chain is followed within a single task. A
    recorded source has all pages available, so its chains are traversed by pointer doubling.

    Records have start_url, hop, record_pos and ``record``; failures have start_url, url and fault.
    """
    schema = f"struct<{quote_name(results_key)}: array<{record_schema}>, {quote_name(next_key)}: string>"
    start_urls_df = start_urls_df.select("url").distinct()
    page = col("document")
    page_columns = {
        "results": page[results_key],
        "next_url": nullif(page[next_key], lit("")),
    }

    def parse_pages(logs_df: DataFrame) -> DataFrame:
        return materialize(
            parse_json_responses(logs_df, schema)
            .withColumns(page_columns)
            .drop("document")
        )

    if isinstance(source, RecordedSource):
        pages_df = parse_pages(source.logs.select("url", "attempts"))
        chains_df = traverse_chains(
            start_urls_df, pages_df, "url", "next_url"
        ).withColumnRenamed("start", "start_url")
        visited_df = chains_df.join(
            pages_df.withColumn("is_recorded", lit(True)), "url", "left"
        )
        visited_df = visited_df.withColumn(
            "fault", when(col("is_recorded"), col("fault")).otherwise("failed")
        )
    else:
        visited_df = parse_pages(source.follow(start_urls_df, next_key))
    first_failure_aggs = [min_by(name, "hop").alias(name) for name in ("url", "fault")]
    failure_lookup = Lookup(
        visited_df.where("fault IS NOT NULL")
        .groupBy("start_url")
        .agg(*first_failure_aggs),
        ["start_url"],
    )
    records = posexplode("results").alias("record_pos", "record")
    return PaginationResult(
        failure_lookup.attach_to(visited_df, "anti").select(
            "start_url", "hop", records
        ),
        failure_lookup.table,
    )
