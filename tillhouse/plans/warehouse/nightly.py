"""The nightly warehouse run: customer dimension, sales facts, reconciliation and the revenue report.

Each stage atomically commits its table, its audit entries and a completion marker. A rerun for the same
date therefore resumes from the first incomplete stage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import DEFAULT_RUN_TIME
from tillhouse.functions.numbers import as_money
from tillhouse.operators.aggregates import global_aggregate, max_row_per_key
from tillhouse.operators.joins import Lookup
from tillhouse.plans.warehouse.audit import record_audit
from tillhouse.plans.warehouse.facts import build_product_lookup, stage_sales
from tillhouse.sources.store import Commit, TableStore
from tillhouse.sources.tables import read_table
from tillhouse.workspace import Workspace


class ReconciliationError(RuntimeError):
    """The fact and rejected row counts do not sum to the source row count, so no report was published."""


@dataclass(frozen=True)
class NightlyResult:
    """The outcome of a nightly run.

    ``status`` is "completed", "resumed" if an earlier attempt had finished some stages, or "unchanged" if
    it had finished all of them. ``rows_loaded`` maps each table to its row count.
    """

    status: str
    rows_loaded: dict[str, int]
    report: DataFrame


def _load_dimension(store: TableStore, commit: Commit, data_dir: str) -> dict[str, int]:
    extracts = read_table(store.spark, data_dir, "customer_extracts")
    snapshots = extracts.where(col("customer_id").isNotNull()).select(
        "customer_id", "load_date", "country"
    )
    dimension = max_row_per_key(
        snapshots, ["customer_id"], ["load_date", "country"]
    ).select(
        "customer_id",
        "country",
        (col("load_date") == global_aggregate(extracts, F.max("load_date"))).alias(
            "customer_active"
        ),
    )
    return {"dim_customer": commit.overwrite("dim_customer", dimension)}


def _load_facts(store: TableStore, commit: Commit, data_dir: str) -> dict[str, int]:
    products = build_product_lookup(read_table(store.spark, data_dir, "products"))
    staged = stage_sales(read_table(store.spark, data_dir, "sales_feed"), products)
    observation = Observation()
    observed = staged.observe(observation, F.count("reason").alias("rejects"))
    row_count = commit.overwrite(
        "fact_sales", observed, partition_by=["is_rejected", "range_no"]
    )
    return {
        "fact_sales": row_count - observation.get["rejects"],
        "rejected_sales": observation.get["rejects"],
    }


def _publish_report(store: TableStore, commit: Commit, data_dir: str) -> dict[str, int]:
    feed = read_table(store.spark, data_dir, "sales_feed")
    target_count, source_count = run_concurrently(
        store.spark, store.read("fact_sales").count, feed.count
    )
    if target_count != source_count:
        raise ReconciliationError(
            f"the feed has {source_count} sales, but facts and rejects add up to {target_count}"
        )
    facts = store.read(
        "fact_sales", only=lambda partition: not partition["is_rejected"]
    )
    report = (
        Lookup(store.read("dim_customer"), ["customer_id"], is_stored=True)
        .attach_to(facts)
        .groupBy(
            year("sales_date").alias("sales_year"),
            "category",
            "country",
            "customer_active",
        )
        .agg(
            F.count("*").alias("sale_count"),
            as_money(F.sum("sales_amount")).alias("revenue"),
        )
    )
    return {"revenue_report": commit.overwrite("revenue_report", report)}


STAGES = {"dimension": _load_dimension, "facts": _load_facts, "report": _publish_report}


def run_nightly(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date,
    output: str | None = None,
    *,
    force_rerun: bool = False,
) -> NightlyResult:
    """Run or resume the warehouse load for ``run_date`` in the ``nightly`` store under ``output``.

    Rejected sales are written with their reason to the is_rejected=1 partitions of fact_sales. Set
    ``force_rerun`` to rerun completed stages too, which is required after the input changes.
    """
    store = Workspace(spark, output).store("nightly")
    metadata = store.notes()
    completed_stages = (
        dict(metadata["stages"])
        if metadata.get("run_date") == run_date.isoformat() and not force_rerun
        else {}
    )
    status = (
        "unchanged"
        if len(completed_stages) == len(STAGES)
        else "resumed" if completed_stages else "completed"
    )
    for name, stage in STAGES.items():
        if name not in completed_stages:
            with store.commit(run_date=run_date.isoformat()) as commit:
                completed_stages[name] = stage(store, commit, data_dir)
                record_audit(
                    spark,
                    commit,
                    "OVERWRITE",
                    completed_stages[name],
                    dt.datetime.combine(run_date, dt.time()),
                )
                commit.notes["stages"] = dict(completed_stages)
    rows_loaded = {
        table: count
        for row_counts in completed_stages.values()
        for table, count in row_counts.items()
    }
    return NightlyResult(status, rows_loaded, store.read("revenue_report"))


def warehouse_nightly_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: dt.date = DEFAULT_RUN_TIME.date(),
) -> DataFrame:
    """Run the warehouse load end to end and return the sales report by year, category and customer country.

    Sales whose customer is missing from every extract stay in the report with a null country. Use
    ``run_nightly`` to also get the run's status and row counts.
    """
    return run_nightly(spark, data_dir, run_date, output).report
