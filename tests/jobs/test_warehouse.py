"""Tests that warehouse loads account for every row and are idempotent and resumable."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_distinct, input_file_name, lit, when

from tests.support import (
    assert_same_rows,
    list_data_files,
    failing,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.plans import warehouse
from tillhouse.plans.warehouse import nightly, sql
from tillhouse.plans.warehouse.bulk import bulk_load
from tillhouse.plans.warehouse.dimensions import apply_extract, apply_extract_to_history
from tillhouse.plans.warehouse.facts import (
    SalesFacts,
    append_due_sales,
    build_product_lookup,
)
from tillhouse.sources import catalog
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table

EXTRACT_SCHEMA = (
    "customer_id bigint, customer_name string, email string, country string"
)
WEEKS = [dt.date(2026, 6, day) for day in (1, 8, 15)]
RELOAD_DAY = dt.date(2024, 6, 21)


@pytest.mark.parametrize(
    ("apply", "name"),
    [(apply_extract, "customers"), (apply_extract_to_history, "customer_versions")],
)
def test_apply_extract_is_atomic_idempotent_and_rejects_stale_extracts(
    store, table, apply, name
):
    second_extract = table(
        EXTRACT_SCHEMA, (1, "Ann", None, "UK"), (3, "Cy", None, None)
    )
    apply(
        store,
        table(EXTRACT_SCHEMA, (1, "Ann", None, "US"), (2, "Bo", None, None)),
        WEEKS[0],
    )
    before = store.read(name).toArrow()
    with pytest.raises(Exception, match="stopped for the test"):
        apply(store, failing(second_extract), WEEKS[1])
    assert_same_rows(store.read(name), before)

    apply(store, second_extract, WEEKS[1])
    after = store.read(name).toArrow()
    apply(store, second_extract, WEEKS[1])
    assert_same_rows(store.read(name), after)
    with pytest.raises(ValueError, match="older"):
        apply(store, second_extract, WEEKS[0])


def test_closed_versions_are_never_rewritten(store, table):
    closed_files = []
    for week, country in zip(WEEKS, ("US", "UK", "US")):
        apply_extract_to_history(
            store, table(EXTRACT_SCHEMA, (1, "Ann", None, country)), week
        )
        closed_files.append(
            {
                path
                for path in store.read("customer_versions").inputFiles()
                if "is_open=0" in path
            }
        )
    assert closed_files[0] < closed_files[1] < closed_files[2]
    periods = store.read("customer_versions").select("valid_from", "valid_to")
    assert collect_sorted_rows(periods) == list(zip(WEEKS, [*WEEKS[1:], None]))


def test_bulk_load_enforces_max_rejects_and_is_idempotent(store, table):
    rows = [
        ("a", 1, None),
        ("a", 2, "bad"),
        ("b", 3, None),
        ("b", 4, "bad"),
        ("b", 5, "worse"),
    ]
    for _ in range(2):
        bulk_load(
            store,
            table("file string, id int, reason string", *rows),
            "file",
            ["id"],
            max_rejects=1,
        )
        assert collect_sorted_rows(store.read("loaded")) == [(1,)]
        assert collect_sorted_rows(store.read("rejects")) == [
            row for row in rows if row[2]
        ]
        assert collect_sorted_rows(store.read("loads")) == [
            ("a", 2, 1, True),
            ("b", 3, 2, False),
        ]


def test_rejected_load_can_be_corrected_and_retried(store, table):
    initial_rows = [("a", 1, "bad"), ("b", 2, "bad"), ("b", 3, "bad")]
    for rows in (initial_rows, [("b", 2, None), ("b", 3, None)]):
        bulk_load(
            store,
            table("file string, id int, reason string", *rows),
            "file",
            ["id"],
            max_rejects=1,
        )
    assert collect_sorted_rows(store.read("loaded")) == [(2,), (3,)]
    assert collect_sorted_rows(store.read("rejects")) == [("a", 1, "bad")]
    assert collect_sorted_rows(store.read("loads")) == [
        ("a", 1, 1, True),
        ("b", 2, 0, True),
    ]


def test_rejected_files_load_no_rows_and_rejected_records_keep_raw_lines(
    spark, awkward_data, output
):
    files = warehouse.bulk_load_csv(
        spark, awkward_data, output=output, max_rejects=20
    ).collect()
    assert {file.is_committed for file in files} == {True, False}
    for file in files:
        assert file.records_loaded == (
            file.records_read - file.records_rejected if file.is_committed else 0
        )
    rejects = (
        TableStore(spark, f"{output}/customer_files")
        .read("rejects")
        .select("source_file", "raw_line", "reason")
    )
    assert rejects.dropna().count() == sum(file.records_rejected for file in files)


def test_parquet_load_clusters_rows_by_customer_within_each_range(
    spark, sample_data, output
):
    warehouse.bulk_load_parquet(spark, sample_data, output=output)
    loaded = (
        TableStore(spark, f"{output}/customer_deliveries")
        .read("loaded")
        .withColumn("file", input_file_name())
    )
    file_counts = loaded.groupBy("range_no", "customer_id").agg(
        count_distinct("file").alias("files")
    )
    assert collect_sorted_rows(file_counts.select("files").distinct()) == [(1,)]
    for path in list_data_files(f"{output}/customer_deliveries/loaded"):
        ids = pq.ParquetFile(path).read()["customer_id"].to_pylist()
        assert ids == sorted(ids)


@pytest.mark.parametrize(("rows_per_folder", "days_per_folder"), [(1, 1), (10**6, 365)])
def test_reload_overwrites_only_the_target_day(
    spark, store, awkward_data, rows_per_folder, days_per_folder
):
    sales = read_table(spark, awkward_data, "sales_feed")
    products = build_product_lookup(read_table(spark, awkward_data, "products"))
    table = SalesFacts(store, rows_per_folder=rows_per_folder)
    table.load_all(sales, products)
    loaded = table.facts()
    assert store.notes()["days_per_folder"] == days_per_folder

    with pytest.raises(Exception, match="stopped for the test"):
        table.load_days(failing(sales), products, RELOAD_DAY)
    assert_same_rows(table.facts(), loaded)

    new_amount = lit(1).cast("decimal(10,2)")
    table.load_days(sales.withColumn("sales_amount", new_amount), products, RELOAD_DAY)
    expected_amount = when(col("sales_date") == RELOAD_DAY, new_amount).otherwise(
        col("sales_amount")
    )
    assert_same_rows(table.facts(), loaded.withColumn("sales_amount", expected_amount))
    assert (
        table.facts().count() + table.rejects().where("reason IS NOT NULL").count()
        == sales.count()
    )
    assert 0 < len(set(loaded.inputFiles()) - set(table.facts().inputFiles())) <= 2

    day_facts = table.facts_between(RELOAD_DAY, RELOAD_DAY)
    assert_same_rows(day_facts, table.facts().where(col("sales_date") == RELOAD_DAY))
    period = (RELOAD_DAY - dt.date(1970, 1, 1)).days // days_per_folder
    assert all(
        "/is_rejected=0/" in path and f"/period={period}/" in path
        for path in day_facts.inputFiles()
    )


def test_incremental_append_is_audited_and_idempotent(spark, store, sample_data):
    sales = read_table(spark, sample_data, "sales_feed")
    initial_count = append_due_sales(store, sales, WEEKS[0])
    with pytest.raises(Exception, match="stopped for the test"):
        append_due_sales(store, failing(sales), WEEKS[2])
    counts = [
        initial_count,
        *(
            append_due_sales(store, sales, day)
            for day in (WEEKS[0], WEEKS[2], WEEKS[1])
        ),
    ]

    assert [count > 0 for count in counts] == [True, False, True, False]
    assert collect_sorted_rows(
        store.read("audit_log").select("audit_id", "rows_affected")
    ) == list(enumerate(counts, start=1))
    assert store.read("sales").count() == sum(counts)


def test_serving_tables_have_expected_layouts_and_rerun_is_idempotent(
    spark, sample_data, output
):
    first_run = warehouse.customer_warehouse_load(
        spark, sample_data, output=output, distributions=4
    ).toArrow()
    assert_same_rows(
        warehouse.customer_warehouse_load(
            spark, sample_data, output=output, distributions=4
        ),
        first_run,
    )

    rows_per_file = (
        spark.table("warehouse.customers_roundrobin").groupBy(input_file_name()).count()
    )
    row_counts = [count for _, count in collect_sorted_rows(rows_per_file)]
    assert len(row_counts) == 4
    assert max(row_counts) - min(row_counts) <= 1
    bucket_cols = [
        column.name
        for column in spark.catalog.listColumns("warehouse.customers_hash")
        if column.isBucket
    ]
    assert bucket_cols == ["customer_id"]
    defaults = (
        spark.table("warehouse.customer_summary")
        .select("loaded_at", "data_quality_flag")
        .distinct()
    )
    assert collect_sorted_rows(defaults) == [(dt.datetime(2026, 6, 29), "PASS")]


@pytest.mark.parametrize("start_at", ["silver", "gold"])
def test_medallion_resumes_from_layer_without_catalog_entries(
    spark, awkward_data, empty_data, output, start_at
):
    warehouse.medallion_silver(spark, awkward_data, output=f"{output}/first")
    table_types = [
        spark.catalog.getTable(name).tableType
        for name in ("bronze.customers", "bronze.orders")
    ]
    assert table_types == ["MANAGED", "EXTERNAL"]
    assert spark.catalog.getTable("bronze.customers").description

    shutil.copytree(f"{output}/first", f"{output}/later")
    for layer in ("bronze", "silver"):
        catalog.drop_schema(spark, layer)
    gold = warehouse.medallion_gold(
        spark, empty_data, output=f"{output}/later", start_at=start_at
    )
    assert_same_rows(gold, run_sql(sql.MEDALLION_GOLD, awkward_data))


def test_nightly_run_blocks_publish_on_reconciliation_failure_and_resumes(
    spark, sample_data, awkward_data, output, monkeypatch
):
    publish = nightly.STAGES["report"]
    with monkeypatch.context() as patch, pytest.raises(nightly.ReconciliationError):
        patch.setitem(
            nightly.STAGES,
            "report",
            lambda store, commit, _: publish(store, commit, sample_data),
        )
        nightly.run_nightly(spark, awkward_data, WEEKS[0], output)
    assert not TableStore(spark, f"{output}/nightly").has("revenue_report")

    fact_files = list_data_files(f"{output}/nightly/fact_sales")
    resumed = nightly.run_nightly(spark, awkward_data, WEEKS[0], output)
    assert resumed.status == "resumed"
    assert list_data_files(f"{output}/nightly/fact_sales") == fact_files
    assert_same_rows(resumed.report, run_sql(sql.WAREHOUSE_NIGHTLY_RUN, awkward_data))

    assert (
        nightly.run_nightly(spark, awkward_data, WEEKS[0], output).status == "unchanged"
    )
    audit = TableStore(spark, f"{output}/nightly").read("audit_log")
    assert collect_sorted_rows(audit.select("table_name", "rows_affected")) == sorted(
        resumed.rows_loaded.items()
    )
