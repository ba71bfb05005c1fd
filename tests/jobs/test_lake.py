"""Tests for the files, tables and reports that the landing zone jobs write."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.plans import lake
from tillhouse.plans.lake.databases import load_csv_folder
from tillhouse.plans.lake.publishing import publish, unpublish
from tillhouse.sources import catalog
from tillhouse.sources.database import CatalogDatabase, create_embedded_database
from tillhouse.workspace import Workspace


def test_sales_publish_creates_all_table_types_and_is_idempotent(
    spark, sample_data, output
):
    first_run = lake.sales_lake_publish(spark, sample_data, output=output).toArrow()
    assert_same_rows(
        lake.sales_lake_publish(spark, sample_data, output=output), first_run
    )

    table_types = {
        "lake.sales": "MANAGED",
        "lake.sales_external": "EXTERNAL",
        "sales_cleaned": "TEMPORARY",
    }
    for name, table_type in table_types.items():
        assert spark.catalog.getTable(name).tableType == table_type
        assert_same_rows(spark.sql(f"SELECT * FROM {name}"), first_run)
    assert all(
        path.parent.name.startswith("sales_year=")
        for path in list_data_files(f"{output}/sales")
    )


@pytest.mark.parametrize("is_lasting", [True, False])
def test_unpublish_removes_only_job_owned_objects(spark, output, is_lasting):
    workspace = Workspace(spark, output if is_lasting else None)
    publish(spark.range(3).selectExpr("id", "2024 AS year"), workspace, "ours", "year")
    catalog.save_table(
        spark.range(2), workspace.table("lake", "theirs"), path=workspace.path("theirs")
    )

    retained_paths = unpublish(workspace, "ours")
    assert (
        retained_paths
        == [workspace.path("ours"), workspace.path("ours_external")] * is_lasting
    )
    assert collect_sorted_rows(
        catalog.list_columns(spark, workspace.schema("lake")).select("table_name")
    ) == [("theirs",)]
    assert not spark.catalog.tableExists("ours_cleaned")
    assert list_data_files(workspace.path("theirs"))
    assert bool(list_data_files(workspace.path("ours"))) == is_lasting


def test_csv_view_matches_parquet_copy_and_can_be_recreated(
    spark, awkward_data, output
):
    valid_count = lake.customer_csv_to_parquet(
        spark, awkward_data, output=output
    ).count()
    permissive_df = lake.customer_csv_to_parquet(
        spark, awkward_data, output=output, on_malformed="keep"
    )
    assert permissive_df.count() > valid_count
    assert_same_rows(spark.table("lake.customer_csv_dated"), permissive_df)
    with pytest.raises(Exception, match="malformed record"):
        lake.customer_csv_to_parquet(spark, awkward_data, on_malformed="fail")


def test_csv_to_json_rerun_overwrites_output(spark, awkward_data, output):
    lake.copy_csv_to_json(spark, awkward_data, output=output)
    copied_df = lake.copy_csv_to_json(
        spark, awkward_data, output=output, subfolders=False
    )
    lines = [
        line
        for path in list_data_files(f"{output}/customer_json")
        for line in path.read_bytes().splitlines()
    ]
    assert len(lines) == copied_df.count()
    assert {str(Path(json.loads(line)["source_file"]).parent) for line in lines} == {
        "customer"
    }


def test_http_copy_reconciles_row_counts_and_reports_failed_urls(
    spark, sample_data, output
):
    copied_df = lake.copy_skip_bad_rows(spark, sample_data, output=output)
    report = spark.read.parquet(f"{output}/copy_report").first()
    assert (
        report.rows_read - report.rows_skipped
        == report.rows_copied
        == copied_df.count()
    )
    assert report.rows_skipped > 0
    failed_urls_sql = """SELECT url FROM api_responses WHERE endpoint = 'customers_csv' GROUP BY url
                HAVING count(body) FILTER (http_status = 200 AND attempt <= 3) = 0"""
    assert_same_rows(
        spark.read.parquet(f"{output}/unanswered_urls"),
        run_sql(failed_urls_sql, sample_data),
    )


def test_load_and_export_round_trip_via_database_url(spark, awkward_data, tmp_path):
    db_options = {
        "database": create_embedded_database(spark, str(tmp_path / "shop")).url,
        "table": "stock",
    }
    loaded_df = lake.copy_csv_to_table(spark, awkward_data, **db_options)
    assert_same_rows(
        lake.copy_table_to_json(
            spark, awkward_data, split_by="product_id", **db_options
        ),
        loaded_df,
    )


class FlakyDatabase:
    """Database wrapper that raises ``ConnectionError`` on the first ``refusals`` appends, then delegates."""

    def __init__(self, database, refusals):
        self.database, self.refusals = database, refusals
        self.table_names = database.table_names
        self.read = database.read

    def append(self, df, table):
        self.refusals -= 1
        if self.refusals >= 0:
            raise ConnectionError("the database is away")
        self.database.append(df, table)


def test_csv_load_retries_twice_without_duplicating_rows(spark, tmp_path):
    (tmp_path / "stores.csv").write_text("id,city\n1,Ulm\n")
    database = CatalogDatabase(spark, Workspace(spark).schema("datasets"))
    with pytest.raises(ConnectionError):
        load_csv_folder(spark, str(tmp_path), FlakyDatabase(database, refusals=3))
    load_csv_folder(spark, str(tmp_path), FlakyDatabase(database, refusals=2))
    assert collect_sorted_rows(database.read("stores")) == [("1", "Ulm")]


def test_renames_only_invalid_or_conflicting_table_names(spark, data_folder, output):
    names = ["Regions", "2024", "Stock", "stock", "x; DROP TABLE y"]
    data_dir = data_folder({f"datasets/{name}.csv": ["a", name] for name in names})
    report_df = lake.copy_folder_to_tables(spark, data_dir, output=output)
    assert collect_sorted_rows(report_df) == [
        (name, 1, "a", 1, 0) for name in sorted(names)
    ]
    assert "Union" not in get_physical_plan(report_df)

    renamed_tables = dict(
        collect_sorted_rows(spark.read.parquet(f"{output}/renamed_tables"))
    )
    assert set(renamed_tables) == {"stock", "x; DROP TABLE y"}
    for name in names:
        assert collect_sorted_rows(
            spark.table(f"datasets.`{renamed_tables.get(name, name)}`")
        ) == [(name,)]


def test_rerun_does_not_duplicate_landing_files(spark, awkward_data, output):
    lake.customer_lake_publish(spark, awkward_data, output=output)
    assert not Path(output, "landing").exists()
    for _ in range(2):
        lake.customer_csv_to_parquet(spark, awkward_data, output=output)
    assert len(list(Path(output, "landing").iterdir())) == 1
