"""Tests that database appends are atomic and never duplicated, using an embedded database in the Spark session."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, failing, collect_sorted_rows
from tillhouse.sources.database import (
    CatalogDatabase,
    JdbcDatabase,
    create_embedded_database,
)
from tillhouse.sources.tables import read_table
from tillhouse.workspace import Workspace


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    return create_embedded_database(
        spark, str(tmp_path_factory.mktemp("database") / "data")
    )


@pytest.mark.parametrize("kind", ["jdbc", "catalog"])
def test_appends_accumulate_and_reload_overwrites(spark, database, awkward_data, kind):
    target = (
        database
        if kind == "jdbc"
        else CatalogDatabase(spark, Workspace(spark).schema("database"))
    )
    customers_df = read_table(spark, awkward_data, "retail_customers")
    target.append(customers_df, "customers")
    with pytest.raises(Exception, match="stopped for the test"):
        target.append(failing(customers_df), "customers")
    target.append(customers_df, "customers")
    assert_same_rows(
        target.read("customers", split_by="customer_id"),
        customers_df.union(customers_df),
    )
    target.reload(customers_df, "customers")
    assert_same_rows(target.read("customers"), customers_df)


def test_partitioned_read_preserves_null_keys(spark, database):
    df = spark.range(100).selectExpr("nullif(id, 5) AS id")
    database.append(df, "numbers")
    result_df = database.read("numbers", split_by="id")
    assert (
        result_df.selectExpr("spark_partition_id()").distinct().count()
        == database.connections
    )
    assert_same_rows(result_df, df)


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_write = JdbcDatabase._write
    retried_tables = []

    def write_with_one_retry(self, df, table):
        original_write(self, df, table)
        if not retried_tables and not df.isEmpty():
            retried_tables.append(table)
            original_write(self, df.limit(1), table)

    monkeypatch.setattr(JdbcDatabase, "_write", write_with_one_retry)
    database.append(spark.range(3), "once")
    assert retried_tables
    assert collect_sorted_rows(database.read("once")) == [(0,), (1,), (2,)]


def test_repr_hides_credentials(spark):
    # The URL and password are dummy test values.
    database = JdbcDatabase(
        spark, "jdbc:example://db.example;password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)
