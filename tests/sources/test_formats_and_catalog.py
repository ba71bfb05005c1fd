"""Round-trip tests for file formats and catalog tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.awkward_data import TEXTS
from tests.support import (
    assert_same_rows,
    list_data_files,
    failing,
    collect_sorted_rows,
)
from tillhouse.sources import catalog
from tillhouse.sources.formats import (
    FORMATS,
    read_avro_as,
    read_files,
    read_merged_parquet,
    write_files,
)
from tillhouse.workspace import Workspace


@pytest.fixture
def name(spark):
    """Return the name of a table that does not exist yet."""
    return Workspace(spark).table("trial", "numbers")


@pytest.mark.parametrize("file_format", FORMATS)
def test_every_format_round_trips_edge_case_values(table, tmp_path, file_format):
    timestamp = dt.datetime(2026, 3, 8, 2, 30, 0, 123_456)
    df = table(
        "text string, pay double, price decimal(10,2), time timestamp_ntz",
        *[
            (text, float("nan"), Decimal("0.10"), timestamp)
            for text in TEXTS
            if text != "NULL"
        ],
        (None, None, None, None),
    )
    assert_same_rows(write_files(df, str(tmp_path / "out"), file_format), df)


def test_write_applies_codec_and_read_infers_schema(table, tmp_path):
    df = table(
        "id int, price double, day date, name string",
        (1, 2.5, dt.date(2024, 1, 1), "a"),
    )
    write_files(df, str(tmp_path / "out"), "csv", codec="bzip2")
    assert {path.suffix for path in list_data_files(tmp_path)} == {".bz2"}
    assert_same_rows(read_files(df.sparkSession, str(tmp_path / "out"), "csv"), df)


def test_parquet_and_avro_reads_support_schema_evolution(spark, table, tmp_path):
    for file_format in ("parquet", "avro"):
        write_files(table("id int", (1,)), f"{tmp_path}/{file_format}/1", file_format)
        write_files(
            table("id int, city string", (2, None), (3, "Ulm")),
            f"{tmp_path}/{file_format}/2",
            file_format,
        )
    assert collect_sorted_rows(read_merged_parquet(spark, f"{tmp_path}/parquet")) == [
        (1, None),
        (2, None),
        (3, "Ulm"),
    ]

    fields = [
        {"name": "id", "type": ["int", "null"]},
        {"name": "city", "type": ["string", "null"], "default": "?"},
    ]
    avro_df = read_avro_as(
        spark,
        f"{tmp_path}/avro",
        {"type": "record", "name": "topLevelRecord", "fields": fields},
    )
    assert collect_sorted_rows(avro_df) == [(1, "?"), (2, None), (3, "Ulm")]


def test_save_modes(spark, name):
    for mode, expected_count in (
        ("fail", 2),
        ("append", 4),
        ("skip", 4),
        ("overwrite", 2),
    ):
        catalog.save_table(spark.range(2), name, mode=mode)
        assert spark.table(name).count() == expected_count
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        catalog.save_table(spark.range(9), name, mode="fail")


def test_dropped_external_table_can_be_registered_from_existing_files(
    spark, name, tmp_path
):
    df = spark.range(6).selectExpr("id", "nullif(int(id % 3), 0) AS year")
    path = str(tmp_path / "out")
    catalog.save_table(df, name, path=path, partition_by=["year"])
    files = list_data_files(path)
    catalog.drop(spark, name)
    catalog.create_table(spark, name, df.schema, path=path, partition_by=["year"])
    assert list_data_files(path) == files
    assert_same_rows(spark.table(name), df)


def test_rewrite_preserves_table_name_and_comment_after_failed_attempt(
    spark, name, tmp_path
):
    catalog.save_table(spark.range(3), name, path=str(tmp_path / "first"))
    catalog.set_comment(spark, name, "it's ours")
    with pytest.raises(Exception, match="stopped for the test"):
        catalog.rewrite_table(spark, name, str(tmp_path), failing)
    catalog.rewrite_table(
        spark, name, str(tmp_path), lambda df: df.where("id > 0").toDF("number")
    )

    assert collect_sorted_rows(spark.table(name)) == [(1,), (2,)]
    assert spark.catalog.getTable(name).description == "it's ours"
    assert collect_sorted_rows(catalog.list_columns(spark, name.split(".")[0])) == [
        ("numbers", 1, "number", "bigint", True)
    ]


def test_statistics_can_be_refreshed_after_load(spark, name):
    for start_id, expected in (
        (0, ("id", 3, 0, "0", "2", 3)),
        (3, ("id", 6, 0, "0", "5", 6)),
    ):
        catalog.save_table(spark.range(start_id, start_id + 3), name, mode="append")
        catalog.collect_statistics(spark, name, ["id"])
        assert collect_sorted_rows(catalog.read_statistics(spark, name, ["id"])) == [
            expected
        ]
