"""Tests for raw file ingestion against hand-computed results. All input files are deliberately malformed."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    session_settings,
)
from tillhouse.operators.nested import parse_json
from tillhouse.plans import lake, quality, warehouse
from tillhouse.sources.json_records import write_json_array

SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "200"}
FILLER_IDS = range(10, 40)


@pytest.fixture(scope="module")
def lookalikes(data_folder):
    """Create files spanning multiple input splits, with blank headers, tab-only and space-only lines, and U+FFFF."""

    def make_lines(header, template):
        return [
            header,
            template.format(1, "a\uffffb"),
            "\t",
            "   ",
            *[template.format(row_id, "x") for row_id in FILLER_IDS],
        ]

    return data_folder(
        {
            "raw/sales/s.csv": make_lines("", "{},1,{},2.50,2024-01-01"),
            "customer/c.csv": make_lines("", "{},{},e@example.com,1,street,2024-01-01"),
            "datasets/products.csv": make_lines(
                "product_id,product_name,category,price,stock", "{},{},tools,1.00,3"
            ),
        }
    )


@pytest.mark.parametrize(
    ("job", "name", "records"),
    [
        (lake.sales_lake_publish, "product_name", 1),
        (lake.customer_lake_publish, "customer_name", 1),
        (lake.customer_csv_to_parquet, "customer_name", 1),
        (lake.copy_csv_to_json, "customer_name", 2),
        (lake.copy_csv_to_table, "product_name", 2),
    ],
)
def test_records_are_not_skipped_as_headers_or_blank_lines(
    spark, lookalikes, job, name, records
):
    with session_settings(spark, SMALL_SPLITS):
        names = collect_sorted_rows(job(spark, lookalikes).selectExpr(f"lower({name})"))
    assert names == [(None,), ("a\uffffb",)][-records:] + [("x",)] * len(FILLER_IDS)


def test_tab_only_line_counts_as_record(spark, lookalikes):
    with session_settings(spark, SMALL_SPLITS):
        stats_df = lake.copy_folder_to_tables(spark, lookalikes).select(
            "column_position", "row_count", "null_count"
        )
        assert collect_sorted_rows(stats_df) == [
            (1, 32, 0),
            *[(position, 32, 1) for position in range(2, 6)],
        ]
        loads_df = warehouse.bulk_load_csv(spark, lookalikes)
        assert collect_sorted_rows(
            loads_df.select("records_read", "records_rejected")
        ) == [(32, 1)]


def test_parse_json_rejects_trailing_content(table):
    suffixes = [
        ',"total":5.0',
        ',"content":{"id":2}',
        "}",
        "}}",
        '},"more":{"a":1',
        '],"more":[1',
        ',{"id":2}',
        " x",
    ]
    json_strings = ['{"id":1}' + suffix for suffix in suffixes] + [
        ' {"id":1} ',
        '{"id":1',
        "",
        None,
    ]
    parsed_df = parse_json(
        table("text string", *zip(json_strings)), "text", "struct<id: int>"
    )
    assert collect_sorted_rows(
        parsed_df.where("document IS NOT NULL").select("text")
    ) == [(' {"id":1} ',)]


@pytest.mark.parametrize("count", [0, 12_000])
def test_json_array_part_files_concatenate_into_one_document(spark, tmp_path, count):
    df = spark.range(count).selectExpr("id * 7919 % 12001 AS key", "'a\\n]}' AS text")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            write_json_array(df, str(tmp_path / "export"), "Rows", "key"), df
        )
    part_files = sorted(list_data_files(tmp_path))
    document = json.loads(b"".join(part_file.read_bytes() for part_file in part_files))
    assert document == {
        "Rows": [{"key": key, "text": text} for key, text in collect_sorted_rows(df)]
    }
    assert len(part_files) > 4 or not count


def test_schema_inference_uses_configured_csv_dialect(spark, data_folder, output):
    lines = [
        "n;x;day;at;flag;mixed;none",
        "07;-0.0;31.01.2024;2024-06-15 08:30:45;TRUE;1;-",
        '" 7 ";0;29.02.2024;-;true;"a;b";;surplus',
        "-3;99999999999999999999; - ;2024-03-10 02:30:00;False",
    ]
    data_dir = data_folder({"datasets/t.csv": lines, "datasets/bare.csv": ["a"]})
    dialect = {"delimiter": ";", "null_word": "-", "date_formats": ["dd.MM.yyyy"]}
    assert collect_sorted_rows(
        lake.csv_inferred_load(spark, data_dir, output=output, **dialect)
    ) == [
        ("bare.csv", 1, "a", "string", 0, 0, 0, None, None, None, None),
        ("t.csv", 1, "n", "bigint", 3, 0, 2, -3, 7, None, None),
        ("t.csv", 2, "x", "double", 3, 0, 2, 0, 1e20, None, None),
        (
            "t.csv",
            3,
            "day",
            "date",
            3,
            1,
            2,
            None,
            None,
            dt.date(2024, 1, 31),
            dt.date(2024, 2, 29),
        ),
        ("t.csv", 4, "at", "timestamp", 3, 1, 2, None, None, None, None),
        ("t.csv", 5, "flag", "boolean", 3, 0, 2, None, None, None, None),
        ("t.csv", 6, "mixed", "string", 3, 1, 2, None, None, None, None),
        ("t.csv", 7, "none", "string", 3, 3, 0, None, None, None, None),
    ]
    stored_df = spark.table("typed_datasets.t").select("n", "at", "flag")
    assert (-3, dt.datetime(2024, 3, 10, 2, 30), False) in collect_sorted_rows(
        stored_df
    )


def test_dates_are_parsed_with_first_matching_format(spark, data_folder):
    valid_dates = {
        " 29/02/2024 ": ("dd/MM/yyyy", dt.datetime(2024, 2, 29), 29),
        "0001-01-01": ("yyyy-MM-dd", dt.datetime(1, 1, 1), 1),
        "2024-03-10 02:30:59": (
            "yyyy-MM-dd HH:mm:ss",
            dt.datetime(2024, 3, 10, 2, 30, 59),
            10,
        ),
        "1582-10-10T23:59:59Z": (
            "yyyy-MM-ddTHH:mm:ssZ",
            dt.datetime(1582, 10, 10, 23, 59, 59),
            10,
        ),
    }
    invalid_dates = [
        "29/02/2023",
        "1/2/2024",
        "0000-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
    ]
    invalid_dates += ["2024-01-01\t", "٢٠٢٤-01-01"]
    data_dir = data_folder(
        {
            "raw/sales/s.csv": [
                "header",
                *[f"x,,,,{text}" for text in [*valid_dates, *invalid_dates]],
            ]
        }
    )
    expected = [
        ("sales", None, text, *valid_dates.get(text, [None] * 3))
        for text in sorted([*valid_dates, *invalid_dates])
    ]
    assert collect_sorted_rows(lake.dates_by_format(spark, data_dir)) == expected
    dates_df = lake.dates_by_format(
        spark, data_dir, formats=["dd/MM/yyyy"], as_type="date"
    )
    assert collect_sorted_rows(dates_df.select("parsed_at").dropna()) == [
        (dt.date(2024, 2, 29),)
    ]


def test_type_profile_infers_first_type_matching_all_values(spark, data_folder):
    lines = [
        "a,b,c,d,e,f",
        "1,1,2024-02-29, TRUE ,2024-01-01",
        f"-2,{2**63},,false,2023-02-29,,surplus",
    ]
    profile_df = quality.csv_type_profile(
        spark, data_folder({"any/types.csv": lines, "any/notes.txt": ["g", "1"]})
    )
    assert collect_sorted_rows(profile_df.drop("folder", "file_name")) == [
        (1, "a", 2, 2, 2, 0, 0, "bigint"),
        (2, "b", 2, 1, 2, 0, 0, "double"),
        (3, "c", 1, 0, 0, 1, 0, "date"),
        (4, "d", 2, 0, 0, 0, 2, "boolean"),
        (5, "e", 2, 0, 0, 1, 0, "string"),
        (6, "f", 0, 0, 0, 0, 0, "string"),
    ]


def test_api_csv_copy_skips_rows_with_wrong_field_count(spark, data_folder):
    def make_response(url, attempt, status, *lines):
        body = "\r\n".join(["id,name,email,phone,address,created_at", *lines])
        return {
            "url": url,
            "attempt": attempt,
            "endpoint": "customers_csv",
            "http_status": status,
            "body": body,
        }

    valid_line = 'x, Al ,,1,"Main St, 2",never'
    responses = [
        make_response("/a", 1, 500, "9,,,,,"),
        make_response("/a", 2, 200, valid_line, "2,Bo", valid_line, "3,,,,,,"),
    ]
    responses += [
        make_response("/late", attempt, 200 if attempt == 4 else 503, "4,,,,,")
        for attempt in range(1, 5)
    ]
    copied_df = lake.copy_skip_bad_rows(spark, data_folder(api_responses=responses))
    assert (
        collect_sorted_rows(copied_df)
        == [("/a", "x", " Al ", None, "1", "Main St, 2", "never")] * 2
    )
