"""Tests for match keys, row hashes, SQL quoting, and string and date helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.functions import lit

from tests.support import collect_sorted_rows
from tillhouse.functions.dates import utc_timestamp_literal, months_before, bucketize
from tillhouse.functions.quoting import quote_name, quote_sql_string
from tillhouse.functions.text import (
    decode,
    match_key,
    pad_left,
    percent_decode,
    row_hash,
    title_case,
)


def evaluate_column(spark, column):
    return collect_sorted_rows(spark.range(1).select(column))[0][0]


def test_match_key_ignores_only_case_and_trailing_spaces(table):
    names_df = table("name string", ("Décor",), ("DÉCOR  ",), (" décor",), ("décor\t",))
    assert sorted(
        count
        for _, count in collect_sorted_rows(names_df.groupBy(match_key("name")).count())
    ) == [1, 1, 2]


def test_row_hash_distinguishes_column_boundaries_and_nulls(table):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", None),
        ("abc", ""),
        (None, "abc"),
        ("abc", "-"),
        (None, None),
    ]
    assert table("a string, b string", *rows, *rows).select(
        row_hash("a", "b")
    ).distinct().count() == len(rows)


def test_string_helpers(spark):
    assert (
        evaluate_column(spark, title_case(lit("éMILE  o'neil\tjr")))
        == "Émile  O'neil\tjr"
    )
    assert [
        evaluate_column(spark, pad_left(lit(number), 5, "0"))
        for number in (42, 1234567)
    ] == ["00042", "1234567"]
    assert (
        evaluate_column(
            spark, decode(lit(None).cast("string"), {"US": "United States"}, "Unknown")
        )
        == "Unknown"
    )
    assert evaluate_column(spark, percent_decode(lit("a+b%20%C3%A9%25"))) == "a+b é%"


def test_quoting_identifiers_and_literals_prevents_sql_injection(spark):
    payload = "x` FROM t; --' \\"
    assert spark.sql(
        f"SELECT {quote_sql_string(payload)} AS {quote_name(payload)}"
    ).first().asDict() == {payload: payload}


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    ist_timestamp = dt.datetime(
        2026, 3, 8, 8, tzinfo=dt.timezone(dt.timedelta(hours=5, minutes=30))
    )
    assert evaluate_column(spark, utc_timestamp_literal(ist_timestamp)) == dt.datetime(
        2026, 3, 8, 2, 30
    )
    assert evaluate_column(
        spark, months_before(dt.datetime(2024, 8, 31, 9), 6)
    ) == dt.datetime(2024, 2, 29, 9)


def test_bucketize_upper_bounds_are_inclusive(table):
    values_df = table("value int", (9,), (10,), (11,), (21,), (None,))
    assert collect_sorted_rows(values_df.select(bucketize("value", [10, 20]))) == [
        (None,),
        (1,),
        (1,),
        (2,),
        (3,),
    ]
