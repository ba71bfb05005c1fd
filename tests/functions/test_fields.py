"""Tests for strict casting and for CSV splitting, checked against a character-by-character reference parser."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from tests.support import collect_sorted_rows
from tillhouse.functions.fields import parse_iso_date, strict_cast
from tillhouse.sources.csv_records import split_fields


def reference_split_line(line: str) -> list[str | None] | None:
    """Split ``line`` into fields. Return None if text follows a closing quote, where parsing is undefined."""
    fields, state = [""], "start"
    for character in line:
        if state == "escape":
            fields[-1] += character if character in '"\\' else f"\\{character}"
            state = "quoted"
        elif state == "quoted":
            state = {'"': "closed", "\\": "escape"}.get(character, state)
            fields[-1] += character if state == "quoted" else ""
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif state == "closed":
            return None
        elif state == "start" and character == '"':
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + character, "plain"
    fields[-1] += "\\" if state == "escape" else ""
    return [field or None for field in fields]


def test_split_fields_matches_reference_on_all_short_lines(table):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a, "\\', repeat=length)
    ]
    expected = {
        line: reference_split_line(line) for line in lines if reference_split_line(line)
    }
    result_df = table("line string", *[(line,) for line in expected]).select(
        "line", split_fields("line")
    )
    assert dict(collect_sorted_rows(result_df)) == expected


def test_split_fields_does_not_truncate_long_quoted_field(table):
    result_df = table("line string", ('1,"' + 'a,\\"' * 200_000 + '",2',)).select(
        split_fields("line")
    )
    assert result_df.first()[0] == ["1", 'a,"' * 200_000, "2"]


@pytest.mark.parametrize(
    ("type_name", "readable", "mistyped"),
    [
        (
            "int",
            {" -07 ": -7, "2147483647": 2**31 - 1},
            ["+5", "1.0", "2147483648", "\t1", "1\n", "٣", "-", ""],
        ),
        (
            "decimal(4,2)",
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
            ["99.995", ".5", "5.", "1e1", "NaN"],
        ),
        (
            "date",
            {" 2024-02-29": dt.date(2024, 2, 29)},
            ["2023-02-29", "2024-3-1", "2024", "2024-01-01T00:00"],
        ),
        ("boolean", {"TRUE": True, " false ": False}, ["t", "1", "yes"]),
        (
            "timestamp_ntz",
            {"2024-03-10T02:30:00Z": dt.datetime(2024, 3, 10, 2, 30)},
            ["2024-03-10T24:00:00Z"],
        ),
    ],
)
def test_strict_cast_accepts_only_valid_values(table, type_name, readable, mistyped):
    expected = {**readable, **dict.fromkeys(mistyped)}
    input_df = table("text string", *[(text,) for text in expected])
    assert (
        dict(
            collect_sorted_rows(input_df.select("text", strict_cast("text", type_name)))
        )
        == expected
    )


def test_parse_iso_date_rejects_trailing_space(table):
    dates_df = table("text string", ("2024-01-01",), ("2024-01-01 ",)).select(
        parse_iso_date("text")
    )
    assert collect_sorted_rows(dates_df) == [(None,), (dt.date(2024, 1, 1),)]


def test_strict_cast_raises_on_unsupported_type():
    with pytest.raises(ValueError, match="binary"):
        strict_cast("text", "binary")
