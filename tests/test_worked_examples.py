"""Tests that each report matches its manually calculated expected result."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import make_arrow_table, assert_same_rows
from tests.worked_examples import (
    INPUT_FILES,
    EXPECTED_RESULTS,
    EMPTY_INPUT_RESULTS,
    INPUT_TABLES,
)
from tillhouse.jobs import JOBS
from tillhouse.sources.tables import SCHEMAS


def parse(text: str, schema: pa.Schema) -> pa.Table:
    """Parse pipe-delimited text with a header row into an Arrow table."""
    header, *rows = (
        [cell.strip() for cell in line.split("|")] for line in text.strip().splitlines()
    )

    def parse_column(name: str, cells: tuple[str, ...]) -> pa.Array:
        data_type = schema.field(name).type
        if pa.types.is_list(data_type):
            return pa.array(map(json.loads, cells), data_type)
        return pa.array(
            [None if cell == "null" else cell for cell in cells], pa.string()
        ).cast(data_type)

    return pa.table(
        {
            name: parse_column(name, cells)
            for name, cells in zip(header, zip(*rows, strict=True), strict=True)
        }
    )


def assert_matches_text_table(result: pa.Table, expected_text: str) -> None:
    expected = parse(expected_text, result.schema)
    assert_same_rows(result.select(expected.column_names), expected)


@pytest.fixture(scope="module")
def reports(request, spark, data_folder):
    """Yield a future for each selected report. Small jobs leave most cores idle, so several run concurrently."""
    tables = {
        name: parse(text, make_arrow_table(SCHEMAS[name], []).schema).to_pylist()
        for name, text in INPUT_TABLES.items()
    }
    data_dir = data_folder(INPUT_FILES, **tables)
    report_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "reports" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in report_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_result(reports, name):
    assert_matches_text_table(reports[name].result(), EXPECTED_RESULTS[name])


@pytest.mark.parametrize("name", EMPTY_INPUT_RESULTS)
def test_empty_input_returns_grand_total_row(spark, empty_data, name):
    assert_matches_text_table(
        JOBS[name](spark, empty_data).toArrow(), EMPTY_INPUT_RESULTS[name]
    )
