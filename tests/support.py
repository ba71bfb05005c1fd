"""Shared test helpers for DuckDB reference queries, row comparison and query plan inspection."""

from __future__ import annotations

import contextlib
import io
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.tables import SCHEMAS, as_struct, table_path


def make_arrow_table(schema_ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` and a Spark DDL schema string."""
    schema = to_arrow_schema(as_struct(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run DuckDB SQL over the ``tables`` in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(table_path(data_dir, name))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    """Return a sort key that handles nulls and NaN and keeps nearly equal floats adjacent."""
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(element) for element in value])
    return (0, 0) if value is None else (1, value)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    return left == right


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a small result as a list of tuples in deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).split("<")[0].removeprefix("large_"))
            for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(expected), set(get_dtypes(actual)) ^ set(
        get_dtypes(expected)
    )
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert all(
                _is_close(*pair, tolerance) for pair in zip(row, expected_row)
            ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if ``rows`` has already been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def get_shuffle_row_counts(rows: DataFrame) -> list[float]:
    """Collect ``rows`` and return the row count of each shuffle, to three significant digits."""
    rows.collect()
    return [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage .*rowCount=([^)]+)", get_physical_plan(rows)
        )
    ]


def get_shuffle_columns(rows: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(rows)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list the data files under ``directory``."""
    return set(Path(str(directory).removeprefix("file:")).rglob("part-*"))


def failing(rows: DataFrame) -> DataFrame:
    """``rows`` in a form that stops any job that reads them, with the message "stopped for the test"."""
    first_col = col(rows.columns[0])
    return rows.where(
        assert_true(first_col != first_col, "stopped for the test").isNull()
    )


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the Spark session, restoring the previous values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
