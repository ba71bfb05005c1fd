"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os

import pytest

from tests.awkward_data import EdgeCaseTableGenerator, write_tables
from tests.support import make_arrow_table
from tillhouse.checkpoints import CHECKPOINT_DIR_KEY
from tillhouse.session import build_session
from tillhouse.sources import catalog
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import SCHEMAS, as_struct


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session in a time zone far from UTC, to expose time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task to mimic cluster behavior.
    session = build_session("tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory of the smallest generated dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    """Return the directory of an edge-case dataset with nulls, ties, boundary values and malformed files."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(seed=1).all()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    """Return the directory of a dataset whose tables are all empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a small DataFrame from a DDL schema and rows."""

    def make_dataframe(schema, *rows):
        return spark.createDataFrame(make_arrow_table(schema, rows), schema)

    return make_dataframe


@pytest.fixture(scope="session")
def data_folder(spark, tmp_path_factory):
    """Return a factory that writes a dataset from table rows (as dicts) and landing ``files`` keyed by path.

    Omitted columns are null, and omitted tables are empty.
    """

    def make_data_dir(files=None, **tables):
        tables["landing_lines"] = [
            dict(
                zip(("folder", "file_name"), path.rsplit("/", 1)),
                line_no=10 * index,
                line_text=line,
            )
            for path, lines in (files or {}).items()
            for index, line in enumerate(lines)
        ]
        rows_by_table = {
            name: [tuple(map(row.get, as_struct(SCHEMAS[name]).names)) for row in rows]
            for name, rows in tables.items()
        }
        return write_tables(tmp_path_factory.mktemp("data"), rows_by_table)

    return make_data_dir


@pytest.fixture
def output(spark, tmp_path):
    """Provide a persistent output directory. Schemas that a job creates for it are dropped on teardown."""
    yield str(tmp_path / "output")
    for (schema,) in spark.sql("SHOW SCHEMAS").collect():
        if schema != "default" and not schema.startswith("run_"):
            catalog.drop_schema(spark, schema)


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty table store."""
    return TableStore(spark, str(tmp_path / "store"))
