"""Tests for the CLI and for job output and checkpoint locations."""

from __future__ import annotations

import datetime as dt
import functools
import json
import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.support import list_data_files
from tillhouse import cli
from tillhouse.checkpoints import materialize, get_checkpoint_dir
from tillhouse.concurrency import map_concurrently
from tillhouse.jobs import JOBS
from tillhouse.sources import catalog
from tillhouse.workspace import Workspace

REPO_ROOT = Path(__file__).resolve().parents[1]


def test_cli_lists_every_job_and_prints_its_help(capsys):
    cli.main([])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            cli.main([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_docs_list_every_job():
    jobs_doc = (REPO_ROOT / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE) == list(JOBS)


def test_readme_examples_run(spark, sample_data, output, table, monkeypatch):
    monkeypatch.setattr("tillhouse.session.build_session", lambda: spark)
    namespace = {
        "data_dir": sample_data,
        "output": output,
        "counts": table("product_id int, stock_qty int", (1, 5)),
    }
    for example in re.findall(
        r"```python\n(.*?)```", (REPO_ROOT / "README.md").read_text(), re.DOTALL
    ):
        exec(example, namespace)
    assert namespace["store"].read("stock").count() == 1


def test_job_accepts_options_and_saves_result(spark, sample_data, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "top_customers",
            sample_data,
            "--top",
            "2",
            "--save",
            output,
            "--save-as",
            "json",
        ]
    )
    rows = [
        json.loads(line)
        for path in list_data_files(output)
        for line in path.read_bytes().splitlines()
    ]
    assert len(rows) == 2
    assert rows[0]["net_revenue"] >= rows[1]["net_revenue"]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            "staff_drop_and_fill --rule all --columns a b",
            {"rule": "all", "columns": ["a", "b"]},
        ),
        ("staff_drop_and_fill --rule 2", {"rule": 2}),
        ("copy_csv_to_json --no-subfolders", {"subfolders": False, "output": None}),
        (
            "incremental_fact_load --run-days 2026-01-02",
            {"run_days": [dt.date(2026, 1, 2)]},
        ),
        (
            "order_aging --run-time 2026-01-02T03:00",
            {"run_time": dt.datetime(2026, 1, 2, 3)},
        ),
    ],
)
def test_cli_options_are_parsed_to_job_parameter_types(
    monkeypatch, arguments, expected
):
    name, *options = arguments.split()
    received_kwargs = {}

    @functools.wraps(JOBS[name])
    def capture_kwargs(spark, **kwargs):
        received_kwargs.update(kwargs)
        return Mock()

    monkeypatch.setitem(JOBS, name, capture_kwargs)
    monkeypatch.setattr(cli, "build_session", Mock())
    cli.main([name, "somewhere", *options])
    assert received_kwargs.items() >= expected.items()


def mock_cluster_session(checkpoint_dir):
    """Return a mock Spark session on a cluster configured with ``checkpoint_dir``."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context,
        conf=SimpleNamespace(get=lambda name, default: checkpoint_dir),
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_checkpoint_dir(mock_cluster_session("hdfs:///shared")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session(None))


def test_materialized_rows_are_computed_once(spark):
    materialized_df = materialize(
        spark.range(3).selectExpr("java_method('java.lang.System', 'nanoTime') AS time")
    )
    assert materialized_df.collect() == materialized_df.collect()


def test_only_scratch_workspace_can_be_cleaned_up(spark, output):
    scratch = Workspace(spark)
    name = scratch.table("trial", "numbers")
    catalog.save_table(spark.range(3), name, path=scratch.path("numbers"))
    assert list_data_files(scratch.root)
    scratch.clean_up()
    assert not list_data_files(scratch.root)
    assert not spark.catalog.tableExists(name)
    with pytest.raises(ValueError, match="supplied by the caller"):
        Workspace(spark, output).clean_up()


def test_map_concurrently_processes_all_items_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, lambda divisor: results.append(6 // divisor), [0, 2, 3], at_most=1
        )
    assert results == [3, 2]
