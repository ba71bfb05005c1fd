"""Tests that rule UDFs run on executors that cannot import the module defining them."""

from __future__ import annotations

import importlib

from pyspark import cloudpickle

from tests.support import collect_sorted_rows
from tillhouse.functions.python_rules import batch_rule, row_rule

CUSTOM_RULES_SOURCE = """
from __future__ import annotations

import pandas as pd

def _bonus(pay):
    return pay // 10

def with_bonus(pay: pd.Series) -> pd.Series:
    return pay + _bonus(pay)
"""


def test_rule_serializes_helpers_and_restores_pickle_registry(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "house_rules.py").write_text(CUSTOM_RULES_SOURCE)
    monkeypatch.syspath_prepend(tmp_path)
    with_bonus = importlib.import_module("house_rules").with_bonus

    udf_columns = [
        make_udf(with_bonus, "bigint")("id") for make_udf in (row_rule, batch_rule)
    ]
    assert collect_sorted_rows(
        spark.range(100, 101).select(*udf_columns).toDF("by_row", "by_batch")
    ) == [(110, 110)]
    assert "house_rules" not in cloudpickle.list_registry_pickle_by_value()


def test_row_rule_accepts_builtin_function(table):
    assert collect_sorted_rows(
        table("name string", ("aB",)).select(row_rule(str.swapcase, "string")("name"))
    ) == [("Ab",)]
