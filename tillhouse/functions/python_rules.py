"""Wrap Python functions as UDFs, for rules that Spark's built-in functions cannot express.

Both row-wise and vectorized UDFs transfer data to Python in Arrow batches. The result type is a DDL string:
a scalar such as ``"double"``, a struct such as ``"struct<first: string, last: string>"``, or an array such as
``"array<double>"``.
"""

from __future__ import annotations

import inspect
import sys
import threading
import typing
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, pandas_udf, udf

_PICKLE_REGISTRY_LOCK = threading.Lock()


def make_portable(function: Callable) -> Callable:
    """Return a copy of ``function`` that is pickled by value, so executors do not need to import its module."""
    with _PICKLE_REGISTRY_LOCK:
        if (
            not inspect.isfunction(function)
            or function.__module__ in cloudpickle.list_registry_pickle_by_value()
        ):
            return function
        module = sys.modules[function.__module__]
        cloudpickle.register_pickle_by_value(module)
        try:
            function_copy = cloudpickle.loads(cloudpickle.dumps(function))
        finally:
            cloudpickle.unregister_pickle_by_value(module)
    # Resolve type hints from the original: Spark reads them, but the copy lacks globals used only in annotations.
    function_copy.__annotations__ = typing.get_type_hints(function)
    return function_copy


def row_rule(function: Callable, result_type: str) -> Callable[..., Column]:
    """Create a row-wise UDF from ``function``. Nulls are passed as None."""
    return udf(make_portable(function), result_type, useArrow=True)


def batch_rule(function: Callable, result_type: str) -> Callable[..., Column]:
    """Create a pandas UDF from a ``function`` with Series-to-Series type hints. Much faster than ``row_rule``."""
    return pandas_udf(make_portable(function), result_type)


@dataclass(frozen=True)
class Rule:
    """A user-defined ``function`` and its ``result_type``, passed to a job as a parameter."""

    function: Callable
    result_type: str

    def on_rows(self, *columns: Column | str) -> Column:
        """Apply the function to ``columns`` as a row-wise UDF."""
        return row_rule(self.function, self.result_type)(*columns)

    def on_batches(self, *columns: Column | str) -> Column:
        """Apply the function to ``columns`` as an Arrow UDF.

        Depending on its type hints, it is called per batch with Arrow arrays or once per task with an iterator of them.
        """
        return arrow_udf(make_portable(self.function), self.result_type)(*columns)

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the function in the session as a row-wise SQL UDF called ``name``."""
        spark.udf.register(name, row_rule(self.function, self.result_type))
