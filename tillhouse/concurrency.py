"""Submit independent Spark jobs concurrently so that small jobs can share cluster resources."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    *,
    at_most: int = 10,
) -> list[Result]:
    """Apply ``func`` to each item using up to ``at_most`` threads, and return the results in input order.

    All items are processed even if some fail; the first failure in input order is then raised. The Spark jobs
    inherit the caller's job group, so cancelling the group also cancels them.
    """
    with ThreadPoolExecutor(at_most) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run ``actions`` concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
