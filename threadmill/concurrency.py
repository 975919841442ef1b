"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    action: Callable[[Item], Result], items: Iterable[Item], parallelism: int = 8
) -> list[Result]:
    """Run a Spark action for each item in a thread pool, so executors left idle by one job can work on another.

    Results preserve the order of `items`. The jobs inherit the caller's job group, scheduler pool and scratch space.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(parallelism) as pool:
        # Wrap once per item so each thread gets its own copy of the local properties, which Spark mutates.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
