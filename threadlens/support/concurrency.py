"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 12


def run_concurrently(
    spark: SparkSession,
    *steps: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_STEPS
) -> list[Any]:
    """Run ``steps`` on up to ``max_workers`` threads and return their results in order.

    Steps inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_STEPS)) as pool:
        wrapped_steps = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
        return [future.result() for future in futures]
