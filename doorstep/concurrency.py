"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_most: int = _MAX_CONCURRENT_JOBS
) -> list[Any]:
    """Run ``actions`` concurrently so that straggler tasks do not leave the cluster idle.

    Returns results in input order. If an action fails, its error is raised after all have finished.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(min(at_most, _MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
