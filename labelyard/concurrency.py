"""Concurrent execution of independent steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run `steps` concurrently and return their results in order.

    One step can use the cores left idle while another is in query planning or waiting on
    stragglers. Steps inherit the caller's job group and scratch scope. Errors are raised only after
    all steps have finished, so no step is still writing after the caller cleans up.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]
