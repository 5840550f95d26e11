"""Concurrent submission of independent job steps, so straggler tasks do not leave cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run the steps concurrently and return their results, raising any error after all finish.

    The steps inherit the caller's job group and ``temporary_steps`` context.
    """
    # Wrap each step separately; a shared wrapper would share mutable Spark local properties.
    wrapped_steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
    return [future.result() for future in futures]
