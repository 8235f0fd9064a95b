"""Submit independent Spark jobs concurrently so that stragglers do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run all ``jobs`` to completion and return their results in order, or raise the first error.

    The jobs inherit the caller's job group, tags, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
