"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12


def run_concurrently(
    spark: SparkSession, keys: Iterable[Key], job: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``job`` for each key in a thread pool and return the results by key.

    Concurrency improves cluster utilization for small tables and overlaps one job's query planning with another's
    execution. Waits for all jobs to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job), key) for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
