"""Helpers for running independent sequences of Spark jobs concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 8

# Number of concurrent jobs sharing the cluster's cores, as seen from the current thread.
_N_CONCURRENT_JOBS = ContextVar("n_chains", default=1)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that cores left idle by one job are used by the others.

    The threads inherit the caller's job group and scheduler pool.
    """
    items = list(items)
    n_jobs = _N_CONCURRENT_JOBS.get() * min(len(items), _MAX_THREADS)
    with ThreadPoolExecutor(
        _MAX_THREADS, initializer=_N_CONCURRENT_JOBS.set, initargs=(n_jobs,)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def get_available_cores(spark: SparkSession) -> int:
    """Return the number of cores available to the caller: all, or an equal share inside :func:`map_concurrently`."""
    return math.ceil(spark.sparkContext.defaultParallelism / _N_CONCURRENT_JOBS.get())
