"""Helpers for running independent Spark actions concurrently and shipping Python code to executors."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 12


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results in order; the first failure is raised."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def background(
    spark: SparkSession, at_once: int
) -> Iterator[Callable[[Callable[[], object]], Future]]:
    """Yield a function that submits an action. On exit, cancel pending actions and wait for running ones."""
    pool = ThreadPoolExecutor(at_once)
    try:
        yield lambda action: pool.submit(inheritable_thread_target(spark)(action))
    finally:
        pool.shutdown(cancel_futures=True)


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
