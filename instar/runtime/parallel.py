"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def started(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[list[Future[Result]]]:
    """Submit `action` for each item and yield the futures. Wait for all of them to finish on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item concurrently. All actions finish before the first exception, if any, is raised."""
    with started(spark, action, items) as futures:
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda action: action(), actions)
