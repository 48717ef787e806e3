"""Submit independent Spark jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12


def map_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run ``job`` for every item concurrently, so that one job uses the cores another leaves idle between stages."""
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        # Each job gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run the given jobs concurrently and return their results in order."""
    return map_in_parallel(spark, lambda job: job(), jobs)


class ResourceBudget:
    """A weighted semaphore for a resource, such as memory, that concurrent jobs share."""

    def __init__(self):
        self._taken = 0
        self._returned = threading.Condition()

    @contextmanager
    def take(self, amount: int, of: int) -> Iterator[None]:
        """Wait until ``amount`` is available out of the total capacity ``of``, and reserve it for the ``with`` block.

        A job that needs more than the total capacity runs alone.
        """
        with self._returned:
            self._returned.wait_for(
                lambda: not self._taken or self._taken + amount <= of
            )
            self._taken += amount
        try:
            yield
        finally:
            with self._returned:
                self._taken -= amount
                self._returned.notify_all()
