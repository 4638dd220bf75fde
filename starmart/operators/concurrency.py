"""Submits independent Spark jobs concurrently, so that small jobs use the cores that large ones leave idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")
Job = Callable[[], object]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` on every item in the caller's job group. Any failure is raised after all jobs have finished."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        # Each thread needs its own copy of the caller's local properties, hence one wrapper per item.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, jobs: Sequence[Job]) -> None:
    """Like ``map_concurrently``, for jobs without arguments or results."""
    if len(jobs) == 1:
        jobs[0]()
    else:
        map_concurrently(spark, lambda job: job(), jobs)
