"""Run independent Spark jobs concurrently, so small jobs use cores that large jobs leave idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, items: Mapping[str, Item], job: Callable[[str, Item], Result]
) -> dict[str, Result]:
    """Run `job(name, item)` concurrently for each item. Wait for all jobs before raising errors."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), name, item
            )
            for name, item in items.items()
        }
    return {name: future.result() for name, future in futures.items()}
