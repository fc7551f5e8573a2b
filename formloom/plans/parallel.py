"""Submit independent Spark jobs concurrently, so small tenants do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENCY_SETTING = "spark.formloom.concurrentJobs"
DEFAULT_CONCURRENCY = 12

Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run steps concurrently and return their results in order. A failure cancels pending steps."""
    max_workers = int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENCY)))
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
    finally:
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures if not future.cancelled()]
