"""SparkSession setup for the CLI, and helpers for running jobs concurrently and timing them."""

from __future__ import annotations

import time
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The data compresses so well that even a file of a few megabytes is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # The JVM does not JIT-compile larger methods. Above this, e.g. for very wide feature vectors, Spark should split code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession configured with ``SESSION_SETTINGS`` and any overrides in ``settings``."""
    return (
        SparkSession.builder.appName("gradecast")
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession,
    jobs: Mapping[Key, Callable[[], Result]],
    parallelism: int | None = None,
) -> dict[Key, Result]:
    """Run independent sequences of Spark jobs concurrently, so executors stay busy between one sequence's jobs.

    At most ``parallelism`` sequences run at a time; by default there is no limit.
    """
    with ThreadPoolExecutor(parallelism or max(1, len(jobs))) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job))
            for key, job in jobs.items()
        }
        return {key: future.result() for key, future in futures.items()}


class TimedResult(NamedTuple):
    result: Any
    seconds: float


def time_call(func: Callable[..., Any], *args: Any) -> TimedResult:
    """Call ``func`` and return its result with the elapsed wall-clock time."""
    start = time.perf_counter()
    result = func(*args)
    return TimedResult(result, time.perf_counter() - start)
