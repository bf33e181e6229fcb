"""Helpers for running Spark actions concurrently and limiting the rows collected to the driver."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

MAX_CONCURRENT_JOBS = 8
MAX_SUMMARY_ROWS = 100_000


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that a small job does not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrapping each action separately gives it its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    return run_concurrently(spark, *(partial(action, item) for item in items))


def memoize_action(action: Callable[[], object]) -> Callable[[], object]:
    """Return a thread-safe memoized action. The first caller runs it, and the others wait for the cached result."""
    cached_action, lock = cache(action), Lock()

    def wrapper():
        with lock:
            return cached_action()

    return wrapper


def collect_summary(
    df: DataFrame, description: str, max_rows: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` instead of truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}, but found more")
    return rows
