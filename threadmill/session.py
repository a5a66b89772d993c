"""SparkSession setup, temporary configuration overrides and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only improve performance or output readability; they do not affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no min/max statistics, which prevents data skipping on date filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, so cap the generated method size for very wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every Column triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "threadmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrent_actions(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Results are returned in the order of ``items``. Worker threads inherit the caller's job group and tags.
    """
    with as_they_finish(spark, action, items, at_once) as results:
        return list(results)


@contextmanager
def as_they_finish(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> Iterator[Iterator[Result]]:
    """Like :func:`run_concurrent_actions`, but stream the results in input order as they become available.

    Exiting the context cancels pending actions and waits for running ones.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        yield (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)
