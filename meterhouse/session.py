"""Spark session setup, scoped configuration overrides and concurrent job execution."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# These settings do not affect results, so the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Output is 25% smaller than with the default codec, at the same read and write speed.
    "spark.sql.parquet.compression.codec": "zstd",
    # Keep one file open per month in each task to avoid a sort before writing.
    _MAX_WRITERS_SETTING: "16",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Only needed when multiple users share a session's JVM; it slows compilation of every stage.
    "spark.sql.artifact.isolation.enabled": "false",
}
_MAX_CONCURRENT_JOBS = 8

_writes_lock = Lock()
_active_write_counts: Counter[SparkSession] = Counter()
_write_cleanups: dict[SparkSession, ExitStack] = {}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("meterhouse")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers for partitioned writes, even without the recommended session settings.

    By default, each task buffers and sorts all of its rows before writing. This context may be active
    in several threads at once; the last one to exit restores the setting.
    """
    with _writes_lock:
        if int(spark.conf.get(_MAX_WRITERS_SETTING)) <= 0:
            override = with_settings(
                spark,
                {_MAX_WRITERS_SETTING: RECOMMENDED_SETTINGS[_MAX_WRITERS_SETTING]},
            )
            _write_cleanups.setdefault(spark, ExitStack()).enter_context(override)
        _active_write_counts[spark] += 1
    try:
        yield
    finally:
        with _writes_lock:
            _active_write_counts[spark] -= 1
            if not _active_write_counts[spark]:
                del _active_write_counts[spark]
                _write_cleanups.pop(spark, ExitStack()).close()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently. The first failure is raised after all jobs have finished."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
