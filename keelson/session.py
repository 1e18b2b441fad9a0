"""Spark session configuration and concurrent job execution."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

# A task that writes to fewer partitions than this setting does not have to sort its rows first.
MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

SETTINGS = {
    MAX_WRITERS_SETTING: "10",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of each column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates several times the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # In local mode, listing a few hundred directories on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Without isolated class loaders, streaming queries share the session's codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Spark counts each file as at least 4 MB, so a 32 MB split contains at most eight files.
SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT_SIZE = "32m"

_small_split_ref_counts = Counter()
_split_size_lock = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's settings. ``master`` defaults to ``spark-submit``'s."""
    builder = SparkSession.builder.appName("keelson").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
        if is_local(master):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def allow_unsorted_writes(spark: SparkSession) -> None:
    """Set ``MAX_WRITERS_SETTING`` on an externally created session, unless it is already set.

    The setting is never reverted, as that would break a write that another thread has just planned.
    """
    if spark.conf.get(MAX_WRITERS_SETTING, None) is None:
        spark.conf.set(MAX_WRITERS_SETTING, SETTINGS[MAX_WRITERS_SETTING])


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Use small input splits while any thread is in this context, unless a size is already set."""
    with _split_size_lock:
        override = (
            spark in _small_split_ref_counts
            or spark.conf.get(SPLIT_SIZE_SETTING, None) is None
        )
        if override:
            spark.conf.set(SPLIT_SIZE_SETTING, SMALL_SPLIT_SIZE)
            _small_split_ref_counts[spark] += 1
    try:
        yield
    finally:
        if override:
            with _split_size_lock:
                _small_split_ref_counts[spark] -= 1
                if not _small_split_ref_counts[spark]:
                    del _small_split_ref_counts[spark]
                    spark.conf.unset(SPLIT_SIZE_SETTING)


def is_local(master: str) -> bool:
    """Return whether ``master`` runs Spark in local mode."""
    return master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly prevents AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item concurrently, so small jobs do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
