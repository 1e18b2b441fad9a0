"""Helpers for running NumPy functions in Spark tasks on Arrow batches of bounded size."""

import ctypes
import gc
import io
import math
import sys
import threading
import time
import weakref
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from keelson.session import get_shuffle_partitions
from keelson.sources.scratch import Scratch

# Processing can use tens of bytes of memory per byte of text, so Spark's 64 MB default is too big.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20
SLICE_BYTES = 2**19

# Shorter tasks retain freed memory, since faulting it back in would take much of their runtime.
LONG_TASK_SECONDS = 0.5

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_initialized_contexts = weakref.WeakSet()
_init_lock = threading.Lock()


class Workspace(Scratch):
    """A scratch directory that cleans up each table's shuffle files as soon as it is staged."""

    def stage(self, df: DataFrame, *partition_by: str) -> DataFrame:
        conf = df.sparkSession.conf
        if conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
            return super().stage(df, *partition_by)
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return super().stage(df, *partition_by)
        finally:
            conf.unset(SHUFFLE_CLEANUP_SETTING)


def kept(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared scratch directory for the lifetime of the application."""
    return Workspace(df.sparkSession).stage(df)


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless it is already set."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    with _init_lock:
        if spark.sparkContext not in _initialized_contexts:
            scratch_dir = Scratch(spark).folder
            scratch_dir.add_file("keelson_tasks.zip", _build_package_archive())
            spark.sparkContext.addPyFile(
                (scratch_dir / "keelson_tasks.zip").qualified_path()
            )
            _initialized_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of batches."""
    prepare_session(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _init_worker()
        start_time = time.process_time()
        yield from func(batches)
        if time.process_time() - start_time >= LONG_TASK_SECONDS:
            _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into slices small enough to stay in the CPU cache across repeated passes."""
    slice_rows = math.ceil(len(batch) * SLICE_BYTES / batch.nbytes)
    return (
        batch.slice(start, slice_rows) for start in range(0, len(batch), slice_rows)
    )


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Split each batch with ``slice_batch`` and apply ``func`` to each slice."""
    return map_batches(
        df, lambda batch: pa.concat_batches(map(func, slice_batch(batch))), schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size."""
    prepare_session(df.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        _init_worker()
        return func(group)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_buckets(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``map_groups`` on the integer ``bucket``, assigning buckets to tasks round-robin."""
    repartitioned = df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "bucket"
    )
    return map_groups(repartitioned, ["bucket"], func, schema)


def bucket_count(spark: SparkSession, min_buckets: float) -> int:
    """Round ``min_buckets`` up to a positive multiple of the shuffle partition count."""
    n_partitions = get_shuffle_partitions(spark)
    return max(math.ceil(min_buckets / n_partitions), 1) * n_partitions


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[str], Column]:
    """Wrap ``func`` as an Arrow UDF that takes a text column name and treats nulls as empty."""
    prepare_session(spark)

    @arrow_udf(result_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        _init_worker()
        return func(texts)

    return lambda column: process_texts(coalesce(col(column).cast("string"), lit("")))


@cache
def _init_worker() -> None:
    """Initialise this Python worker once to reduce fixed per-task allocation and GC overhead."""
    # Freeing one large block makes glibc retain such memory instead of faulting it in per batch.
    pa.array(np.empty(30 * 2**20, np.uint8))
    # Spark runs garbage collection after each task, which would otherwise scan all loaded libraries.
    gc.freeze()


def _release_unused_memory() -> None:
    """Return unused memory to the operating system.

    An executor has more Python workers than tasks, and each would otherwise hold its peak memory
    while idle.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _iter_modules(files("keelson"), "keelson"):
            archive.writestr(name, module.read_bytes())
    return buffer.getvalue()


def _iter_modules(
    directory: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
