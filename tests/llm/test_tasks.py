"""Tests that a Python worker releases a task's memory once the task finishes."""

import platform
import re
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from keelson.llm.tasks import map_partitions


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures the heap of glibc"
)
def test_long_running_task_returns_freed_memory_to_os(spark, monkeypatch):
    def get_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    def process_partition(batches):
        blocks = [np.ones(2**16, np.uint8) for _ in range(2000)]
        start_time = time.process_time()
        cached.extend(blocks[::50])
        while time.process_time() - start_time < 0.6:
            blocks[0].sum()
        yield pa.record_batch({"peak": [get_rss_mb()]})

    df, cached = spark.range(1), []
    monkeypatch.setattr(df, "mapInArrow", lambda task, schema: list(task(iter([]))))

    (result_batch,) = map_partitions(df, process_partition, "peak double")

    assert get_rss_mb() < result_batch["peak"][0].as_py() - 80
