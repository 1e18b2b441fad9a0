"""Run streaming queries that write each micro-batch to stored tables exactly once.

Events can arrive weeks late, duplicates can arrive after any delay, and no event may be dropped.
A watermark would drop late events, and without one the state store would grow unbounded. These
streams therefore keep no Spark state. Processed events are stored in tables partitioned by event
date, and each micro-batch reads only the partitions it affects.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from keelson.sources.tables import StoredTable
from keelson.sources.warehouse import STREAMS, Warehouse

log = logging.getLogger(__name__)

# Number of micro-batches between cleanups. A cleanup compacts partitions that have accumulated this
# many appends and removes files that recent table versions no longer reference.
CLEANUP_INTERVAL = 32


class Stream:
    """A streaming job and the warehouse tables and checkpoint that it owns."""

    def __init__(
        self, warehouse: Warehouse, name: str, tidy_interval: int = CLEANUP_INTERVAL
    ):
        self._warehouse = warehouse
        self._checkpoint = warehouse.root / STREAMS / "_checkpoints" / name
        self._tidy_interval = tidy_interval
        self._tables: list[StoredTable] = []

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Register and return a table for which this stream is the only writer."""
        table = self._warehouse.table(STREAMS, name, partition_by)
        self._tables.append(table)
        return table

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], object],
        every: str | None = None,
    ) -> None:
        """Call ``process_batch`` on each micro-batch of ``stream_df`` since the last run.

        Without ``every``, process the available data and return. With a trigger interval such as
        "5 minutes", run until the query is stopped. ``process_batch`` also receives a batch ID that
        is stable across retries; pass it to each table write to make retries idempotent.
        """

        def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
            # Batch numbers restart at 0 with a new checkpoint, so prefix them with the query ID.
            process_batch(
                batch_df,
                f"{self._checkpoint.read_record('metadata')['id']}/{batch_number}",
            )
            log.info(
                "Stream %s has stored micro-batch %d",
                self._checkpoint.name,
                batch_number,
            )
            if (batch_number + 1) % self._tidy_interval == 0:
                for table in self._tables:
                    table.compact(self._tidy_interval).remove_superseded(
                        self._tidy_interval
                    )

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.option(
            "checkpointLocation", self._checkpoint.path
        )
        query = writer.trigger(**trigger).foreachBatch(handle_batch).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not all(table.exists() for table in self._tables):
            process_batch(
                self._warehouse.spark.createDataFrame([], stream_df.schema),
                "empty source",
            )
