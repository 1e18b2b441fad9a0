"""Detect new events and look up stored events by key, without shuffling historical data."""

import hashlib
import json
import operator
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, least, lit, timestamp_seconds

from keelson.functions.dates import DAY, time_bucket
from keelson.functions.keys import content_hash
from keelson.operators.broadcasts import KeySet
from keelson.operators.counts import totals_by_table
from keelson.operators.events import union_by_name, deduplicate_events
from keelson.sources.tables import StoredTable, source_file_column

# Non-contiguous days are merged into at most this many time ranges for reading.
MAX_RANGES = 8

# Copies of an event are generated in chunks of this size to bound the exploded array.
MAX_COPIES_PER_CHUNK = 10_000

# UTC days since the epoch; None represents events with a null timestamp.
Day = int | None


def compute_batch_id(tables: Mapping[str, DataFrame]) -> str:
    """Return a content-based id for ``tables``, independent of row order and file layout."""
    hashes = {name: df.select(_row_hash(df.columns)) for name, df in tables.items()}
    totals = totals_by_table(hashes, ["hash"], F.sum("hash").cast("string")).collect()
    return hashlib.sha256(json.dumps(sorted(totals)).encode()).hexdigest()[:16]


def day_checksums(events: DataFrame, timestamp: str) -> set[tuple[Day, str]]:
    """Return each day of ``timestamp`` with a checksum of its event ids, including duplicates."""
    hashes = events.select(
        time_bucket(timestamp, DAY).alias("day"), _row_hash(["event_id"])
    )
    return set(
        map(tuple, hashes.groupBy("day").agg(F.sum("hash").cast("string")).collect())
    )


def on_days(days: Collection[Day], timestamp: str) -> Column:
    """Build a filter for ``days``, with ranges on the raw column for Parquet predicate pushdown."""
    sorted_days = sorted(day for day in days if day is not None)
    null_filter = isnull(timestamp) & lit(None in days)
    if not sorted_days:
        return null_filter
    gaps = sorted(
        sorted(pairwise(sorted_days), key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = [sorted_days[0], *(day for gap in gaps for day in gap), sorted_days[-1]]
    ranges = (
        col(timestamp).between(_midnight(first), _midnight(last + 1))
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return null_filter | (
        reduce(operator.or_, ranges) & time_bucket(timestamp, DAY).isin(sorted_days)
    )


def find_missing_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the multiset difference ``incoming`` minus ``stored``, matched on ``event_id``."""
    signed = incoming.withColumn("sign", lit(1)), stored.withColumn("sign", lit(-1))
    count_diffs = (
        union_by_name(signed).groupBy("event_id").agg(F.sum("sign").alias("_lacking"))
    )
    return (
        deduplicate_events(incoming)
        .join(count_diffs.filter("_lacking > 0"), "event_id")
        .withColumn(
            "_made", expr(f"explode(sequence(0, _lacking - 1, {MAX_COPIES_PER_CHUNK}))")
        )
        .withColumn(
            "_now", least(col("_lacking") - col("_made"), lit(MAX_COPIES_PER_CHUNK))
        )
        .withColumn("_copy", expr("explode(sequence(1, _now))"))
        .selectExpr(*incoming.columns)
    )


def read_by_keys(
    table: StoredTable, index: StoredTable, key: Column, keys: KeySet
) -> DataFrame:
    """Read every file of ``table`` that contains any of ``keys`` in the named column ``key``.

    ``index`` lists the keys in each file, and is first updated with any unindexed writes. Events
    are stored in arrival order, so a session's events span few files.
    """
    if not index.holds(table.last_write()):
        appended = table.read_after(index.current().batch)
        unindexed, dropped = (
            (table.read(), None) if appended is None else (appended, ())
        )
        entries = unindexed.select(key, source_file_column().alias("file")).distinct()
        index.replace(entries, dropped, table.last_write())
    files = keys.matching(index.read()).select("file").distinct().collect()
    return table.read_files([file for (file,) in files])


def _midnight(day: int) -> Column:
    return timestamp_seconds(lit(day * DAY))


def _row_hash(columns: Iterable[str]) -> Column:
    return content_hash(columns).cast("decimal(28,0)").alias("hash")
