"""Find items that share hashed keys, at a scale of roughly one key per word of the corpus.

As Spark rows, the keys would take several times the size of the corpus. They are instead serialised
as blocks of NumPy records, one block per row, and shuffled twice: by key to find matches, then back
by item. The number of buckets scales with the input to keep each bucket small.

Hot keys, which are too frequent for one bucket, are detected up front from a sample. They are known
to be shared, so their records need not be co-located and are salted across all buckets. Sampling
only affects partitioning: a hot key that the sample misses is matched like any other key.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, struct, zeroifnull

from keelson.llm.arrays import (
    change_mask,
    from_buffers,
    to_buffers,
    lengths_to_offsets,
    ranges,
    records,
    find_runs,
    hash_integers,
)
from keelson.llm.tasks import bucket_count, map_batches, map_buckets, slice_batch
from keelson.operators.skew import rows_per_slice, sample_fraction

RECORDS_PER_BUCKET = 400_000

# Caps the broadcast list of hot keys at 32 MB. Any key beyond the cap accounts for less than a
# millionth of all records.
MAX_HOT_KEYS = 1_000_000

# Blocks averaging at least this many records are serialised one at a time, smaller ones in bulk.
FULL_BLOCK_RECORDS = 32

BLOCK_SCHEMA = "bucket int, records binary"
_HOT_KEY_DTYPE = np.dtype(
    [("key", "u8"), ("item", "i8"), ("detail", "i8"), ("count", "i8")]
)


class KeyRuns:
    """One bucket's ``records`` sorted by key, with per-key statistics aligned to each record.

    ``count`` is the number of records with the key, and ``key_number`` is a compact id for it.
    ``first_item`` and ``first_detail`` are the key's minimum ``(item, detail)`` pair. For ``hot``
    keys these values come from the sample, so they are still consistent across buckets.
    """

    def __init__(self, key_records: np.ndarray, bucket: int, hot_keys: np.ndarray):
        self.records = key_records.take(np.argsort(key_records["key"]))
        keys, items, details = (
            self.records[field] for field in ("key", "item", "detail")
        )
        self.starts, self.lengths = find_runs(change_mask(keys))
        self.count = self.each(self.lengths)
        self.key_number = self.each((bucket + 1 << 32) + np.arange(len(self.starts)))
        self.first_item = self.each(np.minimum.reduceat(items, self.starts))
        details = np.where(items == self.first_item, details, details.max())
        self.first_detail = self.each(np.minimum.reduceat(details, self.starts))

        self.hot, hot_idx = lookup_hot_keys(keys, hot_keys)
        self.count[self.hot] = hot_keys["count"][hot_idx]
        self.key_number[self.hot] = hot_idx
        self.first_item[self.hot] = hot_keys["item"][hot_idx]
        self.first_detail[self.hot] = hot_keys["detail"][hot_idx]

    def each(self, per_key_values: np.ndarray) -> np.ndarray:
        """Expand one value per key into one value per record."""
        return np.repeat(per_key_values, self.lengths)


class KeyMatching(ABC):
    """Base class for operators that shuffle records by key and then shuffle matches by item.

    The ``record`` dtype has a 64-bit hash ``key``, the ``item`` containing it, an integer
    ``detail`` and any extra fields. The ``match`` dtype must include ``item``. ``columns`` is the
    output schema.
    """

    record: np.dtype
    match: np.dtype
    columns: str

    @abstractmethod
    def expected_records(self) -> Column:
        """Estimate the number of records an input row produces."""

    @abstractmethod
    def records(self, batch: pa.RecordBatch) -> np.ndarray:
        """Extract the records from a batch of input rows."""

    @abstractmethod
    def matches(self, key_runs: KeyRuns) -> np.ndarray:
        """Compute the matches for one bucket's keys, to be shuffled back by item."""

    @abstractmethod
    def rows(self, matches: np.ndarray) -> pa.Table:
        """Build the output rows for a set of items, given all their matches in any order."""

    def run(self, df: DataFrame) -> DataFrame:
        """Match keys across ``df``, which is also scanned for a size estimate and for a sample."""
        (n_records,) = df.agg(zeroifnull(F.sum(self.expected_records()))).first()
        sample = df.sample(sample_fraction(df.sparkSession), seed=0)
        sampled_keys = map_batches(
            sample, self._as_rows, "key long, item long, detail long"
        )
        hot_keys = broadcast_hot_keys(sampled_keys)
        n_buckets = bucket_count(df.sparkSession, n_records / RECORDS_PER_BUCKET)
        by_key = map_batches(
            df, partial(self._by_key, n_buckets, hot_keys), BLOCK_SCHEMA
        )
        by_item = map_buckets(
            by_key, partial(self._by_item, n_buckets, hot_keys), BLOCK_SCHEMA
        )
        return map_buckets(by_item, self._finish, self.columns)

    def _as_rows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        key_records = self.records(batch)
        fields = ("key", "item", "detail")
        return pa.record_batch(
            {name: key_records[name].astype(np.int64) for name in fields}
        )

    def _by_key(
        self, n_buckets: int, hot_keys: Broadcast, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        key_records = np.concatenate(
            [self.records(chunk) for chunk in slice_batch(batch)]
        )
        hashes = key_records["key"].copy()
        is_hot, _ = lookup_hot_keys(hashes, hot_keys.value)
        hashes[is_hot] = hash_integers(
            hashes[is_hot]
            + hash_integers(key_records["item"][is_hot])
            + key_records["detail"][is_hot]
        )
        return serialize_blocks(key_records, hashes, n_buckets)

    def _by_item(
        self, n_buckets: int, hot_keys: Broadcast, blocks: pa.Table
    ) -> pa.Table:
        bucket = blocks["bucket"][0].as_py()
        key_records = deserialize_blocks(blocks, self.record)
        matches = self.matches(KeyRuns(key_records, bucket, hot_keys.value))
        return pa.Table.from_batches(
            [serialize_blocks(matches, hash_integers(matches["item"]), n_buckets)]
        )

    def _finish(self, blocks: pa.Table) -> pa.Table:
        return self.rows(deserialize_blocks(blocks, self.match))


def broadcast_hot_keys(sample: DataFrame) -> Broadcast:
    """Broadcast the keys too frequent for one bucket, given a ``sample_fraction`` of records."""
    max_rows = rows_per_slice(sample.sparkSession)
    fraction = sample_fraction(sample.sparkSession)
    key_stats = (
        sample.groupBy("key")
        .agg(F.min(struct("item", "detail")).alias("first"), count("*").alias("seen"))
        .filter(col("seen") > max_rows * fraction)
        .select("key", "first.*", ceil(col("seen") / fraction).alias("count"))
        .orderBy(desc("count"), "key")
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    hot_keys = records(
        _HOT_KEY_DTYPE,
        **{name: key_stats[name].to_numpy() for name in _HOT_KEY_DTYPE.names},
    )
    return sample.sparkSession.sparkContext.broadcast(
        hot_keys[np.argsort(hot_keys["key"])]
    )


def lookup_hot_keys(
    keys: np.ndarray, hot_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of which ``keys`` are hot, and the indices of those keys in ``hot_keys``."""
    if not len(hot_keys):
        return np.zeros(len(keys), bool), np.zeros(0, np.int64)
    indices = np.minimum(hot_keys["key"].searchsorted(keys), len(hot_keys) - 1)
    is_hot = hot_keys["key"][indices] == keys
    return is_hot, indices[is_hot]


def serialize_blocks(
    record_array: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Partition records by ``hashes`` and serialise them into one row per non-empty bucket.

    Each block is transposed into byte planes, so the same byte of every record is stored
    contiguously. This lets shuffle compression eliminate the bytes the records have in common.
    """
    bucket_ids = ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    width = record_array.itemsize
    starts, counts = find_runs(change_mask(bucket_ids))
    offsets = lengths_to_offsets(counts) * width
    data = np.empty(offsets[-1], np.uint8)
    record_bytes = record_array.take(order).view(np.uint8).reshape(-1, width)
    if len(record_bytes) >= FULL_BLOCK_RECORDS * len(counts):
        for record_view, block_view in _iter_block_views(record_bytes, data, offsets):
            block_view[:] = record_view
    else:
        positions = ranges(offsets[:-1], counts)
        strides = np.repeat(counts, counts)
        for plane in record_bytes.T:
            data[positions] = plane
            positions += strides
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts].astype(np.int32),
            "records": from_buffers(data, offsets, pa.binary()),
        }
    )


def deserialize_blocks(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decode the rows produced by ``serialize_blocks`` into a record array."""
    data, offsets = to_buffers(blocks["records"])
    counts = np.diff(offsets) // dtype.itemsize
    record_array = np.empty(counts.sum(), dtype)
    record_bytes = record_array.view(np.uint8).reshape(-1, dtype.itemsize)
    if len(record_bytes) >= FULL_BLOCK_RECORDS * len(counts):
        for record_view, block_view in _iter_block_views(record_bytes, data, offsets):
            record_view[:] = block_view
    else:
        positions = ranges(offsets[:-1], counts)
        strides = np.repeat(counts, counts)
        for plane in record_bytes.T:
            plane[:] = data.take(positions)
            positions += strides
    return record_array


def _iter_block_views(
    record_bytes: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a pair of same-shaped views into ``record_bytes`` and ``data`` for each block."""
    width = record_bytes.shape[1]
    for start, end in pairwise(offsets.tolist()):
        yield record_bytes[start // width : end // width], data[start:end].reshape(
            width, -1
        ).T
