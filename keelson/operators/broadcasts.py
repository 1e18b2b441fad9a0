"""Filter a large table by a key set, avoiding a shuffle when the keys can be broadcast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    concat_ws,
    getbit,
    lit,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from keelson.functions.keys import content_hash
from keelson.operators.events import union_by_name, deduplicate_events
from keelson.operators.skew import spread_join

# Key sets no larger than this setting are broadcast.
BROADCAST_SETTING = "spark.keelson.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

# Per-row hash table overhead, excluding the values themselves.
ROW_OVERHEAD_BYTES = 32

# Maximum number of 64-bit words (one per row) in a key bitmap, regardless of the key count.
BITMAP_WORDS = 2**20


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)))


def measure_hash_table_bytes(keys: DataFrame) -> int:
    """Estimate the size of ``keys`` as a hash table. Eagerly scans the data once."""
    row_bytes = octet_length(concat_ws("", *keys.columns)) + ROW_OVERHEAD_BYTES
    return keys.agg(zeroifnull(F.sum(row_bytes))).first()[0]


def fits_broadcast(keys: DataFrame) -> bool:
    """Return whether ``keys`` fits within the broadcast limit."""
    return measure_hash_table_bytes(keys) <= broadcast_limit(keys.sparkSession)


def prefilter_by_keys(df: DataFrame, key: Column, *key_sets: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in all of ``key_sets``, allowing false positives.

    Each set has one column of the key's type. The sets are hashed into one bounded-size bitmap,
    which is broadcast. Apply this before a shuffle to drop most rows with no join match; the false
    positive rate grows beyond a few million keys. Filtering is skipped if ``df`` is small enough
    for Spark to broadcast automatically.
    """
    return df if _is_auto_broadcastable(df) else _join_bitmap(df, key, key_sets, "semi")


def deduplicate_stored_events(events: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_events``, optimized for input that is cheap to rescan.

    Duplicates are detected from the ids alone. Only those events, plus a few bitmap false
    positives, are sorted and shuffled as full rows.
    """
    if _is_auto_broadcastable(events):
        return deduplicate_events(events)
    duplicate_ids = events.groupBy("event_id").count().filter("count > 1").drop("count")
    unique_events, possible_duplicates = (
        _join_bitmap(events, col("event_id"), [duplicate_ids], how)
        for how in ("anti", "semi")
    )
    return unique_events.unionByName(deduplicate_events(possible_duplicates))


def _join_bitmap(
    df: DataFrame, key: Column, key_sets: Sequence[DataFrame], how: str
) -> DataFrame:
    def word_index(hashed: Column) -> Column:
        return pmod(shiftright(hashed, 6), BITMAP_WORDS)

    def bit_index(hashed: Column) -> Column:
        return pmod(hashed, 64).cast("int")

    hashes = union_by_name(
        keys.select(xxhash64(keys[0]).alias("hash"), lit(set_id).alias("set"))
        for set_id, keys in enumerate(key_sets)
    )
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index(col("hash")))
    masks = (
        bit_or(when(col("set") == set_id, mask)) for set_id in range(len(key_sets))
    )
    bitmap = (
        hashes.groupBy(word_index(col("hash")).alias("_word"))
        .agg(reduce(lambda a, b: a.bitwiseAND(b), masks).alias("_bits"))
        .filter("_bits != 0")
    )
    hashed = xxhash64(key)
    is_set = (word_index(hashed) == col("_word")) & (
        getbit("_bits", bit_index(hashed)) == 1
    )
    return df.join(broadcast(bitmap), is_set, how)


def prefilter_for_join(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``stored`` to ``keys``, or return it as is if the keys are too large to broadcast.

    Apply this before a join so that a small batch can scan a large table without shuffling it.
    """
    return (
        stored.join(broadcast(keys), keys.columns, "semi")
        if fits_broadcast(keys)
        else stored
    )


class KeySet:
    """Distinct, materialized keys used to filter multiple wide tables.

    The key set's size is measured once. Within the broadcast limit, tables are filtered with a
    broadcast join. Above it, they are shuffled with their hot keys salted.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._fits_broadcast = fits_broadcast(keys)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._filter(df, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        return self._filter(df, "anti")

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        if self._fits_broadcast:
            filtered = df.join(broadcast(self._keys), self._keys.columns, how)
        else:
            filtered = spread_join(df, self._keys, self._keys.columns, how)
        return filtered.selectExpr(*df.columns)


class AffectedKeys:
    """Splits stored rows by whether their key appears in an incoming batch.

    Keys are compared by hash, so matching is null-safe. A hash collision can occasionally mark an
    unaffected key as affected, so callers must tolerate false positives.
    """

    def __init__(self, delivery: DataFrame, key: Sequence[str]):
        self._hash = content_hash(key).alias("_touched")
        self._hashes = KeySet(delivery.select(self._hash).distinct())

    def matching(self, df: DataFrame) -> DataFrame:
        return self._hashes.matching(df.select("*", self._hash)).drop("_touched")

    def others(self, df: DataFrame) -> DataFrame:
        return self._hashes.others(df.select("*", self._hash)).drop("_touched")


def _is_auto_broadcastable(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= sql_conf.autoBroadcastJoinThreshold()
