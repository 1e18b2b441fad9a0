"""Keys derived from an event's ids and values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    isnull,
    lit,
    pmod,
    xxhash64,
)


def join_key() -> Column:
    """Build the event-to-session join key by concatenating the session id and user id.

    The key is null if either id is. With no separator, (1, 23) and (12, 3) collide. The star schema
    and its KPIs are still defined on this key; ``join_key_collisions`` reports the collisions.
    """
    return concat("session_id", "user_id").alias("join_key")


def hash_bucket(column: str, num_buckets: int) -> Column:
    """Return a stable bucket in ``[0, num_buckets)``, for partitioning rows with no time column."""
    return pmod(xxhash64(column), lit(num_buckets)).cast("int")


def content_hash(columns: Iterable[Column | str]) -> Column:
    """Return a 64-bit hash of ``columns``. Includes null flags because Spark's hash skips nulls."""
    return xxhash64(*(part for column in columns for part in (isnull(column), column)))


def key_or_surrogate(key: Column, surrogate: Column | str) -> Column:
    """Return ``key``, or ``surrogate`` if it is null, prefixed so the two can never collide.

    Matches the same rows as ``key`` but avoids the skew of shuffling all null keys to one task.
    """
    return coalesce(concat(lit("+"), key), concat_ws("", lit("-"), surrogate))
