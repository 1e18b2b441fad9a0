"""Time-ordered operations per key: as-of joins, SCD Type 2 history, and interval merging.

A window sorts all rows of a key in one task, which is the cheapest plan for non-skewed keys. Hot
keys are bucketed by minute instead: each bucket has its own window partition, and the aggregate of
earlier buckets is computed from one summary row per minute. Rows are first reduced to one per key
and timestamp, which bounds the bucket size regardless of the number of duplicates.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from keelson.functions.dates import MINUTE, seconds_between, time_bucket
from keelson.operators.events import union_by_name
from keelson.operators.skew import HotKeys, spread_join

# Maps each aggregate to the function that merges two of its partial results.
_MERGE_FUNCTIONS = {
    F.max: greatest,
    F.min: least,
    F.sum: lambda left, right: zeroifnull(left) + zeroifnull(right),
}


class _TimelineSpec(NamedTuple):
    """Partitioning and ordering for rows that are unique by ``key`` and ``time``."""

    key: str
    time: str
    by_minute: bool

    def preceding(
        self,
        df: DataFrame,
        name: str,
        agg_func: Callable[[Column | str], Column],
        value: Column | str,
        order: Callable[[str], Column] = asc,
    ) -> DataFrame:
        """Add column ``name`` by aggregating ``value`` over the key's prior rows in ``order``."""
        if not self.by_minute:
            preceding_window = _preceding_rows_window([self.key], order(self.time))
            return df.withColumn(name, agg_func(value).over(preceding_window))
        bucket_keys = [self.key, "_minute"]
        bucketed = df.withColumn("_minute", time_bucket(self.time, MINUTE))
        prior_buckets_window = _preceding_rows_window([self.key], order("_minute"))
        prior_bucket_aggs = (
            bucketed.groupBy(bucket_keys)
            .agg(agg_func(value).alias("_total"))
            .select(
                *bucket_keys,
                agg_func("_total").over(prior_buckets_window).alias("_carried")
            )
        )
        bucket_agg = agg_func(value).over(
            _preceding_rows_window(bucket_keys, order(self.time))
        )
        combined = _MERGE_FUNCTIONS[agg_func](bucket_agg, "_carried")
        return bucketed.join(prior_bucket_aggs, bucket_keys).select(
            *df.columns, combined.alias(name)
        )


def as_of_join(
    probes: DataFrame, events: DataFrame, key: str, time: str, tie: str, name: str
) -> DataFrame:
    """Join each row of ``probes`` to the latest event for its ``key`` at or before its ``time``.

    The match is added as the struct column ``name``, which is null if there is no match or the
    probe has a null key or time. Timestamp ties are broken by the highest ``tie`` value. Candidate
    probe-event pairs are never generated.
    """
    has_key_and_time = isnotnull(key) & isnotnull(time)
    event_struct = struct(time, tie, *events.drop(key, time, tie).columns)
    combined = union_by_name(
        [
            events.filter(has_key_and_time).select(
                key, time, event_struct.alias("_event")
            ),
            probes.filter(has_key_and_time).select(
                key, time, struct("*").alias("_probe")
            ),
        ]
    )

    def match_regular_keys(df: DataFrame) -> DataFrame:
        latest_event = F.max("_event").over(Window.partitionBy(key).orderBy(time))
        return df.select("_probe", latest_event.alias(name)).filter(
            "_probe IS NOT NULL"
        )

    def match_hot_keys(df: DataFrame) -> DataFrame:
        per_timestamp = df.groupBy(key, time).agg(
            F.max("_event").alias("_event"), count("_probe").alias("_probes")
        )
        latest_events = (
            _TimelineSpec(key, time, by_minute=True)
            .preceding(per_timestamp, "_earlier", F.max, "_event")
            .filter("_probes > 0")
            .select(key, time, greatest("_event", "_earlier").alias(name))
        )
        probe_rows = df.filter("_probe IS NOT NULL").drop("_event")
        return spread_join(probe_rows, latest_events, [key, time]).select(
            "_probe", name
        )

    matched = _apply_with_skew_handling(
        combined, key, match_regular_keys, match_hot_keys
    ).select("_probe.*", name)
    return union_by_name([matched, probes.filter(~has_key_and_time)])


def build_scd2_history(
    df: DataFrame, key: str, time: str, tie: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history per key, with a new version whenever ``tracked_cols`` change.

    Each row has a ``version`` starting at 1, a ``valid_from``, and a ``valid_to`` that is null for
    the current version. Timestamp ties are broken by the highest ``tie`` value. Change detection
    is null-safe.
    """

    def build_versions(df: DataFrame, timeline: _TimelineSpec) -> DataFrame:
        states = df.groupBy(key, time).agg(
            max_by(struct(*tracked_cols), tie).alias("_state")
        )
        with_previous = timeline.preceding(
            states, "_last", F.max, struct(time, "_state")
        )
        changes = with_previous.filter("_state IS DISTINCT FROM _last._state").drop(
            "_last"
        )
        numbered = timeline.preceding(changes, "_older", F.sum, lit(1))
        return timeline.preceding(numbered, "valid_to", F.min, time, desc).select(
            key,
            (zeroifnull("_older") + 1).cast("int").alias("version"),
            col(time).alias("valid_from"),
            "valid_to",
            "_state.*",
        )

    return _apply_with_skew_handling(
        df.filter(isnotnull(key) & isnotnull(time)).select(
            key, time, tie, *tracked_cols
        ),
        key,
        lambda df: build_versions(
            df.repartition(key), _TimelineSpec(key, time, by_minute=False)
        ),
        lambda df: build_versions(df, _TimelineSpec(key, time, by_minute=True)),
    )


def with_adjacent_rows(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Add lag and lead columns per key. Rows must have a unique, non-null ``key`` and ``time``.

    Adds ``previous``, a struct of the prior row's ``time`` and ``value``; ``next_time``; and the
    key's ``first_time``. ``previous`` is null for a key's first row and ``next_time`` for its last.
    """

    def add_columns(df: DataFrame, by_minute: bool) -> DataFrame:
        timeline = _TimelineSpec(key, time, by_minute)
        df = timeline.preceding(df, "previous", F.max, struct(time, value))
        df = timeline.preceding(df, "first_time", F.min, time)
        df = timeline.preceding(df, "next_time", F.min, time, desc)
        return df.withColumn("first_time", coalesce("first_time", time))

    return _apply_with_skew_handling(
        df, key, lambda df: add_columns(df, False), lambda df: add_columns(df, True)
    )


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    gap_seconds: int,
    *measures: Column
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap_seconds`` apart.

    Events in the same ``gap_seconds`` time bucket always merge, so callers pre-aggregate them to
    one interval per bucket. Rows per key are then bounded by the time range, not by event volume.
    """
    previous_max_end = F.max(end).over(_preceding_rows_window([key], start, end))
    starts_group = when(
        seconds_between(previous_max_end, start) <= gap_seconds, 0
    ).otherwise(1)
    return (
        intervals.withColumn("_opens", starts_group)
        .withColumn(
            "_number", F.sum("_opens").over(Window.partitionBy(key).orderBy(start, end))
        )
        .groupBy(key, "_number")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *measures)
        .drop("_number")
    )


def _preceding_rows_window(
    partition_cols: list[str], *order_cols: Column | str
) -> WindowSpec:
    return (
        Window.partitionBy(partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_with_skew_handling(
    df: DataFrame,
    key: str,
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply separate but equivalent transforms to regular and hot keys, and union the results."""
    regular_rows, hot_rows = HotKeys(df, [key]).split(df)
    result = transform_regular(regular_rows)
    return result if hot_rows is None else result.unionByName(transform_hot(hot_rows))
