"""Helpers to filter, deduplicate, aggregate and union events."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    max_by,
    row_number,
    when,
)

from keelson.functions.dates import utc_date


def filter_attributable(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``user_id`` and ``event_timestamp``."""
    return events.filter("user_id IS NOT NULL AND event_timestamp IS NOT NULL")


def filter_session_events(events: DataFrame) -> DataFrame:
    """Keep events with a complete session key: a non-null ``session_id`` and ``user_id``."""
    return events.filter("session_id IS NOT NULL AND user_id IS NOT NULL")


def select_distinct_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and deduplicate to one row per event.

    Rows with the same event ID are exact duplicates, so ``distinct`` on the ID and the selected
    columns is enough. It also drops duplicates before the shuffle, however many an event has.
    """
    return (
        events.select(col("event_id").alias("_event"), *columns)
        .distinct()
        .drop("_event")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep one full row per ``event_id``, without comparing or hashing the other columns.

    Spark also applies the row number limit before the shuffle, so each task emits at most one row
    per event.
    """
    row_num = row_number().over(Window.partitionBy("event_id").orderBy("event_id"))
    return events.withColumn("_copy", row_num).filter("_copy = 1").drop("_copy")


def latest_values(columns: Iterable[str], order_by: Column) -> list[Column]:
    """Build aggregates that select each column's latest non-null value by ``order_by``."""
    return [
        max_by(name, when(isnotnull(name), order_by)).alias(name) for name in columns
    ]


def distinct_user_ids(events: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values in ``events``."""
    return events.select("user_id").filter("user_id IS NOT NULL").distinct()


def events_per_user_day(events: DataFrame) -> DataFrame:
    """Count distinct ``events`` per ``user_id`` and ``event_date``.

    Even the most active user has only one row per day, so the result can be joined or windowed by
    user without skew.
    """
    dated = filter_attributable(events).withColumn("event_date", utc_date())
    return dated.groupBy("user_id", "event_date").agg(
        count_distinct("event_id").alias("events")
    )


def first_day_per_user(events: DataFrame, output_col: str) -> DataFrame:
    """Return each user's earliest UTC event date as ``output_col``."""
    first_day = utc_date(F.min("event_timestamp"))
    return (
        filter_attributable(events).groupBy("user_id").agg(first_day.alias(output_col))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls.

    A union followed by one aggregation needs a single shuffle, whereas joins need one per table.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def constant_rows(spark: SparkSession, generator: Column) -> DataFrame:
    """Generate rows from an exploded constant. Union them with events to preserve empty groups."""
    return spark.range(0, 1, numPartitions=1).select(generator)
