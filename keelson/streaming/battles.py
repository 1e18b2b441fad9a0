"""Streaming jobs that deduplicate battle events and sessionize them into play periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, lit

from keelson.functions.dates import (
    MINUTE,
    days_since_earliest,
    shifted_days,
    time_bucket,
    utc_date,
)
from keelson.operators.broadcasts import AffectedKeys
from keelson.operators.events import filter_attributable, deduplicate_events
from keelson.operators.merge import insert_new
from keelson.operators.timelines import merge_intervals
from keelson.plans.layers.slim import select_warehouse_columns
from keelson.sources.inputs import Source, stream_table
from keelson.sources.schemas import BATTLES
from keelson.sources.tables import StoredTable
from keelson.sources.warehouse import Output, open_warehouse
from keelson.streaming.runner import Stream

PLAY_INACTIVITY_GAP = 30 * MINUTE


def stream_battle_ingest(
    spark: SparkSession, source: Source, output: Output = None, every: str | None = None
) -> DataFrame:
    """Ingest battle events, dropping duplicates however late, and return the stored events."""
    stream = Stream(open_warehouse(spark, output), "battle_ingest")
    table = stream.table(BATTLES, "event_date")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        events = deduplicate_events(batch_df).withColumn("event_date", utc_date())
        insert_new(table, events, ["event_id"], batch_id)

    stream.run(
        select_warehouse_columns(stream_table(spark, source, BATTLES), BATTLES),
        process_batch,
        every,
    )
    return table.read().select(
        "event_id",
        "event_timestamp",
        "multiplayer_battle_id",
        "user_id",
        "session_id",
        "join_key",
    )


def stream_play_periods(
    spark: SparkSession, source: Source, output: Output = None, every: str | None = None
) -> DataFrame:
    """Sessionize each user's battles into play periods using a 30-minute inactivity gap.

    A late-arriving battle can extend a stored period or merge two, replacing the old rows. Only
    the periods of users in the current micro-batch are shuffled.
    """
    stream = Stream(open_warehouse(spark, output), "play_periods")
    seen_battles = stream.table("play_period_battle", "event_date")
    periods = stream.table("play_period", "last_day")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        insert_new(seen_battles, batch_df.distinct(), ["event_id"], batch_id)
        intervals = (
            seen_battles.read_last_batch()
            .groupBy(
                "user_id",
                time_bucket("event_timestamp", PLAY_INACTIVITY_GAP).alias("slot"),
            )
            .agg(
                F.min("event_timestamp").alias("first_battle_at"),
                F.max("event_timestamp").alias("last_battle_at"),
                count("*").alias("battle_count"),
            )
            .drop("slot")
        )
        days, unaffected_periods = set(), None
        if periods.exists():
            users = AffectedKeys(seen_battles.read_last_batch(), ["user_id"])
            days = _find_candidate_partitions(
                periods, users, seen_battles.last_batch_partitions()
            )
            intervals = intervals.unionByName(
                users.matching(periods.read(days)).drop("last_day")
            )
            unaffected_periods = users.others(periods.read(days))
        merged_periods = merge_intervals(
            intervals,
            "user_id",
            "first_battle_at",
            "last_battle_at",
            PLAY_INACTIVITY_GAP,
            F.sum("battle_count").alias("battle_count"),
        ).withColumn("last_day", utc_date("last_battle_at"))
        periods.replace(merged_periods, days, batch_id, unmoved=unaffected_periods)

    battles = filter_attributable(stream_table(spark, source, BATTLES)).select(
        "event_id", "user_id", "event_timestamp", utc_date().alias("event_date")
    )
    stream.run(battles, process_batch, every)
    return periods.read().drop("last_day")


def _find_candidate_partitions(
    periods: StoredTable, users: AffectedKeys, days: set[str]
) -> set[str]:
    """Return partitions with a period of ``users`` that a battle on ``days`` could merge into.

    Such a period overlaps the battle date or an adjacent date, but is partitioned by its end date.
    """
    nearby_days = shifted_days(days, -1, 0, 1)
    if not nearby_days:
        return nearby_days
    dates = lit(list(nearby_days)).cast("array<date>")
    last_day = col("last_day")
    overlaps_dates = exists(
        dates, lambda day: day.between(utc_date("first_battle_at"), last_day)
    )
    user_periods = users.matching(
        periods.read(days_since_earliest(nearby_days, periods.partitions()))
    )
    return periods.partitions_of(user_periods.filter(overlaps_dates))
