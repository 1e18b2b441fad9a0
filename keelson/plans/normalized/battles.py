"""Normalization of battle events into battle and battle player tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    posexplode,
    struct,
)

from keelson.functions.columns import only_if
from keelson.operators.events import select_distinct_events
from keelson.sources.inputs import Source, read_available_columns
from keelson.sources.schemas import BATTLES
from keelson.sources.scratch import Scratch
from keelson.sources.warehouse import NORMALIZED, Output, open_warehouse

BATTLE_ID = "multiplayer_battle_id"
BATTLE_SETTINGS = ("map_id", "multiplayer_battle_mode", "multiplayer_battle_type")
PLAYER_COLUMNS = (
    "user_id",
    "session_id",
    "multiplayer_battle_team",
    "team_id",
    "ship_id",
)


def battle_normalize(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write tables of battles, their players and events without a battle id; return the battles.

    Each battle setting takes its most frequent non-null value, with ties broken by lowest value.
    ``conflicting`` flags battles whose events disagree on any setting.
    """
    columns = [
        "event_id",
        BATTLE_ID,
        "event_timestamp",
        *BATTLE_SETTINGS,
        *PLAYER_COLUMNS,
    ]
    with Scratch(spark) as scratch:
        events_df = scratch.stage(
            select_distinct_events(
                read_available_columns(spark, source, BATTLES), *columns
            )
        )
        assigned_df = events_df.filter(isnotnull(BATTLE_ID))
        tables = {
            "battle": _aggregate_battles(assigned_df),
            "battle_player": assigned_df.drop(*BATTLE_SETTINGS),
            "battle_unassigned": events_df.filter(isnull(BATTLE_ID)),
        }
        return open_warehouse(spark, output).store_all(NORMALIZED, tables)["battle"]


def _aggregate_battles(events_df: DataFrame) -> DataFrame:
    """Return one row per battle, using only aggregations so a skewed id cannot overload a task."""
    battle_stats_df = events_df.groupBy(BATTLE_ID).agg(
        F.min("event_timestamp").alias("started_at"),
        count_distinct("user_id").alias("player_count"),
        count("*").alias("event_count"),
    )
    return battle_stats_df.join(_get_most_common_settings(events_df), BATTLE_ID).select(
        BATTLE_ID,
        "started_at",
        *BATTLE_SETTINGS,
        "conflicting",
        "player_count",
        "event_count",
    )


def _get_most_common_settings(events_df: DataFrame) -> DataFrame:
    """Return the most frequent non-null value of each setting per battle, and flag conflicts."""
    value_counts_df = (
        events_df.select(
            BATTLE_ID, posexplode(array(*BATTLE_SETTINGS)).alias("setting", "value")
        )
        .groupBy(BATTLE_ID, "setting", "value")
        .agg(struct(-count("*"), "value").alias("standing"))
    )

    def get_sort_key(setting_index: int) -> Column:
        return only_if(
            (col("setting") == setting_index) & isnotnull("value"), "standing"
        )

    sort_keys = {
        name: get_sort_key(index) for index, name in enumerate(BATTLE_SETTINGS)
    }
    return value_counts_df.groupBy(BATTLE_ID).agg(
        *(F.min(sort_key)["value"].alias(name) for name, sort_key in sort_keys.items()),
        (greatest(*map(count, sort_keys.values())) > 1).alias("conflicting"),
    )
