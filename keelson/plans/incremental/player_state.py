"""Maintain each user's latest reported state from batches that may arrive out of order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct

from keelson.functions.dates import before, on_or_after, get_reporting_day, utc_date
from keelson.operators.events import filter_attributable
from keelson.operators.merge import merge_aggregates
from keelson.sources.inputs import Source, read_available_columns
from keelson.sources.schemas import COLLECTED_AT, SESSIONS
from keelson.sources.tables import StoredTable
from keelson.sources.warehouse import INCREMENTAL, Output, open_warehouse

STATE_COLUMNS = ("user_level", "user_is_spender", "user_clan_id", "client_version")


def merge_player_state(table: StoredTable, sessions: DataFrame) -> StoredTable:
    """Upsert user state into ``table`` from a batch of sessions.

    The table stores the timestamp and ID of the event each state came from. The merge uses min and
    max aggregates over these, so it is idempotent and independent of batch order.
    """
    state_updates = filter_attributable(sessions).selectExpr(
        "user_id",
        "event_timestamp AS first_seen",
        "event_timestamp AS last_seen",
        "event_id AS last_event_id",
        *STATE_COLUMNS,
    )
    return merge_aggregates(table, state_updates, ["user_id"], _aggregate_user_state)


def player_state_upsert(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = None,
) -> DataFrame:
    """Merge the session backlog, then sessions that arrived in the last week; return the table.

    The table is partitioned by last-seen date. A batch rewrites only the partitions that previously
    held its users, which avoids rewriting long-inactive users.
    """
    as_of = get_reporting_day(as_of)
    sessions = read_available_columns(spark, source, SESSIONS)
    table = open_warehouse(spark, output).table(INCREMENTAL, "player_state", "last_day")
    week_start = as_of - timedelta(6)
    is_backlog = before(week_start, COLLECTED_AT) | isnull(COLLECTED_AT)
    for arrival_filter in (is_backlog, on_or_after(week_start, COLLECTED_AT)):
        merge_player_state(table, sessions.filter(arrival_filter))
    return table.read().drop("last_event_id", "last_day")


def _aggregate_user_state(sightings: DataFrame) -> DataFrame:
    return (
        sightings.groupBy("user_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(struct("last_seen", "last_event_id", *STATE_COLUMNS)).alias("latest"),
        )
        .select("user_id", "first_seen", "latest.*")
        .withColumn("last_day", utc_date("last_seen"))
    )
