"""Fact table with one row per session and additive count and revenue measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if

from keelson.functions.columns import flag_column, only_if
from keelson.functions.money import sum_amount_or_zero
from keelson.operators.events import (
    select_distinct_events,
    filter_session_events,
    union_by_name,
)
from keelson.sources.inputs import Source, read_available_columns
from keelson.sources.schemas import (
    BATTLES,
    LOGINS,
    PURCHASES,
    SESSIONS,
    SHIP_TRANSACTIONS,
)
from keelson.sources.warehouse import MARTS, Output, open_warehouse


def session_summary_fact(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write and return event totals for each session that has a start event.

    Events are matched on ``session_id`` and ``user_id`` rather than on the join key, so no event is
    counted in two sessions.
    """

    def read_events(table_name: str) -> DataFrame:
        return filter_session_events(read_available_columns(spark, source, table_name))

    common_columns = ["session_id", "user_id", "event_timestamp"]
    activity = union_by_name(
        [
            read_events(SESSIONS).select(
                *common_columns, flag_column("start"), "user_is_spender"
            ),
            select_distinct_events(
                read_events(LOGINS), *common_columns, flag_column("login")
            ),
            select_distinct_events(
                read_events(BATTLES), *common_columns, flag_column("battle")
            ),
            select_distinct_events(
                read_events(PURCHASES),
                *common_columns,
                flag_column("purchase"),
                "usd_cost"
            ),
            select_distinct_events(
                read_events(SHIP_TRANSACTIONS),
                *common_columns,
                flag_column("ship_transaction")
            ),
        ]
    )
    sessions = activity.groupBy("session_id", "user_id").agg(
        bool_or("start").alias("started"),
        F.min(only_if("start", "event_timestamp")).alias("started_at"),
        F.max("event_timestamp").alias("last_event_at"),
        (count_if("user_is_spender") > 0).alias("is_spender"),
        count("login").alias("login_count"),
        count("battle").alias("battle_count"),
        count("purchase").alias("purchase_count"),
        count("ship_transaction").alias("ship_transaction_count"),
        sum_amount_or_zero("usd_cost").alias("revenue"),
    )
    started_sessions = sessions.filter("started").drop("started")
    return open_warehouse(spark, output).store(
        MARTS, "session_summary", started_sessions
    )
