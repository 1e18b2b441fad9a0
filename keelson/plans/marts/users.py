"""User activity marts: a daily rollup for dashboards and models, and lifetime profiles."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from keelson.functions.columns import flag_column
from keelson.functions.dates import between_days, day_range, utc_date
from keelson.functions.money import sum_amount_or_zero
from keelson.operators.events import (
    filter_attributable,
    select_distinct_events,
    union_by_name,
)
from keelson.sources.inputs import Source, read_available_columns
from keelson.sources.schemas import (
    BATTLES,
    LOGINS,
    PURCHASES,
    REGISTRATIONS,
    SESSIONS,
    SHIP_TRANSACTIONS,
)
from keelson.sources.warehouse import MARTS, Output, open_warehouse

# Source table -> {daily count column: SQL predicate an event must match to be counted}.
DAILY_COUNTS = {
    SESSIONS: {"session_starts": "true"},
    LOGINS: {"login_count": "true"},
    BATTLES: {"battle_count": "true"},
    PURCHASES: {"purchase_count": "true"},
    SHIP_TRANSACTIONS: {"ships_bought": "sc_amount < 0", "ships_sold": "sc_amount > 0"},
}
_DAILY_VALUES = {SESSIONS: ["user_is_spender"], PURCHASES: ["usd_cost"]}


def aggregate_user_days(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts, ``revenue`` and ``is_spender`` per user and UTC day from deduplicated events.

    ``tables`` must include sessions and purchases, and may include any table in ``DAILY_COUNTS``.
    """
    event_date = utc_date().alias("event_date")
    events = union_by_name(
        select_distinct_events(
            filter_attributable(df),
            "user_id",
            event_date,
            *(
                expr(condition).alias(column)
                for column, condition in DAILY_COUNTS[name].items()
            ),
            *_DAILY_VALUES.get(name, []),
        )
        for name, df in tables.items()
    )
    return events.groupBy("user_id", "event_date").agg(
        *(
            count_if(column).alias(column)
            for name in tables
            for column in DAILY_COUNTS[name]
        ),
        sum_amount_or_zero("usd_cost").alias("revenue"),
        (count_if("user_is_spender") > 0).alias("is_spender"),
    )


def user_day_rollup(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write one row per user and day, partitioned by date, and return the table.

    If ``first_day`` and ``last_day`` are given, only that date range is read and overwritten.
    """
    if (first_day is None) != (last_day is None):
        raise ValueError("Give both the first and the last day, or neither")
    tables = {
        name: read_available_columns(spark, source, name) for name in DAILY_COUNTS
    }
    partition_dates = None
    if first_day:
        partition_dates = day_range(first_day, last_day)
        in_range = between_days(first_day, last_day)
        tables = {name: df.filter(in_range) for name, df in tables.items()}
    table = open_warehouse(spark, output).table(
        MARTS, "user_day", partition_by="event_date"
    )
    return table.replace(aggregate_user_days(tables), partition_dates).read()


def player_profile(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write and return one profile row for each user who appears in any event table."""

    def read_events(table_name: str) -> DataFrame:
        return read_available_columns(spark, source, table_name).filter(
            "user_id IS NOT NULL"
        )

    sessions = (
        read_events(SESSIONS)
        .groupBy("user_id", "session_id")
        .agg(F.max("event_timestamp").alias("session_at"))
    )
    battles_per_ship = (
        read_events(BATTLES)
        .groupBy("user_id", "ship_id")
        .agg(count_distinct("event_id").alias("battles"))
    )
    purchases = read_events(PURCHASES).withColumnRenamed(
        "event_timestamp", "purchase_at"
    )
    activity = union_by_name(
        [
            read_events(REGISTRATIONS).selectExpr(
                "user_id", "event_timestamp AS registered_at"
            ),
            sessions,
            battles_per_ship,
            select_distinct_events(
                read_events(LOGINS), "user_id", flag_column("login")
            ),
            select_distinct_events(
                purchases, "user_id", flag_column("purchase"), "purchase_at", "usd_cost"
            ),
            select_distinct_events(
                read_events(SHIP_TRANSACTIONS),
                "user_id",
                flag_column("ship_transaction"),
            ),
        ]
    )
    ship_sort_key = when(isnotnull("ship_id"), struct(-col("battles"), "ship_id"))
    profiles = activity.groupBy("user_id").agg(
        F.min("registered_at").alias("registered_at"),
        F.max("session_at").alias("last_session_at"),
        F.min("purchase_at").alias("first_purchase_at"),
        count("session_id").alias("session_count"),
        count("login").alias("login_count"),
        zeroifnull(F.sum("battles")).alias("battle_count"),
        count("purchase").alias("purchase_count"),
        count("ship_transaction").alias("ship_transaction_count"),
        sum_amount_or_zero("usd_cost").alias("revenue"),
        F.min(ship_sort_key)["ship_id"].alias("favourite_ship_id"),
    )
    return open_warehouse(spark, output).store(MARTS, "player_profile", profiles)
