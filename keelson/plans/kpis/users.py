"""User counts and rates. The fact table preserves all sessions, so these read events directly."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from keelson.functions.dates import utc_date
from keelson.functions.keys import join_key
from keelson.functions.money import ratio
from keelson.operators.events import union_by_name, distinct_user_ids
from keelson.operators.periods import Periods
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import BATTLES, PURCHASES, REGISTRATIONS, SESSIONS

RETENTION_DAYS = (1, 3, 7)


def get_last_active_day(
    sessions: DataFrame, periods: Periods, by: Column | str = "user_id"
) -> DataFrame:
    """Return the last active day (``last_day``) per user, or ``by`` key, with a recent session.

    Periods are open-ended, so a user is active in a period if and only if it contains that day.
    One row per user therefore covers all periods and avoids a distinct count per period.
    """
    last_day = utc_date(F.max("event_timestamp"))
    return periods.recent(sessions).groupBy(by).agg(last_day.alias("last_day"))


def get_registered_last_active_day(
    spark: SparkSession, source: Source, periods: Periods
) -> DataFrame:
    """Return the ``last_day`` of each recently active user who registered at any time."""
    users = get_last_active_day(read_table(spark, source, SESSIONS), periods)
    return users.join(
        distinct_user_ids(read_table(spark, source, REGISTRATIONS)), "user_id"
    )


def active_users(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Count the users with a session in each period."""
    periods = Periods(as_of)
    users = get_last_active_day(read_table(spark, source, SESSIONS), periods)
    return periods.totals(
        users, "last_day", count("user_id").alias("active_user_count")
    )


def new_users(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Count the registered users who were active in each period."""
    periods = Periods(as_of)
    users = get_registered_last_active_day(spark, source, periods)
    return periods.totals(users, "last_day", count("user_id").alias("new_user_count"))


def spenders(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Count the users flagged as spenders in at least one session, per period."""
    periods = Periods(as_of)
    users = get_last_active_day(
        read_table(spark, source, SESSIONS).filter("user_is_spender"), periods
    )
    return periods.totals(users, "last_day", count("user_id").alias("spenders"))


def retention_rates(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    days: Iterable[int] = RETENTION_DAYS,
) -> DataFrame:
    """Compute the ratio of users with a battle in a recent session to registered active users.

    The numerator includes unregistered users, so the rate can exceed 1. See ``new_user_retention``
    for the rate among registered users.
    """
    periods = Periods.of_days(as_of, days)
    return _compute_user_rate(
        spark, source, periods, BATTLES, "multiplayer_user_count", "retention_rate"
    )


def seven_day_conversion_rate(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compute the ratio of paying users to registered active users over the last week's sessions.

    The numerator includes unregistered users, so the rate can exceed 1. See ``new_user_conversion``
    for the rate among registered users.
    """
    week = Periods.of_days(as_of, [7])
    return _compute_user_rate(
        spark,
        source,
        week,
        PURCHASES,
        "item_purchased_user_count",
        "seven_day_conversion_rate",
    ).drop("days")


def _compute_user_rate(
    spark: SparkSession,
    source: Source,
    periods: Periods,
    table: str,
    count_col: str,
    rate_col: str,
) -> DataFrame:
    """Count users with a ``table`` event in a recent session and divide by the new user count.

    Uses the event's user ID, which can differ from the session's when join keys collide.
    """
    events = read_table(spark, source, table).select(join_key(), "user_id").distinct()
    engaged_users = (
        get_last_active_day(read_table(spark, source, SESSIONS), periods, by=join_key())
        .join(events, "join_key")
        .groupBy(col("user_id").alias("engaged_user_id"))
        .agg(F.max("last_day").alias("last_day"))
    )
    counts = periods.totals(
        union_by_name(
            [get_registered_last_active_day(spark, source, periods), engaged_users]
        ),
        "last_day",
        count("user_id").alias("new_user_count"),
        count("engaged_user_id").alias(count_col),
    )
    return counts.withColumn(rate_col, ratio(count_col, "new_user_count"))
