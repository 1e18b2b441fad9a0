"""User registration, retention and conversion metrics."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from keelson.functions.columns import flag_column, only_if
from keelson.functions.dates import utc_date
from keelson.functions.money import ratio
from keelson.operators.events import (
    filter_attributable,
    filter_session_events,
    union_by_name,
)
from keelson.operators.periods import Periods
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import BATTLES, PURCHASES, REGISTRATIONS, SESSIONS

RETENTION_DAYS = (1, 3, 7, 30)


def registrations_per_period(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Count the users who registered in each period, both in total and excluding reinstalls."""
    users = (
        filter_attributable(read_table(spark, source, REGISTRATIONS))
        .groupBy("user_id")
        .agg(
            utc_date(F.min("event_timestamp")).alias("first_day"),
            utc_date(F.max("event_timestamp")).alias("last_day"),
        )
    )
    return Periods(as_of).totals(
        users,
        "last_day",
        count("user_id").alias("registered_users"),
        count_if(col("first_day") >= col("period_start")).alias("first_time_users"),
    )


def unregistered_spenders(spark: SparkSession, source: Source) -> DataFrame:
    """Count users with sessions but no registration, and how many were ever flagged as spenders."""
    sessions = read_table(spark, source, SESSIONS).select("user_id", "user_is_spender")
    return (
        union_by_name([sessions, _read_registration_flags(spark, source)])
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            bool_or("user_is_spender").alias("spender"),
            bool_or("registered").alias("registered"),
        )
        .filter("registered IS NULL")
        .agg(count("*").alias("user_count"), count_if("spender").alias("spender_count"))
    )


def new_user_retention(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    days: Iterable[int] = RETENTION_DAYS,
) -> DataFrame:
    """Return the share of active registered users with a battle in a session, per period."""
    periods = Periods.of_days(as_of, days)
    return _compute_engagement_rate(
        spark, source, periods, BATTLES, "retained_users", "retention_rate"
    )


def new_user_conversion(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return the share of active registered users with a purchase in a session, per period."""
    periods = Periods(as_of)
    return _compute_engagement_rate(
        spark, source, periods, PURCHASES, "converted_users", "conversion_rate"
    )


def _read_registration_flags(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, REGISTRATIONS).select(
        "user_id", flag_column("registered")
    )


def _compute_engagement_rate(
    spark: SparkSession,
    source: Source,
    periods: Periods,
    table_name: str,
    count_alias: str,
    rate_alias: str,
) -> DataFrame:
    """Count active registered users per period, and the number and share who are engaged.

    A user is engaged if one of their sessions in the period has an event in ``table_name``. Using
    a union and aggregation, first by session and then by user, avoids two joins.
    """
    session_starts = periods.recent(read_table(spark, source, SESSIONS)).select(
        "session_id", "user_id", "event_timestamp"
    )
    events = filter_session_events(read_table(spark, source, table_name)).select(
        "session_id", "user_id", flag_column("engaged")
    )
    sessions = (
        union_by_name([session_starts, events])
        .groupBy("session_id", "user_id")
        .agg(
            utc_date(F.max("event_timestamp")).alias("day"),
            bool_or("engaged").alias("engaged"),
        )
    )
    users = (
        union_by_name([sessions, _read_registration_flags(spark, source)])
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.max("day").alias("last_day"),
            F.max(only_if("engaged", "day")).alias("last_engaged_day"),
            bool_or("registered").alias("registered"),
        )
    )
    counts = periods.totals(
        users.filter("registered"),
        "last_day",
        count("user_id").alias("new_users"),
        count_if(col("last_engaged_day") >= col("period_start")).alias(count_alias),
    )
    return counts.withColumn(rate_alias, ratio(count_alias, "new_users"))
