"""User lifecycle analyses: weekly state transitions and drop-off by level."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lag, lead, lit, trunc

from keelson.functions.dates import get_reporting_day, until_end_of, utc_date
from keelson.operators.events import filter_attributable, constant_rows, union_by_name
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import SESSIONS

REPORTED_WEEKS = 9
LAPSE_DAYS = 14

# Emit two rows per active week: the user's state that week, and whether they lapse the next week.
_STATE_TRANSITIONS_SQL = """stack(2,
    week, CASE
        WHEN previous IS NULL THEN 'first_time'
        WHEN previous = week - 7 THEN 'retained'
        ELSE 'returning'
    END,
    week + 7, CASE WHEN next IS DISTINCT FROM week + 7 THEN 'lapsed' END
) AS (week_start, move)"""


def weekly_user_lifecycle(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    weeks: int = REPORTED_WEEKS,
) -> DataFrame:
    """Count first-time, retained, returning and lapsed users in each of the last ``weeks`` weeks.

    Weeks start on Monday, and the last one contains ``as_of``. Users are classified using their
    full history, including weeks before the reported range.
    """
    as_of = get_reporting_day(as_of)
    week_starts = [
        as_of - timedelta(days=as_of.weekday(), weeks=offset) for offset in range(weeks)
    ]
    user_window = Window.partitionBy("user_id").orderBy("week")
    transitions = (
        filter_attributable(read_table(spark, source, SESSIONS))
        .filter(until_end_of(as_of))
        .select("user_id", trunc(utc_date(), "week").alias("week"))
        .distinct()
        .withColumn("previous", lag("week").over(user_window))
        .withColumn("next", lead("week").over(user_window))
        .selectExpr(_STATE_TRANSITIONS_SQL)
        .filter(col("week_start").between(min(week_starts), max(week_starts)))
    )
    state = col("move")
    return (
        union_by_name(
            [
                transitions,
                constant_rows(spark, explode(lit(week_starts)).alias("week_start")),
            ]
        )
        .groupBy("week_start")
        .agg(
            count_if(state != "lapsed").alias("active_users"),
            count_if(state == "first_time").alias("first_time_users"),
            count_if(state == "retained").alias("retained_users"),
            count_if(state == "returning").alias("returning_users"),
            count_if(state == "lapsed").alias("lapsed_users"),
        )
    )


def level_dropoff(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    days: int = LAPSE_DAYS,
) -> DataFrame:
    """Count users by highest level reached, with the share who lapsed at that level.

    A user has lapsed after ``days`` without a session.
    """
    as_of = get_reporting_day(as_of)
    return (
        filter_attributable(read_table(spark, source, SESSIONS))
        .filter(until_end_of(as_of))
        .groupBy("user_id")
        .agg(
            F.max("user_level").alias("user_level"),
            (utc_date(F.max("event_timestamp")) <= as_of - timedelta(days)).alias(
                "lapsed"
            ),
        )
        .filter("user_level IS NOT NULL")
        .groupBy("user_level")
        .agg(count("*").alias("user_count"), count_if("lapsed").alias("lapsed_users"))
        .withColumn("dropoff_rate", col("lapsed_users") / col("user_count"))
    )
